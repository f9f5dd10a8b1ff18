"""Incrementally maintained aggregates, used by both scheduled batch loads and streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillsight.operators.key_filter import KeyFilter
from tillsight.sources.batches import (
    BATCH_MARK,
    KeyedTable,
    append_batch,
    bucket_partition,
)
from tillsight.sources.versioned import VersionedTable
from tillsight.task_size import limit_task_size


class RunningTotals:
    """Sums, min/max values and exact distinct counts per key across all processed batches.

    ``measures`` maps batch columns to aggregates that can be reapplied to their own results, such as sum or max.
    ``distinct`` maps the name of each distinct count to the non-null column that it counts. Distinct counts are
    not additive, so ``ledger`` records the values seen for each key and only new values increment the count.
    The ledger is partitioned by ``part``, an expression of the keys; a batch reads only the partitions it appends to.
    """

    def __init__(
        self,
        totals: VersionedTable,
        ledger: VersionedTable,
        keys: Sequence[str],
        measures: Mapping[str, Callable[[Column], Column]],
        distinct: Mapping[str, str],
        part: Column | None = None,
    ) -> None:
        self.totals = KeyedTable(totals, keys)
        self._ledger = ledger
        self._keys = list(keys)
        self._measures = measures
        self._distinct = distinct
        self._part = bucket_partition(*keys) if part is None else part

    def rewind(self, batch_no: int) -> None:
        """Roll back to ``batch_no``, so that the next batch replaces any later ones."""
        for table in (self.totals.table, self._ledger):
            table.rewind(BATCH_MARK, batch_no)

    def add(
        self, batch: DataFrame, batch_no: int, metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Merge a batch into the totals. Its persisted ledger entries are the input, so a retry sees the same rows."""
        distinct_cols = list(self._distinct.values())
        grouped = batch.groupingSets(
            [[*self._keys, column] for column in distinct_cols],
            *self._keys,
            *distinct_cols,
        )
        with limit_task_size(batch):
            added, previous = append_batch(
                self._ledger, grouped.agg(*self._merged()), self._part, batch_no
            )
        entries = added.read()
        history = previous.read(added.parts) if previous.parts & added.parts else None

        # Each grouping set covers the whole batch, so take the measures from the first only to avoid double counting.
        changes = self._mark_repeats(entries, history).selectExpr(
            *self._keys,
            *(
                f"if({distinct_cols[0]} IS NULL, NULL, {name}) AS {name}"
                for name in self._measures
            ),
            *(
                f"if(is_repeat OR {column} IS NULL, 0L, 1L) AS {name}"
                for name, column in self._distinct.items()
            ),
        )
        aggregates = [
            *self._merged(),
            *(F.sum(name).alias(name) for name in self._distinct),
        ]
        self.totals.merge(
            changes,
            batch_no,
            lambda df: df.groupBy(self._keys).agg(*aggregates),
            entries,
            metadata,
        )

    def _merged(self) -> list[Column]:
        return [
            aggregate(col(name)).alias(name)
            for name, aggregate in self._measures.items()
        ]

    def _mark_repeats(self, entries: DataFrame, history: DataFrame | None) -> DataFrame:
        """Add ``is_repeat`` to a batch's ledger entries, true if an earlier batch had the same key and value."""
        if history is None:
            return entries.withColumn("is_repeat", lit(False))
        columns = [*self._keys, *self._distinct.values()]
        entry = struct(*columns).alias("entry")
        candidates = KeyFilter(entries, *columns).candidates(history)
        seen_entries = candidates.select(entry).distinct()
        flagged = entries.select("*", entry).join(
            seen_entries.withColumn("is_repeat", lit(True)), "entry", "left"
        )
        return flagged.drop("entry").fillna({"is_repeat": False})
