"""Idempotent batch writes to versioned tables, used by both scheduled loads and streams.

Batch numbers increase monotonically. A table commits the last applied batch number together with the data, so a batch
that is redelivered, or retried after a partial failure, is applied exactly once.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    pmod,
    quarter,
    xxhash64,
    year,
)

from tillsight.operators.key_filter import KeyFilter
from tillsight.session import materialize_with_stats
from tillsight.sources.versioned import VersionedTable

BATCH_MARK, KEYS_MARK = "batch", "keys"


def has_batch(table: VersionedTable, batch_no: int) -> bool:
    return BATCH_MARK in table.marks and table.marks[BATCH_MARK] >= batch_no


def quarter_partition(timestamp_col: Column | str) -> Column:
    """Return a year-quarter partition expression, so a batch only reads partitions near its own time range."""
    return concat_ws("-Q", year(timestamp_col), quarter(timestamp_col))


def bucket_partition(*columns: str, num_buckets: int = 16) -> Column:
    """Return a hash-bucket partition expression, for keys with no useful ordering."""
    return pmod(xxhash64(*columns), lit(num_buckets))


def collect_partition_names(df: DataFrame, *partition_exprs: Column) -> set[str]:
    """Collect the distinct values of the partition expressions over ``df``."""
    return {
        name
        for (name,) in df.select(explode(array(*partition_exprs))).distinct().collect()
    }


def append_batch(
    table: VersionedTable, df: DataFrame, partition_expr: Column, batch_no: int
) -> tuple[VersionedTable, VersionedTable]:
    """Append ``df`` unless the batch is already committed. Return table views of this batch and of earlier batches."""
    if not has_batch(table, batch_no):
        table.append(df, partition_expr, {BATCH_MARK: batch_no})
    previous_version = table.as_of(BATCH_MARK, batch_no - 1)
    return table.since(previous_version), previous_version


class KeyedTable:
    """A merge-on-read table in which each batch writes only the keys it changes. A key may have multiple rows."""

    def __init__(self, table: VersionedTable, keys: Sequence[str]) -> None:
        self.table = table
        self.keys = list(keys)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows for all keys, or only for the keys in ``keys_df``."""
        df = self.table.read()
        if keys_df is not None:
            df = KeyFilter(keys_df, *self.keys).candidates(df)
            df = df.join(keys_df.select(self.keys).distinct(), self.keys, "semi")
        return (self._current(df) if len(self.table.paths()) > 1 else df).drop(
            "batch_no"
        )

    def as_of(self, batch_no: int) -> DataFrame:
        return KeyedTable(self.table.as_of(BATCH_MARK, batch_no), self.keys).read()

    def merge(
        self,
        changes_df: DataFrame,
        batch_no: int,
        merge_fn: Callable[[DataFrame], DataFrame],
        changed_keys_df: DataFrame | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert each key in ``changes_df`` by applying ``merge_fn`` to the union of its existing and new rows.

        ``changed_keys_df`` is an optional, already materialized DataFrame with the same keys as ``changes_df``.
        """
        if has_batch(self.table, batch_no):
            return
        if self.table.paths():
            if changed_keys_df is None:
                changes_df = changed_keys_df = materialize_with_stats(changes_df)
            changes_df = changes_df.unionByName(
                self.read(changed_keys_df).select(changes_df.columns)
            )
        merged_df = merge_fn(changes_df).withColumn(
            "batch_no", lit(batch_no).cast("long")
        )
        self.table.append(
            merged_df,
            marks={**(marks or {}), BATCH_MARK: batch_no, KEYS_MARK: self.keys},
        )

    def compact(self, max_dirs: int = 1) -> None:
        """Compact the table and drop superseded rows if it has more than ``max_dirs`` data directories."""
        self.table.compact(max_dirs, self._current)

    def _current(self, df: DataFrame) -> DataFrame:
        latest_batch_no = F.max("batch_no").over(Window.partitionBy(self.keys))
        return (
            df.withColumn("is_current", col("batch_no") == latest_batch_no)
            .filter("is_current")
            .drop("is_current")
        )
