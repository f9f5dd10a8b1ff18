"""A directory of versioned tables, used as the default target for all jobs that write output."""

import uuid
from collections.abc import Callable, Mapping
from contextlib import suppress
from datetime import datetime
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillsight.files import HadoopDirectory
from tillsight.functions.dates import timestamp_ntz_literal
from tillsight.functions.labels import has_values
from tillsight.operators.snapshots import (
    ACTIVE,
    INACTIVE,
    encode_scope_name,
    supersede_snapshot,
)
from tillsight.sources.base import Source, Target
from tillsight.sources.batches import KEYS_MARK, KeyedTable
from tillsight.sources.versioned import (
    DEFAULT_PARTITION,
    ConcurrentWriteError,
    VersionedTable,
)
from tillsight.task_size import use_concurrent_writers

SUPERSEDED_PARTITION = "superseded"
CSV_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def history_partition(active_partition: Column | str = DEFAULT_PARTITION) -> Column:
    """Route inactive history rows to a separate partition. A refresh cannot change them, so it never rewrites them."""
    return when(col("active") == INACTIVE, SUPERSEDED_PARTITION).otherwise(
        active_partition
    )


def _retry_on_conflict(change: Callable) -> Callable:
    """Retry ``change`` on write conflicts. Retries are unbounded, as each conflict means another run has committed."""

    @wraps(change)
    def wrapper(*args: object, **kwargs: object) -> object:
        while True:
            with suppress(ConcurrentWriteError):
                return change(*args, **kwargs)

    return wrapper


class Warehouse(Target):
    """Versioned tables under ``root``. A table that has no version yet is read from ``fallback``."""

    def __init__(
        self, spark: SparkSession, root: str, fallback: Source | None = None
    ) -> None:
        super().__init__(spark)
        self.root = root.rstrip("/")
        self.fallback = fallback

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def read(self, table: str) -> DataFrame:
        return self.checkout(table)[1]

    def pin(self, table: str) -> DataFrame:
        return (
            self.fallback.pin(table)
            if self.fallback and not self.table(table).exists
            else self.read(table)
        )

    def has(self, table: str) -> bool:
        return self.table(table).exists or (
            self.fallback is not None and self.fallback.has(table)
        )

    def stream(self, table: str) -> DataFrame:
        if self.fallback is None or self.table(table).exists:
            return super().stream(table)
        return self.fallback.stream(table)

    def checkout(self, name: str) -> tuple[VersionedTable, DataFrame]:
        """Return a table and its current rows. Writing to the table fails if another run has committed since."""
        table = self.table(name)
        if self.fallback and not table.exists:
            return table, self.fallback.read(name)
        if KEYS_MARK in table.marks:
            return table, KeyedTable(table, table.marks[KEYS_MARK]).read()
        return table, table.read()

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        staged_folders = self.table(table).stage(df)

        @_retry_on_conflict
        def commit() -> DataFrame:
            target_table = self.table(table)
            target_table.commit(staged_folders, df.schema, marks=None)
            return target_table.read()

        return commit()

    def compact(self, name: str, max_folders: int = 1) -> None:
        """Compact the table partitions in which batches have accumulated more than ``max_folders`` folders."""
        table = self.table(name)
        (
            KeyedTable(table, table.marks[KEYS_MARK])
            if KEYS_MARK in table.marks
            else table
        ).compact(max_folders)

    def export(self, name: str, df: DataFrame, folder_by: str) -> DataFrame:
        """Overwrite a plain CSV directory with ``df`` for external tools, and return the data as read back.

        The output is partitioned by ``folder_by``.
        Files are written to a staging directory and then moved into place. Previous exports are kept in ``_exports``.
        """
        root = HadoopDirectory(self.spark, self.root)
        staging_path = f"_exports/{name}-{uuid.uuid4().hex}"
        writer = df.withColumn("part", col(folder_by)).write.partitionBy("part")
        writer.options(**CSV_OPTIONS).csv(f"{self.root}/{staging_path}")
        if root.exists(name):
            root.rename(name, f"{staging_path}-previous")
        root.rename(staging_path, name)
        return (
            self.spark.read.options(**CSV_OPTIONS)
            .csv(f"{self.root}/{name}", df.schema)
            .select(df.columns)
        )

    @_retry_on_conflict
    def publish(
        self,
        table: str,
        snapshot: DataFrame,
        scope: Mapping[str, str],
        run_time: datetime,
    ) -> None:
        """Write a scope's snapshot to a dedicated partition, so its next refresh rewrites only that partition."""
        history = self.table(table)
        scope_partition = encode_scope_name(scope)
        affected_partitions = {
            scope_partition if scope_partition in history.parts else DEFAULT_PARTITION
        }
        if history.exists:
            existing_df = history.read(affected_partitions)
        elif self.has(table):
            existing_df = self.fallback.read(table).drop(
                *self.fallback.absent_columns(table)
            )
        else:
            existing_df = snapshot.filter("false")
        with use_concurrent_writers(
            self.spark,
            folders=len({scope_partition, DEFAULT_PARTITION, SUPERSEDED_PARTITION}),
        ):
            history.write(
                supersede_snapshot(
                    existing_df, snapshot.select(existing_df.columns), scope
                ),
                part=history_partition(
                    when(has_values(scope), scope_partition).otherwise(
                        DEFAULT_PARTITION
                    )
                ),
                keep=history.parts - affected_partitions,
                marks={scope_partition: run_time.isoformat()},
            )

    @_retry_on_conflict
    def restore(self, table: str, scope: Mapping[str, str], run_time: datetime) -> None:
        """Make the ``run_time`` snapshot the only active one in ``scope``, rewriting only the affected folders."""
        (history, df), scope_partition, in_scope = (
            self.checkout(table),
            encode_scope_name(scope),
            has_values(scope),
        )
        active_flag = when(
            col("published_at") == timestamp_ntz_literal(run_time), ACTIVE
        ).otherwise(INACTIVE)
        partition = history_partition(
            when(
                in_scope,
                (
                    scope_partition
                    if scope_partition in history.parts
                    else DEFAULT_PARTITION
                ),
            ).otherwise(DEFAULT_PARTITION)
        )
        marks = {scope_partition: run_time.isoformat()}
        if history.parts:
            history.update(
                in_scope & ~active_flag.eqNullSafe(col("active")),
                "active",
                active_flag,
                partition,
                marks,
            )
        else:
            history.write(
                df.withColumn(
                    "active", when(in_scope, active_flag).otherwise(col("active"))
                ),
                partition,
                (),
                marks,
            )

    def is_published(
        self, table: str, scope: Mapping[str, str], run_time: datetime
    ) -> bool:
        return (
            self.table(table).marks.get(encode_scope_name(scope))
            == run_time.isoformat()
        )

    @_retry_on_conflict
    def set_status(self, widget: Mapping[str, str], status: str) -> None:
        if self.has("project_widgets"):
            table, widgets = self.checkout("project_widgets")
            table.write(
                widgets.withColumn(
                    "status", when(has_values(widget), status).otherwise(col("status"))
                )
            )
