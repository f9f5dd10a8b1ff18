"""Crash recovery check: fail a refresh during publishing, restart it and report what is visible to readers."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillsight.config import (
    DEFAULT_RULES,
    DEFAULT_RUN_TIME,
    DEFAULT_SCOPE,
    Rules,
    Scope,
)
from tillsight.functions.labels import has_values
from tillsight.functions.money import money_sum
from tillsight.operators.rollups import GRAINS
from tillsight.operators.snapshots import is_active
from tillsight.plans.publishing.refresh import Refresh
from tillsight.session import create_literal_df
from tillsight.sources import Source, Warehouse, open_source, open_warehouse
from tillsight.sources.versioned import VersionedTable

EXTRACTS = ("profile", *GRAINS)


class SimulatedCrashError(RuntimeError):
    """Raised to abort a run deliberately during the recovery check."""


class _CrashOnCommitTable(VersionedTable):
    def commit(self, *_: object) -> None:
        raise SimulatedCrashError(self.folder.path)


class _FaultInjectingWarehouse(Warehouse):
    """Warehouse that publishes normally, but fails after writing the rollup files and before committing them."""

    def table(self, name: str) -> VersionedTable:
        table_cls = (
            _CrashOnCommitTable if name == "published_rollups" else VersionedTable
        )
        return table_cls(self.spark, f"{self.root}/{name}")


def summarize_active_extracts(source: Source, scope: Scope) -> DataFrame:
    """Return each extract's current active row count, total amount and snapshot count, with the widget status."""
    profiles, rollups, widgets = source.read_all(
        "published_profiles", "published_rollups", "project_widgets"
    )
    profiles = profiles.filter(has_values(scope.widget) & is_active())
    rollups = rollups.filter(
        has_values(scope.chart) & is_active() & col("grain").isin(*GRAINS)
    )
    all_extracts = create_literal_df(
        source.spark, [(name,) for name in EXTRACTS], "extract_name string"
    )
    return (
        profiles.selectExpr(
            "'profile' AS extract_name", "monetary AS amount", "published_at"
        )
        .unionByName(
            rollups.selectExpr(
                "grain AS extract_name", "revenue AS amount", "published_at"
            )
        )
        .unionByName(all_extracts, allowMissingColumns=True)
        .groupBy("extract_name")
        .agg(
            count("published_at").alias("active_rows"),
            money_sum("amount").alias("active_amount"),
            count_distinct("published_at").alias("active_snapshots"),
        )
        .withColumn(
            "status",
            widgets.filter(has_values(scope.widget)).agg(F.max("status")).scalar(),
        )
    )


def refresh_restart(
    spark: SparkSession,
    source: str | Source,
    target: str | Warehouse | None = None,
    scope: Scope = DEFAULT_SCOPE,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fail a full refresh during the rollup write, restart it, and report the active extracts after each run.

    After the failure, readers should see the new profiles with the old rollups and status. The second run relies
    only on persisted state, and should leave exactly one complete active snapshot of every extract.
    """
    tables = open_source(spark, source)
    warehouse = open_warehouse(tables, target)
    with suppress(SimulatedCrashError):
        Refresh(
            tables,
            _FaultInjectingWarehouse(spark, warehouse.root, warehouse.fallback),
            scope,
            run_time,
            rules,
        ).run()
    after_crash = summarize_active_extracts(warehouse, scope).selectExpr(
        "'stopped' AS stage", "*"
    )

    Refresh(tables, warehouse, scope, run_time, rules).run()
    return after_crash.unionByName(
        summarize_active_extracts(warehouse, scope).selectExpr(
            "'restarted' AS stage", "*"
        )
    )
