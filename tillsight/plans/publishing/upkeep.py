"""Maintenance of published data: audit, preview, roll back and archive snapshots, and update widget statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    when,
)

from tillsight.config import DEFAULT_RULES, DEFAULT_SCOPE, Rules, Scope
from tillsight.functions.labels import has_values, first_matching_label
from tillsight.functions.money import money_sum, to_money_total
from tillsight.operators.merges import latest_per_key, update_by_key
from tillsight.operators.rollups import CELL_COLUMNS
from tillsight.operators.snapshots import (
    SCOPE_KEYS,
    SNAPSHOT_KEYS,
    is_active,
    join_snapshots,
    snapshot_recency_rank,
)
from tillsight.plans.rollups.job import segment_rollups
from tillsight.session import checkpointed
from tillsight.sources import Source, Warehouse, open_source, open_warehouse
from tillsight.sources.warehouse import history_partition


def snapshot_integrity_audit(spark: SparkSession, source: str | Source) -> DataFrame:
    """Check every profile snapshot for inconsistencies left by an interrupted or repeated run.

    A snapshot is valid if its serial numbers have no gaps or duplicates, and it is either the latest in its scope
    and fully active or an older one and fully inactive.
    """
    history = open_source(spark, source).read("published_profiles")
    expected_active = when(col("is_newest"), col("row_count")).otherwise(0)
    return (
        history.groupBy(*SNAPSHOT_KEYS, "sno")
        .agg(count("*").alias("copies"), count_if(is_active()).alias("active_copies"))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("active_copies").alias("active_rows"),
            expr("sum(copies - 1) AS repeated_snos"),
            expr("greatest(max(sno), -1) - count_if(sno >= 0) + 1 AS missing_snos"),
        )
        .withColumn("is_newest", snapshot_recency_rank() == 1)
        .withColumn(
            "is_sound",
            expr("repeated_snos = 0 AND missing_snos = 0")
            & (col("active_rows") == expected_active),
        )
    )


def rollup_restatement(
    spark: SparkSession,
    source: str | Source,
    scope: Scope = DEFAULT_SCOPE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Preview a rollup refresh by comparing each cell's active published revenue with its recomputed revenue."""
    tables = open_source(spark, source)
    published = (
        tables.read("published_rollups")
        .filter(has_values(scope.chart) & is_active())
        .groupBy(*CELL_COLUMNS)
        .agg(money_sum("revenue").alias("published_revenue"))
    )
    recomputed = segment_rollups(spark, tables, rules).selectExpr(
        *CELL_COLUMNS, "revenue AS current_revenue"
    )
    outcome_rules = [
        (isnull("published_revenue"), "new"),
        (isnull("current_revenue"), "gone"),
        (col("difference") != 0, "changed"),
    ]
    return (
        published.join(recomputed, list(CELL_COLUMNS), "full")
        .withColumn(
            "difference",
            to_money_total(
                to_money_total("current_revenue") - to_money_total("published_revenue")
            ),
        )
        .withColumn("outcome", first_matching_label(outcome_rules, "same"))
    )


def snapshot_rollback(
    spark: SparkSession,
    source: str | Source,
    target: str | Warehouse | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Roll back a bad publish by making the scope's second-latest profile snapshot its only active one.

    No rows are deleted, so the operation is idempotent. It is a no-op for a scope with a single snapshot.
    Returns the keys, segments and active flag of every row in the history.
    """
    warehouse = open_warehouse(open_source(spark, source), target)
    publish_times = (
        warehouse.read("published_profiles")
        .filter(has_values(scope.widget))
        .select("published_at")
        .distinct()
    )
    latest_two = publish_times.orderBy(desc("published_at")).take(2)
    if len(latest_two) == 2:
        warehouse.restore(
            "published_profiles", scope.widget, latest_two[1].published_at
        )
    history = warehouse.read("published_profiles")
    return history.select(
        *SNAPSHOT_KEYS, "sno", "customer_id", "trait_segment", "micro_segment", "active"
    )


def snapshot_archive(
    spark: SparkSession,
    source: str | Source,
    target: str | Warehouse | None = None,
    keep_newest: int = 2,
) -> DataFrame:
    """Archive entire profile snapshots, except each scope's latest ``keep_newest`` and any with an active row.

    The archive is written first and skips snapshots it already contains, so a failure at any point loses no data.
    Returns the current location and size of each snapshot.
    """
    warehouse = open_warehouse(open_source(spark, source), target)
    live_table, history = warehouse.checkout("published_profiles")
    archive_table = warehouse.table("archived_profiles")

    snapshots = history.groupBy(*SNAPSHOT_KEYS).agg(
        bool_or(is_active()).alias("has_live_row")
    )
    snapshots = snapshots.withColumn(
        "stays", col("has_live_row") | (snapshot_recency_rank() <= keep_newest)
    )
    archived = archive_table.read() if archive_table.exists else history.filter("false")
    archived = (
        archived.select(*SNAPSHOT_KEYS).distinct().withColumn("is_archived", lit(True))
    )
    flagged_history = join_snapshots(
        history, snapshots.join(archived, list(SNAPSHOT_KEYS), "left"), history
    )

    archive_table.append(
        flagged_history.filter("NOT stays AND is_archived IS NULL").select(
            history.columns
        )
    )
    live_table.write(
        flagged_history.filter("stays").select(history.columns), history_partition()
    )

    return (
        live_table.read()
        .withColumn("stored_in", lit("live"))
        .unionByName(archive_table.read().withColumn("stored_in", lit("archive")))
        .groupBy(*SNAPSHOT_KEYS, "stored_in")
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
            money_sum("monetary").alias("monetary"),
        )
    )


def widget_status_update(
    spark: SparkSession, source: str | Source, target: str | Warehouse | None = None
) -> DataFrame:
    """Update each widget's status from its latest change request without nulls; return the old and new status.

    Requests for unknown widgets are ignored. Timestamp ties are broken by the highest ``change_id``.
    """
    tables = open_source(spark, source)
    table, widgets = open_warehouse(tables, target).checkout("project_widgets")
    requests = tables.read("widget_status_changes").dropna()
    latest = latest_per_key(requests, SCOPE_KEYS, ["changed_at", "change_id"]).drop(
        "changed_at"
    )
    updated = checkpointed(
        update_by_key(
            widgets.withColumn("old_status", col("status")), latest, SCOPE_KEYS
        )
    )
    table.write(updated.select(widgets.columns))
    return updated.select(*SCOPE_KEYS, "old_status", "status", "change_id")
