"""Snapshot history: each refresh appends a snapshot to its scope and marks earlier snapshots inactive."""

import hashlib
import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lead,
    lit,
    row_number,
    when,
)

from tillsight.functions.dates import timestamp_ntz_literal
from tillsight.functions.labels import has_values
from tillsight.operators.skew import HotKeys, skew_join
from tillsight.session import materialize_with_stats

ACTIVE, INACTIVE = "Y", "N"
SCOPE_KEYS = ("project_id", "widget_id")
SNAPSHOT_KEYS = (*SCOPE_KEYS, "published_at")


def is_active() -> Column:
    return col("active").eqNullSafe(ACTIVE)


def encode_scope_name(scope: Mapping[str, str]) -> str:
    """Hash a scope into a name that is safe to use in a path or as a key, whatever characters its IDs contain."""
    return (
        "scope-"
        + hashlib.sha256(json.dumps(sorted(scope.items())).encode()).hexdigest()[:32]
    )


def tag_active_snapshot(
    df: DataFrame, scope: Mapping[str, str], run_time: datetime
) -> DataFrame:
    """Tag rows as the active snapshot of ``scope``."""
    scope_cols = {name: lit(value) for name, value in scope.items()}
    return df.withColumns(
        scope_cols
        | {"active": lit(ACTIVE), "published_at": timestamp_ntz_literal(run_time)}
    )


def supersede_snapshot(
    history: DataFrame, snapshot: DataFrame, scope: Mapping[str, str]
) -> DataFrame:
    """Return ``history`` with the existing rows of ``scope`` marked inactive and ``snapshot`` appended."""
    active_flag = when(has_values(scope), INACTIVE).otherwise(col("active"))
    return history.withColumn("active", active_flag).unionByName(snapshot)


def snapshot_recency_rank() -> Column:
    """Rank snapshots within each scope, starting at 1 for the latest. Expects one row per snapshot."""
    return row_number().over(
        Window.partitionBy(*SCOPE_KEYS).orderBy(desc("published_at"))
    )


def build_snapshot_sequence(history: DataFrame) -> DataFrame:
    """Return one row per snapshot with its 1-based ``snapshot_no`` in the scope and next publish time, ``next_at``."""
    window = Window.partitionBy(*SCOPE_KEYS).orderBy("published_at")
    return (
        history.select(*SNAPSHOT_KEYS)
        .distinct()
        .withColumns(
            {
                "snapshot_no": row_number().over(window),
                "next_at": lead("published_at").over(window),
            }
        )
    )


def join_snapshots(
    df: DataFrame, snapshots: DataFrame, history: DataFrame
) -> DataFrame:
    """Join per-snapshot attributes to ``df``, derived from ``history``, handling skew from a dominant project."""
    return skew_join(
        df,
        materialize_with_stats(snapshots),
        SNAPSHOT_KEYS,
        left_hot=HotKeys(history, *SNAPSHOT_KEYS),
    )


def align_consecutive_snapshots(df: DataFrame, history: DataFrame) -> DataFrame:
    """Align the rows of ``df``, derived from ``history``, so each snapshot can be compared with the previous one.

    Each row is emitted as the later side (``is_later``) with its own ``published_at``, except in a scope's first
    snapshot, and as the earlier side with the next snapshot's ``published_at``, which is null for the latest snapshot.
    """
    return (
        join_snapshots(df, build_snapshot_sequence(history), history)
        .withColumn("is_later", explode(lit([True, False])))
        .filter("NOT is_later OR snapshot_no > 1")
        .withColumn("published_at", expr("if(is_later, published_at, next_at)"))
        .drop("snapshot_no", "next_at")
    )


def count_segment_transitions(history: DataFrame) -> DataFrame:
    """Count ``customers`` per (``from_segment``, ``to_segment``) transition for each scope and ``published_at``.

    The segment is null on the side where the customer is absent. Entries into a scope's first snapshot are excluded.
    Customers in its latest snapshot appear as exits with a null ``published_at``. If a customer has multiple
    micro-segments in one snapshot, the minimum is used.
    """
    is_later = col("is_later")
    segment = col("micro_segment")
    return (
        align_consecutive_snapshots(
            history.select(*SNAPSHOT_KEYS, "customer_id", segment), history
        )
        .groupBy(*SNAPSHOT_KEYS, "customer_id")
        .agg(
            F.min(when(~is_later, segment)).alias("from_segment"),
            F.min(when(is_later, segment)).alias("to_segment"),
        )
        .groupBy(*SNAPSHOT_KEYS, "from_segment", "to_segment")
        .agg(count("*").alias("customers"))
    )
