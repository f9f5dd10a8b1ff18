"""Analyze customer segment transitions across all published snapshots, both active and inactive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    expr,
    lit,
    map_from_entries,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tillsight.functions.labels import fill_missing
from tillsight.functions.money import safe_divide
from tillsight.operators.sales import SEGMENT_LABELS
from tillsight.operators.snapshots import (
    SCOPE_KEYS,
    SNAPSHOT_KEYS,
    join_snapshots,
    align_consecutive_snapshots,
    count_segment_transitions,
    build_snapshot_sequence,
)
from tillsight.sources import Source, open_source
from tillsight.sources.schemas import SCHEMAS

ABSENT_LABEL = "(absent)"
LABEL_COLUMNS = [
    name
    for name in SCHEMAS["published_profiles"].names
    if name.endswith(("_band", "_tier", "_segment"))
]


def segment_history_intervals(spark: SparkSession, source: str | Source) -> DataFrame:
    """Collapse snapshots into SCD Type 2 rows, one per interval in which a customer kept both segment labels.

    ``valid_to`` is the time of the first snapshot in which the customer has different labels or is missing.
    """
    history = open_source(spark, source).read("published_profiles")
    customer_segments = (
        history.groupBy(*SNAPSHOT_KEYS, "customer_id")
        .agg(F.min(struct(*SEGMENT_LABELS)).alias("labels"))
        .select(*SNAPSHOT_KEYS, "customer_id", "labels.*")
    )
    group_keys = [*SCOPE_KEYS, "customer_id", *SEGMENT_LABELS]
    # Gaps and islands: the snapshot number minus the row number is constant within an interval.
    interval_id = col("snapshot_no") - row_number().over(
        Window.partitionBy(group_keys).orderBy("snapshot_no")
    )
    return (
        join_snapshots(customer_segments, build_snapshot_sequence(history), history)
        .withColumn("stretch", interval_id)
        .groupBy(*group_keys, "stretch")
        .agg(
            F.min("published_at").alias("valid_from"),
            max_by("next_at", "published_at").alias("valid_to"),
            count("*").alias("snapshots"),
        )
        .drop("stretch")
    )


def segment_migration(spark: SparkSession, source: str | Source) -> DataFrame:
    """Build the RFM segment migration matrix for each pair of consecutive snapshots, including entries and exits."""
    transitions = count_segment_transitions(
        open_source(spark, source).read("published_profiles")
    )
    from_segment_total = F.sum("customers").over(
        Window.partitionBy(*SNAPSHOT_KEYS, "from_segment")
    )
    return (
        transitions.dropna(subset="published_at")
        .fillna(ABSENT_LABEL, ["from_segment", "to_segment"])
        .groupBy(*SNAPSHOT_KEYS, "from_segment", "to_segment")
        .agg(F.sum("customers").alias("customers"))
        .withColumn("from_share", safe_divide("customers", from_segment_total))
    )


def profile_drift_report(spark: SparkSession, source: str | Source) -> DataFrame:
    """Measure each label column's distribution drift per refresh, to detect a bad load before it is used.

    ``drift`` is the total variation distance from the previous snapshot, from 0 to 1. ``top_gainer`` is the label
    whose share increased the most; null labels are reported as the empty string.
    """
    history = open_source(spark, source).read("published_profiles")
    keys = [*SNAPSHOT_KEYS, "attribute"]
    labels = history.unpivot(
        list(SNAPSHOT_KEYS), LABEL_COLUMNS, "attribute", "label"
    ).fillna("")
    counts = (
        align_consecutive_snapshots(labels.groupBy(*keys, "label").count(), history)
        .dropna(subset="published_at")
        .groupBy(*keys, "label")
        .agg(
            expr("sum(if(is_later, 0, count)) AS earlier"),
            expr("sum(if(is_later, count, 0)) AS later"),
        )
    )
    # Use a common denominator so that equal gains compare exactly equal and ties are broken by label.
    earlier_total, later_total = (
        F.sum(column).over(Window.partitionBy(keys)).cast("decimal(18,0)")
        for column in ("earlier", "later")
    )
    gain = safe_divide(
        col("later") * earlier_total - col("earlier") * later_total,
        earlier_total * later_total,
    )
    return (
        counts.withColumn("gain", gain)
        .groupBy(keys)
        .agg(
            (F.sum(F.abs("gain")) / 2).alias("drift"),
            min_by("label", struct(-col("gain"), "label")).alias("top_gainer"),
            F.max("gain").alias("top_gain"),
        )
    )


def segment_share_projection(
    spark: SparkSession, source: str | Source, steps: int = 20
) -> DataFrame:
    """Project each scope's RFM segment shares over future refreshes, using a Markov chain of past transitions.

    Step 0 is the latest snapshot. A segment with no observed outgoing transitions is an absorbing state. Each chain
    has only one state per segment, so it is packed into one row and all steps are computed in a single expression.
    """
    transitions = count_segment_transitions(
        open_source(spark, source).read("published_profiles")
    ).dropna(subset="from_segment")
    state_keys = [*SCOPE_KEYS, "from_segment"]
    # Customers with no next segment do not count as transitions, but ensure their segment has a self-transition entry.
    states = (
        transitions.groupBy(
            *state_keys, coalesce("to_segment", "from_segment").alias("destination")
        )
        .agg(
            expr("sum(if(to_segment IS NULL, 0, customers)) AS moves"),
            expr("sum(if(published_at IS NULL, customers, 0)) AS members"),
        )
        .withColumn(
            "chance",
            fill_missing(
                safe_divide(
                    "moves", F.sum("moves").over(Window.partitionBy(state_keys))
                ),
                1.0,
            ),
        )
        .groupBy(state_keys)
        .agg(
            map_from_entries(collect_list(struct("destination", "chance"))).alias(
                "chances"
            ),
            F.sum("members").alias("members"),
        )
    )
    chains = states.groupBy(*SCOPE_KEYS).agg(
        sort_array(collect_list("from_segment")).alias("segments"),
        map_from_entries(
            collect_list(struct("from_segment", struct("chances", "members")))
        ).alias("states"),
        F.sum("members").alias("everyone"),
    )

    def get_state(segment: Column) -> Column:
        return col("states")[segment]

    def compute_next_share(shares: Column, to_segment: Column) -> Column:
        inflows = zip_with(
            "segments",
            shares,
            lambda segment, share: share * get_state(segment)["chances"][to_segment],
        )
        return aggregate(array_compact(inflows), lit(0.0), lambda acc, x: acc + x)

    def append_step(acc: Column, _: Column) -> Column:
        return array_append(
            acc,
            transform(
                "segments",
                lambda segment: compute_next_share(element_at(acc, -1), segment),
            ),
        )

    initial_shares = transform(
        "segments",
        lambda segment: safe_divide(get_state(segment)["members"], "everyone"),
    )
    shares_by_step = aggregate(
        array_repeat(lit(0), steps), array(initial_shares), append_step
    )
    return chains.select(
        *SCOPE_KEYS, "segments", posexplode(shares_by_step).alias("step", "shares")
    ).selectExpr(
        *SCOPE_KEYS,
        "bigint(step) AS step_no",
        "inline(arrays_zip(segments, shares)) AS (micro_segment, projected_share)",
    )
