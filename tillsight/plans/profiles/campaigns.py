"""Audiences for marketing campaigns."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from tillsight.config import DEFAULT_RULES, DEFAULT_SEED, Rules
from tillsight.functions.bands import recency_band
from tillsight.operators.customers import (
    join_features,
    channel_crosstab,
    build_customer_base,
    aggregate_customer_totals,
)
from tillsight.operators.facts import aggregate_customer_product_spend
from tillsight.operators.ordering import top_n_per_group
from tillsight.operators.quantiles import exact_quantiles
from tillsight.operators.sales import SEGMENT_COLUMNS, SEGMENT_LABELS
from tillsight.operators.scoring import RFM_METRICS
from tillsight.operators.skew import skew_join
from tillsight.session import materialize_with_stats
from tillsight.sources import Source, Warehouse, open_source, open_warehouse

# Each stratum is split into 2 ** SAMPLING_BITS equally likely hash buckets, which are ranked independently.
SAMPLING_BITS = 12


def winback_export(
    spark: SparkSession,
    source: str | Source,
    target: str | Warehouse | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export dormant customers in the top revenue quartile, each with the product they spent most on.

    Writes CSV with a header, partitioned by channel preference, overwriting the previous export. Returns the data
    as read back from the export.
    """
    tables = open_source(spark, source)
    book = tables.order_book()
    customers, _ = build_customer_base(aggregate_customer_totals(book))
    (monetary_p75,) = exact_quantiles(customers, "monetary", [0.75]).get((), [None])
    is_dormant = recency_band(col("recency"), rules) == "Dormant"
    audience = materialize_with_stats(
        customers.filter(is_dormant & (col("monetary") > monetary_p75))
    )

    # Filter to the audience first so that only their orders are aggregated at product level.
    audience_headers = skew_join(
        book.headers,
        audience.select("customer_id"),
        "customer_id",
        "semi",
        left_hot=book.hot_customers,
    )
    product_spend = aggregate_customer_product_spend(
        replace(book, headers=audience_headers)
    )
    top_products = top_n_per_group(
        product_spend, ["customer_id"], [desc("amount"), "product_id"], 1
    )
    export_df = join_features(
        audience, top_products, channel_crosstab(audience_headers)
    ).selectExpr(
        "customer_id",
        *RFM_METRICS,
        "last_order",
        "product_id AS top_product_id",
        "channel_band",
    )
    return open_warehouse(tables, target).export(
        "winback_export", export_df, folder_by="channel_band"
    )


def segment_control_sample(
    spark: SparkSession,
    source: str | Source,
    one_in: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly assign exactly ``1 / one_in`` (rounded up) of each stratum to a control group.

    A stratum is a pair of stored segment labels. Sampling uses a seeded hash of the customer id, so it is
    deterministic across runs and independent of row order.
    """
    segments = open_source(spark, source).read("stored_segments")
    customer_hash = xxhash64(lit(seed), "customer_id")
    members = segments.distinct().withColumns(
        {"draw": customer_hash, "lot": shiftright(customer_hash, 64 - SAMPLING_BITS)}
    )

    bucket_keys = [*SEGMENT_LABELS, "lot"]
    stratum_window = Window.partitionBy(*SEGMENT_LABELS)
    bucket_offsets = (
        members.groupBy(bucket_keys)
        .count()
        .select(
            *bucket_keys,
            F.sum("count").over(stratum_window).alias("stratum_size"),
            (F.sum("count").over(stratum_window.orderBy("lot")) - col("count")).alias(
                "drawn_before"
            ),
        )
        .withColumn("control_size", expr(f"(stratum_size + {one_in - 1}) DIV {one_in}"))
    )
    stratum_rank = col("drawn_before") + row_number().over(
        Window.partitionBy(bucket_keys).orderBy("draw", "customer_id")
    )
    arm = when(stratum_rank <= col("control_size"), "control").otherwise("campaign")
    return members.join(bucket_offsets, bucket_keys).select(
        *SEGMENT_COLUMNS, "stratum_size", "control_size", arm.alias("arm")
    )
