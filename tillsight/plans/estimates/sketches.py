"""Approximate reports with documented error bounds, computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    posexplode,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    transform,
)

from tillsight.config import DEFAULT_RULES, Rules
from tillsight.functions.dates import calendar_parts, calendar_year, elapsed_days
from tillsight.functions.money import money_sum
from tillsight.operators.customers import aggregate_customer_totals
from tillsight.operators.quantiles import QUARTILES
from tillsight.operators.skew import find_frequent_values
from tillsight.plans.rollups.job import build_regional_sales, build_segment_sales
from tillsight.session import checkpointed
from tillsight.sources import Source, Warehouse, open_source, open_warehouse

# Percentile sketches have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000
# Distinct-count sketches have 2 ** SKETCH_BITS buckets, for a standard error of 0.8%.
SKETCH_BITS = 14


def approx_rfm_quartiles(spark: SparkSession, source: str | Source) -> DataFrame:
    """Estimate the RFM quartiles to within 0.01% rank error, in a single pass and without persisting any data."""
    customers = aggregate_customer_totals(open_source(spark, source).order_book())

    # Recency decreases as last_order increases, so its quartiles are the last_order quartiles in reverse.
    last_order_cuts = percentile_approx(
        "last_order", [1 - p for p in QUARTILES], RANK_ACCURACY
    )
    summary = customers.agg(
        count("*").alias("customers"),
        transform(
            last_order_cuts, lambda cut: elapsed_days(cut, F.max("last_order"))
        ).alias("recency"),
        *(
            percentile_approx(name, QUARTILES, RANK_ACCURACY).alias(name)
            for name in ("frequency", "monetary")
        ),
    )
    cut_cols = [
        col(name).cast("array<double>").alias(name)
        for name in summary.columns
        if name != "customers"
    ]
    return (
        summary.unpivot("customers", cut_cols, "metric", "cuts")
        .select("metric", "customers", posexplode("cuts").alias("position", "cut"))
        .selectExpr("metric", "25L * (position + 1) AS pct", "customers", "cut")
    )


def approx_rollup_customers(
    spark: SparkSession,
    source: str | Source,
    target: str | Warehouse | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate distinct customers per persona, region and month, quarter or year using HyperLogLog sketches.

    Monthly sketches are persisted and merged, so coarser grains do not rescan the orders. Revenue is exact.
    """
    tables = open_source(spark, source)
    group_keys = ["trait_segment", "region", "order_year"]
    monthly_sketches = (
        build_regional_sales(tables, rules)
        .withColumns(calendar_parts("order_date"))
        .groupBy(*group_keys, "quarter_no", "month_no")
        .agg(
            money_sum("amount").alias("revenue"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        open_warehouse(tables, target)
        .replace("monthly_customer_sketches", monthly_sketches)
        .selectExpr(
            "*",
            "stack(3, 'month', month_no, 'quarter', quarter_no, 'year', 0L) AS (grain, period_no)",
        )
        .groupBy("grain", *group_keys, "period_no")
        .agg(
            money_sum("revenue").alias("revenue"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers_estimate"),
        )
    )


def approx_year_overlap(
    spark: SparkSession, source: str | Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the union and intersection of each persona's customers for every pair of years, using theta sketches."""
    yearly_sketches = checkpointed(
        build_segment_sales(open_source(spark, source), rules)
        .groupBy("trait_segment", calendar_year("order_date").alias("year"))
        .agg(theta_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )
    year_pairs = yearly_sketches.toDF("trait_segment", "year_a", "a").withColumn(
        "year_b",
        explode(sequence("year_a", yearly_sketches.agg(F.max("year")).scalar())),
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS))
    overlap_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), union_size
    )
    return (
        year_pairs.filter("year_a < year_b")
        .join(
            yearly_sketches.toDF("trait_segment", "year_b", "b"),
            ["trait_segment", "year_b"],
        )
        .select(
            "trait_segment",
            "year_a",
            "year_b",
            union_size.alias("either_estimate"),
            overlap_size.alias("both_estimate"),
        )
    )


def approx_heavy_keys(
    spark: SparkSession, source: str | Source, min_share: float = 0.0015
) -> DataFrame:
    """Find heavy hitters: catch-all accounts and products in more than ``min_share`` of the raw headers or lines.

    The count error is at most a quarter of that share, so by default every key above 0.2% is reported and none
    below 0.1%.
    """
    headers, lines = open_source(spark, source).read_all(
        "order_headers", "order_details"
    )
    customers, products = (
        find_frequent_values(df, f"{key_kind}_id", min_share).selectExpr(
            f"'{key_kind}' AS key_kind",
            "value AS key_value",
            "rows_estimate",
            "table_rows",
        )
        for key_kind, df in (("customer", headers), ("product", lines))
    )
    if customers.dtypes != products.dtypes:
        string_cast = {"key_value": col("key_value").cast("string")}
        customers = customers.withColumns(string_cast)
        products = products.withColumns(string_cast)
    return customers.unionByName(products)
