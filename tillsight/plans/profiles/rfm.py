"""Recency, frequency and monetary value (RFM) metrics, scores and segments.

All metrics are computed from order facts: positive lines with a known product, on dated orders with a positive
total, placed by a known customer who is not an employee.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    count_if,
    explode,
    lit,
    row_number,
)

from tillsight.functions.dates import calendar_year, elapsed_days
from tillsight.functions.money import money_sum, safe_divide
from tillsight.operators.cleaning import filter_shopper_aggregates
from tillsight.operators.customers import (
    build_customer_base,
    aggregate_customer_totals,
    discount_total,
    compute_population_stats,
)
from tillsight.operators.facts import build_order_facts
from tillsight.operators.scoring import (
    RFM_METRICS,
    SCORE_COLUMNS,
    compute_rfm_cut_points,
    with_rfm_segments,
)
from tillsight.session import checkpointed, create_literal_df
from tillsight.sources import Source, open_source
from tillsight.task_size import limit_task_size


def rfm_metrics(spark: SparkSession, source: str | Source) -> DataFrame:
    """Return each customer's recency in days, order count, revenue, product variety, discount and spend per order."""
    book = open_source(spark, source).order_book()
    customers, _ = build_customer_base(
        aggregate_customer_totals(book, discount_total(), with_range=True)
    )
    return customers.select(
        "customer_id", *RFM_METRICS, "product_range", "discount", "spend_per_order"
    )


def population_stats(spark: SparkSession, source: str | Source) -> DataFrame:
    """Summarize the customer base in one row: latest order, years covered, customers, orders and revenue."""
    return compute_population_stats(
        aggregate_customer_totals(open_source(spark, source).order_book())
    )


def rfm_quartiles(spark: SparkSession, source: str | Source) -> DataFrame:
    """Compute the exact, interpolated quartiles of each RFM metric across all purchasing customers."""
    customers, population = build_customer_base(
        aggregate_customer_totals(open_source(spark, source).order_book())
    )
    rows = [
        (metric, population.customers, *map(float, cuts))
        for (metric,), cuts in compute_rfm_cut_points(customers).items()
    ]
    return create_literal_df(
        spark, rows, "metric string, customers long, q25 double, q50 double, q75 double"
    )


def rfm_scores(spark: SparkSession, source: str | Source) -> DataFrame:
    """Score each customer by quartile on every RFM metric, from 1 (best) to 4. Ties always get the same score."""
    customers, _ = build_customer_base(
        aggregate_customer_totals(open_source(spark, source).order_book())
    )
    return with_rfm_segments(customers).select(
        "customer_id", *RFM_METRICS, *SCORE_COLUMNS
    )


def micro_segments(spark: SparkSession, source: str | Source) -> DataFrame:
    """Return each customer's RFM code and which of the eleven named segments it maps to."""
    customers, _ = build_customer_base(
        aggregate_customer_totals(open_source(spark, source).order_book())
    )
    return with_rfm_segments(customers).select(
        "customer_id", "rfm_code", "micro_segment"
    )


def micro_segment_summary(spark: SparkSession, source: str | Source) -> DataFrame:
    """Aggregate customer count, order count and revenue by RFM segment."""
    customers, population = build_customer_base(
        aggregate_customer_totals(open_source(spark, source).order_book())
    )
    return (
        with_rfm_segments(customers)
        .groupBy("micro_segment")
        .agg(
            count("*").alias("customers"),
            F.sum("frequency").alias("order_count"),
            money_sum("monetary").alias("revenue"),
            avg("recency").alias("mean_recency"),
            safe_divide(count("*"), lit(population.customers)).alias("customer_share"),
            safe_divide(F.sum("monetary"), lit(population.revenue)).alias(
                "revenue_share"
            ),
        )
    )


def year_end_rfm_backfill(spark: SparkSession, source: str | Source) -> DataFrame:
    """Backfill each customer's RFM metrics, code and segment as of the end of every year that has orders.

    All years are computed from a single scan of the orders and share the passes that compute their quartiles.
    """
    book = open_source(spark, source).order_book()
    # An order resent with a later date adds revenue in that year, but counts toward frequency only once.
    order_years = (
        build_order_facts(book)
        .groupBy("customer_id", "order_id", calendar_year("order_date").alias("year"))
        .agg(F.max("order_date").alias("last_order"), F.sum("amount").alias("amount"))
        .withColumn(
            "is_new",
            row_number().over(
                Window.partitionBy("order_id", "customer_id").orderBy("year")
            )
            == 1,
        )
    )
    customer_years = order_years.groupBy("customer_id", "year").agg(
        F.max("last_order").alias("last_order"),
        count_if("is_new").alias("orders"),
        F.sum("amount").alias("amount"),
    )
    # Use smaller tasks: each one holds the join, the window and three aggregations in memory at once.
    with limit_task_size(book.headers, book.lines, finer=2):
        customer_years = checkpointed(filter_shopper_aggregates(customer_years, book))

    # Collect one row per year with its latest order time, the reference point for recency.
    recency_anchors = customer_years.groupBy("year").agg(F.max("last_order")).collect()
    year_ends = create_literal_df(
        spark, recency_anchors, "as_of_year long, anchor timestamp_ntz"
    )
    years = lit([year for year, _ in recency_anchors]).cast("array<long>")
    year_end_metrics = (
        customer_years.withColumn("as_of_year", explode(years))
        .filter("year <= as_of_year")
        .join(broadcast(year_ends), "as_of_year")
        .groupBy("as_of_year", "customer_id")
        .agg(
            elapsed_days(F.max("last_order"), F.max("anchor")).alias("recency"),
            F.sum("orders").alias("frequency"),
            money_sum("amount").alias("monetary"),
        )
    )
    with limit_task_size(book.headers, book.lines):
        scored = with_rfm_segments(checkpointed(year_end_metrics), by=["as_of_year"])
    return scored.select(
        "as_of_year", "customer_id", *RFM_METRICS, "rfm_code", "micro_segment"
    )
