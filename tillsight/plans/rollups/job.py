"""Rollup job: aggregate customers, revenue and transactions by segment, region and calendar period.

Sales are the positive lines, with or without a product, of orders that have a positive total, are dated after
``Rules.report_after_year`` and belong to a known, segmented customer who is not an employee.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillsight.config import DEFAULT_RULES, Rules
from tillsight.functions.dates import calendar_parts, calendar_year
from tillsight.functions.labels import fill_missing
from tillsight.operators.cleaning import exclude_employees
from tillsight.operators.facts import ORDER_KEYS
from tillsight.operators.rollups import (
    GRAINS,
    ROLLUP_KEYS,
    distinct_cube,
    rollup_by_period,
)
from tillsight.operators.sales import (
    reportable_order_totals,
    build_sales_lines,
    build_sales_orders,
)
from tillsight.sources import Source, Warehouse, open_source, open_warehouse


def build_regional_sales(tables: Source, rules: Rules) -> DataFrame:
    """Return sales per order header, joined to the customer's stored segments and region."""
    book, segments, regions = tables.order_book_and("stored_segments", "region_details")
    return build_sales_orders(book, segments, rules, regions)


def build_segment_sales(tables: Source, rules: Rules) -> DataFrame:
    """Return sales per order header, joined to the stored segments, for reports that do not group by region."""
    return build_sales_orders(*tables.order_book_and("stored_segments"), rules)


def segment_rollups(
    spark: SparkSession,
    source: str | Source,
    rules: Rules = DEFAULT_RULES,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Aggregate customers, revenue and transactions by stored segment and region per year, quarter, month and week."""
    return rollup_by_period(
        build_regional_sales(open_source(spark, source), rules), grains
    )


def segment_region_cube(
    spark: SparkSession, source: str | Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a cube of the yearly rollup. Distinct counts are not additive, so they are computed per subtotal."""
    sales = build_regional_sales(open_source(spark, source), rules).withColumn(
        "order_year", calendar_year("order_date")
    )
    return distinct_cube(sales, dict.fromkeys(ROLLUP_KEYS, "ALL") | {"order_year": 0})


def segment_sales_lines(
    spark: SparkSession,
    source: str | Source,
    target: str | Warehouse | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the sales lines underlying the rollups, with their segments, region and periods, for drill-down."""
    tables = open_source(spark, source)
    book, segments, regions = tables.order_book_and("stored_segments", "region_details")
    lines = build_sales_lines(book, segments, rules, regions)
    lines_with_periods = lines.select(*ORDER_KEYS, "amount", *ROLLUP_KEYS).withColumns(
        calendar_parts("order_date")
    )
    return open_warehouse(tables, target).replace(
        "segment_sales_lines", lines_with_periods
    )


def audit_counts(
    spark: SparkSession, source: str | Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return two control totals for a rollup run: raw orders of known customers, and customers in the report."""
    book, segments = open_source(spark, source).order_book_and("stored_segments")
    segmented_ids = segments.select("customer_id").distinct()
    buyer_ids = reportable_order_totals(book, rules).select("customer_id").distinct()
    reported = exclude_employees(
        buyer_ids.join(segmented_ids, "customer_id"), book
    ).withColumn("is_reported", lit(True))
    return (
        book.headers.groupBy("customer_id")
        .count()
        .join(book.customers, "customer_id")
        .join(reported, "customer_id", "left")
        .agg(
            fill_missing(F.sum("count"), 0).alias("joined_orders"),
            count("is_reported").alias("sales_customers"),
        )
    )
