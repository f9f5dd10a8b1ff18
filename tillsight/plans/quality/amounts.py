"""Reconciliation reports for excluded, double-counted and late-arriving revenue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from tillsight.config import DEFAULT_RULES, Rules
from tillsight.functions.dates import calendar_year, elapsed_days, month_start
from tillsight.functions.labels import first_matching_label
from tillsight.functions.money import money_sum, to_money_total
from tillsight.operators.cleaning import (
    clean_orders,
    filter_positive_lines,
    filter_valid_orders,
)
from tillsight.operators.facts import ORDER_KEYS, with_line_totals
from tillsight.operators.regions import attach_region
from tillsight.operators.skew import skew_join
from tillsight.sources import Source, open_source


def employee_purchases(spark: SparkSession, source: str | Source) -> DataFrame:
    """Summarize the raw orders of each employee with a customer account. Segmentation excludes these orders."""
    book = open_source(spark, source).header_book()
    employee_accounts = book.staff_ids.join(book.customers, "customer_id", "semi")
    headers = book.headers.select("customer_id", "order_id", "total", "order_date")
    orders = skew_join(
        headers, employee_accounts, "customer_id", "semi", left_hot=book.hot_customers
    )
    return orders.groupBy(col("customer_id").alias("employee_id")).agg(
        count("*").alias("order_rows"),
        count_distinct("order_id").alias("order_count"),
        money_sum("total").alias("net_total"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def header_line_reconciliation(spark: SparkSession, source: str | Source) -> DataFrame:
    """Return raw orders whose header and lines do not match. Growth uses header totals, while revenue uses lines."""
    headers, lines = open_source(spark, source).read_all(
        "order_headers", "order_details"
    )
    combined = headers.selectExpr("order_id", "true AS is_header", "total").union(
        lines.selectExpr("order_id", "false", "total_computed")
    )
    is_header = col("is_header")
    total = col("total")
    mismatch_rules = [
        (col("header_rows") == 0, "no_header"),
        (col("line_rows") == 0, "no_lines"),
        (col("header_rows") > 1, "repeated_header"),
        (col("difference") != 0, "amount_differs"),
    ]
    return (
        combined.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            count_if(is_header).alias("header_rows"),
            count_if(~is_header).alias("line_rows"),
            money_sum(when(is_header, total)).alias("header_total"),
            money_sum(when(~is_header, total)).alias("line_total"),
        )
        .withColumn(
            "difference", to_money_total(col("header_total") - col("line_total"))
        )
        .withColumn("finding", first_matching_label(mismatch_rules))
        .filter("finding IS NOT NULL")
    )


def revenue_reconciliation(
    spark: SparkSession, source: str | Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile profile revenue with rollup revenue for each year.

    ``rollup_revenue = profile_revenue + no_product - before_cutoff - unsegmented + lookup_repeats``: rollups include
    lines without a product, exclude years up to the cutoff and unsegmented customers, and count a line once per
    matching row in the segment and region lookups (join fan-out).
    """
    book, segments, regions = open_source(spark, source).order_book_and(
        "stored_segments", "region_details"
    )
    headers = filter_valid_orders(book.headers).select(*ORDER_KEYS)
    no_product_amount = F.sum(when(isnull("product_id"), col("amount")))
    customer_years = (
        with_line_totals(
            headers,
            filter_positive_lines(book.lines),
            book,
            no_product=no_product_amount,
        )
        .groupBy("customer_id", calendar_year("order_date").alias("order_year"))
        .agg(
            money_sum("amount").alias("amount"),
            money_sum("no_product").alias("no_product"),
        )
    )
    region_counts = (
        attach_region(book.shoppers, regions)
        .groupBy("customer_id")
        .agg(count("*").alias("regions"))
    )
    segment_counts = segments.groupBy("customer_id").agg(count("*").alias("segments"))
    lookup_counts = region_counts.join(segment_counts, "customer_id", "left")

    amount = col("amount")
    fan_out = col("regions") * col("segments")
    is_reported = col("order_year") > rules.report_after_year

    def sum_reported(value: Column) -> Column:
        return money_sum(when(is_reported, value))

    return (
        customer_years.join(lookup_counts, "customer_id")
        .groupBy("order_year")
        .agg(
            money_sum(amount - col("no_product")).alias("profile_revenue"),
            money_sum("no_product").alias("no_product"),
            money_sum(when(~is_reported, amount)).alias("before_cutoff"),
            sum_reported(when(isnull("segments"), amount)).alias("unsegmented"),
            sum_reported(amount * (fan_out - 1)).alias("lookup_repeats"),
            sum_reported(amount * fan_out).alias("rollup_revenue"),
        )
    )


def late_order_report(spark: SparkSession, source: str | Source) -> DataFrame:
    """Report the load lag of cleaned orders by month, which shows how far back a refresh can restate metrics."""
    orders = clean_orders(
        open_source(spark, source).header_book(), "total", "order_date", "loaded_at"
    )
    lag_days = greatest(elapsed_days(col("order_date"), col("loaded_at")), lit(0))
    is_after_close = month_start("loaded_at") > month_start("order_date")
    return (
        orders.filter("loaded_at IS NOT NULL")
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(
            count("*").alias("order_rows"),
            count_if(lag_days > 0).alias("late_rows"),
            F.max(lag_days).alias("max_lag_days"),
            count_if(is_after_close).alias("after_close_rows"),
            money_sum(when(is_after_close, col("total"))).alias("after_close_total"),
        )
    )
