"""Top customers and products per segment, and product pair affinity."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, expr

from tillsight.config import DEFAULT_RULES, Rules
from tillsight.functions.dates import calendar_year
from tillsight.functions.money import money_sum, safe_divide
from tillsight.operators.baskets import PAIR, frequent_pairs
from tillsight.operators.cleaning import (
    clean_orders,
    filter_product_lines,
    filter_reportable_orders,
)
from tillsight.operators.facts import aggregate_customer_product_spend
from tillsight.operators.ordering import top_n_per_group
from tillsight.operators.sales import attach_segments, build_segmented_shoppers
from tillsight.operators.skew import HotKeys, skew_join
from tillsight.plans.rollups.job import build_regional_sales
from tillsight.session import checkpointed, materialize_with_stats
from tillsight.sources import Source, open_source


def top_customers_per_segment(
    spark: SparkSession,
    source: str | Source,
    rules: Rules = DEFAULT_RULES,
    top_n: int = 10,
) -> DataFrame:
    """Return the top customers by revenue per trait segment, region and year, with their share of the group total."""
    group_keys = ["trait_segment", "region", "order_year"]
    customers = checkpointed(
        build_regional_sales(open_source(spark, source), rules)
        .withColumn("order_year", calendar_year("order_date"))
        .groupBy(*group_keys, "customer_id")
        .agg(
            money_sum("amount").alias("revenue"),
            count_distinct("order_id").alias("transactions"),
        )
    )
    group_totals = customers.groupBy(group_keys).agg(
        F.sum("revenue").alias("group_revenue")
    )
    return (
        top_n_per_group(customers, group_keys, [desc("revenue"), "customer_id"], top_n)
        .join(group_totals, group_keys)
        .withColumn("revenue_share", safe_divide("revenue", "group_revenue"))
        .select(
            *group_keys,
            "place",
            "customer_id",
            "revenue",
            "transactions",
            "revenue_share",
        )
    )


def top_products_per_segment(
    spark: SparkSession,
    source: str | Source,
    rules: Rules = DEFAULT_RULES,
    top_n: int = 20,
) -> DataFrame:
    """Return the top products by buyer count in each stored RFM segment.

    ``reach`` is the share of the segment's customers who bought the product, and ``lift`` is the ratio of that to
    the product's reach across all customers.
    """
    book, stored_segments = open_source(spark, source).order_book_and("stored_segments")
    purchases = aggregate_customer_product_spend(
        replace(book, headers=filter_reportable_orders(book.headers, rules))
    )
    # One grouping set counts buyers per product; the other emits one row per customer to count buyers per segment.
    counts = checkpointed(
        attach_segments(
            purchases, build_segmented_shoppers(book, stored_segments), book
        )
        .groupingSets(
            [["micro_segment", "product_id"], ["micro_segment", "customer_id"]],
            *("micro_segment", "product_id", "customer_id"),
        )
        .agg(count("*").alias("purchases"), F.sum("amount").alias("amount"))
        .groupBy("micro_segment", "product_id")
        .agg(
            expr("sum(if(product_id IS NULL, 1, purchases)) AS buyers"),
            money_sum("amount").alias("revenue"),
        )
    )
    # Each customer belongs to only one segment, so buyer counts are additive across segments.
    segment_counts = counts.filter("product_id IS NULL").selectExpr(
        "micro_segment", "buyers AS segment_buyers"
    )
    product_counts = counts.filter("product_id IS NOT NULL").withColumn(
        "product_buyers", F.sum("buyers").over(Window.partitionBy("product_id"))
    )
    reach = safe_divide("buyers", "segment_buyers")
    overall_reach = safe_divide(
        "product_buyers", segment_counts.agg(F.sum("segment_buyers")).scalar()
    )
    return (
        top_n_per_group(
            product_counts, ["micro_segment"], [desc("buyers"), "product_id"], top_n
        )
        .join(segment_counts, "micro_segment")
        .withColumns({"reach": reach, "lift": reach / overall_reach})
        .select(
            "micro_segment", "place", "product_id", "buyers", "revenue", "reach", "lift"
        )
    )


def product_pair_affinity(
    spark: SparkSession, source: str | Source, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs bought together in at least ``min_baskets`` orders, as cross-selling candidates.

    ``lift`` is the ratio of observed co-occurrence to that expected by chance. There is no cap on basket size.
    """
    book = open_source(spark, source).order_book()
    lines = filter_product_lines(book.lines).select("order_id", "product_id")
    orders = clean_orders(book, "order_id").select("order_id").distinct()
    items = materialize_with_stats(
        skew_join(lines, orders, "order_id", left_hot=book.hot_line_orders).distinct()
    )

    pairs = checkpointed(frequent_pairs(items, min_baskets))
    product_counts = items.groupBy("product_id").count()
    pair_counts = pairs
    for join_key, count_col in zip(PAIR, ("orders_a", "orders_b"), strict=True):
        pair_counts = skew_join(
            pair_counts,
            product_counts.toDF(join_key, count_col),
            join_key,
            left_hot=HotKeys(pairs, join_key),
        )

    basket_count = items.agg(count_distinct("order_id")).scalar()
    lift = safe_divide("pair_orders", "orders_a") * safe_divide(
        basket_count, "orders_b"
    )
    return pair_counts.select(
        *PAIR, "pair_orders", "orders_a", "orders_b", lift.alias("lift")
    )
