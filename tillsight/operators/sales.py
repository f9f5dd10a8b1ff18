"""Sales data for the segment reports: recent orders of segmented shoppers, including lines without a product.

All historical sales are attributed to a customer's current segments. Revenue is double counted if a customer
appears twice in the segments table or their state appears twice in the regions table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, lit

from tillsight.config import Rules
from tillsight.functions.money import to_money_total
from tillsight.operators.cleaning import (
    OrderBook,
    filter_positive_lines,
    filter_reportable_orders,
)
from tillsight.operators.facts import ORDER_KEYS, build_line_facts, with_line_totals
from tillsight.operators.regions import attach_region
from tillsight.operators.skew import HotKeys, skew_join

SEGMENT_LABELS = ("trait_segment", "micro_segment")
SEGMENT_COLUMNS = ("customer_id", *SEGMENT_LABELS)


def deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return one row per customer and segment pair, with its occurrence count in ``copies``."""
    return segments.groupBy(*SEGMENT_COLUMNS).agg(count("*").alias("copies"))


def build_segmented_shoppers(
    book: OrderBook, segments: DataFrame, regions: DataFrame | None = None
) -> DataFrame:
    """Return shoppers with their segments and ``copies``, with a row per matching ``region`` if ``regions`` is given.

    All customer-level attributes are joined here, so the orders need only one join against a small table.
    """
    shoppers = (
        book.shoppers.select("customer_id")
        if regions is None
        else attach_region(book.shoppers, regions)
    )
    return shoppers.join(deduplicate_segments(segments), "customer_id")


def reportable_order_totals(book: OrderBook, rules: Rules) -> DataFrame:
    """Return one row per reportable header of any account, with the total ``amount`` of its positive lines."""
    headers = filter_reportable_orders(book.headers, rules).select(*ORDER_KEYS)
    return with_line_totals(headers, filter_positive_lines(book.lines), book)


def attach_segments(
    orders: DataFrame, shoppers: DataFrame, book: OrderBook
) -> DataFrame:
    """Inner join orders with the output of :func:`build_segmented_shoppers`, weighting ``amount`` by ``copies``."""
    segmented_orders = skew_join(
        orders, shoppers, "customer_id", left_hot=book.hot_customers
    )
    return segmented_orders.withColumn(
        "amount", to_money_total(col("amount") * col("copies"))
    ).drop("copies")


def build_sales_orders(
    book: OrderBook,
    segments: DataFrame,
    rules: Rules,
    regions: DataFrame | None = None,
    *,
    mark_whole: bool = False
) -> DataFrame:
    """Return sales at header grain: order, customer, date, ``amount``, both segments and optionally ``region``.

    ``mark_whole`` adds ``is_whole_order``, which is true only if no other row has the same order id.
    """
    orders = reportable_order_totals(book, rules)
    shoppers = build_segmented_shoppers(book, segments, regions)
    if not mark_whole:
        return attach_segments(orders, shoppers, book)

    # Both tables were just joined on their window's partition key, so the windows need no extra shuffle.
    # Skip the order window if there are hot order ids, as it would send all rows of each to one task.
    has_one_header = (
        lit(False) if book.hot_header_orders.found else _is_unique_key("order_id")
    )
    orders = orders.withColumn("has_one_header", has_one_header)
    sales = attach_segments(
        orders,
        shoppers.withColumn("has_one_label", _is_unique_key("customer_id")),
        book,
    )
    is_whole_order = col("has_one_header") & col("has_one_label")
    return sales.withColumn("is_whole_order", is_whole_order).drop(
        "has_one_header", "has_one_label"
    )


def _is_unique_key(key: str) -> Column:
    return count("*").over(Window.partitionBy(key)) == 1


def build_sales_lines(
    book: OrderBook, segments: DataFrame, rules: Rules, regions: DataFrame
) -> DataFrame:
    """Return the columns of :func:`build_sales_orders` at line grain, keeping duplicates as separate rows."""
    hot_segment_keys = HotKeys(segments, "customer_id")
    shoppers = skew_join(
        segments.select(*SEGMENT_COLUMNS),
        attach_region(book.shoppers, regions),
        "customer_id",
        left_hot=hot_segment_keys,
    )
    headers = filter_reportable_orders(book.headers, rules).select(*ORDER_KEYS)
    segmented_orders = skew_join(
        headers,
        shoppers,
        "customer_id",
        left_hot=book.hot_customers,
        right_hot=hot_segment_keys,
    )
    return build_line_facts(
        segmented_orders,
        filter_positive_lines(book.lines).select("order_id", "amount"),
        book,
    )
