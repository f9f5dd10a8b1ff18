"""Joins of order headers with order lines, at the coarsest grain that each use case allows.

A fact is a header row paired with a line row of the same order id, so duplicates on either side fan out.
Only :func:`build_line_facts` produces every pair. The others pre-aggregate one side, which gives the same sums
from far fewer rows and avoids a join explosion when an order id is duplicated on both sides.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rank, to_date, when

from tillsight.functions.money import to_money_total
from tillsight.operators.cleaning import (
    OrderBook,
    filter_shopper_aggregates,
    filter_product_lines,
    filter_valid_orders,
)
from tillsight.operators.skew import skew_join

ORDER_KEYS = ("order_id", "customer_id", "order_date")


def with_line_totals(
    headers: DataFrame, lines: DataFrame, book: OrderBook, **extra_aggs: Column
) -> DataFrame:
    """Inner join headers with the summed ``amount`` and any extra aggregates of their lines."""
    aggregates = {"amount": F.sum("amount")} | extra_aggs
    order_totals = lines.groupBy("order_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return skew_join(headers, order_totals, "order_id", left_hot=book.hot_header_orders)


def build_line_facts(
    headers: DataFrame, lines: DataFrame, book: OrderBook
) -> DataFrame:
    """Join lines with headers on ``order_id``, returning one row per matching pair."""
    return skew_join(
        lines,
        headers,
        "order_id",
        left_hot=book.hot_line_orders,
        right_hot=book.hot_header_orders,
    )


def build_order_facts(book: OrderBook) -> DataFrame:
    """Return one row per valid header with the ``amount``, ``discount`` and ``line_count`` of its product lines.

    Employees and unknown customers are still included; they are cheaper to drop after the next aggregation.
    """
    headers = filter_valid_orders(book.headers).select(*ORDER_KEYS)
    return with_line_totals(
        headers,
        filter_product_lines(book.lines),
        book,
        discount=F.sum("discount"),
        line_count=count("*"),
    )


def _join_lines_with_header_counts(
    headers: DataFrame, lines: DataFrame, book: OrderBook, by_order: bool = False
) -> DataFrame:
    """Join lines with deduplicated ``headers``, adding each header's occurrence count as ``copies``.

    ``by_order`` deduplicates within the shuffle and sort that the join already needs, but would send all rows of a
    hot order id to one task.
    """
    if not by_order:
        return build_line_facts(
            headers.groupBy(*headers.columns).agg(count("*").alias("copies")),
            lines,
            book,
        )
    order_window = Window.partitionBy("order_id").orderBy(
        *headers.drop("order_id").columns
    )
    copies = count("*").over(
        order_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    is_first = F.row_number().over(order_window) == rank().over(order_window)
    deduplicated = (
        headers.withColumns({"copies": copies, "is_first": is_first})
        .filter("is_first")
        .drop("is_first")
    )
    return build_line_facts(deduplicated, lines, book)


def build_deduplicated_facts(
    headers: DataFrame, lines: DataFrame, book: OrderBook
) -> DataFrame:
    """Join lines with deduplicated ``headers``, multiplying ``amount`` by each header's occurrence count."""
    facts = _join_lines_with_header_counts(headers, lines, book)
    return facts.withColumn(
        "amount", to_money_total(col("amount") * col("copies"))
    ).drop("copies")


def build_order_product_facts(book: OrderBook) -> DataFrame:
    """Join product lines with deduplicated valid headers, adding each header's occurrence count as ``copies``.

    ``opens_order`` flags one row per order and account. The lines of a hot order are pre-aggregated by product, and
    ``line_count`` holds the number of lines that each row represents.
    """
    if not (book.hot_line_orders.found or book.hot_header_orders.found):
        return _flag_first_order_row(
            book.headers, _product_lines_with_count(book.lines), book
        )

    # Join hot orders separately. After a salted join, all other orders would have to be reshuffled by order id.
    is_hot = book.hot_line_orders.is_hot | book.hot_header_orders.is_hot
    sum_aggs = (
        F.sum(name).alias(name) for name in ("amount", "discount", "line_count")
    )
    hot_lines = (
        _product_lines_with_count(book.lines.filter(is_hot))
        .groupBy("order_id", "product_id")
        .agg(*sum_aggs)
    )
    unskewed = replace(
        book, headers=book.headers.filter(~is_hot), lines=book.lines.filter(~is_hot)
    )
    return _flag_first_order_row(
        unskewed.headers, _product_lines_with_count(unskewed.lines), unskewed
    ).unionByName(_flag_first_order_row(book.headers.filter(is_hot), hot_lines, book))


def _product_lines_with_count(lines: DataFrame) -> DataFrame:
    return filter_product_lines(lines).selectExpr(
        "order_id", "product_id", "amount", "discount", "1L AS line_count"
    )


def _flag_first_order_row(
    headers: DataFrame, lines: DataFrame, book: OrderBook
) -> DataFrame:
    headers = filter_valid_orders(headers).select(*ORDER_KEYS)
    facts = _join_lines_with_header_counts(
        headers, lines, book, by_order=not book.hot_header_orders.found
    )
    # Order by product so that a retried task flags the same one.
    row_number = F.row_number().over(
        Window.partitionBy("order_id", "customer_id").orderBy("product_id")
    )
    return facts.withColumn("opens_order", row_number == 1)


def weight_by_copies(facts: DataFrame) -> DataFrame:
    """Multiply the monetary columns and ``line_count`` of :func:`build_order_product_facts` by ``copies``."""
    copies = col("copies")
    # Most headers have no duplicates, so skip the slow decimal multiplication for them.
    weighted_amounts = {
        name: when(copies == 1, col(name)).otherwise(to_money_total(col(name) * copies))
        for name in ("amount", "discount")
    }
    return facts.withColumns(
        weighted_amounts | {"line_count": col("line_count") * copies}
    ).drop("copies")


def aggregate_customer_product_spend(book: OrderBook) -> DataFrame:
    """Return the total ``amount`` spent per ``customer_id`` and ``product_id``."""
    headers = filter_valid_orders(book.headers).select("order_id", "customer_id")
    facts = build_deduplicated_facts(
        headers,
        filter_product_lines(book.lines).select("order_id", "product_id", "amount"),
        book,
    )
    return facts.groupBy("customer_id", "product_id").agg(
        F.sum("amount").alias("amount")
    )


def aggregate_daily_purchases(book: OrderBook) -> DataFrame:
    """Return the total ``amount`` and ``last_order`` timestamp per shopper and ``day`` with purchases."""
    by_day = build_order_facts(book).groupBy(
        "customer_id", to_date("order_date").alias("day")
    )
    return filter_shopper_aggregates(
        by_day.agg(
            F.sum("amount").alias("amount"), F.max("order_date").alias("last_order")
        ),
        book,
    )
