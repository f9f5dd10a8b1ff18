"""Report on refunds, which are excluded from profiles and rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from tillsight.functions.money import money_sum, to_money_total, safe_divide
from tillsight.operators.cleaning import filter_dated_orders, filter_shopper_aggregates
from tillsight.operators.facts import with_line_totals
from tillsight.sources import Source, open_source


def customer_returns(spark: SparkSession, source: str | Source) -> DataFrame:
    """Compare purchases and refunds for each customer with a refund, to find segments inflated by returned goods.

    A refund is a negative product line on any dated order. ``return_rate`` is null for customers with no purchases.
    """
    book, segments = open_source(spark, source).order_book_and("stored_segments")
    headers = filter_dated_orders(book.headers).select(
        "order_id", "customer_id", "total"
    )
    lines = book.lines.filter("product_id IS NOT NULL AND total_computed != 0")
    lines = lines.selectExpr(
        "order_id",
        "greatest(total_computed, 0) AS amount",
        "-least(total_computed, 0) AS refund",
    )
    customers = (
        with_line_totals(headers, lines, book, refund=F.sum("refund"))
        .groupBy("customer_id")
        .agg(
            money_sum(when(col("total") > 0, col("amount"))).alias("monetary"),
            money_sum("refund").alias("returned"),
            count_distinct(when(col("refund") > 0, col("order_id"))).alias(
                "return_orders"
            ),
        )
        .filter("return_orders > 0")
    )
    return (
        filter_shopper_aggregates(customers, book)
        .join(
            segments.groupBy("customer_id").agg(
                F.min("micro_segment").alias("micro_segment")
            ),
            "customer_id",
            "left",
        )
        .select(
            *("customer_id", "micro_segment", "monetary", "returned", "return_orders"),
            to_money_total(col("monetary") - col("returned")).alias("net_value"),
            safe_divide("returned", "monetary").alias("return_rate"),
        )
    )
