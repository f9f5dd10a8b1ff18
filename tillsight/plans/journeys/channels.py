"""Customer transitions between the shop and web channels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct

from tillsight.functions.dates import calendar_year
from tillsight.functions.money import safe_divide
from tillsight.operators.cleaning import filter_shopper_aggregates, filter_valid_orders
from tillsight.operators.customers import SHOP_CHANNEL, WEB_CHANNEL
from tillsight.operators.ordering import add_previous_row
from tillsight.sources import Source, open_source


def channel_switching(spark: SparkSession, source: str | Source) -> DataFrame:
    """Count transitions between each customer's consecutive shop or web orders per year, including same-channel ones."""
    book = open_source(spark, source).header_book()
    sort_cols = ["customer_id", "order_date", "order_id", "channel"]
    is_eligible = col("channel").isin(SHOP_CHANNEL, WEB_CHANNEL) & isnotnull("order_id")
    orders = filter_valid_orders(book.headers).filter(is_eligible).select(sort_cols)

    # Duplicate rows are adjacent after sorting and must not count as transitions.
    is_transition = (col("previous.customer_id") == col("customer_id")) & (
        col("previous") != struct(sort_cols)
    )
    transition_keys = ["order_year", "from_channel", "to_channel"]
    customer_transitions = (
        add_previous_row(orders, sort_cols, sort_cols)
        .filter(is_transition)
        .select(
            "customer_id", calendar_year("order_date"), "previous.channel", "channel"
        )
        .toDF("customer_id", *transition_keys)
        .groupBy("customer_id", *transition_keys)
        .count()
    )
    return (
        filter_shopper_aggregates(customer_transitions, book)
        .groupBy(transition_keys)
        .agg(F.sum("count").alias("moves"), count("*").alias("customers"))
        .withColumn(
            "from_share",
            safe_divide(
                "moves",
                F.sum("moves").over(Window.partitionBy("order_year", "from_channel")),
            ),
        )
    )
