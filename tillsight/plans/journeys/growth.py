"""Year-over-year revenue change by customer movement."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillsight.functions.dates import calendar_year
from tillsight.functions.labels import first_matching_label
from tillsight.functions.money import money_sum, to_money_total
from tillsight.operators.cleaning import filter_shopper_aggregates
from tillsight.operators.facts import build_order_facts
from tillsight.session import checkpointed
from tillsight.sources import Source, open_source


def revenue_growth_bridge(spark: SparkSession, source: str | Source) -> DataFrame:
    """Split each year's change in revenue by ``movement``: new, returned, grew, steady, shrank or lapsed customers.

    The growth band summarises a customer's entire history in one value; this report shows whether growth comes from
    acquisition or retention. A year's changes sum to its revenue minus the prior year's revenue.
    """
    book = open_source(spark, source).order_book()
    by_customer_year = build_order_facts(book).groupBy(
        "customer_id", calendar_year("order_date").alias("year")
    )
    # Emit each year's spend twice: as that year's revenue and as the next year's prior revenue.
    stack_expr = "stack(2, year, amount, NULL, year + 1, NULL, amount) AS (order_year, revenue, prior_revenue)"
    revenue_aggs = [
        money_sum(name).alias(name) for name in ("prior_revenue", "revenue")
    ]
    customer_years = (
        filter_shopper_aggregates(
            by_customer_year.agg(F.sum("amount").alias("amount")), book
        )
        .withColumn("first_year", F.min("year").over(Window.partitionBy("customer_id")))
        .selectExpr("customer_id", "first_year", stack_expr)
        .groupBy("customer_id", "first_year", "order_year")
        .agg(*revenue_aggs)
    )

    revenue = col("revenue")
    prior_revenue = col("prior_revenue")
    movement_rules = [
        (col("order_year") == col("first_year"), "new"),
        (prior_revenue == 0, "returned"),
        (revenue == 0, "lapsed"),
        (revenue > prior_revenue, "grew"),
        (revenue < prior_revenue, "shrank"),
    ]
    grouped = customer_years.groupBy(
        "order_year", first_matching_label(movement_rules, "steady").alias("movement")
    )
    bridge = checkpointed(grouped.agg(count("*").alias("customers"), *revenue_aggs))
    # Exclude the year after the last order, in which every customer would appear lapsed.
    is_observed = col("order_year") < bridge.agg(F.max("order_year")).scalar()
    return bridge.filter(is_observed).withColumn(
        "change", to_money_total(revenue - prior_revenue)
    )
