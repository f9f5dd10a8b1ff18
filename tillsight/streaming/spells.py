"""Sessionize orders into active spells: periods with no gap long enough for the customer to become dormant."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, to_date, unix_date, when

from tillsight.config import DEFAULT_RULES, Rules
from tillsight.functions.bands import recency_band
from tillsight.functions.dates import elapsed_days
from tillsight.functions.labels import fill_missing
from tillsight.functions.money import money_sum
from tillsight.operators.cleaning import filter_shopper_aggregates, filter_valid_orders
from tillsight.sources import Source, Warehouse, open_source, open_warehouse
from tillsight.sources.batches import KeyedTable
from tillsight.streaming.runner import process_available_files


def stream_active_spells(
    spark: SparkSession,
    source: str | Source,
    target: str | Warehouse | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update each customer's active spells as orders arrive.

    ``came_from`` is ``New`` for a customer's first spell, otherwise the recency band (``Dormant`` or ``Lost``) reached
    during the preceding gap. A late order can close a gap and merge two stored spells.
    """
    tables = open_source(spark, source)
    book = tables.header_book()
    warehouse = open_warehouse(tables, target)

    def process_batch(headers: DataFrame, batch_no: int) -> None:
        spells_table = KeyedTable(warehouse.table("active_spells"), ["customer_id"])
        partial_spells = filter_shopper_aggregates(
            _build_partial_spells(filter_valid_orders(headers), rules), book
        )
        spells_table.merge(partial_spells, batch_no, lambda df: merge_spells(df, rules))

    process_available_files(
        tables.stream("order_headers"),
        process_batch,
        warehouse,
        "active_spells",
        opened=["active_spells"],
    )
    return warehouse.read("active_spells")


def _spell_aggregates() -> list[Column]:
    return [
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("order_rows").alias("order_rows"),
        money_sum("order_total").alias("order_total"),
    ]


def _build_partial_spells(orders: DataFrame, rules: Rules) -> DataFrame:
    """Pre-aggregate orders to a few rows per customer, using time buckets too short to contain a gap between spells."""
    time_bucket = floor(
        unix_date(to_date("spell_start")) / (rules.active_days + 1)
    ).alias("block")
    single_order_spells = orders.selectExpr(
        "customer_id",
        "order_date AS spell_start",
        "order_date AS spell_end",
        "1 AS order_rows",
        "total AS order_total",
    )
    return (
        single_order_spells.groupBy("customer_id", time_bucket)
        .agg(*_spell_aggregates())
        .drop("block")
    )


def merge_spells(partial_spells: DataFrame, rules: Rules) -> DataFrame:
    """Merge each customer's partial spells that overlap or are at most ``rules.active_days`` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("spell_start")
    previous_max_end = F.max("spell_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = elapsed_days(previous_max_end, col("spell_start"))
    return (
        partial_spells.withColumn("pause", when(gap_days > rules.active_days, gap_days))
        .withColumn("spell_no", count("pause").over(customer_window))
        .groupBy("customer_id", "spell_no")
        .agg(
            *_spell_aggregates(),
            fill_missing(recency_band(F.max("pause"), rules), "New").alias("came_from")
        )
        .drop("spell_no")
    )
