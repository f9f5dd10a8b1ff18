"""Incremental customer and weekly aggregates over incoming orders, with exact distinct counts across batches."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillsight.config import DEFAULT_RULES, Rules
from tillsight.functions.dates import elapsed_days, week_start
from tillsight.functions.money import money_sum
from tillsight.operators.cleaning import prefilter_by_order_ids, filter_shopper_rows
from tillsight.operators.facts import build_order_facts
from tillsight.operators.incremental import RunningTotals
from tillsight.operators.key_filter import KeyFilter
from tillsight.operators.sales import build_sales_orders
from tillsight.sources import Source, Warehouse, open_source, open_warehouse
from tillsight.sources.batches import quarter_partition
from tillsight.streaming.runner import process_available_files


def stream_customer_rfm(
    spark: SparkSession, source: str | Source, target: str | Warehouse | None = None
) -> DataFrame:
    """Incrementally update each customer's last order date, frequency and monetary value as order lines arrive.

    A new order can change every customer's recency, so recency is computed on read rather than stored.
    """
    tables = open_source(spark, source)
    book = tables.header_book()
    warehouse = open_warehouse(tables, target)
    state_tables = ("customer_rfm", "customer_rfm_ledger")

    def process_batch(lines: DataFrame, batch_no: int) -> None:
        rfm_totals = RunningTotals(
            *map(warehouse.table, state_tables),
            keys=["customer_id"],
            measures={"last_order": F.max, "monetary": money_sum},
            distinct={"frequency": "order_id"},
        )
        headers = KeyFilter(lines, "order_id").candidates(book.headers)
        orders = build_order_facts(
            replace(book, headers=headers, lines=lines, header_keys_from=book)
        )
        orders = orders.selectExpr(
            "customer_id", "order_id", "order_date AS last_order", "amount AS monetary"
        )
        rfm_totals.add(filter_shopper_rows(orders, book), batch_no)

    process_available_files(
        tables.stream("order_details"),
        process_batch,
        warehouse,
        "customer_rfm",
        opened=state_tables,
    )
    customers = warehouse.read("customer_rfm")
    recency = elapsed_days(
        col("last_order"), customers.agg(F.max("last_order")).scalar()
    )
    return customers.select(
        "customer_id", "last_order", recency.alias("recency"), "frequency", "monetary"
    )


def stream_weekly_rollup(
    spark: SparkSession,
    source: str | Source,
    target: str | Warehouse | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update customers, transactions and revenue per persona and week as order headers arrive.

    A late order updates the week of its order date, regardless of how old that week is.
    """
    tables = open_source(spark, source)
    book, segments = tables.order_book_and("stored_segments")
    warehouse = open_warehouse(tables, target)
    state_tables = ("weekly_rollup", "weekly_rollup_ledger")

    def process_batch(headers: DataFrame, batch_no: int) -> None:
        weekly_totals = RunningTotals(
            *map(warehouse.table, state_tables),
            keys=["trait_segment", "week_start"],
            measures={"revenue": money_sum},
            distinct={"customers": "customer_id", "transactions": "order_id"},
            part=quarter_partition("week_start"),
        )
        sales = build_sales_orders(
            replace(prefilter_by_order_ids(book, headers), headers=headers),
            segments,
            rules,
        )
        weekly_totals.add(
            sales.withColumns(
                {"week_start": week_start("order_date"), "revenue": col("amount")}
            ),
            batch_no,
        )

    process_available_files(
        tables.stream("order_headers"),
        process_batch,
        warehouse,
        "weekly_rollup",
        opened=state_tables,
    )
    return warehouse.read("weekly_rollup").select(
        "trait_segment", "week_start", "customers", "transactions", "revenue"
    )
