"""Streaming ingestion of order headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillsight.operators.cleaning import (
    ORDER_COLUMNS,
    filter_shopper_rows,
    filter_valid_orders,
)
from tillsight.operators.key_filter import KeyFilter
from tillsight.session import materialize_with_stats
from tillsight.sources import Source, Warehouse, open_source, open_warehouse
from tillsight.sources.batches import (
    BATCH_MARK,
    collect_partition_names,
    quarter_partition,
)
from tillsight.streaming.runner import process_available_files


def stream_order_intake(
    spark: SparkSession, source: str | Source, target: str | Warehouse | None = None
) -> DataFrame:
    """Clean and deduplicate incoming order headers, however late they arrive, and append them to ``clean_orders``.

    An order resent with different values is a new row. Duplicates are detected against the table's partitions for the
    quarters of the batch's order dates, so the stream itself is stateless. Returns the full table.
    """
    tables = open_source(spark, source)
    book = tables.header_book()
    warehouse = open_warehouse(tables, target)
    partition = quarter_partition("order_date")

    def process_batch(headers: DataFrame, batch_no: int) -> None:
        table = warehouse.table("clean_orders")
        new_orders = (
            filter_shopper_rows(headers, book).select(*ORDER_COLUMNS).distinct()
        )
        if table.parts:
            new_orders = materialize_with_stats(new_orders)
            existing_orders = KeyFilter(new_orders, *ORDER_COLUMNS).candidates(
                table.read(collect_partition_names(new_orders, partition))
            )
            row_struct = struct(*ORDER_COLUMNS)
            new_orders = new_orders.join(
                existing_orders.select(row_struct.alias("known")),
                row_struct == col("known"),
                "anti",
            )
        table.append(new_orders, partition, {BATCH_MARK: batch_no})

    order_stream = filter_valid_orders(tables.stream("order_headers")).select(
        *ORDER_COLUMNS
    )
    process_available_files(
        order_stream, process_batch, warehouse, "clean_orders", opened=["clean_orders"]
    )
    return warehouse.read("clean_orders")
