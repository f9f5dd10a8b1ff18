"""Join the stream of order lines to the stream of order headers.

A watermarked stream-stream join would drop rows from out-of-order files and never emit the last day's unmatched
lines. Instead, each batch is stored and joined to the previously stored rows with nearby load times.
"""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    sequence,
    to_date,
    unix_date,
    when,
)

from tillsight.operators.cleaning import filter_positive_lines
from tillsight.operators.key_filter import KeyFilter
from tillsight.operators.skew import HotKeys, skew_join
from tillsight.sources import Source, Warehouse, open_source, open_warehouse
from tillsight.sources.batches import (
    BATCH_MARK,
    append_batch,
    collect_partition_names,
    quarter_partition,
)
from tillsight.streaming.runner import process_available_files

MATCH_WINDOW = timedelta(days=1)
# Size of the time bucket in the join key, which keeps a heavily reused order ID from joining to its entire history.
BLOCK_DAYS = 16
LINE_COLUMNS = ("order_id", "item_id", "amount", "line_loaded_at")

# Matched pairs are immutable and append-only. Unmatched lines are partitioned by load time, so a batch
# rewrites only the partitions near its own load times.
MATCHED_PARTITION = "matched"


def stream_order_line_match(
    spark: SparkSession, source: str | Source, target: str | Warehouse | None = None
) -> DataFrame:
    """Match each incoming line to its order's headers loaded within a day of it, or flag it as unmatched.

    Returns one row per matched pair, plus one row with ``is_matched`` false for each line that is still unmatched.
    """
    tables = open_source(spark, source)
    warehouse = open_warehouse(tables, target)
    headers = tables.stream("order_headers").selectExpr(
        "true AS is_header", "order_id", "customer_id", "loaded_at"
    )
    lines = filter_positive_lines(tables.stream("order_details"))
    lines = lines.selectExpr(
        "false AS is_header", "order_id", "item_id", "amount", "loaded_at"
    )
    combined_stream = headers.unionByName(lines, allowMissingColumns=True).filter(
        "loaded_at IS NOT NULL"
    )

    process_available_files(
        combined_stream,
        partial(_match_batch, warehouse),
        warehouse,
        "order_line_matches",
        opened=["order_arrivals"],
    )
    return warehouse.read("order_line_matches")


def _match_batch(warehouse: Warehouse, batch: DataFrame, batch_no: int) -> None:
    matches = warehouse.table("order_line_matches")
    loaded_at = col("loaded_at")
    current_batch, previous_batches = append_batch(
        warehouse.table("order_arrivals"), batch, quarter_partition(loaded_at), batch_no
    )
    new_df = current_batch.read()
    headers = _select_headers(new_df)
    results = []
    affected_partitions = set()

    if previous_batches.parts:
        affected_partitions = collect_partition_names(
            new_df,
            quarter_partition(loaded_at - MATCH_WINDOW),
            quarter_partition(loaded_at + MATCH_WINDOW),
        )
        candidates_df = KeyFilter(new_df, "order_id").candidates(
            previous_batches.read(affected_partitions)
        )
        results += [
            _pairs(_select_lines(candidates_df), headers),
            _find_unmatched_lines(matches.read(affected_partitions), headers),
        ]
        headers = headers.unionByName(_select_headers(candidates_df))

    results += [
        _pairs(_select_lines(new_df), headers),
        _find_unmatched_lines(_select_lines(new_df), headers),
    ]
    matches.write(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results),
        part=when(col("is_matched"), MATCHED_PARTITION).otherwise(
            quarter_partition("line_loaded_at")
        ),
        keep=matches.parts - affected_partitions,
        marks={BATCH_MARK: batch_no},
    )


def _select_lines(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter("NOT is_header").withColumnRenamed(
        "loaded_at", "line_loaded_at"
    )


def _select_headers(arrivals: DataFrame) -> DataFrame:
    headers = arrivals.filter("is_header AND order_id IS NOT NULL")
    return headers.selectExpr(
        "order_id", "customer_id", "loaded_at AS header_loaded_at"
    )


def _pairs(lines: DataFrame, headers: DataFrame) -> DataFrame:
    intervals = headers.withColumns(
        dict.fromkeys(["first", "last"], col("header_loaded_at"))
    )
    matched_df = _join_within_window(
        lines, intervals, "inner", HotKeys(headers, "order_id")
    )
    return matched_df.selectExpr(
        *LINE_COLUMNS, "true AS is_matched", "customer_id", "header_loaded_at"
    )


def _find_unmatched_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return lines with no matching header. An order's same-day headers are merged, as their match windows overlap."""
    daily_headers = headers.groupBy(
        "order_id", to_date("header_loaded_at").alias("day")
    )
    intervals = daily_headers.agg(
        F.min("header_loaded_at").alias("first"),
        F.max("header_loaded_at").alias("last"),
    )
    return _join_within_window(lines, intervals, "anti").selectExpr(
        *LINE_COLUMNS, "false AS is_matched"
    )


def _join_within_window(
    lines: DataFrame,
    intervals: DataFrame,
    how: str,
    interval_hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Range-join lines by load time to their order's ``first`` to ``last`` intervals, padded by ``MATCH_WINDOW``."""

    def time_bucket(timestamp: Column | str) -> Column:
        return floor(unix_date(to_date(timestamp)) / BLOCK_DAYS)

    start = col("first") - MATCH_WINDOW
    end = col("last") + MATCH_WINDOW
    return skew_join(
        lines.select(*LINE_COLUMNS, time_bucket("line_loaded_at").alias("block")),
        intervals.withColumn(
            "block", explode(sequence(time_bucket(start), time_bucket(end)))
        ),
        ["order_id", "block"],
        how,
        left_hot=HotKeys(lines, "order_id"),
        right_hot=interval_hot_keys,
        condition=col("line_loaded_at").between(start, end),
    )
