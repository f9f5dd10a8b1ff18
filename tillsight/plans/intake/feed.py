"""Ingest the feed of late-arriving and corrected order headers, whose totals and dates arrive as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tillsight.functions.labels import first_matching_label
from tillsight.functions.text import blank_to_null, parse_money, parse_timestamp
from tillsight.operators.cleaning import ORDER_COLUMNS
from tillsight.operators.merges import latest_per_key, upsert_by_key
from tillsight.session import checkpointed, run_concurrently
from tillsight.sources import Source, Warehouse, open_source, open_warehouse
from tillsight.sources.batches import quarter_partition

ACCEPTED = "ok"
TYPED_COLUMNS = ("feed_id", *ORDER_COLUMNS, "sent_at", "verdict")


class MalformedDateError(ValueError):
    """Raised in strict mode when an order date cannot be parsed."""


def parse_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate messages and add parsed values and a validation ``verdict``. Blank totals and dates are valid."""
    total_text = blank_to_null("total_text")
    order_date_text = blank_to_null("order_date_text")
    rejection_rules = [
        (isnull("order_id"), "no_order_id"),
        (total_text.isNotNull() & isnull("total"), "bad_total"),
        (col("has_bad_date"), "bad_date"),
    ]
    return (
        feed.distinct()
        .withColumns(
            {
                "total": parse_money(total_text),
                "order_date": parse_timestamp(order_date_text),
            }
        )
        .withColumn("has_bad_date", order_date_text.isNotNull() & isnull("order_date"))
        .withColumn("verdict", first_matching_label(rejection_rules, ACCEPTED))
    )


def _ingest(feed: DataFrame, warehouse: Warehouse, strict: bool) -> list[DataFrame]:
    """Write the accepted and quarantined messages, and return both as read back from the warehouse."""
    parsed = checkpointed(parse_feed(feed))
    if strict and (invalid_row := parsed.filter("has_bad_date").first()):
        raise MalformedDateError(
            f"Message {invalid_row.feed_id} has the order date {invalid_row.order_date_text!r}"
        )
    is_accepted = col("verdict") == ACCEPTED
    rejected = parsed.filter(~is_accepted).select(
        *TYPED_COLUMNS, "total_text", "order_date_text"
    )
    return run_concurrently(
        feed.sparkSession,
        lambda: warehouse.replace(
            "order_feed_accepted", parsed.filter(is_accepted).select(*TYPED_COLUMNS)
        ),
        lambda: warehouse.replace("order_feed_quarantine", rejected),
    )


def order_feed_ingest(
    spark: SparkSession,
    source: str | Source,
    target: str | Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the feed and quarantine messages with a missing order ID or a malformed total or date.

    With ``strict``, any malformed date fails the job before anything is written. Returns all messages with their
    validation ``verdict``.
    """
    tables = open_source(spark, source)
    accepted, quarantined = _ingest(
        tables.read("order_feed"), open_warehouse(tables, target), strict
    )
    return accepted.unionByName(quarantined.select(*TYPED_COLUMNS))


def order_feed_upsert(
    spark: SparkSession,
    source: str | Source,
    target: str | Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert the feed into the order headers, replacing all rows of an order with its latest accepted message.

    Headers are partitioned by order date quarter, and only the directories containing a corrected order are
    rewritten. Returns the merged headers, with an ``outcome`` of kept, updated or inserted on every row. In the
    stored table, ``outcome`` reflects the last merge that wrote the row.
    """
    tables = open_source(spark, source)
    warehouse = open_warehouse(tables, target)
    accepted, _ = _ingest(tables.read("order_feed"), warehouse, strict)
    updates = latest_per_key(
        accepted, ["order_id"], ["sent_at", "feed_id"]
    ).withColumnRenamed("sent_at", "loaded_at")
    table, headers = warehouse.checkout("order_headers")
    affected = table.with_keys(updates.select("order_id"))
    existing_df = (affected.read() if table.exists else headers).select(
        *ORDER_COLUMNS, "loaded_at"
    )
    rewritten = table.rewrite(
        affected,
        upsert_by_key(existing_df, updates, "order_id"),
        quarter_partition("order_date"),
    )
    return rewritten.read().union(
        table.since(rewritten).read().withColumn("outcome", lit("kept"))
    )
