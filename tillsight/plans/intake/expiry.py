"""Data retention: purge customers whose last order predates the reporting window."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_distinct, isnotnull, lit

from tillsight.config import DEFAULT_RULES
from tillsight.functions.dates import timestamp_ntz_literal
from tillsight.operators.merges import delete_by_key
from tillsight.operators.skew import HotKeys, skew_join
from tillsight.session import run_concurrently, materialize_with_stats, scratch_scope
from tillsight.sources import Source, Warehouse, open_source, open_warehouse
from tillsight.sources.versioned import DEFAULT_PARTITION
from tillsight.sources.warehouse import history_partition

CUSTOMER_TABLES = (
    "customer_details",
    "customer_demographics",
    "stored_segments",
    "published_profiles",
)


def expired_customer_purge(
    spark: SparkSession,
    source: str | Source,
    target: str | Warehouse | None = None,
    cutoff: datetime = DEFAULT_RULES.report_start,
) -> DataFrame:
    """Write a new version of every customer-related table, excluding customers who last ordered before ``cutoff``.

    Customers with no dated order, or with a message in the feed, are retained. Order lines are deleted only when all
    headers of their order are. Headers are written last, so a retry after a failure finds the same customers. Earlier
    table versions remain until the storage expires them. Returns counts of rows kept, rows deleted and distinct keys
    kept per table.
    """
    warehouse = open_warehouse(open_source(spark, source), target)

    def purge_table(name: str, expired_ids: DataFrame) -> DataFrame:
        (table, existing_df), (key,) = warehouse.checkout(name), expired_ids.columns
        table.write(
            delete_by_key(existing_df, expired_ids, key),
            history_partition() if name == "published_profiles" else DEFAULT_PARTITION,
        )
        retained_counts = table.read().agg(
            count("*").alias("rows_kept"), count_distinct(key).alias("keys_kept")
        )
        deleted_count = (existing_df.count() - col("rows_kept")).alias("rows_erased")
        return retained_counts.select(
            lit(name).alias("table_name"), "rows_kept", deleted_count, "keys_kept"
        )

    with scratch_scope():
        customer_ids, order_ids = _find_expired_ids(
            *warehouse.read_all("order_headers", "order_feed"), cutoff
        )
        purge_tasks = (
            partial(purge_table, name, customer_ids) for name in CUSTOMER_TABLES
        )
        reports = run_concurrently(
            spark, partial(purge_table, "order_details", order_ids), *purge_tasks
        )
        return reduce(
            DataFrame.union, reports, purge_table("order_headers", customer_ids)
        )


def _find_expired_ids(
    headers: DataFrame, feed: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the IDs of expired customers and of orders whose headers all belong to expired customers."""
    last_orders = (
        headers.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order"))
    )
    inactive_ids = last_orders.filter(
        col("last_order") < timestamp_ntz_literal(cutoff)
    ).select("customer_id")
    expired_ids = materialize_with_stats(
        inactive_ids.join(feed.select("customer_id").distinct(), "customer_id", "anti")
    )

    orders = headers.select("order_id", "customer_id")
    expiry_flags = expired_ids.withColumn("has_expired", lit(True))
    flagged_orders = skew_join(
        orders,
        expiry_flags,
        "customer_id",
        "left",
        left_hot=HotKeys(headers, "customer_id"),
    )
    order_expiry = flagged_orders.groupBy("order_id").agg(
        bool_and(isnotnull("has_expired")).alias("is_gone")
    )
    return expired_ids, materialize_with_stats(
        order_expiry.filter("is_gone").select("order_id")
    )
