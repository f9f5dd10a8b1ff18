"""Refresh the stored customer segments used by the rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull

from tillsight.config import DEFAULT_RULES, Rules
from tillsight.functions.labels import first_matching_label
from tillsight.operators.customers import build_customer_base, aggregate_customer_totals
from tillsight.operators.sales import SEGMENT_COLUMNS
from tillsight.operators.scoring import with_personas, with_rfm_segments
from tillsight.session import checkpointed
from tillsight.sources import Source, Warehouse, open_source, open_warehouse


def stored_segments_merge(
    spark: SparkSession,
    source: str | Source,
    target: str | Warehouse | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Recompute segments from the current orders, overwrite the stored segments and return a per-customer diff.

    The change log, ``segment_changes``, is written first so that it is not lost if the job fails midway.
    """
    tables = open_source(spark, source)
    book = tables.order_book()
    warehouse = open_warehouse(tables, target)
    table, stored_segments = warehouse.checkout("stored_segments")

    customers, _ = build_customer_base(aggregate_customer_totals(book, with_range=True))
    new_segments = with_personas(with_rfm_segments(customers), rules).select(
        *SEGMENT_COLUMNS
    )
    old_segments = stored_segments.distinct().toDF(
        "customer_id", "old_trait", "old_micro"
    )
    outcome_rules = [
        (isnull("old_trait"), "inserted"),
        (isnull("new_trait"), "deleted"),
        (expr("old_trait != new_trait OR old_micro != new_micro"), "updated"),
    ]
    diff_df = old_segments.join(
        new_segments.toDF("customer_id", "new_trait", "new_micro"),
        "customer_id",
        "full",
    )
    diff_df = checkpointed(
        diff_df.withColumn("outcome", first_matching_label(outcome_rules, "unchanged"))
    )

    warehouse.replace("segment_changes", diff_df.filter("outcome != 'unchanged'"))
    table.write(new_segments)
    return diff_df
