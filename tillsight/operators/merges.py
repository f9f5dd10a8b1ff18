"""Update, delete and upsert by key. Each operation returns the new state of the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillsight.operators.key_filter import KeyFilter
from tillsight.operators.skew import HotKeys, skew_join


def latest_per_key(
    changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key, with nulls sorting lowest.

    Uses an aggregate instead of a window, so a hot key is reduced before the shuffle.
    """
    value_cols = [name for name in changes.columns if name not in (*keys, *order_by)]
    return (
        changes.groupBy(*keys)
        .agg(F.max(struct(*order_by, *value_cols)).alias("latest"))
        .select(*keys, "latest.*")
    )


def update_by_key(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update the matching rows of ``table`` with the columns of ``changes``; no rows are inserted.

    ``changes`` must have one row per key. Columns missing from ``table`` are added, and are null for unmatched rows.
    """
    update_cols = [name for name in changes.columns if name not in keys]
    change_structs = changes.select(*keys, struct(*update_cols).alias("_change"))
    joined = skew_join(
        table, change_structs, keys, "left", left_hot=HotKeys(table, *keys)
    )
    change = col("_change")
    updates = {
        name: when(change.isNotNull(), change[name]).otherwise(
            col(name) if name in table.columns else None
        )
        for name in update_cols
    }
    return joined.withColumns(updates).drop("_change")


def delete_by_key(
    table: DataFrame, deletes: DataFrame, key: str, key_filter: KeyFilter | None = None
) -> DataFrame:
    """Return the rows of ``table`` whose key is not in ``deletes``. Only Bloom filter candidates are shuffled."""
    key_filter = key_filter or KeyFilter(deletes, key)
    candidates = key_filter.candidates(table)
    false_positives = skew_join(
        candidates, deletes.select(key), key, "anti", left_hot=HotKeys(candidates, key)
    )
    return key_filter.others(table).unionByName(false_positives)


def upsert_by_key(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert ``changes`` into ``table``. Each change replaces all rows with its key, or is inserted if there are none.

    ``changes`` must have one row per key. Every output row gets an ``outcome``: kept, updated or inserted.
    Only the Bloom filter candidates in ``table`` are shuffled.
    """
    key_filter = KeyFilter(changes, key)
    unchanged = delete_by_key(table, changes, key, key_filter)
    existing_keys = (
        key_filter.candidates(table)
        .select(key)
        .distinct()
        .withColumn("outcome", lit("updated"))
    )
    upserted = (
        changes.select(*table.columns)
        .join(existing_keys, key, "left")
        .fillna({"outcome": "inserted"})
    )
    return (
        unchanged.withColumn("outcome", lit("kept"))
        .unionByName(upserted)
        .select(*table.columns, "outcome")
    )
