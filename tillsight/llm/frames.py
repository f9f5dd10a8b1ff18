"""DataFrame helpers for the corpus operators: document keys, temporary columns and skew handling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct, xxhash64

from tillsight.session import checkpoint_with_shuffle_cleanup

NULL_ID_SENTINEL = 2**63 - 1
# A table with this many integer keys and counts is only a few megabytes.
MAX_BROADCAST_KEYS = 200_000


def document_key() -> tuple[Column, Column]:
    """Return the ``ordinal`` and ``digest`` columns, which identify and order documents despite duplicate or null ids.

    Null ids sort last, and ties are broken by a hash of the text. Rows that match on both count as the same document.
    """
    ordinal = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return ordinal.alias("ordinal"), xxhash64("text").alias("digest")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def join_as_struct(
    df: DataFrame,
    keys: dict[str, Column],
    lookup_df: DataFrame,
    name: str,
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` as a single struct column ``name``, avoiding column name collisions.

    ``keys`` maps each join key of ``lookup_df`` to the expression over ``df`` that it must equal.
    """
    aliases = {key: unique_column_name(df, f"{name}_{key}") for key in keys}
    value_struct = struct(
        *(column for column in lookup_df.columns if column not in keys)
    )
    struct_df = lookup_df.select(
        *(col(key).alias(alias) for key, alias in aliases.items()),
        value_struct.alias(name),
    )
    return df.join(
        struct_df, [keys[key] == col(alias) for key, alias in aliases.items()], how
    ).drop(*aliases.values())


def split_skewed_keys(
    df: DataFrame, key: str, max_group_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows whose integer ``key`` occurs at most ``max_group_size`` times and rows with skewed keys.

    The skewed rows get a ``group_size`` column; ``None`` is returned in their place if there are none.
    ``df`` is scanned more than once. The skewed keys are broadcast if there are few of them; otherwise both sides of
    the join are plain shuffles, so AQE can split the skewed partitions.
    """
    skewed_keys_df = checkpoint_with_shuffle_cleanup(
        df.groupBy(key)
        .agg(count("*").alias("group_size"))
        .filter(col("group_size") > max_group_size)
    )
    num_skewed_keys = skewed_keys_df.count()
    if not num_skewed_keys:
        return df, None
    if num_skewed_keys <= MAX_BROADCAST_KEYS:
        skewed_keys_df = broadcast(skewed_keys_df)
    return df.join(skewed_keys_df, key, "anti"), df.join(skewed_keys_df, key)
