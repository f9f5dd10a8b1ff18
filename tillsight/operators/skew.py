"""Skew-resistant joins for tables dominated by a hot key, such as the walk-in account.

Adaptive query execution (AQE) only splits a skewed partition when both join inputs come directly from a shuffle.
Most joins here have an aggregate on one side, so hot keys are detected up front and salted instead.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence, Set
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    pmod,
    when,
    xxhash64,
)

from tillsight.functions.labels import all_of

# A key is normally hot once it exceeds a quarter of an average partition. Thresholds below this share of the rows need
# a large sketch, so they are raised to this share, capped at two average partitions.
DEFAULT_HOT_KEY_SHARE = 0.001
# Below this share, the sketch would exceed Spark's limit on tracked items.
MIN_HOT_KEY_SHARE = 1.25e-5
# Number of salt buckets per average shuffle partition's worth of rows in a hot key.
SALTS_PER_PARTITION = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    if df.isStreaming:
        return False
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def find_frequent_values(
    df: DataFrame, column: Column | str, min_share: float
) -> DataFrame:
    """Find values that occur in more than approximately ``min_share`` of the rows, in one pass with bounded memory.

    Returns ``value``, ``rows_estimate`` and ``table_rows``, all excluding nulls. The estimation error is
    at most ``min_share / 4`` of the row count.
    """
    return _find_frequent_values_per_column(
        df, [col(column) if isinstance(column, str) else column], min_share
    ).drop("place")


def _find_frequent_values_per_column(
    df: DataFrame, columns: Sequence[Column], min_share: float
) -> DataFrame:
    """Compute :func:`find_frequent_values` for several same-typed columns in one pass, indexed by ``place``."""
    # Each task produces a sketch to merge, so bound the task count by cluster size rather than data volume.
    num_tasks = max(
        _get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    top_k_args = f"{int(2 / min_share)}, {int(12 / min_share)}"
    sketches = (
        expr(
            f"struct({i} AS place, approx_top_k(v{i}, {top_k_args}) AS top, count(v{i}) AS table_rows)"
        )
        for i in range(len(columns))
    )
    return (
        df.select(*(column.alias(f"v{i}") for i, column in enumerate(columns)))
        .coalesce(num_tasks)
        .agg(array(*sketches).alias("sketches"))
        .select(inline("sketches"))
        .select("place", inline("top").alias("value", "rows_estimate"), "table_rows")
        .filter(
            isnotnull("value") & (col("rows_estimate") > col("table_rows") * min_share)
        )
    )


def _collect_hot_key_hashes(table: DataFrame, hashes: Sequence[Column]) -> list[Row]:
    partition_share = 1 / _get_shuffle_partitions(table)
    min_share = min(
        0.05,
        max(
            partition_share / 4,
            min(DEFAULT_HOT_KEY_SHARE, 2 * partition_share),
            MIN_HOT_KEY_SHARE,
        ),
    )
    return _find_frequent_values_per_column(table, hashes, min_share).collect()


class HotKeys:
    """Lazily detected key values that would skew a shuffle partition.

    Pass a plain scan of the key's source table; the result can then be reused by every downstream join on that key.
    It only affects how rows are distributed, never the query result.
    """

    def __init__(self, table: DataFrame, *columns: str) -> None:
        self.columns = columns
        self._search: Callable[[], list[Row]] = partial(
            _collect_hot_key_hashes, table, [xxhash64(*columns)]
        )
        self._place = 0

    @classmethod
    def of_each(cls, table: DataFrame, **filters: Column) -> dict[str, "HotKeys"]:
        """Create a ``HotKeys`` per column, sharing one scan. Each counts only the rows that match its filter."""
        hashes = [
            when(condition, xxhash64(column)) for column, condition in filters.items()
        ]
        cached_search = cache(partial(_collect_hot_key_hashes, table, hashes))
        by_column = {}
        for i, column in enumerate(filters):
            by_column[column] = hot_keys = cls(table, column)
            hot_keys._search, hot_keys._place = cached_search, i
        return by_column

    @cached_property
    def found(self) -> list[Row]:
        """The :func:`find_frequent_values` rows for the key's hash: at most 20, or four per shuffle partition."""
        return [key for key in self._search() if key.place == self._place]

    @property
    def is_hot(self) -> Column:
        """A predicate that is true for rows with a hot key."""
        return xxhash64(*self.columns).isin([key.value for key in self.found])


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    left_hot: HotKeys,
    right_hot: HotKeys | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Return the same rows as ``left.join(right, on, how)``, salting hot keys to distribute them across tasks.

    Without ``right_hot``, ``right`` is assumed to have few rows per key. Salting is skipped when Spark can broadcast
    one side. ``condition`` is an extra join predicate, applied in addition to key equality.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "semi", "anti") or (right_hot and how != "inner"):
        raise ValueError(f"Cannot salt this side of a join of type {how}")
    if any(
        left.schema[key].dataType != right.schema[key].dataType
        for key in left_hot.columns
    ):
        raise TypeError(
            f"The sides of the join hold {', '.join(left_hot.columns)} in different types"
        )
    if fits_broadcast(right) or (how == "inner" and fits_broadcast(left)):
        return _join(left, right, join_keys, how, condition)

    # A key that is hot on both sides is salted on the side where it has more rows and replicated on the other.
    left_stats = left_hot.found
    right_stats = right_hot.found if right_hot else []
    stats_by_hash = {
        row.value: row
        for row in sorted(left_stats + right_stats, key=lambda row: row.rows_estimate)
    }
    if not stats_by_hash:
        return _join(left, right, join_keys, how, condition)

    num_buckets = SALTS_PER_PARTITION * _get_shuffle_partitions(left)
    salt_counts = {
        h: math.ceil(num_buckets * row.rows_estimate / row.table_rows)
        for h, row in stats_by_hash.items()
    }
    left_salted_hashes = {h for h, row in stats_by_hash.items() if row in left_stats}
    left = _add_salt(
        left,
        left_hot.columns,
        salt_counts,
        repeated=salt_counts.keys() - left_salted_hashes,
    )
    right = _add_salt(right, left_hot.columns, salt_counts, repeated=left_salted_hashes)
    return _join(left, right, [*join_keys, "_salt"], how, condition).drop("_salt")


def repartition_with_salt(
    df: DataFrame, hot_keys: HotKeys, *salt_cols: str
) -> DataFrame:
    """Repartition ``df`` by the key and a new salt column, ``piece``, which is 0 unless the key is hot.

    Rows of a hot key with equal ``salt_cols`` values get the same salt.
    """
    num_buckets = when(
        hot_keys.is_hot, SALTS_PER_PARTITION * _get_shuffle_partitions(df)
    ).otherwise(1)
    salt = pmod(xxhash64(*salt_cols), num_buckets)
    return df.withColumn("piece", salt).repartition(*hot_keys.columns, "piece")


def _join(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left.join(right, join_keys, how)
    aliases = {key: f"_right_{key}" for key in join_keys}
    keys_match = all_of(col(key) == col(alias) for key, alias in aliases.items())
    return left.join(
        right.withColumnsRenamed(aliases), keys_match & condition, how
    ).drop(*aliases.values())


def _add_salt(
    df: DataFrame,
    key_cols: Sequence[str],
    salt_counts: Mapping[int, int],
    repeated: Set[int],
) -> DataFrame:
    """Add ``_salt``. Hot-key rows get one salt each, or are replicated per salt if their key hash is in ``repeated``."""
    hash_sql = f"xxhash64({', '.join(key_cols)})"

    def build_in_predicate(hashes: Iterable[int]) -> str:
        return f"{hash_sql} IN ({', '.join(f'{h}L' for h in hashes)})"

    count_sql = f"map({', '.join(f'{h}L, {count}' for h, count in salt_counts.items())})[{hash_sql}]"
    salted = salt_counts.keys() - repeated
    # Use a hash rather than a random number so that salts are deterministic across task retries. Including the
    # partition ID separates exact duplicate rows.
    salt_sql = (
        f"if({build_in_predicate(salted)}, pmod(hash(spark_partition_id(), *), {count_sql}), 0)"
        if salted
        else "0"
    )
    df = df.selectExpr("*", f"{salt_sql} AS _salt")
    if not repeated:
        return df
    salt_array = expr(
        f"if({build_in_predicate(repeated)}, sequence(0, {count_sql} - 1), array(_salt))"
    )
    return df.withColumn("_salt", explode(salt_array))


def _get_shuffle_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
