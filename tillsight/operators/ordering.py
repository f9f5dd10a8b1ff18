"""Order-dependent columns over a whole table, computed without a single-partition window.

The table is range-partitioned, sorted within partitions and checkpointed to keep that layout stable. Each
partition is processed independently, then adjusted using one row that summarizes the preceding partitions.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from tillsight.session import checkpointed, create_literal_df

Ordering = Sequence[Column | str]


def _range_partition(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Range-partition ``df``, adding the partition id ``_slice`` and a consecutive ``_position`` within it."""
    # Using a row id as the last key splits even a long run of ties across partitions. Assigning the ids in hash
    # order keeps them deterministic when a task is retried.
    return checkpointed(
        df.sortWithinPartitions(xxhash64(*df.columns))
        .withColumn("_row_id", monotonically_increasing_id())
        .repartitionByRange(*order_by, "_row_id")
        .sortWithinPartitions(*order_by)
        .drop("_row_id")
        .withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )


def _join_slice_values(
    partitioned: DataFrame, rows: list[tuple], schema: StructType, on: Sequence[str]
) -> DataFrame:
    """Broadcast join per-partition values. The lookup is small, as it is bounded by the shuffle partition count."""
    return partitioned.join(
        broadcast(create_literal_df(partitioned.sparkSession, rows, schema)),
        list(on),
        "left",
    )


def add_serial_number(
    df: DataFrame, order_by: Ordering, restart_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``sno``, a gapless zero-based row number per ``restart_by`` group. Groups must be few and non-null."""
    partitioned = _range_partition(df, [*restart_by, *order_by])
    keys = ["_slice", *restart_by]
    partition_stats = (
        partitioned.groupBy(keys).agg(F.min("_position"), count("*")).collect()
    )

    offsets, group_counts = [], Counter()
    for partition_id, *group, first_position, row_count in sorted(partition_stats):
        offsets.append(
            (partition_id, *group, group_counts[tuple(group)] - first_position)
        )
        group_counts[tuple(group)] += row_count

    schema = StructType([partitioned.schema[key] for key in keys]).add(
        "_offset", LongType()
    )
    serial_number = (col("_position") + col("_offset")).alias("sno")
    return _join_slice_values(partitioned, offsets, schema, keys).select(
        *df.columns, serial_number
    )


def add_running_totals(
    df: DataFrame, order_by: Ordering, totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named non-null expression in ``totals``."""
    partitioned = _range_partition(df, order_by)
    partition_sums = partitioned.groupBy("_slice").agg(
        *(F.sum(expr).alias(f"_{name}") for name, expr in totals.items())
    )

    offsets, cumulative = [], [0] * len(totals)
    for partition_id, *sums in sorted(partition_sums.collect()):
        offsets.append((partition_id, *cumulative))
        cumulative = [acc + value for acc, value in zip(cumulative, sums, strict=True)]

    window = (
        Window.partitionBy("_slice")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (col(f"_{name}") + F.sum(expr).over(window)).alias(name)
        for name, expr in totals.items()
    )
    return _join_slice_values(
        partitioned, offsets, partition_sums.schema, ["_slice"]
    ).select(*df.columns, *running_totals)


def add_previous_row(
    df: DataFrame, order_by: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the given columns from the preceding row; it is null for the first row.

    Unlike ``lag`` over a window partitioned by key, this stays balanced when the keys are skewed.
    """
    partitioned = _range_partition(df, order_by)
    current = struct(*columns)
    last_positions = partitioned.groupBy("_slice").agg(
        F.max("_position").alias("_position")
    )
    last_rows = partitioned.join(
        broadcast(last_positions), ["_slice", "_position"]
    ).select("_slice", current.alias("_carried"))

    boundary_rows = sorted(last_rows.collect(), key=lambda row: row[0])
    carryover = [
        (next_row[0], row[1].asDict())
        for row, next_row in zip(boundary_rows, boundary_rows[1:])
    ]

    lagged = lag(current).over(Window.partitionBy("_slice").orderBy("_position"))
    previous = coalesce(lagged, "_carried").alias("previous")
    return _join_slice_values(
        partitioned, carryover, last_rows.schema, ["_slice"]
    ).select(*df.columns, previous)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Ordering, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their one-based rank in ``place``.

    Spark applies the limit in every partition before the shuffle, so no task receives a large group in full.
    """
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col("place") <= n).withColumn(
        "place", col("place").cast("long")
    )
