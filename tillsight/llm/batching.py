"""Running Arrow code in tasks, on blocks whose size does not depend on how Spark cuts its batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillsight.llm.ragged import mark_value_changes, lengths_to_offsets
from tillsight.session import distribute_package

BLOCK_BYTES = 1 << 20
# Rows that are compared with the rest of their groups in one step.
COMPARISON_BLOCK_ROWS = 128

Model = TypeVar("Model")
Batches = Iterator[pa.RecordBatch]


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive rows whose sizes add up to at most ``budget``; a larger row is a slice of its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_column(column: pa.Array, budget: int = BLOCK_BYTES) -> Iterator[slice]:
    """:func:`slices` of texts by their bytes, or of lists by their elements."""
    sizes = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return slice_by_budget(sizes.fill_null(0).to_numpy(), budget)


def make_model_udf(
    spark: SparkSession,
    model: Model,
    apply: Callable[[Model, pa.Array], pa.Array],
    returns: str,
    budget: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function that applies a broadcast ``model``, which must be of bounded size, block by block."""
    distribute_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def by_block(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [apply(shared.value, column[rows]) for rows in slice_column(column, budget)]
        )

    by_block.__name__ = apply.__name__
    return arrow_udf(by_block, returns)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], returns: str
) -> DataFrame:
    distribute_package(rows.sparkSession)
    return rows.mapInArrow(function, returns)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    returns: str,
    chunk_rows: int,
) -> DataFrame:
    """Apply ``function`` to chunks of whole groups, sorted by their non-null integer ``key``.

    Unlike ``applyInArrow`` this costs nothing per group, which matters when most groups have two or three rows.
    A chunk has at most ``chunk_rows`` rows plus one group, so the caller has to keep the groups bounded.
    """

    def by_chunk(batches: Batches) -> Batches:
        return map(function, _rebatch_by_group(batches, key, chunk_rows))

    return map_batches(
        rows.repartition(key).sortWithinPartitions(key), by_chunk, returns
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, chunk_rows: int
) -> Batches:
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count <= chunk_rows:
            continue
        rest = pa.concat_batches(held)
        while len(rest) > chunk_rows:
            keys = rest[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[chunk_rows - 1], "right"))
            if cut == len(rest):
                break
            yield rest[:cut]
            rest = rest[cut:]
        held, count = [rest], len(rest)
    if count:
        yield pa.concat_batches(held)


def find_matching_pairs(
    keys: np.ndarray, match: Callable[[slice, slice], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The row pairs ``i < j`` with the same sorted key that ``match``, a bounded portion at a time.

    ``match`` compares two slices of the rows and returns a boolean matrix.
    """
    bounds = np.append(np.flatnonzero(mark_value_changes(keys)), len(keys))
    group_ends = np.repeat(bounds[1:], np.diff(bounds))
    for start in range(0, len(keys), COMPARISON_BLOCK_ROWS):
        stop = min(len(keys), start + COMPARISON_BLOCK_ROWS)
        left, right = (
            start + at
            for at in np.nonzero(
                match(slice(start, stop), slice(start, group_ends[stop - 1]))
            )
        )
        wanted = (left < right) & (right < group_ends[left])
        yield left[wanted], right[wanted]
