"""Near-duplicate detection for embeddings using p-stable LSH and exact cosine similarity checks.

The hash follows Datar, Immorlica, Indyk and Mirrokni, "Locality-sensitive hashing scheme based on p-stable
distributions" (2004): a unit vector is projected onto random Gaussian directions, and each projection is quantized into
cells. A bucket in a hash table is a combination of cells. Identical vectors are deduplicated and weighted by count.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import starmap
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    xxhash64,
)

from tillsight.llm.batching import map_groups, find_matching_pairs, make_model_udf
from tillsight.llm.components import find_local_roots, with_component_representatives
from tillsight.llm.ragged import RaggedArray, lengths_to_offsets
from tillsight.operators.key_filter import KeyFilter
from tillsight.session import checkpoint_with_shuffle_cleanup

CHUNK_ROWS = 4096
# Cell width, as a multiple of the distance between two unit vectors at the similarity threshold.
CELL_WIDTH_FACTOR = 4.0
# Expected number of collisions with unrelated vectors, per vector and table.
RANDOM_COLLISION_BUDGET = 0.1
# Number of projected values held in memory at a time.
CELLS_PER_STEP = 1 << 20
# Maximum number of tables checked at a time for an earlier collision of a pair.
TABLES_PER_STEP = 32
# By default a comparison pass shuffles this multiple of the distinct vector count, with a floor to justify a Spark job.
PASS_FACTOR, MIN_PASS_ROWS = 3, 200_000

_MATCH_SCHEMA = "node long, parent long, partners long"


def _collision_probability(distance: float) -> float:
    """Return the probability that one projection maps two vectors ``distance`` cell widths apart to the same cell."""
    tail = math.sqrt(2 / math.pi) * distance * (1 - math.exp(-1 / (2 * distance**2)))
    return math.erf(1 / (distance * math.sqrt(2))) - tail


def _cell_width(threshold: float) -> float:
    return CELL_WIDTH_FACTOR * math.sqrt(2 - 2 * threshold)


@dataclass(frozen=True)
class PStableLsh:
    """LSH tables in which a pair with a cosine similarity of exactly ``threshold`` collides with probability ``recall``.

    Closer pairs collide more often. More ``projections`` per table reduce random collisions but require more tables.
    """

    threshold: float
    recall: float
    projections: int
    seed: int = 42

    @classmethod
    def for_size(cls, num_vectors: int, threshold: float, recall: float) -> Self:
        """Choose the fewest projections that keep random collisions per vector from growing with ``num_vectors``."""
        random_collision_prob = _collision_probability(
            math.sqrt(2) / _cell_width(threshold)
        )
        return cls(
            threshold,
            recall,
            math.ceil(
                math.log(
                    RANDOM_COLLISION_BUDGET / max(num_vectors, 1), random_collision_prob
                )
            ),
        )

    @property
    def tables(self) -> int:
        return math.ceil(
            math.log(
                1 - self.recall,
                1 - _collision_probability(1 / CELL_WIDTH_FACTOR) ** self.projections,
            )
        )

    def passes(self, max_tables: int) -> list[range]:
        """Split the tables into the fewest evenly sized ranges of at most ``max_tables``."""
        num_passes = math.ceil(self.tables / max_tables)
        return [
            range(self.tables * i // num_passes, self.tables * (i + 1) // num_passes)
            for i in range(num_passes)
        ]

    def codes(
        self, unit_vectors: np.ndarray, tables: range | None = None
    ) -> np.ndarray:
        """Return the hash code of each unit vector in each of ``tables`` (all tables by default)."""
        tables = tables or range(self.tables)
        directions, shifts, multipliers = _generate_projections(
            self, unit_vectors.shape[1]
        )
        columns = slice(tables.start * self.projections, tables.stop * self.projections)
        batches = np.array_split(
            unit_vectors, 1 + len(unit_vectors) * len(shifts[columns]) // CELLS_PER_STEP
        )
        cell_batches = (
            np.floor(batch @ directions[:, columns] + shifts[columns]).astype(np.int64)
            for batch in batches
        )
        return np.concatenate(
            [
                cells.reshape(-1, len(tables), self.projections) @ multipliers
                for cells in cell_batches
            ]
        )


@lru_cache(maxsize=8)
def _generate_projections(
    family: PStableLsh, dimension: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([family.seed, dimension])
    num_projections = family.tables * family.projections
    directions = rng.standard_normal((dimension, num_projections)) / _cell_width(
        family.threshold
    )
    return (
        directions,
        rng.random(num_projections),
        rng.integers(2**63, size=family.projections) | 1,
    )


def _normalize_by_dimension(
    embeddings: pa.Array,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group embeddings by dimension and return each group's row indices and L2-normalized float64 vectors."""
    vectors = RaggedArray.of_lists(embeddings)
    groups = []
    for dimension in np.unique(vectors.lengths):
        rows = np.flatnonzero(vectors.lengths == dimension)
        matrix = (
            vectors.take(rows).values.reshape(len(rows), dimension).astype(np.float64)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        groups.append((rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)))
    return groups


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    tile_rows: int = 512,
    pass_tables: int = 20,
    pass_rows: int | None = None,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    The input must have ``vec_id``, ``embedding`` and ``label``. Rows with the same non-null label are linked if they
    collide in a hash table and their cosine similarity is at least ``threshold``. A pair exactly at the threshold
    collides with probability ``recall``, regardless of input size.
    ``n_links`` counts a row's direct links, ``component_id`` is the smallest id in its connected component, and
    ``kept`` flags the rows with that id. Duplicate rows link to each other. Vectors that are null, empty or zero, or
    have a null or non-finite element, are never linked, nor are vectors of different dimensions. A row with a null id
    is linked like any other but is never kept. Other input columns are dropped.

    Buckets larger than ``tile_rows`` are compared in tiles distributed across the cluster. Pairs are never shuffled.
    To limit shuffle disk usage, buckets are computed for ``pass_tables`` tables at a time, and tiles are compared in
    passes of about ``pass_rows`` vectors. These three settings do not affect the result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    if min(tile_rows, pass_tables) < 1 or (pass_rows is not None and pass_rows < 1):
        raise ValueError("tile_rows, pass_tables and pass_rows must be positive")
    embedding = col("embedding")
    is_finite = forall(
        embedding, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = (
        col("label").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    )
    input_df = embeddings.select("vec_id", "label", "embedding")

    duplicate_groups = input_df.filter(is_valid).groupBy("label", "embedding")
    distinct_df = duplicate_groups.agg(
        count("*").alias("weight"), F.min("vec_id").alias("first")
    )
    distinct_df = checkpoint_with_shuffle_cleanup(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )
    num_vectors, max_label_count = (
        distinct_df.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    )
    family = PStableLsh.for_size(max_label_count or 0, threshold, recall)
    pass_rows = pass_rows or max(PASS_FACTOR * (num_vectors or 0), MIN_PASS_ROWS)

    matches_df = _compare(
        _assign_tiles(
            _candidate_bucket_members(distinct_df, family, pass_tables), tile_rows
        ),
        distinct_df,
        family,
        pass_rows,
    )
    neighbour_counts_df = matches_df.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    join_keys = _embedding_key_columns()
    components_df = with_component_representatives(
        distinct_df.withColumns(join_keys).drop("label", "embedding"),
        matches_df.filter("parent < node"),
    )
    lookup_df = components_df.join(neighbour_counts_df, "node", "left").select(
        *join_keys, "leader", "weight", "partners"
    )

    # Invalid rows match no key in the lookup, so the left join leaves them unlinked.
    joined_df = (
        input_df.withColumns(join_keys)
        .select("vec_id", *join_keys)
        .join(lookup_df, list(join_keys), "left")
    )
    return joined_df.select(
        "vec_id",
        expr("coalesce(partners, 0) + coalesce(weight - 1, 0)").alias("n_links"),
        coalesce("leader", "vec_id").alias("component_id"),
    ).withColumn("kept", expr("coalesce(vec_id = component_id, false)"))


def _embedding_key_columns() -> dict[str, Column]:
    """Return a 128-bit join key for a label and vector. Spark's hash skips nulls, so a null flag and size are included."""
    hash_inputs = isnull("label"), array_size("embedding"), "label", "embedding"
    return {half: xxhash64(lit(half), *hash_inputs) for half in ("high", "low")}


def _candidate_bucket_members(
    classes: DataFrame, family: PStableLsh, pass_tables: int
) -> DataFrame:
    """Return checkpointed ``bucket``, ``count``, ``node`` and ``table`` rows for the vectors in candidate buckets.

    Bucket keys are computed twice rather than persisted, as the keys for all tables are larger than the vectors.
    """
    hashed_by_pass = {
        tables: _assign_lsh_buckets(classes, family, tables)
        for tables in family.passes(pass_tables)
    }
    buckets_df = _deduplicate_buckets(hashed_by_pass.values())

    def select_members(tables: range, hashed_df: DataFrame) -> DataFrame:
        pass_buckets_df = buckets_df.filter(
            col("table").between(tables[0], tables[-1])
        ).drop("table")
        return checkpoint_with_shuffle_cleanup(
            KeyFilter(pass_buckets_df, "bucket")
            .candidates(hashed_df)
            .join(pass_buckets_df, "bucket")
        )

    return reduce(DataFrame.union, starmap(select_members, hashed_by_pass.items()))


def _assign_lsh_buckets(
    classes: DataFrame, family: PStableLsh, tables: range
) -> DataFrame:
    """Return ``node``, ``table`` and ``bucket`` for every vector in each of ``tables``."""

    def hash_embeddings(family: PStableLsh, embeddings: pa.Array) -> pa.Array:
        codes = np.empty((len(embeddings), len(tables)), np.int64)
        for rows, unit_vectors in _normalize_by_dimension(embeddings):
            codes[rows] = family.codes(unit_vectors, tables)
        return RaggedArray(
            codes.ravel(), lengths_to_offsets(np.full(len(codes), len(tables)))
        ).to_lists()

    codes = make_model_udf(
        classes.sparkSession, family, hash_embeddings, "array<long>", 1 << 16
    )("embedding")
    hashed_df = classes.select(
        "node", "label", posexplode(codes).alias("place", "code")
    )
    table = col("place") + tables.start
    return hashed_df.select(
        "node", table.alias("table"), xxhash64("label", table, "code").alias("bucket")
    )


def _deduplicate_buckets(hashed_dfs: Iterable[DataFrame]) -> DataFrame:
    """Return a checkpointed ``bucket``, ``table`` and ``count`` for each distinct set of two or more bucket members.

    Near-duplicates form the same bucket in many tables, and only the first of those can yield a new pair.
    """
    first_table = F.min("table").alias("table")
    fingerprint = (
        count("*").alias("count"),
        F.min("node").alias("least"),
        bit_xor(xxhash64("node")).alias("digest"),
    )
    bucket_dfs = (
        checkpoint_with_shuffle_cleanup(
            hashed_df.groupBy("bucket")
            .agg(first_table, *fingerprint)
            .filter("count > 1")
        )
        for hashed_df in hashed_dfs
    )
    duplicate_groups = reduce(DataFrame.union, bucket_dfs).groupBy(
        "count", "least", "digest"
    )
    return checkpoint_with_shuffle_cleanup(
        duplicate_groups.agg(
            min_by("bucket", "table").alias("bucket"), first_table
        ).drop("least", "digest")
    )


def _assign_tiles(members_df: DataFrame, tile_rows: int) -> DataFrame:
    """Return ``node``, ``table``, ``tile`` and ``side`` for every tile that a bucket member belongs to.

    Each bucket is hash-partitioned into blocks. A tile is one block (side 0) or a pair of blocks (sides 1 and -1).
    """
    num_blocks = ceil(col("count") / tile_rows)
    block = pmod(xxhash64("node"), num_blocks)
    other_block = col("other")
    exploded_df = members_df.withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    )
    tile = xxhash64("bucket", least(block, other_block), greatest(block, other_block))
    return exploded_df.select(
        "node",
        "table",
        tile.alias("tile"),
        signum(block - other_block).cast("int").alias("side"),
    )


def _compare(
    tiles: DataFrame, classes: DataFrame, family: PStableLsh, pass_rows: int
) -> DataFrame:
    """Run :func:`_compare_in_tiles` on all tiles, checkpointing each pass before the next one starts."""
    vectors_df = classes.select("node", "weight", "embedding")
    compare_fn = partial(_compare_in_tiles, family=family)
    num_passes = max(1, math.ceil(tiles.count() / pass_rows))
    pass_dfs = (
        tiles.filter(pmod("tile", lit(num_passes)) == i).join(vectors_df, "node")
        for i in range(num_passes)
    )
    return reduce(
        DataFrame.union,
        (
            checkpoint_with_shuffle_cleanup(
                map_groups(pass_df, "tile", compare_fn, _MATCH_SCHEMA, CHUNK_ROWS)
            )
            for pass_df in pass_dfs
        ),
    )


def _compare_in_tiles(members: pa.RecordBatch, family: PStableLsh) -> pa.RecordBatch:
    """Return, for each linked node, the total weight of its neighbours in these tiles and its local component root.

    A pair is counted only in the first table where it collides, so weights can be summed across tiles. That check
    needs the hash codes for all tables, which are computed only for vectors that have a match.
    """
    tile, table, side, weight = (
        members[name].to_numpy() for name in ("tile", "table", "side", "weight")
    )
    nodes, node_index = np.unique(members["node"].to_numpy(), return_inverse=True)
    neighbour_weights = np.zeros(len(nodes), np.int64)

    def generate_edges(
        rows: np.ndarray, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        codes = np.empty((len(rows), family.tables), np.int64)
        is_hashed = np.zeros(len(rows), bool)
        sides = side[rows]

        def is_match(left_slice: slice, right_slice: slice) -> np.ndarray:
            return (
                unit_vectors[left_slice] @ unit_vectors[right_slice].T
                >= family.threshold
            ) & (sides[left_slice, None] == -sides[right_slice])

        for left, right in find_matching_pairs(tile[rows], is_match):
            unhashed = np.union1d(left[~is_hashed[left]], right[~is_hashed[right]])
            codes[unhashed], is_hashed[unhashed] = (
                family.codes(unit_vectors[unhashed]),
                True,
            )
            left, right = (
                rows[endpoints]
                for endpoints in _filter_first_collisions(
                    left, right, table[rows[left]], codes
                )
            )
            np.add.at(neighbour_weights, node_index[left], weight[right])
            np.add.at(neighbour_weights, node_index[right], weight[left])
            yield node_index[left], node_index[right]

    edge_batches = (
        batch
        for group in _normalize_by_dimension(members["embedding"])
        for batch in generate_edges(*group)
    )
    parents = nodes[find_local_roots(len(nodes), edge_batches)]
    return pa.record_batch(
        {"node": nodes, "parent": parents, "partners": neighbour_weights}
    ).filter(neighbour_weights > 0)


def _filter_first_collisions(
    left: np.ndarray, right: np.ndarray, tables: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the pairs that do not collide in any table before the one they were found in.

    Very similar pairs are filtered out in the first few tables, so the batch size starts small and grows.
    """
    table_ids, start = np.arange(codes.shape[1]), 0
    while len(tables) and start < tables.max():
        batch = slice(start, start + min(start + 1, TABLES_PER_STEP))
        no_collision = ~(
            (codes[left, batch] == codes[right, batch])
            & (table_ids[batch] < tables[:, None])
        ).any(axis=1)
        left = left[no_collision]
        right = right[no_collision]
        tables = tables[no_collision]
        start = batch.stop
    return left, right
