"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016): for any ``r`` bits in which two
fingerprints differ, one of ``2 ** (r + 1) - 1`` masks clears all of them, so the pair shares a bucket for that mask.
"""

from functools import cache, partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillsight.llm.batching import map_groups, find_matching_pairs, make_model_udf
from tillsight.llm.components import (
    EDGE_SCHEMA,
    find_local_roots,
    with_component_representatives,
)
from tillsight.llm.frames import (
    join_as_struct,
    document_key,
    unique_column_name,
    split_skewed_keys,
)
from tillsight.llm.ragged import RaggedArray
from tillsight.session import checkpoint_with_shuffle_cleanup

FINGERPRINT_BITS = 64
SEED = 42
CHUNK_ROWS = 200_000


def fingerprint(text: bytes, shingle: int) -> int:
    """Compute the unsigned SimHash of a text: each bit is the strict majority of that bit across the shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle`` words is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(shingle, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little"
    )


def _fingerprints(shingle: int, texts: pa.Array) -> pa.Array:
    values = [
        fingerprint(text.tobytes(), shingle) for text in RaggedArray.of_bytes(texts)
    ]
    return pa.array(np.array(values, np.uint64).view(np.int64))


def simhash(spark: SparkSession, text: Column | str, shingle: int = 3) -> Column:
    """Return the :func:`fingerprint` of a text column as a signed 64-bit integer."""
    if shingle < 1:
        raise ValueError("A shingle has at least one word")
    return make_model_udf(spark, shingle, _fingerprints, "long")(text)


@cache
def covering_masks(radius: int, known: int = 0) -> tuple[int, ...]:
    """Build masks that keep the ``known`` bits, such that any ``radius`` other bits are all cleared by some mask.

    The free bits are labelled round-robin with the non-zero binary vectors of length ``radius + 1``. A vector's mask
    keeps the bits whose label has an odd dot product with it, and some vector is orthogonal to any ``radius`` labels.
    """
    # Unit vectors sort first, so every mask keeps at least one extra bit while more than ``radius`` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not known >> bit & 1]
    labels = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    masks = (
        sum(
            1 << bit
            for bit, label in labels.items()
            if (label & vector).bit_count() % 2
        )
        for vector in vectors
    )
    return tuple(dict.fromkeys(known | mask for mask in masks))


def _refine_masks(radius: int) -> Column:
    @arrow_udf("array<long>")
    def refine_masks_udf(masks: pa.Array) -> pa.Array:
        unique_masks, inverse = np.unique(
            masks.to_numpy().view(np.uint64), return_inverse=True
        )
        families = [
            np.array(covering_masks(radius, mask), np.uint64).view(np.int64)
            for mask in unique_masks.tolist()
        ]
        return pa.array(families, pa.list_(pa.int64())).take(inverse)

    return refine_masks_udf("mask")


def _assign_buckets(nodes: DataFrame, masks: Column) -> DataFrame:
    exploded = nodes.select("node", explode(masks).alias("mask"))
    return exploded.withColumn(
        "bucket", xxhash64("mask", col("node").bitwiseAND(col("mask")))
    )


def _find_bucket_edges(members: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Return node-to-root edges with the same connected components as all within-radius pairs in these buckets."""
    fingerprints = members["node"].to_numpy()
    bits = fingerprints.view(np.uint64)
    nodes, inverse = np.unique(fingerprints, return_inverse=True)

    def is_within_radius(left_rows: slice, right_rows: slice) -> np.ndarray:
        return np.bitwise_count(bits[left_rows, None] ^ bits[right_rows]) <= radius

    pairs = find_matching_pairs(members["bucket"].to_numpy(), is_within_radius)
    parents = nodes[
        find_local_roots(
            len(nodes), ((inverse[left], inverse[right]) for left, right in pairs)
        )
    ]
    return pa.record_batch({"node": nodes, "parent": parents}).filter(nodes != parents)


def find_hamming_edges(
    nodes: DataFrame, radius: int, max_bucket: int = 1024
) -> DataFrame:
    """Return edges with the same connected components as all pairs within Hamming distance ``radius``.

    The ``node`` column holds distinct fingerprints. Members of a bucket differ only in the bits its mask clears. A
    bucket larger than ``max_bucket`` is split with new covering masks over those bits. Each round more than halves
    the free bits, until too few remain for a bucket to exceed the limit.
    """
    if radius < 0 or max_bucket < 2**radius:
        raise ValueError(
            "The radius must not be negative, and max_bucket must be at least 2 ** radius"
        )
    masks = np.array(covering_masks(radius), np.uint64).view(np.int64)
    bounded_dfs = []
    members = _assign_buckets(nodes, lit(masks.tolist()))
    while True:
        members, oversized = split_skewed_keys(members, "bucket", max_bucket)
        bounded_dfs.append(members.select("bucket", "node"))
        if oversized is None:
            break
        members = checkpoint_with_shuffle_cleanup(
            _assign_buckets(oversized, _refine_masks(radius)).distinct()
        )
    find_edges = partial(_find_bucket_edges, radius=radius)
    return map_groups(
        reduce(DataFrame.union, bounded_dfs),
        "bucket",
        find_edges,
        EDGE_SCHEMA,
        CHUNK_ROWS,
    )


def simhash_components(
    documents: DataFrame, shingle: int = 3, radius: int = 2, max_bucket: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, dropping all other columns.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint 0 and are matched like any other.
    Rows that share an id are connected only through their texts. Rows with a null id are matched too; a component
    containing only such rows has a null id.
    """
    spark = documents.sparkSession
    fingerprints = checkpoint_with_shuffle_cleanup(
        documents.select("doc_id", simhash(spark, "text", shingle).alias("node"))
    )
    nodes = checkpoint_with_shuffle_cleanup(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first"))
    )
    components = with_component_representatives(
        nodes, find_hamming_edges(nodes, radius, max_bucket)
    )
    return fingerprints.join(components, "node").selectExpr(
        "doc_id", "node AS fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 3, radius: int = 2, max_bucket: int = 1024
) -> DataFrame:
    """Keep exactly one unmodified row from each of the :func:`simhash_components`: the one with the smallest id.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of the other columns.
    """
    ordinal, digest = document_key()
    fingerprints = documents.select(
        ordinal, digest, simhash(documents.sparkSession, "text", shingle).alias("node")
    )
    nodes = checkpoint_with_shuffle_cleanup(
        fingerprints.groupBy("node").agg(
            F.min(struct("ordinal", "digest")).alias("first")
        )
    )
    components = with_component_representatives(
        nodes, find_hamming_edges(nodes, radius, max_bucket)
    )
    representatives = components.filter("first = leader").select("leader", "node")

    key_col, rank_col, match_col = (
        unique_column_name(documents, base_name)
        for base_name in ("key", "place", "found")
    )
    tiebreaker = xxhash64(to_json(struct("*").dropFields("text")))
    keyed = documents.select(
        "*", struct(ordinal, digest).alias(key_col), tiebreaker.alias(rank_col)
    )
    # Spark also applies this window limit before the shuffle, so a heavily duplicated row does not cause skew.
    deduplicated = keyed.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    ).filter(col(rank_col) == 1)
    return join_as_struct(
        deduplicated, {"leader": col(key_col)}, representatives, match_col, "semi"
    ).drop(key_col, rank_col)
