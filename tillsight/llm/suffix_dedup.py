"""Exact substring deduplication using suffix arrays that are built column by column.

Building one suffix array for the whole corpus would be serial, so the corpus is split into overlapping chunks, keyed
so that equal windows are co-located (:mod:`anchors`). Each task then sorts its own collection's suffixes (:mod:`bwt`):

1. Count the keys. A chunk whose key occurs at only one position cannot share a window, so its text is not shuffled.
   Neither is the text of a later copy of a whole document.
2. Extract the remaining chunks and deduplicate them, keeping the earliest. Split oversized groups using longer keys.
3. Sort the suffixes. Adjacent suffixes with a long common prefix start with the same window; the earliest of them is
   its first occurrence.
4. Remove every byte covered by a window that is not a first occurrence.

Only first occurrences are joined back to their documents, so a passage found in every document creates no hot key.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tillsight.files import HadoopDirectory
from tillsight.llm.anchors import AnchoredChunks, anchor_length, split_into_chunks
from tillsight.llm.batching import Batches, slice_column, map_batches, map_groups
from tillsight.llm.bwt import MAX_LCP, build_suffix_array
from tillsight.llm.frames import (
    join_as_struct,
    document_key,
    unique_column_name,
    split_skewed_keys,
)
from tillsight.llm.ragged import (
    RaggedArray,
    mark_value_changes,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from tillsight.session import get_shared_dir, checkpoint_with_shuffle_cleanup

# Number of chunks per suffix array: about two million symbols.
CHUNKS_PER_COLLECTION = 20_000
# Chunks in an oversized group are split first into this many bands of windows, then into single windows.
NUM_BANDS = 6

# A run of up to 255 windows is encoded as one integer: start * base + length.
_RUN_ENCODING_BASE = 256
_RUN_SCHEMA = "ordinal long, digest long, run long"
_CHUNK_SCHEMA = (
    "ordinal long, digest long, start long, key long, lead long, bytes binary"
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 100,
    as_text: bool = True,
    max_group: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Matches may overlap,
    never cross document boundaries, and are all evaluated against the original input. Adds ``removed``, the maximal
    spans as ``start`` and ``end`` byte offsets, and ``remainder``. The remainder is the exact remaining bytes or,
    with ``as_text``, a string in which any character split by a span boundary is dropped entirely.

    A null text has no spans and an empty remainder. Null ids sort last. Different texts with the same id are ordered
    by a hash; rows with the same id and text count as one document and get the same result. Texts may be any length.
    ``max_group`` is the number of chunks per key above which a group is split; it does not affect the result.
    """
    if not 1 <= min_bytes <= MAX_LCP:
        raise ValueError(f"min_bytes must be between 1 and {MAX_LCP}")
    spark = documents.sparkSession
    ordinal, digest = document_key()
    texts = documents.select(ordinal, digest, "text").filter(
        octet_length("text") >= min_bytes
    )

    unique_runs = _find_unique_chunks(texts, min_bytes).unionByName(
        _deduplicate_texts(texts), allowMissingColumns=True
    )
    unique_runs = checkpoint_with_shuffle_cleanup(
        _collect_runs_by_document(unique_runs)
    )
    texts_with_runs = texts.join(
        unique_runs.hint("shuffle_hash"), ["ordinal", "digest"]
    )
    shared_chunks = map_batches(
        texts_with_runs,
        partial(_extract_shared_chunks, window=min_bytes),
        _CHUNK_SCHEMA,
    )

    scratch = HadoopDirectory(spark, get_shared_dir(spark)).address("")
    find_runs = partial(_find_first_occurrences, window=min_bytes, scratch=scratch)
    shared_runs = map_groups(
        _limit_group_size(shared_chunks, min_bytes, max_group),
        "key",
        find_runs,
        _RUN_SCHEMA,
        CHUNKS_PER_COLLECTION,
    )
    first_occurrences = unique_runs.union(
        _collect_runs_by_document(shared_runs)
    ).groupBy("ordinal", "digest")
    first_occurrences = checkpoint_with_shuffle_cleanup(
        first_occurrences.agg(flatten(collect_list("runs")).alias("runs"))
    )

    return_type = f"removed array<struct<start: long, end: long>>, remainder {'string' if as_text else 'binary'}"

    @arrow_udf(return_type)
    def remove_spans_udf(text: pa.Array, runs: pa.Array) -> pa.Array:
        return _remove_duplicate_spans(text, runs, min_bytes, as_text)

    temp_col = unique_column_name(documents, "originals")
    return (
        join_as_struct(
            documents,
            {"ordinal": ordinal, "digest": digest},
            first_occurrences,
            temp_col,
        )
        # Nondeterministic to block filter pushdown, which would evaluate the UDF twice, in two workers.
        .withColumn(
            temp_col,
            remove_spans_udf.asNondeterministic()("text", col(temp_col)["runs"]),
        )
        .withColumns({name: col(temp_col)[name] for name in ("removed", "remainder")})
        .drop(temp_col)
    )


def _collect_runs_by_document(runs: DataFrame) -> DataFrame:
    grouped = runs.repartition("ordinal", "digest").groupBy("ordinal", "digest")
    return grouped.agg(collect_list("run").alias("runs"))


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Return the key of the earliest document for each distinct text."""
    grouped = texts.groupBy(unhex(sha2("text", 256)))
    return grouped.agg(
        F.min("ordinal").alias("ordinal"), F.min("digest").alias("digest")
    ).select("ordinal", "digest")


def _find_unique_chunks(texts: DataFrame, window: int) -> DataFrame:
    """Return the runs of windows whose anchor is unique, ignoring the same position in later copies of the text."""

    def extract_chunk_keys(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_column(batch["text"]):
                block = batch[rows]
                chunks = split_into_chunks(RaggedArray.of_bytes(block["text"]), window)
                yield _batch_with_document_keys(
                    block,
                    chunks.owner,
                    run=chunks.start * _RUN_ENCODING_BASE + chunks.windows,
                    key=chunks.key,
                )

    position_aggs = [F.min(name).alias(name) for name in ("ordinal", "digest", "run")]
    is_unique = expr("min(digest) = max(digest) AND min(run) = max(run)").alias(
        "is_unique"
    )
    keys = (
        map_batches(texts, extract_chunk_keys, f"{_RUN_SCHEMA}, key long")
        .groupBy("key")
        .agg(is_unique, *position_aggs)
    )
    return keys.filter("is_unique").drop("key", "is_unique")


def _batch_with_document_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in ("ordinal", "digest")}
        | columns
    )


def _extract_shared_chunks(batches: Batches, window: int) -> Batches:
    """Yield the bytes of every chunk that is not among its document's unique ``runs``."""
    for batch in batches:
        for rows in slice_column(batch["text"]):
            block = batch[rows]
            texts = RaggedArray.of_bytes(block["text"])
            unique_runs = RaggedArray.of_lists(block["runs"])
            is_unique = np.zeros(len(texts.values), bool)
            is_unique[
                texts.starts[unique_runs.owners]
                + unique_runs.values // _RUN_ENCODING_BASE
            ] = True

            chunks = split_into_chunks(texts, window)
            positions = texts.starts[chunks.owner] + chunks.start
            shared_indices = np.flatnonzero(~is_unique[positions])
            for offset in range(0, len(shared_indices), CHUNKS_PER_COLLECTION):
                indices = shared_indices[offset : offset + CHUNKS_PER_COLLECTION]
                selected = AnchoredChunks(*(column[indices] for column in chunks))
                lengths = selected.windows + window - 1
                content = RaggedArray(
                    texts.values[concat_ranges(positions[indices], lengths)],
                    lengths_to_offsets(lengths),
                ).to_binary()
                yield _batch_with_document_keys(
                    block,
                    selected.owner,
                    start=selected.start,
                    key=selected.key,
                    lead=selected.lead,
                    bytes=content.cast(pa.binary()),
                )


def _limit_group_size(pieces: DataFrame, window: int, max_group: int) -> DataFrame:
    """Deduplicate and split chunks to at most ``max_group`` per key, preserving every window's first occurrence."""
    bounded_dfs = []
    pieces = _deduplicate_chunks(pieces)
    for band_size in (-(-(window - anchor_length(window) + 1) // NUM_BANDS), 1):
        pieces, oversized = split_skewed_keys(pieces, "key", max_group)
        if oversized is None:
            break
        bounded_dfs.append(pieces)
        pieces = _deduplicate_chunks(_split_into_bands(oversized, window, band_size))
    return reduce(DataFrame.unionByName, bounded_dfs, pieces).drop("lead")


def _deduplicate_chunks(pieces: DataFrame) -> DataFrame:
    """Keep the earliest of each set of identical chunks. Later copies cannot contain a first occurrence."""
    earliest = pieces.groupBy("key", "lead", "bytes").agg(
        F.min(struct("ordinal", "digest", "start")).alias("place")
    )
    return checkpoint_with_shuffle_cleanup(
        earliest.select("place.*", "key", "lead", "bytes")
    )


def _split_into_bands(pieces: DataFrame, window: int, band_size: int) -> DataFrame:
    """Split chunks into bands of ``band_size`` windows, keyed by all the bytes common to the windows in a band.

    Bands are aligned on the anchor, so equal windows still get equal keys.
    """
    lead, band_index = col("lead"), col("number")
    last_lead = lead - (length("bytes") - window)
    first = least(lead, band_index * band_size + band_size - 1)
    last = greatest(last_lead, band_index * band_size)
    shared_bytes = substring(
        "bytes", lead - band_index * band_size + 1, lit(window - band_size + 1)
    )
    band_indices = sequence(floor(last_lead / band_size), floor(lead / band_size))
    return pieces.withColumn("number", explode(band_indices)).select(
        "ordinal",
        "digest",
        (col("start") + lead - first).alias("start"),
        xxhash64(band_index, shared_bytes).alias("key"),
        first.alias("lead"),
        substring("bytes", lead - first + 1, first - last + window).alias("bytes"),
    )


def _find_first_occurrences(
    pieces: pa.RecordBatch, window: int, scratch: str
) -> pa.RecordBatch:
    """Return the runs of windows that have no earlier occurrence. ``pieces`` must contain complete key groups."""
    is_group_start = mark_value_changes(pieces["key"].to_numpy())
    is_singleton = is_group_start & np.append(is_group_start[1:], True)
    singletons = pieces.filter(is_singleton)
    candidates = pieces.filter(~is_singleton).sort_by(
        [(name, "ascending") for name in ("ordinal", "digest", "start")]
    )

    # Chunks are in corpus order, so the smallest position among matching suffixes is the first occurrence.
    strings = RaggedArray.of_bytes(candidates["bytes"])
    suffix_array, lcp = build_suffix_array(strings, scratch)
    is_first_occurrence = np.zeros(len(suffix_array), bool)
    is_first_occurrence[
        np.minimum.reduceat(suffix_array, np.flatnonzero(lcp < window))
    ] = True

    # Pad each chunk's windows with one False flag so that a run cannot extend into the next chunk.
    window_counts = strings.lengths - window + 1
    flags = RaggedArray(
        np.zeros(window_counts.sum() + len(window_counts), bool),
        lengths_to_offsets(window_counts + 1),
    )
    flags.values[concat_ranges(flags.starts, window_counts)] = is_first_occurrence[
        concat_ranges(strings.starts, window_counts)
    ]
    run_starts, run_ends = find_true_runs(flags.values)
    chunk_indices = flags.owner_of(run_starts)
    candidate_runs = (
        (
            candidates["start"].to_numpy()[chunk_indices]
            + run_starts
            - flags.starts[chunk_indices]
        )
        * _RUN_ENCODING_BASE
        + run_ends
        - run_starts
    )

    singleton_runs = (
        singletons["start"].to_numpy() * _RUN_ENCODING_BASE
        + RaggedArray.of_bytes(singletons["bytes"]).lengths
        - window
        + 1
    )
    batches = _batch_with_document_keys(
        candidates, chunk_indices, run=candidate_runs
    ), _batch_with_document_keys(
        singletons, np.arange(len(singletons)), run=singleton_runs
    )
    return pa.concat_batches(batches)


def _remove_duplicate_spans(
    texts: pa.Array, runs: pa.Array, window: int, as_text: bool
) -> pa.Array:
    removed, remainders = [], []
    for text, first_occurrences in zip(
        RaggedArray.of_bytes(texts), RaggedArray.of_lists(runs), strict=True
    ):
        spans = _find_duplicate_spans(len(text), first_occurrences, window)
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        parts = (
            text[start:end].tobytes()
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
        removed.append(spans)
        remainders.append(
            "".join(part.decode(errors="ignore") for part in parts)
            if as_text
            else b"".join(parts)
        )
    columns = pa.array(removed, pa.list_(_SPAN_TYPE)), pa.array(
        remainders, pa.string() if as_text else pa.binary()
    )
    return pa.StructArray.from_arrays(columns, ["removed", "remainder"])


def _find_duplicate_spans(
    text_length: int, first_occurrences: np.ndarray, window: int
) -> list[tuple[int, int]]:
    """Return the maximal byte spans covered by the windows in the gaps between first-occurrence runs."""
    starts, lengths = np.divmod(np.sort(first_occurrences), _RUN_ENCODING_BASE)
    gap_starts = np.concatenate([[0], starts + lengths])
    gap_ends = np.concatenate([starts, [text_length - window + 1]])
    is_nonempty = gap_ends > gap_starts
    spans = []
    for start, end in zip(
        gap_starts[is_nonempty].tolist(), gap_ends[is_nonempty].tolist(), strict=True
    ):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end + window - 1))
    return spans
