"""Online, bounded-space bin packing of tokenized documents into training sequences.

Each task keeps a bounded number of sequences open and assigns each document by best fit. If the document fits in none
of them, the fullest sequence is emitted. Sequences still open when the task ends (leftovers) are merged with those of
other tasks, and are the only data that is shuffled.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    shiftright,
    struct,
    when,
)

from tillsight.llm.batching import Batches, slice_column, map_batches, map_groups
from tillsight.llm.characters import sanitized_text
from tillsight.llm.tokenizing import TOKEN_DTYPE, TextTokenizer
from tillsight.session import checkpoint_with_shuffle_cleanup

# A sequence id is the partition id shifted left by this many bits, plus a per-partition counter.
TASK_SHIFT = 32
# Leftover sequences are merged in pools of 2 ** POOL_SHIFT tasks.
POOL_SHIFT = 3
TOKENIZE_BATCH_BYTES = 4 << 20

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_CHUNK_SCHEMA = f"{', '.join(f'{name} long' for name in _NUMERIC_COLUMNS)}, ids binary, is_leftover boolean"
_ARROW_TYPES = dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()) | {
    "ids": pa.binary(),
    "is_leftover": pa.bool_(),
}
_get_free_space = attrgetter("room")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    ``max_padding`` trades padding against document splits: a sequence with more free space than this is filled with
    the start of a document.
    """

    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 8
    end_id: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.capacity, self.open_windows) < 1
            or min(self.max_padding, self.end_id) < 0
        ):
            raise ValueError(
                "capacity and open_windows must be positive, and max_padding and end_id not negative"
            )


class DocumentChunk(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, index: int) -> tuple[Self, Self]:
        return self._replace(ids=self.ids[:index]), self._replace(
            start=self.start + index, ids=self.ids[index:]
        )


@dataclass
class PackedSequence:
    number: int
    room: int
    pieces: list[DocumentChunk] = field(default_factory=list)

    def fill(self, chunk: DocumentChunk) -> DocumentChunk:
        """Append as much of the chunk as fits and return the remainder.

        The ids are copied so that a view does not keep a long document's whole array in memory.
        """
        head, remainder = chunk.cut(self.room)
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.room -= len(head.ids)
        return remainder


class OnlinePacker:
    """Best-fit packer over a bounded number of ``open`` sequences, kept sorted by ascending free space."""

    def __init__(self, packing: PackingConfig, first_sequence_id: int = 0) -> None:
        self.open: list[PackedSequence] = []
        self._packing = packing
        self._numbers = count(first_sequence_id)

    def place(self, chunk: DocumentChunk) -> Iterator[PackedSequence]:
        """Pack a document and yield any sequences that are closed as a result."""
        capacity = self._packing.capacity
        while size := len(chunk.ids):
            best_idx = bisect_left(self.open, size, key=_get_free_space)
            if best_idx == self._packing.open_windows and size < capacity:
                fullest = self.open.pop(0)
                if fullest.room > self._packing.max_padding:
                    chunk = fullest.fill(chunk)
                yield fullest
                continue
            seq = (
                self.open.pop(best_idx)
                if best_idx < len(self.open)
                else PackedSequence(next(self._numbers), capacity)
            )
            chunk = seq.fill(chunk)
            if seq.room:
                insort(self.open, seq, key=_get_free_space)
            else:
                yield seq


def merge_leftovers(
    sequences: Iterable[PackedSequence], max_padding: int
) -> Iterator[PackedSequence]:
    """Fill the fullest sequences from the emptiest, until at most one has more free space than ``max_padding``."""
    pending = deque(sorted(sequences, key=_get_free_space))
    while pending:
        target = pending.popleft()
        while pending and target.room > max_padding:
            source = pending[-1]
            chunk = source.pieces.pop()
            source.room += len(chunk.ids)
            if len((remainder := target.fill(chunk)).ids):
                source.fill(remainder)
            if not source.pieces:
                pending.pop()
        yield target


def _to_record_batch(
    sequences: Iterable[PackedSequence], is_leftover: bool = False
) -> pa.RecordBatch:
    rows = []
    for seq in sequences:
        offset = 0
        for doc_id, start, doc_tokens, ids in seq.pieces:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    seq.number,
                    offset,
                    ids.tobytes(),
                    is_leftover,
                )
            )
            offset += len(ids)
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_ARROW_TYPES)))


def _merge_leftover_pool(
    pieces: pa.RecordBatch, packing: PackingConfig
) -> pa.RecordBatch:
    sequences = {}
    for row in pieces.sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    ).to_pylist():
        seq = sequences.setdefault(
            row["sequence_id"], PackedSequence(row["sequence_id"], packing.capacity)
        )
        seq.fill(
            DocumentChunk(
                row["doc_id"],
                row["start"],
                row["doc_tokens"],
                np.frombuffer(row["ids"], TOKEN_DTYPE),
            )
        )
    return _to_record_batch(merge_leftovers(sequences.values(), packing.max_padding))


def pack_documents(
    documents: DataFrame,
    tokenizer: TextTokenizer,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk. Every token belongs to exactly one chunk.

    ``end_id`` is appended to each document, so null or empty text yields one token. Rows with duplicate or null ids
    are packed too. The output columns are ``doc_id``, ``start`` (within the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (within the sequence) and ``ids`` (little-endian 32-bit); other columns are dropped.

    The first pass is checkpointed so that a recomputed task cannot be inconsistent with the merged leftovers.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_partition(batches: Batches) -> Batches:
        packer = OnlinePacker(packing, TaskContext.get().partitionId() << TASK_SHIFT)
        eos = np.array([packing.end_id], TOKEN_DTYPE)
        for batch in batches:
            for rows in slice_column(batch["text"], TOKENIZE_BATCH_BYTES):
                encoded = zip(
                    batch["doc_id"][rows].to_pylist(),
                    tokenizer_bc.value.encode(batch["text"][rows]),
                    strict=True,
                )
                chunks = (
                    DocumentChunk(doc_id, 0, len(ids) + 1, np.concatenate([ids, eos]))
                    for doc_id, ids in encoded
                )
                yield _to_record_batch(
                    seq for chunk in chunks for seq in packer.place(chunk)
                )
        yield _to_record_batch(packer.open, is_leftover=True)

    packed_df = checkpoint_with_shuffle_cleanup(
        map_batches(
            documents.select("doc_id", sanitized_text()), pack_partition, _CHUNK_SCHEMA
        )
    )
    leftover_df = packed_df.filter("is_leftover").withColumn(
        "pool", shiftright("sequence_id", TASK_SHIFT + POOL_SHIFT)
    )
    merged_df = map_groups(
        leftover_df,
        "pool",
        partial(_merge_leftover_pool, packing=packing),
        _CHUNK_SCHEMA,
        chunk_rows=1,
    )
    return packed_df.filter("NOT is_leftover").union(merged_df).drop("is_leftover")


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Aggregate chunks into one row per ``sequence_id`` with ``n_tokens``, chunk ``offsets`` and token ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(
        ids,
        capacity * TOKEN_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    ids = when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids)
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )
