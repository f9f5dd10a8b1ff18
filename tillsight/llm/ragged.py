"""Ragged arrays: variable-length rows stored in flat NumPy arrays, for vectorized processing of text batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_value_changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Rows cover all of ``values``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Build from the bytes of an Arrow string or binary array. Nulls become empty rows."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Build from an Arrow list array. Nulls become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def grouped(cls, values: np.ndarray, row_ids: np.ndarray, num_rows: int) -> Self:
        """Group ``values`` into rows by ``row_ids``, preserving their order within each row."""
        return cls(
            values[np.argsort(row_ids, kind="stable")],
            lengths_to_offsets(np.bincount(row_ids, minlength=num_rows)),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def __add__(self, other: Self) -> Self:
        offsets = np.concatenate([self.offsets[:-1], other.offsets + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, row_ids: np.ndarray) -> Self:
        starts = self.offsets[row_ids]
        lengths = self.offsets[row_ids + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def joined(self, row_bounds: np.ndarray) -> Self:
        """Concatenate rows ``row_bounds[i]:row_bounds[i + 1]`` into output row ``i``."""
        return RaggedArray(self.values, self.offsets[row_bounds])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each row."""
        return np.bincount(self.owners, weights, len(self)).astype(np.float64)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        byte_offsets = self.offsets * self.values.itemsize
        data = np.ascontiguousarray(self.values)
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
