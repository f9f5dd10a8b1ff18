"""Column-wise suffix array construction for a collection of short strings, using sequential file I/O.

Implements Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation sequencing
datasets" (2012). The strings are scanned from their last column to their first. Each step inserts one suffix of every
string into the Burrows-Wheeler transform (BWT) of the collection and updates the longest common prefixes (LCP) of
adjacent suffixes. A step reads the previous step's file once and writes a new one; suffixes are never compared.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from tillsight.llm.ragged import RaggedArray, lengths_to_offsets

# Each file row is two bytes: the symbol preceding a suffix, and the LCP with the previous suffix, capped at this value.
MAX_LCP = 255
BLOCK_ROWS = 1 << 16

_ALPHABET = np.arange(256, dtype=np.uint8)


class _StepUpdates(NamedTuple):
    """The updates for one step: sorted indices of inserted rows, sorted indices of rows whose LCP changes, and their LCPs."""

    inserted: np.ndarray
    revised: np.ndarray
    prefixes: np.ndarray


class _InsertionPlanner:
    """Computes the next step's insert positions while the current step's file is being written.

    If suffix ``s`` is preceded by the k-th ``c`` of the BWT, then ``cs`` is the k-th suffix that starts with ``c``.
    Its LCP is one more than the minimum LCP since the previous ``c``. The same rule updates the following suffix.
    """

    def __init__(self) -> None:
        self._seen = np.zeros(256, np.int64)
        self._least_since = np.full(256, -1, np.int16)
        self._found = []

    def scan(self, symbols: np.ndarray, lcps: np.ndarray, is_new: np.ndarray) -> None:
        order = np.argsort(symbols, kind="stable")
        bounds = np.append(
            np.searchsorted(symbols, _ALPHABET, sorter=order), len(order)
        )
        counts = np.diff(bounds)
        present = counts > 0

        is_extended = is_new.take(order)
        needs_update = is_extended.copy()
        needs_update[1:] |= is_extended[:-1]
        needs_update[bounds[:-1][present]] = True
        positions = np.flatnonzero(needs_update)
        rows = order[positions]
        symbol = symbols[rows]
        rank = positions - bounds[symbol]

        lcps = np.append(lcps, np.uint8(MAX_LCP))
        min_lcp = _range_minima(
            lcps, np.where(rank == 0, 0, order[positions - 1] + 1), rows + 1
        )
        min_lcp = np.where(
            rank == 0, np.minimum(min_lcp, self._least_since[symbol]), min_lcp
        )
        self._found.append(
            (
                symbol,
                self._seen[symbol] + rank,
                np.minimum(min_lcp + 1, MAX_LCP),
                is_extended[positions],
            )
        )

        after_last = order[bounds[1:][present] - 1] + 1
        self._least_since = np.minimum(self._least_since, lcps.min())
        self._least_since[present] = _range_minima(
            lcps, after_last, np.full_like(after_last, len(order))
        )
        self._seen += counts

    def step(self, prev_num_strings: int, num_strings: int) -> _StepUpdates:
        """Return the next step's updates. Empty suffixes of newly added strings sort first, by string index."""
        symbol, rank, lcps, is_extended = map(
            np.concatenate, zip(*self._found, strict=True)
        )
        order = np.argsort(symbol, kind="stable")
        rows = (num_strings + lengths_to_offsets(self._seen)[symbol] + rank)[order]
        return _StepUpdates(
            np.concatenate(
                [np.arange(prev_num_strings, num_strings), rows[is_extended[order]]]
            ),
            rows,
            lcps[order],
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    # reduceat also reduces from each stop to the next start; reversing the order makes those ranges empty.
    bounds = np.stack([starts[::-1], stops[::-1]], axis=1).ravel()
    return np.minimum.reduceat(values, bounds)[-2::-2]


def _merge_rows(
    old: BinaryIO, new: BinaryIO, rows: int, step: _StepUpdates, symbols: np.ndarray
) -> _InsertionPlanner:
    """Stream rows from ``old`` to ``new``, applying the step's updates, and return the planner for the next step."""
    planner = _InsertionPlanner()
    for start in range(0, rows, BLOCK_ROWS):
        size = min(BLOCK_ROWS, rows - start)
        insert_slice = slice(*np.searchsorted(step.inserted, (start, start + size)))
        update_slice = slice(*np.searchsorted(step.revised, (start, start + size)))
        new_rows = step.inserted[insert_slice] - start
        is_new = np.zeros(size, bool)
        is_new[new_rows] = True

        block = np.zeros(size, "<u2")
        block[~is_new] = np.frombuffer(old.read(2 * (size - len(new_rows))), "<u2")
        fields = block.view(np.uint8).reshape(size, 2)
        fields[:, 0][new_rows] = symbols[insert_slice]
        fields[:, 1][step.revised[update_slice] - start] = step.prefixes[update_slice]
        new.write(block)
        planner.scan(block.astype(np.uint8), (block >> 8).astype(np.uint8), is_new)
    return planner


@contextmanager
def _task_temp_dir(parent: str) -> Iterator[tuple[FileSystem, str]]:
    """Create a temporary directory under the URI ``parent``, unique to this task attempt, and delete it on exit."""
    fs, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", parent))
    temp_dir = f"{path.rstrip('/')}/tillsight-bwt-{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        yield fs, temp_dir
    finally:
        fs.delete_dir(temp_dir)


def build_suffix_array(
    strings: RaggedArray, scratch: str
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array of the collection and its LCP array, capped at ``MAX_LCP``.

    A suffix is represented by its position in ``strings.values`` and ends where its string ends. Among equal suffixes,
    those of longer strings sort first. The cost is proportional to the number of symbols times the string length.
    ``scratch`` is the URI of a directory for temporary files.
    """
    if not len(strings.values):
        return np.zeros(0, np.int64), np.zeros(0, np.uint8)
    longest_first = np.argsort(-strings.lengths, kind="stable")
    starts = strings.starts[longest_first]
    lengths = strings.lengths[longest_first]

    # Start offsets of the strings that reach the current column, ordered by their most recently inserted suffix.
    active_starts = starts[lengths == lengths[0]]
    step = _StepUpdates(
        np.arange(len(active_starts)), np.zeros(0, np.int64), np.zeros(0, np.uint8)
    )
    num_rows = 0
    with _task_temp_dir(scratch) as (fs, temp_dir):
        fs.open_output_stream(f"{temp_dir}/{lengths[0] + 1}").close()
        for column in range(lengths[0], -1, -1):
            symbols = (
                strings.values[active_starts + column - 1]
                if column
                else np.zeros(len(active_starts), np.uint8)
            )
            num_rows += len(active_starts)
            input_path, output_path = f"{temp_dir}/{column + 1}", f"{temp_dir}/{column}"
            with fs.open_input_stream(input_path) as reader, fs.open_output_stream(
                output_path
            ) as writer:
                planner = _merge_rows(reader, writer, num_rows, step, symbols)
            fs.delete_file(input_path)
            if column:
                new_starts = starts[lengths == column - 1]
                step = planner.step(
                    len(active_starts), len(active_starts) + len(new_starts)
                )
                active_starts = np.concatenate(
                    [new_starts, active_starts[np.argsort(symbols, kind="stable")]]
                )
        with fs.open_input_stream(f"{temp_dir}/0") as final_reader:
            bwt, lcps = (
                np.frombuffer(final_reader.read(2 * num_rows), np.uint8)
                .reshape(num_rows, 2)
                .T
            )
    return (
        _suffix_array_from_bwt(bwt, step.inserted, active_starts),
        lcps[len(strings) :],
    )


def _suffix_array_from_bwt(
    bwt: np.ndarray, full_string_rows: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Recover the suffix array from the BWT by following the inverse LF mapping from each full string's row."""
    num_strings = len(starts)
    symbols = bwt.astype(np.uint16) + 1
    symbols[full_string_rows] = 0
    inverse_lf = np.argsort(symbols, kind="stable")

    suffix_array = np.empty(len(bwt), np.int64)
    rows, positions = full_string_rows, starts
    while len(rows):
        suffix_array[rows] = positions
        unfinished = rows >= num_strings
        rows = inverse_lf[rows[unfinished]]
        positions = positions[unfinished] + 1
    return suffix_array[num_strings:]
