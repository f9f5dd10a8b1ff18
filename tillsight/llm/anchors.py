"""Minimizer-based chunking, which puts identical byte windows in chunks with the same key.

A window's anchor, or minimizer, is its fixed-length substring with the smallest hash. Identical windows have identical
anchors, and adjacent windows usually share one. A chunk is a run of consecutive windows with the same anchor.
"""

from typing import NamedTuple

import numpy as np

from tillsight.llm.ragged import RaggedArray, mark_value_changes

# Number of windows hashed at a time, small enough to fit in the CPU cache.
TILE_SIZE = 1 << 14

_POSITION_MASK = np.uint64(2 * TILE_SIZE - 1)
_BYTE_HASHES = np.random.PCG64(1).random_raw(256)
_HASH_MULTIPLIERS = np.random.PCG64(2).random_raw(8) | np.uint64(1)


class AnchoredChunks(NamedTuple):
    """Per-chunk arrays: text index, first window offset, window count, anchor hash and anchor offset in the chunk."""

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    lead: np.ndarray


def anchor_length(window: int) -> int:
    """Return the largest power of two that is at most a third of the window size, with a minimum of 1."""
    return 1 << max(0, (window // 3).bit_length() - 1)


def split_into_chunks(texts: RaggedArray, window: int) -> AnchoredChunks:
    """Split texts so that each window is in exactly one chunk. A text's chunks do not depend on other texts."""
    num_windows = len(texts.values) - window + 1
    if num_windows <= 0:
        return AnchoredChunks(*[np.zeros(0, np.int64)] * 5)
    tiles = [
        _find_anchor_runs(texts.values, start, window)
        for start in range(0, num_windows, TILE_SIZE)
    ]
    run_starts, anchors, keys = map(np.concatenate, zip(*tiles, strict=True))
    is_new_anchor = mark_value_changes(anchors)
    run_starts = run_starts[is_new_anchor]
    anchors = anchors[is_new_anchor]
    keys = keys[is_new_anchor]

    text_indices = texts.owner_of(anchors)
    start = np.maximum(run_starts, texts.offsets[text_indices])
    stop = np.minimum(
        np.append(run_starts[1:], num_windows),
        texts.offsets[text_indices + 1] - window + 1,
    )
    columns = (
        text_indices,
        start - texts.offsets[text_indices],
        stop - start,
        keys.view(np.int64),
        anchors - start,
    )
    return AnchoredChunks(*(column[stop > start] for column in columns))


def _find_anchor_runs(
    data: np.ndarray, start: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first window, anchor position and anchor hash of each run in a tile, ignoring text boundaries."""
    anchor_size = anchor_length(window)
    hashes = _BYTE_HASHES.take(data[start : start + TILE_SIZE + window - 1])
    for level in range(anchor_size.bit_length() - 1):
        half = 1 << level
        hashes = hashes[:-half] * _HASH_MULTIPLIERS[level] + hashes[half:]

    # Pack the position into the low bits so that the minimum hash also identifies its first occurrence.
    min_hashes = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span, num_candidates = 1, window - anchor_size + 1
    while span < num_candidates:
        shift = min(span, num_candidates - span)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        span += shift

    run_starts = np.flatnonzero(mark_value_changes(min_hashes))
    anchors = (min_hashes[run_starts] & _POSITION_MASK).astype(np.int64)
    return start + run_starts, start + anchors, hashes[anchors]
