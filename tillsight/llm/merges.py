"""Byte-pair encoding (BPE) merge rules: exact merging and a compatibility check for adjacent tokens.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text;
see Berglund and van der Merwe, "Formalizing BPE tokenization" (2023).
"""

import heapq

import numpy as np
import pandas as pd

from tillsight.llm.ragged import RaggedArray, mark_value_changes

# Sentinel for a position whose byte belongs to a token that starts earlier.
INSIDE_TOKEN = -1


class MergeRules:
    """BPE merge table. Rule ``i`` merges ``left[i]`` and ``right[i]`` into ``merged[i]``; lower ranks apply first."""

    def __init__(
        self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, vocab_size: int
    ) -> None:
        self._left = left
        self._right = right
        self._merged = merged
        self._tokens = vocab_size
        self._pairs = pd.Index(left * vocab_size + right)
        self._made_by = np.full(vocab_size, -1)
        self._made_by[merged] = ranks = np.arange(len(merged))
        max_part_rank = np.maximum(self._made_by[left], self._made_by[right])
        if (self._made_by[merged] != ranks).any() or (max_part_rank >= ranks).any():
            raise ValueError(
                "Each token must be made by one merge, which comes after the merges of its parts"
            )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the number of rules if no rule matches."""
        ranks = self._pairs.get_indexer(left * self._tokens + right)
        return np.where(ranks < 0, len(self._pairs), ranks)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the bytes of each pair of self-encoding tokens encode back to the same pair.

        Undoes the merges that built the two tokens along their shared boundary, in reverse order. A pair is
        compatible if no cross-boundary merge would have been applied before the merge that was just undone.
        """
        is_compatible = np.ones(len(left), bool)
        indices = np.arange(len(left))
        rank_limit = np.full(len(left), len(self._pairs))
        while len(indices):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[indices[crosses_boundary]] = False
            left_rank = self._made_by[left]
            right_rank = self._made_by[right]
            # Merges of equal rank are applied left to right, so the right one is undone first.
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left)
            right = np.where(undo_left, right, self._left[right_rank])
            active = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            indices = indices[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return is_compatible

    def merge_short(self, words: RaggedArray) -> np.ndarray:
        """Merge words of single-byte tokens and return the token starting at each position, or ``INSIDE_TOKEN``.

        Vectorized across words with one merge per word per iteration, so runtime is quadratic in word length.
        """
        result = np.full(len(words.values), INSIDE_TOKEN)
        tokens = words.values.copy()
        word_ids = words.owners
        positions = np.arange(len(words.values))
        while len(tokens):
            starts = np.flatnonzero(mark_value_changes(word_ids))
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[starts - 1] = len(self._pairs)
            min_rank, min_idx = np.divmod(
                np.minimum.reduceat(ranks * 2**32 + np.arange(len(tokens)), starts),
                2**32,
            )
            can_merge = min_rank < len(self._pairs)
            tokens[min_idx[can_merge]] = self._merged[min_rank[can_merge]]
            active = np.repeat(can_merge, np.diff(starts, append=len(tokens)))
            result[positions[~active]] = tokens[~active]
            active[min_idx[can_merge] + 1] = False
            tokens = tokens[active]
            word_ids = word_ids[active]
            positions = positions[active]
        return result

    def merge_long(self, word: np.ndarray) -> list[int]:
        """Like :meth:`merge_short` for one word of any length, in O(n log n) using a heap of candidate merges."""
        tokens, size = word.tolist(), len(word)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] == size or tokens[pos] == INSIDE_TOKEN:
                return None
            pair_key = tokens[pos] * self._tokens + tokens[next_pos[pos]]
            return self._pairs.get_loc(pair_key) if pair_key in self._pairs else None

        ranks = self._ranks(word[:-1], word[1:])
        heap = np.sort(
            (ranks * size + np.arange(size - 1))[ranks < len(self._pairs)]
        ).tolist()
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if get_rank(pos) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), INSIDE_TOKEN
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for start in prev_pos[pos], pos:
                if (rank := get_rank(start)) is not None:
                    heapq.heappush(heap, rank * size + start)
        return tokens
