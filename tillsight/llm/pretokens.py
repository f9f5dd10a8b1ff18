r"""Vectorized pre-tokenization: splits a batch of texts into the words that byte-level BPE encodes independently.

Equivalent to extracting special tokens first and then matching the standard GPT-2 pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Iterable
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tillsight.llm.characters import classify_bytes
from tillsight.llm.ragged import RaggedArray, mark_value_changes, concat_ranges

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_WHITESPACE_CLASS = 0


@cache
def _character_class(character: str) -> int:
    """Classify a character as letter, number, other or whitespace.

    Uses ``tokenizers`` because Python may ship a different Unicode version.
    """
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            class_id
            for class_id, probe in enumerate("a1!", 1)
            if len(split(probe + character)) == 1
        ),
        _WHITESPACE_CLASS,
    )


def _find_special_token_spans(
    texts: RaggedArray, special_tokens: Iterable[bytes]
) -> np.ndarray:
    content = texts.values.tobytes()
    present_tokens = sorted(
        (token for token in special_tokens if token in content), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    bounds = pairwise(texts.offsets.tolist()) if present_tokens else ()
    spans = [
        match.span()
        for start, stop in bounds
        for match in pattern.finditer(content, start, stop)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def pretokenize(
    texts: RaggedArray, special_tokens: Iterable[bytes] = ()
) -> RaggedArray:
    """Split the bytes of ``texts`` into one row per word or special token."""
    data = texts.values
    spans = _find_special_token_spans(texts, special_tokens)
    # Matches cannot cross a text or special token boundary. Padding keeps the contraction lookahead in bounds.
    is_boundary = np.zeros(len(data) + 3, bool)
    is_boundary[texts.offsets] = is_boundary[spans.ravel()] = True
    classes = classify_bytes(data, _character_class)
    is_start = np.append(mark_value_changes(classes), True) | is_boundary[:-2]

    # Split off the last whitespace character before a word; if it is a plain space, it becomes the word's prefix.
    is_space = classes == _WHITESPACE_CLASS
    last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-3])
    is_start[last_space[data[last_space] == ord(" ")] + 1] = False
    while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation
    is_start[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(contraction[1:], 1):
            matches = matches[
                ~is_boundary[matches + offset]
                & (data.take(matches + offset, mode="clip") == byte)
            ]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True

    is_start[concat_ranges(spans[:, 0] + 1, spans[:, 1] - spans[:, 0] - 1)] = False
    return RaggedArray(data, np.flatnonzero(is_start))
