"""Unicode character classification and word tokenization for batches of UTF-8 text, without decoding ASCII bytes."""

import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from tillsight.llm.ragged import RaggedArray, mark_value_changes


def sanitized_text() -> Column:
    """Return the ``text`` column as this module requires it: nulls replaced by "" and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return the class of the character each byte belongs to. ``classify`` is called once per distinct character."""
    classes = np.array(
        [classify(chr(code_point)) for code_point in range(128)] + [0] * 128, np.uint8
    )[data]
    non_ascii = np.flatnonzero(data >= 128)
    if len(non_ascii):
        encoded = data[non_ascii]
        code_points = np.frombuffer(
            encoded.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        distinct_code_points = np.flatnonzero(np.bincount(code_points))
        lookup = np.zeros(distinct_code_points[-1] + 1, np.uint8)
        lookup[distinct_code_points] = [
            classify(chr(code_point)) for code_point in distinct_code_points.tolist()
        ]
        classes[non_ascii] = lookup[code_points][np.cumsum(encoded >= 0xC0) - 1]
    return classes


def mark_run_starts(texts: RaggedArray, classes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a text or a run of the same class."""
    is_run_start = mark_value_changes(classes)
    is_run_start[texts.starts[texts.lengths > 0]] = True
    return is_run_start


@cache
def _is_letter(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _classify_letters(texts: pa.Array) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    lowered = RaggedArray.of_bytes(pc.utf8_lower(texts))
    is_letter = classify_bytes(lowered.values, _is_letter).view(bool)
    return lowered, is_letter, mark_run_starts(lowered, is_letter)


def normalize_letters(texts: pa.Array) -> RaggedArray:
    """Return the lowercased bytes of each text, with every run of non-letters collapsed to a single space."""
    lowered, is_letter, is_run_start = _classify_letters(texts)
    keep_indices = np.flatnonzero(is_letter | is_run_start)
    return RaggedArray(
        np.where(is_letter, lowered.values, ord(" "))[keep_indices],
        np.searchsorted(keep_indices, lowered.offsets),
    )


def extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all lowercased words (runs of letters) and the offsets at which each text's words start."""
    lowered, is_letter, is_run_start = _classify_letters(texts)
    letters = lowered.values[is_letter]
    words = RaggedArray(
        letters, np.append(np.flatnonzero(is_run_start[is_letter]), len(letters))
    )
    return words.to_binary(), np.searchsorted(
        np.flatnonzero(is_run_start & is_letter), lowered.offsets
    )
