"""Batch encoding of texts to token ids, using any tokenizer file from the ``tokenizers`` library."""

from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillsight.llm.ragged import RaggedArray, lengths_to_offsets

TOKEN_DTYPE = np.dtype("<u4")
CACHE_BYTES = 48 << 20
WORDS_PER_CALL = 1000


class TextTokenizer:
    """Encodes whole texts without adding special tokens, truncating or padding. The file is read at construction."""

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> RaggedArray:
        ids = [
            self._library.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE),
            lengths_to_offsets(np.fromiter(map(len, ids), np.int64)),
        )


class CachedWordTokenizer(TextTokenizer):
    """Encodes each distinct word once. Gives identical ids for tokenizers that split on whitespace and discard it.

    Each Python worker caches the first words it sees, which include the common ones, up to ``CACHE_BYTES``.
    """

    _words = pa.array([], pa.string())
    _ids = RaggedArray(np.zeros(0, TOKEN_DTYPE), np.zeros(1, np.int64))

    def encode(self, texts: pa.Array) -> RaggedArray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids_per_word = self._recall(words.dictionary).take(words.indices.to_numpy())
        return ids_per_word.joined(
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        )

    def _recall(self, words: pa.Array) -> RaggedArray:
        """Look up the token ids of distinct words in the cache, encoding any cache misses."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._ids) + np.arange(
            len(uncached_words)
        )
        ids = self._ids + self._encode_words(uncached_words.to_pylist())
        if (
            self._words.nbytes
            + uncached_words.nbytes
            + ids.values.nbytes
            + ids.offsets.nbytes
            <= CACHE_BYTES
        ):
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> RaggedArray:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
        return RaggedArray(np.array(ids, TOKEN_DTYPE), lengths_to_offsets(lengths))
