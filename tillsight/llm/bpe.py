"""Byte-level BPE tokenizer with speculative encoding.

For each distinct word in a block, greedy longest-match proposes a tokenization. A vectorized check of adjacent token
pairs (:mod:`merges`) verifies most proposals; only the remaining words fall back to applying merge rules one by one.
"""

import json
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillsight.llm.batching import make_model_udf
from tillsight.llm.characters import sanitized_text
from tillsight.llm.frames import unique_column_name
from tillsight.llm.merges import INSIDE_TOKEN, MergeRules
from tillsight.llm.pretokens import pretokenize
from tillsight.llm.ragged import RaggedArray, mark_value_changes, concat_ranges
from tillsight.llm.tokenizing import TOKEN_DTYPE

# Greedy proposals are almost never correct for longer words, so those go straight to the merge rules.
LONG_WORD_THRESHOLD = 256
ENCODE_BATCH_BYTES = 2 << 20
DECODE_BATCH_TOKENS = 1 << 18

# Tokenizer files store these bytes as their Latin-1 characters and map all others to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {
    256 + index: byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, affixes, dropout or trimming"
        )


class ByteBpe:
    """A BPE tokenizer with a vocabulary covering all 256 bytes, ordered merges and special tokens matched verbatim."""

    def __init__(
        self,
        vocab: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int],
    ) -> None:
        id_to_token = {
            token_id: token
            for token, token_id in [*vocab.items(), *special_tokens.items()]
        }
        self._spellings = RaggedArray.of_bytes(
            pa.array([id_to_token.get(i) for i in range(max(id_to_token) + 1)])
        )
        self._specials = dict(special_tokens)
        self._byte_tokens = np.array([vocab[bytes([byte])] for byte in range(256)])
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        self._rules = MergeRules(*np.array(rules).T.copy(), len(self._spellings))

        # A token is reachable only if encoding its own bytes produces that token.
        first_ids = self._merge(self._spellings)[
            self._spellings.starts[list(vocab.values())]
        ]
        reachable = {
            token: int(first_id)
            for token, first_id in zip(vocab, first_ids)
            if first_id == vocab[token]
        }
        edges, node_to_token_id = {}, {}
        for token, token_id in (reachable | self._specials).items():
            node = 0
            for byte in token:
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            node_to_token_id[node] = token_id
        self._trie_edges = pd.Index(list(edges))
        self._trie_tokens = np.array(
            [node_to_token_id.get(node, INSIDE_TOKEN) for node in range(len(edges) + 1)]
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a tokenizer from a Hugging Face ``tokenizers`` JSON file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)

        def to_bytes(token: str) -> bytes:
            return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")

        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            {
                to_bytes(token): token_id
                for token, token_id in config["model"]["vocab"].items()
                if token not in added
            },
            [(to_bytes(left), to_bytes(right)) for left, right in merges],
            {token.encode(): token_id for token, token_id in added.items()},
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        text_bytes = RaggedArray.of_bytes(texts)
        words = pretokenize(text_bytes, self._specials)
        distinct = words.to_binary().dictionary_encode()
        word_tokens = self._encode_words(
            RaggedArray.of_bytes(distinct.dictionary)
        ).take(distinct.indices.to_numpy())
        return word_tokens.joined(
            np.searchsorted(words.offsets, text_bytes.offsets)
        ).to_lists()

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        id_lists = RaggedArray.of_lists(ids)
        valid_positions = np.flatnonzero(
            (id_lists.values >= 0) & (id_lists.values < len(self._spellings))
        )
        token_bytes = self._spellings.take(
            id_lists.values[valid_positions].astype(np.int64)
        )
        texts = token_bytes.joined(np.searchsorted(valid_positions, id_lists.offsets))
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        id_lists = RaggedArray.of_lists(ids)
        packed_ids = (
            RaggedArray(id_lists.values.astype(TOKEN_DTYPE), id_lists.offsets)
            .to_binary()
            .cast(pa.binary())
        )
        return pa.StructArray.from_arrays(
            [packed_ids, self.decode(ids)], ["packed_ids", "decoded"]
        )

    def propose(self, words: RaggedArray) -> np.ndarray:
        """Tokenize words by greedy longest match, returning the token id starting at each byte, or ``INSIDE_TOKEN``."""
        proposal = np.full(len(words.values), INSIDE_TOKEN)
        token_lengths = self._spellings.lengths
        is_short = words.lengths <= LONG_WORD_THRESHOLD
        starts = words.starts[is_short]
        ends = words.offsets[1:][is_short]
        while len(starts):
            origins = starts
            cursors = starts
            limits = ends
            nodes = np.zeros_like(starts)
            while len(cursors):
                nodes = (
                    self._trie_edges.get_indexer(nodes * 256 + words.values[cursors])
                    + 1
                )
                tokens = self._trie_tokens[nodes]
                proposal[origins[tokens != INSIDE_TOKEN]] = tokens[
                    tokens != INSIDE_TOKEN
                ]
                active = np.flatnonzero((nodes > 0) & (cursors + 1 < limits))
                origins = origins[active]
                cursors = cursors[active] + 1
                limits = limits[active]
                nodes = nodes[active]
            starts = starts + token_lengths[proposal[starts]]
            starts, ends = starts[starts < ends], ends[starts < ends]
        return proposal

    def refuted(self, words: RaggedArray, proposal: np.ndarray) -> np.ndarray:
        """Return the indices of words whose proposal contains an incompatible pair of adjacent tokens."""
        token_starts = np.flatnonzero(proposal != INSIDE_TOKEN)
        tokens = proposal[token_starts]
        word_indices = words.owners[token_starts]
        pairs = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        rejected = word_indices[
            pairs[~self._rules.compatible(tokens[pairs], tokens[pairs + 1])]
        ]
        return rejected[mark_value_changes(rejected)]

    def _merge(self, words: RaggedArray) -> np.ndarray:
        return self._rules.merge_short(
            RaggedArray(self._byte_tokens[words.values], words.offsets)
        )

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        tokens = self.propose(words)
        rejected = self.refuted(words, tokens)
        tokens[concat_ranges(words.starts[rejected], words.lengths[rejected])] = (
            self._merge(words.take(rejected))
        )
        for word_index in np.flatnonzero(words.lengths > LONG_WORD_THRESHOLD):
            span = slice(*words.offsets[word_index : word_index + 2])
            tokens[span] = self._rules.merge_long(self._byte_tokens[words.values[span]])
        token_starts = np.flatnonzero(tokens != INSIDE_TOKEN)
        return RaggedArray(
            tokens[token_starts].astype(np.int32),
            np.searchsorted(token_starts, words.offsets),
        )


def encode_texts(documents_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, without a shuffle.

    Null or empty text produces an empty array. Special tokens are never inserted, but any that appear literally in
    the text are encoded as their ids.
    """
    encode_udf = make_model_udf(
        documents_df.sparkSession, bpe, ByteBpe.encode, "array<int>", ENCODE_BATCH_BYTES
    )
    # Mark as nondeterministic, or Spark inlines the call into every Python UDF that uses the ids and re-encodes in each.
    return documents_df.withColumn(
        "ids", encode_udf.asNondeterministic()(sanitized_text())
    )


def decode_ids(encoded_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    decode_udf = make_model_udf(
        encoded_df.sparkSession, bpe, ByteBpe.decode, "string", DECODE_BATCH_TOKENS
    )
    return encoded_df.withColumn("decoded", decode_udf("ids"))


def round_trip_texts(documents_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Encode and decode ``text`` in one Python worker, adding ``packed_ids`` (little-endian 32-bit) and ``decoded``."""
    schema = "packed_ids binary, decoded string"
    temp_col = unique_column_name(documents_df, "trip")
    round_trip_udf = make_model_udf(
        documents_df.sparkSession, bpe, ByteBpe.round_trip, schema, ENCODE_BATCH_BYTES
    )
    result_df = documents_df.withColumn(temp_col, round_trip_udf(sanitized_text()))
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in ("packed_ids", "decoded")}
    ).drop(temp_col)
