"""Language identification by cross-parsing.

Following Ziv and Merhav, "A measure of relative entropy between individual sequences" (1993), a text is greedily split
into the longest phrases that occur in a language sample. The phrase count times the logarithm of the sample length
estimates the bits needed to encode the text in that language. The language with the shortest code length is predicted.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, left, lit, octet_length, xxhash64

from tillsight.llm.batching import make_model_udf
from tillsight.llm.characters import normalize_letters, sanitized_text
from tillsight.llm.frames import unique_column_name
from tillsight.llm.ragged import RaggedArray, concat_ranges
from tillsight.operators.ordering import top_n_per_group

UNDETERMINED = "und"
# Texts are parsed in parallel segments of STRETCH bytes. Each start state is guessed from the preceding RUN_UP bytes.
STRETCH, RUN_UP = 512, 64


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return the transitions of the suffix automaton that, from state 0, accepts exactly the substrings of ``sample``."""
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_link[state]
    return transitions


class TextSegments:
    """Texts split into ordered segments. ``columns[t]`` holds byte ``t`` of each segment that has one, longest first."""

    def __init__(self, texts: RaggedArray) -> None:
        segments_per_text = -(-texts.lengths // STRETCH)
        segment_indices = concat_ranges(
            np.zeros_like(segments_per_text), segments_per_text
        )
        self.owners = np.repeat(np.arange(len(texts)), segments_per_text)
        self.continues = segment_indices > 0
        starts = texts.starts[self.owners] + STRETCH * segment_indices
        lengths = np.minimum(STRETCH, texts.offsets[self.owners + 1] - starts)
        self._values = texts.values
        self._starts = starts
        self._stops = starts + lengths

        self.longest_first = np.argsort(-lengths, kind="stable")
        column_sizes = np.searchsorted(
            -lengths[self.longest_first], -np.arange(lengths.max(initial=0))
        )
        sorted_starts = starts[self.longest_first]
        continuation_starts = starts[self.continues]
        self.columns = [
            texts.values.take(sorted_starts[:count] + offset)
            for offset, count in enumerate(column_sizes)
        ]
        self.run_ups = [
            texts.values.take(continuation_starts + offset)
            for offset in range(-RUN_UP, 0)
        ]

    def __len__(self) -> int:
        return len(self.owners)

    def __getitem__(self, index: int) -> np.ndarray:
        return self._values[self._starts[index] : self._stops[index]]


@dataclass(frozen=True)
class PhraseParser:
    """A suffix automaton stored as a flat transition table. A byte that cannot extend the phrase starts a new one.

    A state is the offset of its row. The first rows, one per symbol, represent a phrase that has just started.
    """

    symbols: np.ndarray
    table: np.ndarray
    width: int
    bits_per_phrase: float

    @classmethod
    def of(cls, sample: bytes) -> Self:
        alphabet = sorted(set(sample))
        symbols = np.zeros(256, np.uint8)
        width = len(alphabet) + 1
        symbols[alphabet] = np.arange(1, width)

        transitions = build_suffix_automaton(sample)
        edges = [
            (state, *transition)
            for state, outgoing in enumerate(transitions)
            for transition in outgoing.items()
        ]
        state, byte, target = np.array(edges, np.int32).reshape(-1, 3).T
        table = np.tile(np.arange(width, dtype=np.int32), (width + len(transitions), 1))
        table[width + state, symbols[byte]] = width + target
        table[1:width] = table[table[width, 1:]]
        return cls(
            symbols, (table * width).ravel(), width, float(np.log2(len(sample) + 256))
        )

    def phrases(self, segments: TextSegments) -> np.ndarray:
        """Count the phrases that start in each segment, exactly matching a sequential parse of the whole text.

        Parses from different offsets synchronize quickly, so a short warm-up almost always finds a segment's start
        state. If the previous segment ends in a different state, the segment is reparsed from that state.
        """
        start_states, end_states, counts = np.zeros((3, len(segments)), np.int32)
        is_continuation = segments.continues
        order = segments.longest_first
        start_states[is_continuation], _ = self._read_columns(
            start_states[is_continuation], segments.run_ups
        )
        end_states[order], counts[order] = self._read_columns(
            start_states[order], segments.columns
        )
        for i in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ).tolist():
            while (
                i < len(segments)
                and is_continuation[i]
                and start_states[i] != end_states[i - 1]
            ):
                start_states[i] = end_states[i - 1]
                end_states[i], counts[i] = self._read_one(
                    int(start_states[i]), segments[i]
                )
                i += 1
        return counts

    def _read_columns(
        self, states: np.ndarray, columns: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        states, counts = states.copy(), np.zeros(len(states), np.int32)
        for column in columns:
            active_states = states[: len(column)]
            active_states[:] = self.table.take(
                active_states + self.symbols.take(column)
            )
            counts[: len(column)] += active_states < self.width**2
        return states, counts

    def _read_one(self, state: int, segment: np.ndarray) -> tuple[int, int]:
        table = memoryview(self.table)
        phrase_start_limit = self.width**2
        count = 0
        for symbol in self.symbols.take(segment).tobytes():
            state = table[state + symbol]
            count += state < phrase_start_limit
        return state, count


@dataclass(frozen=True)
class LanguageModel:
    parsers: Mapping[str, PhraseParser]

    def code_lengths(self, texts: RaggedArray) -> np.ndarray:
        """Return the estimated code length in bits of each text (rows) under each language (columns)."""
        segments = TextSegments(texts)

        def estimate_bits(parser: PhraseParser) -> np.ndarray:
            return parser.bits_per_phrase * np.bincount(
                segments.owners, parser.phrases(segments), len(texts)
            )

        return np.stack(
            [estimate_bits(parser) for parser in self.parsers.values()], axis=1
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        languages = np.array([*self.parsers, UNDETERMINED], object)
        predictions = np.full(len(texts), len(self.parsers))
        scores = np.zeros(len(texts))
        if self.parsers:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            bits = self.code_lengths(normalize_letters(texts))[has_letters]
            # The estimate has about one phrase of noise, so measure the margin in phrases rather than bits.
            mean_bits_per_phrase = np.mean(
                [parser.bits_per_phrase for parser in self.parsers.values()]
            )
            predictions[has_letters] = bits.argmin(axis=1)
            scores[has_letters] = 1 / np.exp(
                (bits.min(axis=1, keepdims=True) - bits) / mean_bits_per_phrase
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(languages[predictions], pa.string()), scores],
            ["lang_pred", "score"],
        )


def fit_language_model(
    labelled_df: DataFrame,
    sample_bytes: int = 32_768,
    sample_rows: int = 200,
    max_languages: int = 64,
) -> LanguageModel:
    """Build one parser per ``lang`` from at most ``sample_rows`` texts and ``sample_bytes`` of normalized text.

    Texts are sampled by hash, short ones first so that the sample covers many authors, and then deduplicated. Rows
    with a null language or no letters are ignored. Each parser uses about 400 bytes per sample byte and is broadcast,
    so more than ``max_languages`` languages raise a ``ValueError``.
    """
    valid_df = (
        labelled_df.select("doc_id", "lang", sanitized_text())
        .dropna(subset="lang")
        .filter(col("text").rlike(r"\p{L}"))
    )
    candidates_df = valid_df.select(
        "lang",
        (octet_length("text") > sample_bytes // 16).alias("is_long"),
        xxhash64("doc_id", "text").alias("draw"),
        left("text", lit(sample_bytes)).alias("text"),
    )
    sampled_df = top_n_per_group(
        candidates_df, ["lang"], ["is_long", "draw"], sample_rows
    ).orderBy("lang", "place")
    texts_by_lang = defaultdict(dict)
    for row in sampled_df.limit(max_languages * sample_rows + 1).collect():
        texts_by_lang[row.lang][row.text] = None
    if len(texts_by_lang) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")

    samples = normalize_letters(
        pa.array([" ".join(texts) for texts in texts_by_lang.values()], pa.string())
    )
    parsers = (PhraseParser.of(sample[:sample_bytes].tobytes()) for sample in samples)
    return LanguageModel(dict(zip(texts_by_lang, parsers, strict=True)))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a confidence ``score`` from 0 to 1, computed from the full text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically by language.
    """
    identify_udf = make_model_udf(
        documents.sparkSession,
        model,
        LanguageModel.identify,
        "lang_pred string, score double",
    )
    temp_col = unique_column_name(documents, "language")
    predictions_df = documents.withColumn(temp_col, identify_udf(sanitized_text()))
    return predictions_df.withColumns(
        {name: col(temp_col)[name] for name in ("lang_pred", "score")}
    ).drop(temp_col)
