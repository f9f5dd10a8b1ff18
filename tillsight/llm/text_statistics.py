"""Text statistics as built-in column expressions. Each takes at most O(n log n) time for n words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
# Non-letter characters within words, and uppercase letters.
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]+"
UPPERCASE_PATTERN = r"\p{Lu}+"
# A mid-sentence space: preceded by a lowercase or caseless letter or a comma, and followed by such a letter.
MID_SENTENCE_SPACE_PATTERN = r" (?<=[\p{Ll}\p{Lo}\p{M},] )(?=[\p{Ll}\p{Lo}])"

_POSITION_BITS = 32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda it would otherwise be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _filter_duplicate_keys(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that have the same key as an adjacent element."""

    def keep_duplicates(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, i: key(item).isin(
                key(get(items, i - 1)), key(get(items, i + 1))
            ),
        )

    return _let(sorted_array, keep_duplicates)


def count_repeated_words(words: Column, window: int = 3) -> Column:
    """Count the words covered by an n-gram of ``window`` words that occurs more than once, first occurrence included.

    Sorting integers that pack a hash and a position rules out most n-grams; the rest are compared word by word.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(window)]

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - window)
    codes = transform(
        starts,
        lambda start: shiftleft(xxhash64(*ngram_at(start)), _POSITION_BITS) + start,
    )
    candidates = _filter_duplicate_keys(
        sort_array(codes), lambda code: shiftright(code, _POSITION_BITS)
    )
    duplicates = _filter_duplicate_keys(
        sort_array(transform(candidates, decode_ngram)), lambda item: item["words"]
    )
    positions = transform(
        duplicates,
        lambda item: array(*(item["start"] + offset for offset in range(window))),
    )
    return when(
        size(words) > window, size(array_distinct(flatten(positions)))
    ).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the whole text, all 0 for a null text. Words are split on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (duplicates of an earlier line), ``n_repeat_words`` (:func:`count_repeated_words`),
    ``n_non_letters``, ``n_capitals`` and ``n_running_gaps`` (mid-sentence spaces).
    """
    text = coalesce(text, lit(""))

    def count_matching_chars(pattern: str) -> Column:
        return length(concat_ws("", regexp_extract_all(text, lit(pattern), 0)))

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matching_chars(SYMBOL_PATTERN),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": count_repeated_words(words),
            "n_non_letters": count_matching_chars(NON_LETTER_PATTERN),
            "n_capitals": count_matching_chars(UPPERCASE_PATTERN),
            "n_running_gaps": regexp_count(text, lit(MID_SENTENCE_SPACE_PATTERN)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(
        all_words,
        lambda words: _let(all_lines, lambda lines: build_stats(words, lines)),
    )
