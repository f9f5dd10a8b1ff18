import math
import random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    generate_prose,
)
from tillsight.llm.characters import normalize_letters
from tillsight.llm.language_id import (
    STRETCH,
    LanguageModel,
    PhraseParser,
    fit_language_model,
    identify_languages,
)
from tillsight.llm.ragged import RaggedArray
from tillsight.session import create_literal_df

# The first two languages use the same letters in a different order.
LANGUAGE_SYLLABLES = {
    "aa": ("ta", "ne", "ris", "ol"),
    "bb": ("at", "en", "sir", "lo"),
    "cc": ("да", "не", "ют", "ко"),
}


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, text string, lang string")


def count_phrases(text, sample):
    count = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        count, start = count + 1, stop
    return count


def assert_phrase_counts_match(texts, sample):
    parser = PhraseParser.of(sample)
    bits = LanguageModel({"xx": parser}).code_lengths(
        RaggedArray.of_bytes(pa.array(texts))
    )
    assert bits[:, 0] / parser.bits_per_phrase == pytest.approx(
        [count_phrases(text, sample) for text in texts]
    )


@pytest.mark.parametrize("seed", range(8))
def test_automaton_matches_brute_force_longest_match(seed):
    rng = random.Random(seed)
    sample = bytes(rng.choices(b"abc"[: seed % 3 + 1], k=rng.choice([1, 40, 700])))
    texts = [
        bytes(rng.choices(b"abcd", (9, 9, 3, 1), k=size))
        for size in (0, 1, 50, STRETCH, 1500)
    ] + [sample]
    assert_phrase_counts_match(texts, sample)


def test_phrases_span_segment_boundaries():
    sample = bytes(random.Random(0).choices(b"abcd", k=4 * STRETCH))
    assert_phrase_counts_match(
        [sample, sample * 3, b"x" + sample, b"", sample[: STRETCH + 1]], sample
    )


def test_handles_periodic_texts_whose_parses_never_synchronize():
    assert_phrase_counts_match(
        [b"a" * 20_000, b"ab" * 5000, b"a" * (2 * STRETCH)], b"aaaaaaa ababababab"
    )
    assert_phrase_counts_match([b"", b""], b"a")


def test_normalize_letters_outputs_only_lowercase_letters_and_spaces():
    normalized = normalize_letters(pa.array(["Él, 42—“DA”!", "", "?x"]))
    assert [text.tobytes().decode() for text in normalized] == ["él da ", "", " x"]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_prose(seed, 60, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for seed in range(20)
    ]
    rows += [(99, generate_prose(99, 5, LANGUAGE_SYLLABLES["aa"]), "aa")] * 40 + [
        (None, None, "dd"),
        (1, "12", "dd"),
        (2, "abc", None),
    ]
    return fit_language_model(with_conflicting_columns(make_labelled_df(spark, rows)))


def test_predicts_language_of_held_out_texts(spark, model):
    cases = [
        (lang, generate_prose(seed, 12, syllables))
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for seed in range(100, 130)
    ]
    cases.append(
        (
            "bb",
            generate_prose(1, 3000, LANGUAGE_SYLLABLES["aa"])
            + generate_prose(2, 200_000, LANGUAGE_SYLLABLES["bb"]),
        )
    )
    rows = sorted(
        identify_languages(
            make_documents_df(spark, [text for _, text in cases]), model
        ).collect()
    )
    assert [row.lang_pred for row in rows] == [lang for lang, _ in cases]
    assert all(0.5 < row.score <= 1 for row in rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    assert list(model.parsers) == list(LANGUAGE_SYLLABLES)
    df = make_documents_df(
        spark, [(None, None), (1, ""), (1, ""), (2, "12 — 😀 ́"), (3, "漢")]
    )
    rows = identify_languages(with_conflicting_columns(df), model).collect()
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [
        ("und", 0)
    ] * 4 and rows[4].lang_pred in LANGUAGE_SYLLABLES
    assert_conflicting_columns_preserved(rows, replaced=["lang_pred", "score"])
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_handles_ties_and_missing_or_too_many_labels(spark):
    def fit_and_predict(rows, **options):
        model = fit_language_model(make_labelled_df(spark, rows), **options)
        return identify_languages(make_documents_df(spark, ["abc"]), model).first()[2:]

    tied_rows = [(1, "abc", "yy"), (2, "abc", "xx")]
    assert fit_and_predict(tied_rows) == ("xx", 0.5)
    assert fit_and_predict([]) == ("und", 0)
    assert math.isclose(fit_and_predict([(1, "abc " * 50_000, "xx")])[1], 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_and_predict(tied_rows, max_languages=1)
