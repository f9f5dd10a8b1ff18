import random
import re
from collections import Counter

import pytest

from tests.llm.brute_force import text_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
)
from tillsight.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tillsight.llm.quality_rules import apply_quality_rules


def test_counts_and_base_rules_match_brute_force(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "c\n", "ab\t"], k=rng.randint(0, 70)))
        for _ in range(150)
    ]
    half_repeated_texts = [
        f"{generate_prose(1, 12)} {generate_prose(2, 25)} {generate_prose(1, 12)}{suffix}"
        for suffix in ("", " x")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *half_repeated_texts,
        generate_prose(3, 150_000),
        "again " * 200_000,
        "x" * 2_000_000,
    ]
    rows = apply_quality_rules(
        make_documents_df(spark, texts), carry=["doc_id"]
    ).collect()

    assert len(rows) == len(texts)
    for row in rows:
        actual = row.statistics
        expected = text_counts(texts[row.doc_id])
        assert (
            actual.n_words,
            actual.word_chars,
            actual.n_symbols,
            actual.n_dup_lines,
            actual.n_repeat_words,
        ) == expected
        assert row.base_failed == (
            expected[0] < 50 or 100 * expected[4] > 50 * expected[0]
        )
        assert not (row.kept and row.base_failed)


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(2)
    accuracies = (0.95, 0.85, 0.7, 0.6, 0.9)

    def sample_votes():
        true_label = GOOD if rng.random() < 0.75 else BAD
        return tuple(
            (
                ABSTAIN
                if rng.random() < 0.3
                else true_label if rng.random() < p else -true_label
            )
            for p in accuracies
        )

    model = fit_label_model(
        Counter(sample_votes() for _ in range(40_000)), len(accuracies)
    )
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.75, *accuracies), abs=0.015
    )
    assert model.posterior((GOOD, ABSTAIN, BAD, BAD, ABSTAIN)) > 0.5


def test_rejects_low_quality_text_but_tolerates_single_bad_vote(spark, spark_events):
    text_with_repeated_lines = f"{generate_prose(0, 200)}\nla\nla\nla"
    texts = [
        text_with_repeated_lines,
        *(generate_prose(seed, 80) for seed in range(1, 80)),
        *(generate_low_quality_text(seed, 80) for seed in range(20)),
    ]
    rows = sorted(apply_quality_rules(make_documents_df(spark, texts)).collect())
    assert [row.kept for row in rows] == [True] * 80 + [False] * 20
    assert rows[0].votes.repeated_lines == BAD
    for execution in spark_events("SQLExecutionStart"):
        assert not re.search(
            "Python|Pandas|Arrow", execution["physicalPlanDescription"]
        )


def test_keeps_all_rows_of_clean_corpus(spark):
    assert (
        apply_quality_rules(
            make_documents_df(spark, [generate_prose(seed, 60) for seed in range(200)])
        )
        .where("NOT kept")
        .isEmpty()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    clean_text = generate_prose(1, 60)
    rows = apply_quality_rules(
        with_conflicting_columns(
            make_documents_df(
                spark, [(1, clean_text), (1, clean_text), (None, clean_text), (1, None)]
            )
        )
    ).collect()
    assert Counter((row.doc_id, row.kept) for row in rows) == {
        (1, True): 2,
        (None, True): 1,
        (1, False): 1,
    }
    assert_conflicting_columns_preserved(rows, replaced=["kept", "votes"])
    assert (
        apply_quality_rules(make_documents_df(spark, [])).select("kept").collect() == []
    )
