"""Quality filtering by weak supervision: rules vote or abstain, and a learned model weighs their votes.

A document no longer has to pass every rule. All work on documents is done by built-in functions; only the counts
of the vote patterns, at most three to the power of the number of rules, are collected.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct, try_divide, when

from tillsight.llm.frames import unique_column_name
from tillsight.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tillsight.llm.text_statistics import text_statistics
from tillsight.session import checkpointed

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_RULES = 12

QualityRule = Callable[[Column], Column]


def make_ratio_rule(
    part: str,
    whole: str,
    bad: Callable[[Column], Column],
    good: Callable[[Column], Column] | None = None,
) -> QualityRule:
    """A rule on the ratio of two of the text statistics. It abstains if neither test holds or there is no ratio."""

    def vote(statistics: Column) -> Column:
        ratio = try_divide(statistics[part], statistics[whole])
        verdict = when(bad(ratio), BAD)
        return (verdict.when(good(ratio), GOOD) if good else verdict).otherwise(ABSTAIN)

    return vote


# A rule votes for a document only on a sign of prose; the mere absence of one defect is no such sign.
QUALITY_RULES: Mapping[str, QualityRule] = {
    "symbols": make_ratio_rule(
        "n_symbols", "n_words", bad=lambda x: x > 0.1, good=lambda x: x < 0.02
    ),
    "letters": make_ratio_rule(
        "n_non_letters", "word_chars", bad=lambda x: x > 0.25, good=lambda x: x < 0.08
    ),
    "sentences": make_ratio_rule(
        "n_running_gaps", "n_words", bad=lambda x: x < 0.25, good=lambda x: x > 0.5
    ),
    "word_length": make_ratio_rule(
        "word_chars", "n_words", bad=lambda x: ~x.between(3, 10)
    ),
    "shouting": make_ratio_rule("n_capitals", "word_chars", bad=lambda x: x > 0.3),
    "repeated_lines": make_ratio_rule("n_dup_lines", "n_lines", bad=lambda x: x > 0.3),
    "repeated_phrases": make_ratio_rule(
        "n_repeat_words", "n_words", bad=lambda x: x > 0.3
    ),
}


def apply_quality_rules(
    documents: DataFrame,
    rules: Mapping[str, QualityRule] = QUALITY_RULES,
    threshold: float = 0.5,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Let the rules vote on every document, learn their accuracies from all votes, and decide.

    Adds ``statistics`` (see :func:`text_statistics`), ``votes`` (a struct of 1, 0 or -1 per rule), ``p_good``,
    ``base_failed`` (under ``MIN_WORDS`` words, or mostly repeated ones) and ``kept``: not ``base_failed``, and
    ``p_good`` at least ``threshold``. Null and empty texts have no words and so fail; repeated rows vote again.

    The rows are stored between counting and deciding, so that each text is measured once. ``carry`` names the input
    columns to store and return, by default all.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"There must be between 1 and {MAX_RULES} rules")
    work = unique_column_name(documents, "measured")
    statistics = col(work)
    measured = checkpointed(
        documents.select(*(carry or ["*"]), text_statistics(col("text")).alias(work))
    )

    votes = {name: rule(statistics) for name, rule in rules.items()}
    ballot = array(*votes.values())
    patterns = (
        measured.select(ballot.alias("ballot")).groupBy("ballot").count().collect()
    )
    p_good = fit_label_model(
        {tuple(cast): count for cast, count in patterns}, len(rules)
    ).posterior_column(ballot)

    words = statistics["n_words"]
    base_failed = (words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * words
    )
    results = {
        "statistics": statistics,
        "votes": struct(*(vote.alias(name) for name, vote in votes.items())),
        "p_good": p_good,
        "base_failed": base_failed,
        "kept": ~base_failed & (p_good >= threshold),
    }
    return measured.withColumns(results).drop(work)
