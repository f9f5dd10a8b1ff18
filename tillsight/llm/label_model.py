"""A weak-supervision label model: how far to trust each rule, learned from their agreement alone.

A document is good or bad, unseen. Each rule abstains, or votes and is then right with its own accuracy, independently
of the others. Expectation-maximisation needs only the number of documents with each pattern of votes.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp

GOOD, ABSTAIN, BAD = 1, 0, -1

# Every estimate starts from this many imaginary documents, which keeps it off 0 and 1 on a small corpus.
PRIOR_DOCUMENTS = 10
PRIOR_ACCURACY = 0.8
PRIOR_GOOD_SHARE = 0.5
TOLERANCE = 1e-7
MAX_ITERATIONS = 100_000


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: tuple[float, ...]

    def _evidence(self, votes: Sequence[int] | Column) -> float | Column:
        weighted = (
            votes[rule] * _log_odds(accuracy)
            for rule, accuracy in enumerate(self.accuracies)
        )
        return sum(weighted, _log_odds(self.good_share))

    def posterior(self, votes: Sequence[int]) -> float:
        """The probability that a document with these votes is good."""
        return (1 + math.tanh(self._evidence(votes) / 2)) / 2

    def posterior_column(self, votes: Column) -> Column:
        """:meth:`posterior` of an array column."""
        return 1 / (1 + exp(-self._evidence(votes)))


def fit_label_model(patterns: Mapping[tuple[int, ...], int], rules: int) -> LabelModel:
    """Estimate the accuracies from the counts of vote patterns. No rule is taken to be worse than chance."""
    model = LabelModel(PRIOR_GOOD_SHARE, (PRIOR_ACCURACY,) * rules)
    for _ in range(MAX_ITERATIONS):
        before, model = model, _em_step(model, patterns)
        if (
            math.dist(
                (before.good_share, *before.accuracies),
                (model.good_share, *model.accuracies),
            )
            < TOLERANCE
        ):
            return model
    raise ArithmeticError(
        f"The accuracies of the rules did not settle in {MAX_ITERATIONS} passes"
    )


def _em_step(model: LabelModel, patterns: Mapping[tuple[int, ...], int]) -> LabelModel:
    good = PRIOR_GOOD_SHARE * PRIOR_DOCUMENTS
    documents = PRIOR_DOCUMENTS
    right = [PRIOR_ACCURACY * PRIOR_DOCUMENTS] * len(model.accuracies)
    cast = [PRIOR_DOCUMENTS] * len(model.accuracies)
    for votes, count in sorted(patterns.items()):
        posterior = model.posterior(votes)
        good += count * posterior
        documents += count
        for rule, vote in enumerate(votes):
            if vote != ABSTAIN:
                right[rule] += count * (posterior if vote == GOOD else 1 - posterior)
                cast[rule] += count
    return LabelModel(
        good / documents,
        tuple(max(0.5, hits / votes) for hits, votes in zip(right, cast, strict=True)),
    )
