"""Two interpolated Kneser-Ney bigram models, one per class, that back off to a shared distribution.

    P_c(w | v) = kept_c(v, w) + rest_c(v) * P_c(w)          discounted bigram counts of the class
    P_c(w)     = kept_c(w)    + rest_c    * P_shared(w)     discounted continuation counts of the class

Here ``kept`` is the discounted probability and ``rest`` the backoff weight. A class retains its own discounted count
of a bigram or word only if its rate differs significantly between the two classes. As in the pruning method of
Siivola, Hirsimaki and Virpioja (2007), a retained bigram adds one to its word's continuation count, and a pruned
bigram adds its full count. Continuation counts that the classes do not retain are pooled in the shared distribution.
An n-gram that is too rare to be discriminative is therefore equally likely in both classes.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

DISCOUNT = 0.75
# Critical value of the G-test at p = 0.0001.
SIGNIFICANCE_THRESHOLD = 15.1
# Topic and language vary by document, so most common words show significant but small differences between samples.
MIN_RATE_RATIO = 5


def _is_discriminative(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return whether the rates ``counts / totals`` (one row per class) pass both the G-test and the rate ratio check."""
    pooled_rate = counts.sum(axis=0) / np.maximum(totals.sum(axis=0), 1)
    g_statistic = 0
    for observed, expected in (counts, totals * pooled_rate), (
        totals - counts,
        totals * (1 - pooled_rate),
    ):
        g_statistic += 2 * (
            observed
            * np.log(
                np.divide(
                    observed, expected, np.ones(observed.shape), where=observed > 0
                )
            )
        ).sum(axis=0)
    rates = counts / np.maximum(totals, 1)
    return (g_statistic > SIGNIFICANCE_THRESHOLD) & (
        rates.max(axis=0) > MIN_RATE_RATIO * rates.min(axis=0)
    )


@dataclass(frozen=True)
class ClassBigramModel:
    """Per-class bigram model. Word ids start at 0, a bigram id is ``context * vocab_size + word``, and most arrays have a row per class."""

    pairs: np.ndarray
    kept: np.ndarray
    rest: np.ndarray
    unigrams: np.ndarray

    @classmethod
    def estimate(
        cls,
        bigrams: np.ndarray,
        bigram_counts: np.ndarray,
        context_counts: np.ndarray,
        word_counts: np.ndarray,
    ) -> Self:
        """Fit the model from counts for a sorted subset of ``bigrams`` and totals over all bigrams by context and word."""
        vocab_size = word_counts.shape[1]
        is_retained = _is_discriminative(
            bigram_counts, context_counts[:, bigrams // vocab_size]
        )
        bigrams, bigram_counts = bigrams[is_retained], bigram_counts[:, is_retained]
        contexts, words = np.divmod(bigrams, vocab_size)
        bigram_probs = np.maximum(bigram_counts - DISCOUNT, 0) / np.maximum(
            context_counts[:, contexts], 1
        )
        backoff_weights = 1 - np.stack(
            [
                np.bincount(contexts, class_probs, vocab_size)
                for class_probs in bigram_probs
            ]
        )

        continuation_counts = word_counts - [
            np.bincount(words, np.maximum(counts - 1, 0), vocab_size)
            for counts in bigram_counts
        ]
        totals = continuation_counts.sum(axis=1, keepdims=True)
        retained_counts = np.maximum(
            continuation_counts - DISCOUNT, 0
        ) * _is_discriminative(continuation_counts, totals)
        shared_counts = (continuation_counts - retained_counts).sum(axis=0) + DISCOUNT
        unigram_probs = retained_counts / np.maximum(totals, 1)
        return cls(
            bigrams,
            bigram_probs,
            backoff_weights,
            unigram_probs
            + (1 - unigram_probs.sum(axis=1, keepdims=True))
            * shared_counts
            / shared_counts.sum(),
        )

    def probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the probability of each word given its context, for each class."""
        probs = self.rest.take(contexts, axis=1) * self.unigrams.take(words, axis=1)
        if len(self.pairs):
            bigrams = contexts * self.unigrams.shape[1] + words
            positions = np.minimum(
                np.searchsorted(self.pairs, bigrams), len(self.pairs) - 1
            )
            matched = np.flatnonzero(self.pairs[positions] == bigrams)
            probs[:, matched] += self.kept[:, positions[matched]]
        return probs
