"""Exact percentiles for datasets of any size.

Spark's built-in ``percentile`` collects every distinct value in one task, and ``percentile_approx`` would move
customers between segments. This module finds the two values around each percentile in a few histogram passes.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from decimal import Context, Decimal, localcontext
from itertools import accumulate

from pyspark.sql import DataFrame

from tillsight.operators.histogram import Bucket, Histogram, Number

QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float] = QUARTILES,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> dict[tuple, list[Number]]:
    """Return exact percentiles of a non-negative column, keyed by the values of the low-cardinality ``by`` columns.

    For N ascending values indexed from 0, percentile p is at position (N - 1) * p, with linear interpolation.
    """
    return Histogram(df, value_col, by, weight).resolve(
        lambda buckets: quantiles_from_histogram(buckets, probabilities)
    )


def quantiles_from_histogram(
    buckets: list[Bucket], probabilities: Sequence[float]
) -> tuple[list[Number], set[Bucket]]:
    """Return percentile estimates from a histogram, and the buckets that must be split to make them exact."""
    cumulative_counts = list(accumulate(bucket.size for bucket in buckets))
    to_split = set()

    def value_at(rank: int) -> Number:
        index = bisect_right(cumulative_counts, rank)
        bucket = buckets[index]
        if rank == cumulative_counts[index] - 1:
            return bucket.high
        if rank != cumulative_counts[index] - bucket.size and bucket.low != bucket.high:
            to_split.add(bucket)
        return bucket.low

    quantiles = []
    for probability in probabilities:
        position = (cumulative_counts[-1] - 1) * Decimal(str(probability))
        quantiles.append(
            _interpolate(
                value_at(math.floor(position)),
                value_at(math.ceil(position)),
                position % 1,
            )
        )
    return quantiles, to_split


def _interpolate(lower: Number, upper: Number, fraction: Decimal) -> Number:
    with localcontext(Context(prec=38)):
        return lower + (upper - lower) * (
            float(fraction) if isinstance(lower, float) else fraction
        )
