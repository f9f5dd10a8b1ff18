"""An adaptively refined histogram for computing exact statistics of a column without sorting it.

Exact percentiles and one-dimensional k-means need high resolution only near a few points of a distribution.
The first aggregation counts the values in coarse logarithmic bands; each later pass splits only the buckets
that are still too coarse for the query. The size of the histogram depends on the range of the values rather
than the row count, every pass uses map-side aggregation, and duplicate values add no overhead.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from decimal import Decimal
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, floor, lit, log2
from pyspark.sql.types import StructType

from tillsight.session import create_literal_df

Answer = TypeVar("Answer")
Number = int | float | Decimal

BANDS_PER_DOUBLING = 32
# Target number of new buckets per pass, divided among the buckets being split. Each gets at least MIN_SPLIT.
BUCKETS_PER_PASS = 2048
MIN_SPLIT = 16
# Sum in fixed point because, unlike floating point, the result does not depend on row order.
SUM_TYPE = "decimal(38,10)"


class Bucket(NamedTuple):
    """The values from ``low`` to ``high`` inclusive. Both bounds occur in the data."""

    low: Number
    high: Number
    size: int
    total: Decimal | None
    band: int

    @property
    def mean(self) -> float:
        return min(
            max(float(self.total / self.size), float(self.low)), float(self.high)
        )


class Histogram:
    """The distribution of the non-negative column ``value_col`` for each group of the ``by`` columns.

    ``rows`` is scanned once per pass, so it should be materialized. ``by`` must be low-cardinality and non-null.
    ``weight`` names a column of frequency weights. Bucket means are available only when ``with_sums``
    is set.
    """

    def __init__(
        self,
        rows: DataFrame,
        value_col: str,
        by: Sequence[str] = (),
        weight: str | None = None,
        with_sums: bool = False,
    ) -> None:
        self._by = list(by)
        self._with_sums = with_sums
        self._values = rows.dropna(subset=value_col).select(
            *by,
            floor(log2(col(value_col).cast("double") + 1) * BANDS_PER_DOUBLING).alias(
                "band"
            ),
            col(value_col).alias("value"),
            (col(weight) if weight else lit(1)).alias("weight"),
        )
        self._buckets = self._count(self._values)

    def resolve(
        self, query: Callable[[list[Bucket]], tuple[Answer, Collection[Bucket]]]
    ) -> dict[tuple, Answer]:
        """Return the result of ``query`` for every non-empty group, refining the histogram as needed.

        ``query`` takes a group's buckets in ascending order and returns its current estimate and the buckets
        that were too coarse. Those are split and the query is rerun until it reports none.
        """
        while True:
            results = {
                group: query(sorted(buckets))
                for group, buckets in self._buckets.items()
            }
            to_split = {
                (group, bucket)
                for group, (_, buckets) in results.items()
                for bucket in buckets
            }
            if not to_split:
                return {group: result for group, (result, _) in results.items()}
            self._split(to_split)

    def _split(self, to_split: Collection[tuple[tuple, Bucket]]) -> None:
        """Split buckets in one pass. There are only a few per cut point, so their ranges are safe to broadcast."""
        schema = self._values.schema
        keys = [*self._by, "band"]
        value_type = schema["value"].dataType
        ranges = create_literal_df(
            self._values.sparkSession,
            [
                (*group, bucket.band, bucket.low, bucket.high)
                for group, bucket in to_split
            ],
            StructType([schema[key] for key in keys])
            .add("low", value_type)
            .add("high", value_type),
        )
        num_splits = max(MIN_SPLIT, BUCKETS_PER_PASS // len(to_split))
        in_range = (
            self._values.join(broadcast(ranges), keys)
            .filter("value BETWEEN low AND high")
            .withColumn(
                "piece",
                expr(f"floor(double(value - low) / double(high - low) * {num_splits})"),
            )
        )
        for group, bucket in to_split:
            self._buckets[group].remove(bucket)
        for group, buckets in self._count(in_range, "low", "piece").items():
            self._buckets[group] |= buckets

    def _count(self, values: DataFrame, *extra_keys: str) -> dict[tuple, set[Bucket]]:
        total = (
            F.sum((col("value") * col("weight")).cast(SUM_TYPE))
            if self._with_sums
            else lit(None)
        )
        bucket_stats = values.groupBy(*self._by, "band", *extra_keys).agg(
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            F.sum("weight").alias("size"),
            total.alias("total"),
        )
        buckets = defaultdict(set)
        for row in bucket_stats.select(
            *self._by, "least", "greatest", "size", "total", "band"
        ).collect():
            buckets[row[: len(self._by)]].add(Bucket(*row[len(self._by) :]))
        return buckets
