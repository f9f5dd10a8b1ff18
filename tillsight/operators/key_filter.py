"""A Bloom filter that drops most non-matching rows of a large table before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from tillsight.session import checkpointed

# Number of 64-bit words in the filter, which bounds the broadcast size; only non-zero words are stored.
# The false positive rate is about 0.1% at ten million keys and 9% at a hundred million.
BITMAP_WORDS = 1 << 23


class KeyFilter:
    """A Bloom filter on the key ``columns`` of ``rows``. Filtered tables need the same column names and types."""

    def __init__(self, rows: DataFrame, *columns: str) -> None:
        hash_sql = f"xxhash64({', '.join(columns)})"
        self._word = expr(f"{hash_sql} & {BITMAP_WORDS - 1}")
        self._bits = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
                for shift in (40, 46, 52)
            )
        )
        words = rows.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bits).alias("_bits")
        )
        self._words = broadcast(checkpointed(words))

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus some false positives."""
        return rows.join(self._words, self._matches(), "semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that definitely do not match, the complement of :meth:`candidates`."""
        return rows.join(self._words, self._matches(), "anti")

    def _matches(self) -> Column:
        return (self._word == col("_word")) & (
            self._bits.bitwiseAND(col("_bits")) == self._bits
        )
