"""Money expressions. Sums use decimals so that partition order cannot affect totals or labels."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def float_to_money(amount: Column) -> Column:
    """Cast a float to ``MONEY``, with a fast path for whole cents that avoids the cast's string conversion."""
    cents = rint(amount * 100)
    is_whole_cents = (F.abs(amount) < 1e13) & (cents / 100 == amount)
    exact_amount = cents.cast("long").cast("decimal(15,0)") * Decimal("0.01")
    return when(is_whole_cents, exact_amount.cast(MONEY)).otherwise(amount.cast(MONEY))


def to_money_total(amount: Column | str) -> Column:
    """Cast ``amount`` to ``MONEY_TOTAL``, treating null as 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL.simpleString())


def money_sum(amount: Column | str) -> Column:
    """Aggregate ``amount`` to an exact sum; 0 if there are no non-null values."""
    return to_money_total(F.sum(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in floating point, returning null if ``denominator`` is 0."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
