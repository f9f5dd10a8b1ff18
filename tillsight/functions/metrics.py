"""Derived customer metrics and RFM quartile scores."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, rint, when

from tillsight.functions.labels import band_by_upper_bounds
from tillsight.functions.money import safe_divide


def spend_per_order(
    monetary: Column | str = "monetary", frequency: Column | str = "frequency"
) -> Column:
    return safe_divide(monetary, frequency)


def discount_ratio(monetary: Column, discount: Column) -> Column:
    """Return revenue as a percentage of discount; infinity if the discount is 0."""
    return when(discount == 0, float("inf")).otherwise(
        safe_divide(monetary, discount) * 100
    )


def online_share(web_orders: Column, retail_orders: Column) -> Column:
    """Return web orders as a share of web and retail orders; null if there are neither."""
    return safe_divide(web_orders, web_orders + retail_orders)


def growth_rate(
    monetary: Column | str, first_year_sales: Column | str, span_years: int
) -> Column:
    """Compute compound annual growth from first-year sales to lifetime revenue, rounded half-even to a whole percent.

    ``span_years`` is the span of the entire order history. If it is 0, growth is undefined and the result is null.
    """
    if span_years == 0:
        return lit(None).cast("double")
    growth_pct = (
        F.pow(safe_divide(monetary, first_year_sales), 1 / span_years) - 1
    ) * 100
    # Adding zero normalizes a rounded -0.0 to 0.0.
    return rint(growth_pct) + 0.0


def recency_score(recency: Column, quartiles: Sequence) -> Column:
    """Score recency from 1 (most recent quartile) to 4. Quartile boundaries are inclusive upper bounds."""
    return band_by_upper_bounds(recency, quartiles, (1, 2, 3, 4)).cast("long")


def value_score(value: Column, quartiles: Sequence) -> Column:
    """Score a frequency or monetary value from 1 (top quartile) to 4."""
    return band_by_upper_bounds(value, quartiles, (4, 3, 2, 1)).cast("long")


def rfm_code(r_score: Column, f_score: Column, m_score: Column) -> Column:
    """Concatenate the three scores into a string such as ``143``."""
    return concat(*(score.cast("string") for score in (r_score, f_score, m_score)))
