"""Rules that bucket individual customer attributes into bands.

Dashboards filter on these labels, so their spelling and case must not change, even where they are inconsistent.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from tillsight.config import DEFAULT_RULES, Rules
from tillsight.functions.dates import MONTHS
from tillsight.functions.labels import (
    band_by_upper_bounds,
    fill_missing,
    first_matching_label,
    recode,
)
from tillsight.functions.text import contains_ci

# Band labels, in ascending order of value.
SPEND_BANDS = ("Frugal", "Prudent", "Premium", "Splurge", "Lavish")
FREQUENCY_BANDS = ("Oneoff", "Occasional", "Regular")
RANGE_BANDS = ("Singleton", "Assortment", "Collector", "Medley")
RECENCY_BANDS = ("Active", "Dormant", "Lost")
CHANNEL_BANDS = ("Always Offline", "Mostly Offline", "Mostly Online", "Always Online")
INCOME_BANDS = ("<$50K", "$50k-$100K", "$100k-$150K", ">150K")

# Discount labels for a ratio of zero, up to 100% and above 100%, in generic, offline and online variants.
DISCOUNT_BANDS = ("Full Price Shopper", "Occasional Discounter", "Bargain Hunter")
OFFLINE_DISCOUNT_BANDS = (
    "Full Price Shopper Offline",
    "Occasional Discounter Offline",
    "Bargain Hunter offline",
)
ONLINE_DISCOUNT_BANDS = (
    "Full Price Shopper Online",
    "Occasional Discounter Online",
    "Bargain Hunter Online",
)

# Maps the data vendor's age groups to standard bands.
AGE_BANDS = {
    "<35": "<35",
    "35-54": "35-54",
    "55-64": "55-65",
    "55-65": "55-65",
    "65+": "65+",
}


def spend_band(
    monetary: Column, frequency: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Bucket spend per order. Scaling the thresholds instead of dividing keeps the comparison exact."""
    return band_by_upper_bounds(
        monetary, [frequency * limit for limit in rules.spend_limits], SPEND_BANDS
    )


def frequency_band(frequency: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Bucket the order count; null if there are no orders."""
    return when(
        frequency > 0,
        band_by_upper_bounds(frequency, rules.frequency_limits, FREQUENCY_BANDS),
    )


def range_band(product_range: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Bucket the distinct product count; null falls into the lowest band."""
    return band_by_upper_bounds(
        fill_missing(product_range, 0), rules.range_limits, RANGE_BANDS
    )


def recency_band(recency: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Bucket the number of days since the last order."""
    return when(
        recency.isNotNull(),
        band_by_upper_bounds(recency, rules.recency_limits, RECENCY_BANDS),
    )


def channel_band(share: Column) -> Column:
    """Bucket the online share of orders. An even split counts as mostly offline."""
    return first_matching_label(
        zip((share == 0, share <= 0.5, share < 1, share == 1), CHANNEL_BANDS), "missing"
    )


def season_band(month_counts: Sequence[Column], total: Column) -> Column:
    """Label the month with a strict majority of ``total``, given counts for January through December."""
    rules = (
        (count * 2 > total, f"{month} Shoppers")
        for count, month in zip(month_counts, MONTHS, strict=True)
    )
    return first_matching_label(rules, "Sporadic Shoppers")


def growth_band(growth_pct: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Bucket annual growth. The reports reserve growth of exactly 1% for ``Single Transaction``."""
    return first_matching_label(
        [
            (growth_pct == 1, "Single Transaction"),
            (growth_pct > rules.stagnant_growth_pct, "Growing"),
            (growth_pct >= 0, "Stagnant"),
        ],
        "Declining",
    )


def discount_band(
    numerator: Column, denominator: Column, labels: Sequence[str] = DISCOUNT_BANDS
) -> Column:
    """Bucket a ratio as zero, up to one or above one, without dividing; null if either operand is negative."""
    return when(
        (numerator >= 0) & (denominator >= 0),
        band_by_upper_bounds(numerator, (0, denominator), labels),
    )


def channel_discount_bands(
    monetary: Column, discount: Column, preference: Column, rules: Rules = DEFAULT_RULES
) -> dict[str, Column]:
    """Return offline and online discount band columns; each is null unless it matches the channel preference."""
    numerator, denominator = (
        (discount, monetary) if rules.upright_discount else (monetary, discount)
    )
    return {
        f"discount_{channel}": when(
            contains_ci(preference, channel),
            discount_band(numerator, denominator, labels),
        )
        for channel, labels in (
            ("offline", OFFLINE_DISCOUNT_BANDS),
            ("online", ONLINE_DISCOUNT_BANDS),
        )
    }


def age_band(age_group: Column) -> Column:
    """Map an age group to its standard band; null if there is no exact match."""
    return recode(age_group, AGE_BANDS)


def income_band(income: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Bucket an income given in thousands; an empty string if it is null or 0."""
    return when(
        income != 0, band_by_upper_bounds(income, rules.income_limits, INCOME_BANDS)
    ).otherwise("")
