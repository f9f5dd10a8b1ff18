"""Helpers for building ``CASE`` expressions from rule tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def has_values(values: Mapping[str, object]) -> Column:
    """Build a null-safe predicate that is true when every named column equals its given value."""
    return all_of(col(name).eqNullSafe(value) for name, value in values.items())


def first_matching_label(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the label of the first matching rule, or ``default`` if none matches."""
    first, *rest = rules
    return reduce(lambda acc, rule: acc.when(*rule), rest, when(*first)).otherwise(
        default
    )


def band_by_upper_bounds(value: Column, bounds: Sequence, labels: Sequence) -> Column:
    """Return the label of the first upper bound that ``value`` does not exceed, defaulting to the last label."""
    *bands, default = labels
    return first_matching_label(
        ((value <= bound, label) for bound, label in zip(bounds, bands, strict=True)),
        default,
    )


def recode(value: Column, mapping: Mapping, default: object = None) -> Column:
    """Map values using a small dictionary; unmapped values and nulls become ``default``."""
    return first_matching_label(
        ((value == old, new) for old, new in mapping.items()), default
    )


def fill_missing(value: Column | str, default: object) -> Column:
    return coalesce(value, lit(default))
