"""Cleaning and strict parsing of manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    trim,
    when,
)

from tillsight.functions.money import MONEY

# Spark's casts also accept exponents, zone offsets and partial dates, so validate the format first.
MONEY_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?\z"


def normalize_code(text: Column | str) -> Column:
    """Lowercase ``text`` and keep only Unicode letters, numbers and underscores: `` N.Y.`` becomes ``ny``."""
    return regexp_replace(lower(text), r"[^\p{L}\p{N}_]", "")


def extract_first_number(text: Column | str) -> Column:
    """Extract the first sequence of ASCII digits; null if there is none or it overflows a bigint."""
    return regexp_substr(text, lit("[0-9]+")).try_cast("long")


def contains_ci(text: Column, substring: str) -> Column:
    """Check whether ``text`` contains the ASCII ``substring``, ignoring case."""
    return text.rlike(rf"(?i)\Q{substring}\E")


def blank_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def parse_money(text: Column) -> Column:
    """Parse a plain amount such as ``-12.5``; null for currency symbols, commas, exponents or fractional cents."""
    return when(text.rlike(MONEY_PATTERN), text.try_cast(MONEY))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional local time of up to microsecond precision; null if invalid."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
