"""Customer demographics, based on the income and age labels in a third-party lookup table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif

from tillsight.config import DEFAULT_RULES, Rules
from tillsight.functions.bands import income_band
from tillsight.functions.money import safe_divide
from tillsight.operators.customers import join_features, aggregate_customer_totals
from tillsight.operators.demographics import (
    attach_demographics,
    listing_counts,
    parsed_demographics,
)
from tillsight.session import checkpointed
from tillsight.sources import Source, open_source


def demographic_bands(
    spark: SparkSession, source: str | Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each buyer's standard income and age bands: one row per lookup entry, or a single row if unmatched."""
    book, demographics = open_source(spark, source).order_book_and(
        "customer_demographics"
    )
    buyers = checkpointed(
        join_features(
            aggregate_customer_totals(book).select("customer_id"),
            listing_counts(demographics),
        )
    )
    return attach_demographics(buyers, demographics).select(
        "customer_id",
        "income",
        income_band(col("income"), rules).alias("income_band"),
        "age_band",
    )


def segment_demographic_mix(
    spark: SparkSession, source: str | Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the age and income distribution of each stored persona; a ``lift`` above 1 means over-represented.

    A customer with conflicting lookup entries is counted once for each distinct combination of age and income band.
    """
    segments, demographics = open_source(spark, source).read_all(
        "stored_segments", "customer_demographics"
    )
    band_cols = ["age_band", "income_band"]
    known_income = nullif(income_band(col("income"), rules), lit(""))
    customer_bands = parsed_demographics(demographics).select(
        "customer_id", "age_band", known_income.alias("income_band")
    )
    band_counts = checkpointed(
        segments.select("customer_id", "trait_segment")
        .distinct()
        .join(customer_bands.distinct(), "customer_id", "left")
        .fillna("unknown", band_cols)
        .groupBy("trait_segment", *band_cols)
        .agg(count("*").alias("members"))
    )
    total_members = F.sum("members")
    segment_share = safe_divide(
        "members", total_members.over(Window.partitionBy("trait_segment"))
    )
    overall_share = safe_divide(
        total_members.over(Window.partitionBy(band_cols)),
        band_counts.agg(total_members).scalar(),
    )
    return band_counts.withColumns(
        {"segment_share": segment_share, "lift": segment_share / overall_share}
    )
