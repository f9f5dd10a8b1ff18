"""Customer lifetime value, revenue growth and revenue concentration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tillsight.config import DEFAULT_RULES, Rules
from tillsight.functions.bands import growth_band
from tillsight.functions.labels import first_matching_label
from tillsight.functions.metrics import growth_rate
from tillsight.functions.money import to_money_total, safe_divide
from tillsight.operators.customers import (
    join_features,
    build_customer_base,
    aggregate_customer_totals,
    aggregate_header_features,
    standardize,
    with_lifetime_value,
)
from tillsight.operators.ordering import add_running_totals
from tillsight.sources import Source, open_source

# ABC thresholds: a customer gets the first class whose percentage exceeds the revenue share of those ranked higher.
VALUE_CLASSES = {"A": 80, "B": 95}
TAIL_CLASS = "C"


def lifetime_value(spark: SparkSession, source: str | Source) -> DataFrame:
    """Return each customer's purchase, customer and lifetime value, with the z-scores used for loyalty tiers."""
    customers, population = build_customer_base(
        aggregate_customer_totals(open_source(spark, source).order_book())
    )
    z_score_inputs = {
        f"{metric}_z": col(f"{metric}_value")
        for metric in ("purchase", "customer", "lifetime")
    }
    scored = standardize(with_lifetime_value(customers, population), z_score_inputs)
    return scored.select(
        "customer_id", "spend_per_order", *z_score_inputs.values(), *z_score_inputs
    )


def customer_growth(
    spark: SparkSession, source: str | Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each customer's annual growth rate from their first calendar year's sales to their lifetime revenue."""
    book = open_source(spark, source).order_book()
    customers, population = build_customer_base(
        join_features(
            aggregate_customer_totals(book), aggregate_header_features(book.headers)
        )
    )
    return (
        customers.select("customer_id", "monetary", "first_year", "first_year_sales")
        .withColumn(
            "growth_pct",
            growth_rate("monetary", "first_year_sales", population.span_years),
        )
        .withColumn("growth_band", growth_band(col("growth_pct"), rules))
    )


def revenue_concentration(spark: SparkSession, source: str | Source) -> DataFrame:
    """Rank customers by revenue and add the running total and ABC class for Pareto analysis."""
    customers, population = build_customer_base(
        aggregate_customer_totals(open_source(spark, source).order_book())
    )
    ranked = add_running_totals(
        customers.select("customer_id", "monetary"),
        [desc("monetary"), "customer_id"],
        {"place": lit(1), "running_revenue": col("monetary")},
    )
    total_revenue = lit(population.revenue)
    preceding_revenue = to_money_total(col("running_revenue") - col("monetary"))
    class_rules = (
        (preceding_revenue * 100 < total_revenue * percent, name)
        for name, percent in VALUE_CLASSES.items()
    )
    return ranked.select(
        "customer_id",
        "monetary",
        (col("place") - 1).alias("sno"),
        to_money_total("running_revenue").alias("running_revenue"),
        safe_divide("running_revenue", total_revenue).alias("running_share"),
        first_matching_label(class_rules, TAIL_CLASS).alias("value_class"),
    )
