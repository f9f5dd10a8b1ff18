"""Customer lifetime value predictions from a probabilistic model of purchase frequency, churn and spend."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, least, lit, when

from tillsight.functions.dates import date_literal
from tillsight.functions.money import money_sum, safe_divide
from tillsight.models.lifetime import LifetimeModel
from tillsight.operators.facts import aggregate_daily_purchases
from tillsight.plans.learning.predictions import DEFAULT_FORECAST_YEAR
from tillsight.session import checkpointed
from tillsight.sources import Source, open_source


def probabilistic_lifetime_value(
    spark: SparkSession,
    source: str | Source,
    years: int = 3,
    yearly_discount: float = 0.1,
) -> DataFrame:
    """Estimate each buyer's probability of still being active and their discounted revenue over the next ``years``.

    A purchase is a day with at least one order. The result contains the features the model was fitted on, followed by
    ``active_probability``, ``expected_purchases``, ``expected_spend`` per purchase and ``future_value``.
    """
    daily_purchases = aggregate_daily_purchases(open_source(spark, source).order_book())
    customers = checkpointed(
        daily_purchases.groupBy("customer_id").agg(
            *_purchase_summary_aggregates(lit(True))
        )
    )
    (as_of,) = customers.agg(F.max("last_day")).first()
    features = _add_features_as_of(customers, as_of)
    return LifetimeModel.fit(features).with_outlook(features, years, yearly_discount)


def lifetime_value_backtest(
    spark: SparkSession,
    source: str | Source,
    year: int = DEFAULT_FORECAST_YEAR,
    top_group: int = 7,
) -> DataFrame:
    """Fit the lifetime model on orders before ``year`` and compare its predictions with that year's actuals.

    Returns one row per number of earlier repeat purchases, capped at ``top_group``, since a model can be accurate
    overall and still be biased for one-time or frequent buyers.
    """
    cutoff = date(year, 1, 1)
    is_training = col("day") < date_literal(cutoff)
    daily_purchases = aggregate_daily_purchases(
        open_source(spark, source).order_book()
    ).filter(F.year("day") <= year)
    customers = daily_purchases.groupBy("customer_id").agg(
        *_purchase_summary_aggregates(is_training),
        count_if(~is_training).alias("purchases"),
        F.sum(when(~is_training, col("amount"))).alias("revenue"),
    )
    features = _add_features_as_of(
        checkpointed(customers.filter("repeats >= 0")), cutoff
    )
    return (
        LifetimeModel.fit(features)
        .with_outlook(features, years=1)
        .groupBy(least("repeats", lit(top_group)).alias("earlier_repeats"))
        .agg(
            count("*").alias("customers"),
            F.sum("purchases").alias("actual_purchases"),
            F.sum("expected_purchases").alias("expected_purchases"),
            money_sum("revenue").alias("actual_revenue"),
            F.sum("future_value").alias("expected_revenue"),
        )
    )


def _purchase_summary_aggregates(is_training: Column) -> list[Column]:
    """Return aggregate expressions over a customer's purchase days in the training period."""
    day, amount = (when(is_training, col(name)) for name in ("day", "amount"))
    return [
        (count(day) - 1).alias("repeats"),
        safe_divide(F.sum(amount), count(day)).alias("mean_spend"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    ]


def _add_features_as_of(customers: DataFrame, as_of: date | None) -> DataFrame:
    end_dates = {"active_days": col("last_day"), "tenure_days": date_literal(as_of)}
    durations = {
        name: datediff(end_date, "first_day").cast("long")
        for name, end_date in end_dates.items()
    }
    return customers.withColumns(durations).drop("first_day", "last_day")
