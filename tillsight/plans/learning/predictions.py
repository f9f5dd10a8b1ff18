"""Customer-level predictions, with actual outcomes included where available."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    log2,
    when,
    xxhash64,
)

from tillsight.config import DEFAULT_RULES, Rules
from tillsight.functions.bands import AGE_BANDS
from tillsight.models.naive_bayes import predict_labels
from tillsight.models.outlook import (
    fit_churn_probability,
    fit_expected_spend,
    build_customer_histories,
)
from tillsight.operators.cleaning import filter_shopper_aggregates, filter_valid_orders
from tillsight.operators.demographics import parsed_demographics
from tillsight.operators.facts import (
    aggregate_customer_product_spend,
    aggregate_daily_purchases,
)
from tillsight.operators.skew import skew_join
from tillsight.session import checkpointed
from tillsight.sources import Source, open_source

DEFAULT_DORMANCY_CUTOFF = date(2019, 6, 1)
DEFAULT_FORECAST_YEAR = 2019
HOLDOUT_MODULUS = 5


def dormancy_prediction(
    spark: SparkSession,
    source: str | Source,
    cutoff: date = DEFAULT_DORMANCY_CUTOFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each customer's probability of staying inactive long enough after ``cutoff`` to count as dormant."""
    horizon = timedelta(days=rules.active_days + 1)
    daily_purchases = aggregate_daily_purchases(open_source(spark, source).order_book())
    training_df, scoring_df = build_customer_histories(
        daily_purchases, cutoff - horizon, cutoff, cutoff + horizon
    )
    return scoring_df.select(
        "customer_id",
        "recency",
        (col("outcome_spend") == 0).alias("stayed_away"),
        fit_churn_probability(training_df).alias("probability"),
    )


def next_year_spend_prediction(
    spark: SparkSession, source: str | Source, year: int = DEFAULT_FORECAST_YEAR
) -> DataFrame:
    """Predict each existing buyer's spend in ``year``, alongside their actual and prior-year spend."""
    daily_purchases = aggregate_daily_purchases(open_source(spark, source).order_book())
    training_df, scoring_df = build_customer_histories(
        daily_purchases, date(year - 1, 1, 1), date(year, 1, 1), date(year + 1, 1, 1)
    )
    return scoring_df.select(
        "customer_id",
        col("last_year_spend").alias("prior_spend"),
        col("outcome_spend").alias("actual_spend"),
        fit_expected_spend(training_df).alias("predicted_spend"),
    )


def age_band_imputation(spark: SparkSession, source: str | Source) -> DataFrame:
    """Predict every buyer's age band from the products they buy and the channels they use.

    The model is trained on customers whose lookup entries agree on one band. A fifth of those are ``held_out``
    from training to measure accuracy.
    """
    book, demographics = open_source(spark, source).order_book_and(
        "customer_demographics"
    )
    known_bands = (
        parsed_demographics(demographics)
        .groupBy("customer_id")
        .agg(
            when(F.min("age_band") == F.max("age_band"), F.min("age_band")).alias(
                "known_band"
            )
        )
    )
    products = checkpointed(
        aggregate_customer_product_spend(book).select("customer_id", "product_id")
    )
    buyers = filter_shopper_aggregates(
        products.select("customer_id").distinct(), book
    ).join(known_bands, "customer_id", "left")
    buyers = checkpointed(
        buyers.withColumn("held_out", isnotnull("known_band") & _is_holdout(buyers))
    )

    # A customer's orders are highly correlated, so weight each channel by the log of its order count.
    channel_tokens = (
        filter_valid_orders(book.headers)
        .groupBy(
            "customer_id", concat_ws(":", lit("channel"), "channel").alias("token")
        )
        .agg(log2(count("*") + 1).alias("weight"))
    )
    tokens = products.selectExpr(
        "customer_id", "concat('product:', product_id) AS token", "1D AS weight"
    )
    labels = buyers.selectExpr("customer_id", "if(held_out, NULL, known_band) AS label")
    tokens = checkpointed(
        skew_join(
            tokens.unionByName(channel_tokens),
            labels,
            "customer_id",
            left_hot=book.hot_customers,
        )
    )

    predictions = predict_labels(tokens, "customer_id", sorted(set(AGE_BANDS.values())))
    return buyers.join(
        predictions.withColumnRenamed("prediction", "predicted_band"), "customer_id"
    )


def _is_holdout(customers: DataFrame) -> Column:
    is_string_id = dict(customers.dtypes)["customer_id"] == "string"
    return (
        xxhash64("customer_id") if is_string_id else col("customer_id")
    ) % HOLDOUT_MODULUS == 0
