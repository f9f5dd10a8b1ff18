"""Customer churn and spend models, trained on point-in-time features.

The same features are computed at the cutoff and one horizon before it. Activity between the two dates labels the
earlier set, so no data from the cutoff onwards leaks into the features or training labels.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    inline,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    when,
)

from tillsight.functions.dates import elapsed_days, date_literal
from tillsight.functions.money import money_sum, safe_divide
from tillsight.session import checkpointed

# Exponential decay time constants: a purchase's weight falls to 1/e after this many days.
DECAY_DAYS = {"short": 120, "long": 480}
RIDGE_PENALTY = 1e-3


def build_customer_histories(
    daily_purchases: DataFrame, training_cutoff: date, cutoff: date, end: date
) -> tuple[DataFrame, DataFrame]:
    """Return per-customer features and ``outcome_spend`` as of ``training_cutoff`` and as of ``cutoff``.

    The outcome periods run from ``training_cutoff`` to ``cutoff`` and from ``cutoff`` to ``end``. ``daily_purchases``
    has one row per customer and purchase day. Customers with no purchases before the as-of date are excluded.
    """
    periods = array(
        *(
            struct(
                date_literal(start).alias("as_of"), date_literal(stop).alias("until")
            )
            for start, stop in ((training_cutoff, cutoff), (cutoff, end))
        )
    )
    age = datediff("as_of", "day")
    amount = col("amount")

    def when_past(value: Column) -> Column:
        return when(age > 0, value)

    decayed_sums = [
        F.sum(when_past(value * exp(-age / decay_days))).alias(f"{name}_{suffix}")
        for name, value in (("visits", lit(1)), ("spend", amount.cast("double")))
        for suffix, decay_days in DECAY_DAYS.items()
    ]
    histories = checkpointed(
        daily_purchases.select("*", inline(periods))
        .filter("day < until")
        .groupBy("customer_id", "as_of")
        .agg(
            elapsed_days(
                F.max(when_past(col("last_order"))), col("as_of").cast("timestamp_ntz")
            ).alias("recency"),
            F.max(age).alias("tenure"),
            count_if(age > 0).alias("visits"),
            money_sum(when_past(amount)).alias("spend"),
            money_sum(
                when_past(when(col("day") >= add_months("as_of", -12), amount))
            ).alias("last_year_spend"),
            money_sum(when(age <= 0, amount)).alias("outcome_spend"),
            *decayed_sums,
        )
        .filter("visits > 0")
    )
    return histories.filter(
        col("as_of") == date_literal(training_cutoff)
    ), histories.filter(col("as_of") == date_literal(cutoff))


def fit_churn_probability(training_df: DataFrame) -> Column:
    """Fit a logistic regression for churn (no purchase within the horizon) and return the probability expression."""
    features = [
        log1p("recency"),
        exp(-col("recency") / DECAY_DAYS["long"]),
        log1p("tenure"),
        log("visits"),
        log1p("visits_short"),
        log1p("visits_long"),
    ]
    is_churned = col("outcome_spend") == 0
    num_customers, num_churned = training_df.agg(
        count("*"), count_if(is_churned)
    ).first()
    if num_churned in (0, num_customers):
        # A single class cannot be fitted, so assume purchases continue at their recent rate.
        return exp(-col("visits_short"))
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY, tol=1e-3
    )
    model = estimator.fit(_assemble_training_data(training_df, features, is_churned))
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def fit_expected_spend(training_df: DataFrame) -> Column:
    """Fit a linear regression for spend within the horizon and return the prediction expression.

    Every feature is a monetary amount and there is no intercept, so predictions scale with customer spend: one model
    fits both a one-time buyer and the walk-in account. Sample weights keep the largest customers from dominating.
    """
    spend_per_visit = safe_divide("spend", "visits")
    features = [
        col("spend_long"),
        col("spend_long") / col("visits"),
        col("spend_short") / sqrt("visits"),
        spend_per_visit * exp(-col("recency") / DECAY_DAYS["long"]),
    ]
    if training_df.filter("outcome_spend > 0").isEmpty():
        return col("last_year_spend").cast("double")
    examples = _assemble_training_data(
        training_df,
        features,
        col("outcome_spend"),
        weight=1 / (spend_per_visit + col("spend_long")),
    )
    model = LinearRegression(
        fitIntercept=False, weightCol="weight", solver="normal"
    ).fit(examples)
    return greatest(_linear_predictor(model, features), lit(0.0))


def _assemble_training_data(
    df: DataFrame, features: list[Column], label: Column, weight: Column | float = 1.0
) -> DataFrame:
    feature_names = [f"x{i}" for i in range(len(features))]
    features_df = df.select(*features, label.cast("double"), lit(weight)).toDF(
        *feature_names, "label", "weight"
    )
    return VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        features_df
    )


def _linear_predictor(model, features: list[Column]) -> Column:
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    return sum(terms, lit(model.intercept))
