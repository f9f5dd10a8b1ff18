"""Monthly revenue forecast per persona and region.

Revenue is modelled as a yearly level shared by all series, multiplied by a seasonal value per series and month. Both
are medians across years or months, so one-off spikes are ignored while recurring peaks are preserved. The seasonal
value blends the series' own seasonality with the overall one, using the weight that performs best in a backtest on
the prior year.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    first,
    lead,
    lit,
    map_from_entries,
    median,
    struct,
)

from tillsight.config import DEFAULT_RULES, Rules
from tillsight.functions.dates import calendar_parts
from tillsight.functions.labels import fill_missing
from tillsight.functions.money import money_sum, to_money_total, safe_divide
from tillsight.plans.learning.predictions import DEFAULT_FORECAST_YEAR
from tillsight.plans.rollups.job import build_regional_sales
from tillsight.session import checkpointed
from tillsight.sources import Source, open_source

SERIES_KEYS = ["trait_segment", "region"]
SERIES_MONTH_KEYS = [*SERIES_KEYS, "month_no"]
# Candidate weights for a series' own seasonality. Ties are broken in the order listed.
OWN_SEASON_WEIGHTS = (0.5, 0.25, 0.75, 0.0, 1.0)


def segment_revenue_forecast(
    spark: SparkSession,
    source: str | Source,
    year: int = DEFAULT_FORECAST_YEAR,
    rules: Rules = DEFAULT_RULES,
    growth_damping: float = 0.5,
) -> DataFrame:
    """Forecast each month of ``year`` from earlier sales only, alongside actual and prior-year revenue.

    The level is extrapolated by its latest growth ratio raised to the power of ``growth_damping``.
    """
    monthly = checkpointed(
        build_regional_sales(open_source(spark, source), rules)
        .withColumns(calendar_parts("order_date"))
        .filter(col("order_year") <= year)
        .groupBy(*SERIES_MONTH_KEYS, (year - col("order_year")).alias("years_ago"))
        .agg(money_sum("amount").alias("revenue"))
    )

    def select_revenue(years_ago: int, alias: str) -> DataFrame:
        return monthly.filter(col("years_ago") == years_ago).select(
            *SERIES_MONTH_KEYS, col("revenue").alias(alias)
        )

    # Origin 0 is the forecast itself; origin 1 is a backtest on the prior year.
    history = monthly.withColumn("origin", explode(lit([0, 1]))).filter(
        "years_ago > origin"
    )
    estimates = checkpointed(
        _compute_seasonal_forecasts(history, growth_damping)
        .join(select_revenue(1, "prior_revenue"), SERIES_MONTH_KEYS, "left")
        .join(select_revenue(0, "actual_revenue"), SERIES_MONTH_KEYS, "left")
        .withColumns(
            {name: to_money_total(name) for name in ("prior_revenue", "actual_revenue")}
        )
    )
    abs_errors = (
        F.abs(_blend_forecasts(weight) - col("prior_revenue"))
        for weight in OWN_SEASON_WEIGHTS
    )
    total_errors = (
        estimates.filter("origin = 1")
        .agg(*(fill_missing(F.round(F.sum(error), 2), 0.0) for error in abs_errors))
        .first()
    )
    forecast = _blend_forecasts(
        OWN_SEASON_WEIGHTS[total_errors.index(min(total_errors))]
    ).alias("forecast")
    return estimates.filter("origin = 0").select(
        *SERIES_MONTH_KEYS, "prior_revenue", "actual_revenue", forecast
    )


def _blend_forecasts(own_weight: float) -> Column:
    return own_weight * col("by_own_season") + (1 - own_weight) * col(
        "by_overall_season"
    )


def _compute_yearly_levels(history: DataFrame, growth_damping: float) -> DataFrame:
    """Compute each year's ``level`` and the projected ``next_level``.

    The level is the median ratio of the year's monthly totals to the same months' medians across years.
    """
    month_median = median("total").over(Window.partitionBy("origin", "month_no"))
    newest_first = Window.partitionBy("origin").orderBy("years_ago")
    growth = fill_missing(col("level") / lead("level").over(newest_first), 1.0)
    return (
        history.groupBy("origin", "years_ago", "month_no")
        .agg(F.sum("revenue").cast("double").alias("total"))
        .withColumn("relative", col("total") / month_median)
        .groupBy("origin", "years_ago")
        .agg(median("relative").alias("level"))
        .withColumn("grown", col("level") * F.pow(growth, growth_damping))
        .withColumn("next_level", first("grown").over(newest_first))
    )


def _compute_seasonal_forecasts(history: DataFrame, growth_damping: float) -> DataFrame:
    """Compute the ``by_own_season`` and ``by_overall_season`` forecasts per origin, series and month."""
    series_years = history.groupBy("origin", *SERIES_KEYS, "years_ago").agg(
        map_from_entries(collect_list(struct("month_no", "revenue"))).alias("months")
    )
    series_window = Window.partitionBy("origin", *SERIES_KEYS)
    medians = (
        series_years.join(
            _compute_yearly_levels(history, growth_damping), ["origin", "years_ago"]
        )
        .withColumn("month_no", explode(expr("sequence(1L, 12L)")))
        .withColumn(
            "value", expr("coalesce(double(months[month_no]), 0) / level * next_level")
        )
        .withColumn(
            "of_year",
            F.sum("value").over(
                Window.partitionBy("origin", *SERIES_KEYS, "years_ago")
            ),
        )
        .withColumn(
            "of_month",
            F.sum("value").over(Window.partitionBy("origin", "years_ago", "month_no")),
        )
        .groupBy("origin", *SERIES_MONTH_KEYS)
        .agg(*(median(name).alias(name) for name in ("value", "of_year", "of_month")))
        .withColumn(
            "season", F.sum("of_month").over(Window.partitionBy("origin", "month_no"))
        )
    )
    month_share = fill_missing(
        safe_divide("season", F.sum("season").over(series_window)), 1 / 12
    )
    own_forecast = col("value").alias("by_own_season")
    overall_forecast = (col("of_year") * month_share).alias("by_overall_season")
    return medians.select("origin", *SERIES_MONTH_KEYS, own_forecast, overall_forecast)
