"""Purchase behaviour reports: spend, frequency, product range, seasonality, channel and discount usage."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillsight.config import DEFAULT_RULES, Rules
from tillsight.functions.bands import (
    FREQUENCY_BANDS,
    RANGE_BANDS,
    RECENCY_BANDS,
    SPEND_BANDS,
    channel_discount_bands,
    discount_band,
    recency_band,
    season_band,
)
from tillsight.functions.labels import fill_missing
from tillsight.functions.metrics import discount_ratio
from tillsight.functions.money import money_sum, to_money_total, safe_divide
from tillsight.functions.segments import PERSONAS, segment_order
from tillsight.operators.cleaning import OrderBook
from tillsight.operators.customers import (
    MONTH_COLUMNS,
    join_features,
    channel_crosstab,
    build_customer_base,
    aggregate_customer_totals,
    discount_total,
    month_crosstab,
)
from tillsight.operators.quantiles import exact_quantiles
from tillsight.operators.scoring import with_buying_bands, with_personas
from tillsight.session import create_literal_df
from tillsight.sources import Source, open_source


def behaviour_bands(
    spark: SparkSession, source: str | Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each buyer's bands for spend per order, order frequency, product range and recency."""
    book = open_source(spark, source).order_book()
    customers, _ = build_customer_base(aggregate_customer_totals(book, with_range=True))
    return with_buying_bands(customers, rules).select(
        "customer_id",
        "spend_band",
        "frequency_band",
        "range_band",
        recency_band(col("recency"), rules).alias("recency_band"),
    )


def band_limit_review(
    spark: SparkSession, source: str | Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the customer count and revenue share of each behaviour band, to check whether its limit still fits.

    The limits are fixed while prices and behaviour drift. ``even_limit`` is the upper limit a band would need for
    all bands of its metric to be the same size.
    """
    book = open_source(spark, source).order_book()
    customers, population = build_customer_base(
        aggregate_customer_totals(book, with_range=True)
    )
    banded = with_buying_bands(customers, rules).withColumn(
        "recency_band", recency_band(col("recency"), rules)
    )
    metrics = {
        "spend_per_order": ("spend_band", SPEND_BANDS, rules.spend_limits),
        "frequency": ("frequency_band", FREQUENCY_BANDS, rules.frequency_limits),
        "product_range": ("range_band", RANGE_BANDS, rules.range_limits),
        "recency": ("recency_band", RECENCY_BANDS, rules.recency_limits),
    }
    stack_args = ", ".join(
        f"'{metric}', double({metric}), {column}"
        for metric, (column, _, _) in metrics.items()
    )
    stacked = banded.selectExpr(
        "monetary", f"stack({len(metrics)}, {stack_args}) AS (metric, value, band)"
    )

    probabilities = sorted(
        {
            i / len(bands)
            for _, bands, _ in metrics.values()
            for i in range(1, len(bands))
        }
    )
    rows = []
    for (metric,), quantiles in exact_quantiles(
        stacked, "value", probabilities, by=["metric"]
    ).items():
        _, bands, limits = metrics[metric]
        even_limits = [
            quantiles[probabilities.index(i / len(bands))] for i in range(1, len(bands))
        ]
        rows += [
            (metric, *fields) for fields in zip_longest(bands, limits, even_limits)
        ]
    band_limits = create_literal_df(
        spark, rows, "metric string, band string, upper_limit long, even_limit double"
    )

    band_totals = stacked.groupBy("metric", "band").agg(
        count("*").alias("size"), F.sum("monetary").alias("revenue")
    )
    customer_count = fill_missing("size", 0)
    return band_limits.join(band_totals, ["metric", "band"], "left").select(
        *band_limits.columns,
        customer_count.alias("customers"),
        safe_divide(customer_count, lit(population.customers)).alias("customer_share"),
        safe_divide(to_money_total("revenue"), lit(population.revenue)).alias(
            "revenue_share"
        ),
    )


def trait_segments(
    spark: SparkSession, source: str | Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each buyer's persona, the four flags it is derived from and its sort order in reports."""
    book = open_source(spark, source).order_book()
    customers = aggregate_customer_totals(book, with_range=True)
    return with_personas(customers, rules).select(
        "customer_id",
        *(persona.flag for persona in PERSONAS),
        "trait_segment",
        segment_order(col("trait_segment")).alias("segment_order"),
    )


def seasonal_shoppers(spark: SparkSession, source: str | Source) -> DataFrame:
    """Return each buyer's order line counts by calendar month and the month with most of their lines, if any."""
    customers = aggregate_customer_totals(
        open_source(spark, source).order_book(), *month_crosstab()
    )
    band = season_band([col(name) for name in MONTH_COLUMNS], col("line_count"))
    return customers.select(
        "customer_id", *MONTH_COLUMNS, "line_count", band.alias("season_band")
    )


def channel_preference(spark: SparkSession, source: str | Source) -> DataFrame:
    """Return each buyer's shop and website order counts, taken before cleaning, and their preferred channel."""
    book = open_source(spark, source).order_book()
    return join_features(
        aggregate_customer_totals(book).select("customer_id"),
        channel_crosstab(book.headers),
    )


def discount_habits(
    spark: SparkSession, source: str | Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each buyer's discount habit, as labelled in the profile, in the column for their preferred channel.

    The established ratio is revenue divided by discount, so a buyer who never received a discount is labelled a
    bargain hunter. ``Rules.upright_discount`` inverts the ratio.
    """
    monetary = col("monetary")
    discount = col("discount")
    ratio = (
        safe_divide(discount, monetary) * 100
        if rules.upright_discount
        else discount_ratio(monetary, discount)
    )
    habit_cols = channel_discount_bands(monetary, discount, col("channel_band"), rules)
    customers = _build_discount_channel_features(
        open_source(spark, source).order_book()
    )
    return customers.withColumns(habit_cols).select(
        "customer_id", ratio.alias("discount_ratio"), *habit_cols
    )


def discount_share_habits(spark: SparkSession, source: str | Source) -> DataFrame:
    """Aggregate customers, revenue and discount per channel preference and discount habit.

    Habits are based on discount as a share of revenue, so customers who pay full price form a separate group.
    """
    habit = fill_missing(discount_band(col("discount"), col("monetary")), "Unlabelled")
    return (
        _build_discount_channel_features(open_source(spark, source).order_book())
        .groupBy("channel_band", habit.alias("habit"))
        .agg(
            count("*").alias("customers"),
            money_sum("monetary").alias("revenue"),
            discount_total(),
        )
        .withColumn("discount_pct", safe_divide("discount", "revenue") * 100)
    )


def _build_discount_channel_features(book: OrderBook) -> DataFrame:
    return join_features(
        aggregate_customer_totals(book, discount_total()),
        channel_crosstab(book.headers),
    )
