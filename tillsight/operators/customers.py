"""Aggregation of the order book to one row per customer.

Each feature uses map-side or salted partial aggregation, so the skewed walk-in account never overloads one task.
All feature tables end up partitioned by ``customer_id`` and join without another shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    min_by,
    stddev_pop,
    when,
)

from tillsight.functions.bands import channel_band
from tillsight.functions.dates import (
    MONTHS,
    calendar_year,
    elapsed_days,
    timestamp_ntz_literal,
)
from tillsight.functions.labels import fill_missing
from tillsight.functions.metrics import online_share, spend_per_order
from tillsight.functions.money import money_sum, safe_divide
from tillsight.operators.cleaning import OrderBook, filter_shopper_aggregates
from tillsight.operators.facts import (
    build_order_product_facts,
    build_order_facts,
    weight_by_copies,
)
from tillsight.operators.skew import repartition_with_salt
from tillsight.session import checkpointed
from tillsight.task_size import limit_task_size

SHOP_CHANNEL, WEB_CHANNEL = "Retail", "Website"
MONTH_COLUMNS = tuple(f"lines_{month[:3].lower()}" for month in MONTHS)

# Relative differences below this tolerance are treated as floating-point rounding error.
ROUNDING_TOLERANCE = 1e-14


def aggregate_customer_totals(
    book: OrderBook, *aggregates: Column, with_range: bool = False
) -> DataFrame:
    """Return ``first_order``, ``last_order``, ``frequency``, ``monetary`` and ``aggregates`` per purchasing shopper.

    ``with_range`` adds ``product_range``, the distinct product count. Headers and lines are joined once either way.
    The ``aggregates`` must be sums or counts.
    """
    date_aggs = F.min("order_date").alias("first_order"), F.max("order_date").alias(
        "last_order"
    )
    sum_aggs = money_sum("amount").alias("monetary"), *aggregates
    if not with_range:
        frequency = count_distinct("order_id").alias("frequency")
        return filter_shopper_aggregates(
            build_order_facts(book)
            .groupBy("customer_id")
            .agg(*date_aggs, frequency, *sum_aggs),
            book,
        )

    # A customer's orders and products span too many partitions for map-side aggregation to help. Repartitioning once,
    # while the rows are narrow, avoids two shuffles in which every row carries all the sums.
    hot_keys = book.hot_customers
    facts = repartition_with_salt(build_order_product_facts(book), hot_keys, "order_id")
    previous_product = lag("product_id").over(
        Window.partitionBy("customer_id", "piece").orderBy("product_id")
    )
    facts = weight_by_copies(
        facts.withColumn(
            "is_new_product", ~col("product_id").eqNullSafe(previous_product)
        )
    )
    # A hot customer's salt buckets share no orders but may share products, so group by product instead of counting.
    partials = facts.groupBy(
        "customer_id",
        "piece",
        when(hot_keys.is_hot, col("product_id")).alias("shared_product"),
    ).agg(
        *date_aggs,
        count_if("opens_order").alias("frequency"),
        *sum_aggs,
        count_if("is_new_product").alias("products"),
    )
    product_range = fill_missing(F.sum(when(~hot_keys.is_hot, col("products"))), 0)
    if hot_keys.found:
        product_range += count_distinct("shared_product")
    additive_measures = partials.drop(
        "customer_id",
        "piece",
        "shared_product",
        "products",
        "first_order",
        "last_order",
    )
    totals = partials.groupBy("customer_id").agg(
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        *(
            fill_missing(F.sum(field.name), 0).cast(field.dataType).alias(field.name)
            for field in additive_measures.schema
        ),
        product_range.alias("product_range"),
    )
    return filter_shopper_aggregates(totals, book)


def discount_total() -> Column:
    """Return the sum of all discounts, including negative ones, for :func:`aggregate_customer_totals`."""
    return money_sum("discount").alias("discount")


def month_crosstab() -> list[Column]:
    """Return line counts per calendar month and the total ``line_count``, for :func:`aggregate_customer_totals`."""
    monthly_counts = (
        F.expr(f"sum(if(month(order_date) = {number}, line_count, 0)) AS {name}")
        for number, name in enumerate(MONTH_COLUMNS, start=1)
    )
    return [*monthly_counts, F.sum("line_count").alias("line_count")]


def _channel_counts() -> list[Column]:
    channels = {"retail_orders": SHOP_CHANNEL, "web_orders": WEB_CHANNEL}
    return [
        count_if(col("channel") == channel).alias(name)
        for name, channel in channels.items()
    ]


def _with_channel_band(counts: DataFrame) -> DataFrame:
    with_share = counts.withColumn(
        "online_share", online_share(col("web_orders"), col("retail_orders"))
    )
    return with_share.withColumn("channel_band", channel_band(col("online_share")))


def channel_crosstab(headers: DataFrame) -> DataFrame:
    """Count retail and website orders per account, and add the online share and its band.

    Headers are not filtered, because a cancelled or undated order still shows which channel a customer uses.
    """
    return _with_channel_band(headers.groupBy("customer_id").agg(*_channel_counts()))


def aggregate_header_features(headers: DataFrame) -> DataFrame:
    """Compute the :func:`channel_crosstab` columns, ``first_year`` and ``first_year_sales`` in one pass.

    The last two are an account's first calendar year and its billed total that year, including valid orders
    without lines.
    """
    return _with_channel_band(
        headers.groupBy(
            "customer_id",
            when(col("total") > 0, calendar_year("order_date")).alias("year"),
        )
        .agg(money_sum("total").alias("sales"), *_channel_counts())
        .groupBy("customer_id")
        .agg(
            F.min("year").alias("first_year"),
            min_by("sales", "year").alias("first_year_sales"),
            *(F.sum(name).alias(name) for name in ("retail_orders", "web_orders")),
        )
    )


def join_features(totals: DataFrame, *features: DataFrame) -> DataFrame:
    """Left join ``totals`` with feature tables that have at most one row per customer."""
    return reduce(
        lambda acc, feature: acc.join(feature, "customer_id", "left"), features, totals
    )


def compute_population_stats(totals: DataFrame) -> DataFrame:
    """Return one row of summary statistics over all purchasing customers; see :class:`PopulationStats`."""
    return totals.agg(
        F.max("last_order").alias("latest_order"),
        calendar_year(F.min("first_order")).alias("first_year"),
        calendar_year(F.max("last_order")).alias("last_year"),
        count("*").alias("customers"),
        fill_missing(F.sum("frequency"), 0).alias("order_count"),
        safe_divide(F.sum("frequency"), count("*")).alias("orders_per_customer"),
        money_sum("monetary").alias("revenue"),
    )


@dataclass(frozen=True)
class PopulationStats:
    """Statistics over the whole customer base, used to derive per-customer metrics."""

    latest_order: datetime | None
    first_year: int | None
    last_year: int | None
    customers: int
    order_count: int
    orders_per_customer: float | None
    revenue: Decimal

    @property
    def span_years(self) -> int:
        return self.last_year - self.first_year if self.customers else 0


def build_customer_base(
    totals: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpointed
) -> tuple[DataFrame, PopulationStats]:
    """Materialize customer totals, compute population statistics, and add ``recency`` and ``spend_per_order``.

    Recency is relative to the latest order in the data rather than the current date, so reruns are reproducible.
    """
    with limit_task_size(totals):
        materialized = materialize(totals)
    population = PopulationStats(
        **compute_population_stats(materialized).first().asDict()
    )
    recency = elapsed_days(
        col("last_order"), timestamp_ntz_literal(population.latest_order)
    )
    return (
        materialized.withColumns(
            {"recency": recency, "spend_per_order": spend_per_order()}
        ),
        population,
    )


def with_lifetime_value(customers: DataFrame, population: PopulationStats) -> DataFrame:
    """Add ``purchase_value``, ``customer_value`` and ``lifetime_value``.

    Customer lifetime is assumed to be half the number of years that the order history spans.
    """
    purchase_value = safe_divide("spend_per_order", lit(population.customers))
    customer_value = purchase_value * lit(population.orders_per_customer)
    return customers.withColumns(
        {
            "purchase_value": purchase_value,
            "customer_value": customer_value,
            "lifetime_value": customer_value * (population.span_years / 2),
        }
    )


def standardize(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add a z-score column per named expression, using the population standard deviation; 0 if it is constant."""
    summaries = (
        array(avg(expr), stddev_pop(expr), F.min(expr), F.max(expr))
        for expr in columns.values()
    )
    z_scores = {}
    for (name, expr), summary in zip(
        columns.items(), df.agg(*summaries).first(), strict=True
    ):
        mean, stddev, min_value, max_value = summary
        is_constant = (
            mean is None or max_value - min_value <= abs(mean) * ROUNDING_TOLERANCE
        )
        z_scores[name] = lit(0.0) if is_constant else (expr - mean) / stddev
    return df.withColumns(z_scores)
