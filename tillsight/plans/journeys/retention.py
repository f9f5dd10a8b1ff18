"""Customer retention and repeat purchase reports, computed from valid order headers.

Orders are first aggregated to one row per customer and day or month. This bounds each customer's window partition
by the number of calendar periods, even for the walk-in account.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    percentile,
    product,
    struct,
    to_date,
    when,
)

from tillsight.config import DEFAULT_RULES, Rules
from tillsight.functions.dates import (
    calendar_year,
    date_literal,
    month_index,
    month_start,
)
from tillsight.functions.labels import fill_missing
from tillsight.functions.money import money_sum, safe_divide
from tillsight.operators.cleaning import (
    OrderBook,
    filter_shopper_aggregates,
    filter_valid_orders,
)
from tillsight.operators.ordering import add_running_totals
from tillsight.session import checkpointed
from tillsight.sources import Source, open_source


def compute_order_day_gaps(book: OrderBook) -> DataFrame:
    """Return one row per shopper and order ``day``, with the ``since_last`` and ``until_next`` gaps in days."""
    order_days = (
        filter_valid_orders(book.headers)
        .select("customer_id", to_date("order_date").alias("day"))
        .distinct()
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    return filter_shopper_aggregates(order_days, book).withColumns(
        {
            "since_last": datediff("day", lag("day").over(customer_window)),
            "until_next": datediff(lead("day").over(customer_window), "day"),
        }
    )


def cohort_retention(spark: SparkSession, source: str | Source) -> DataFrame:
    """Return active customers, retention and order totals per monthly acquisition cohort and months since joining."""
    book = open_source(spark, source).header_book()
    grouped = filter_valid_orders(book.headers).groupBy(
        "customer_id", month_start("order_date").alias("month")
    )
    return (
        filter_shopper_aggregates(grouped.agg(F.sum("total").alias("total")), book)
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            money_sum("total").alias("order_total"),
        )
        # The whole cohort is active in its first month, so the maximum is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "order_total",
        )
    )


def daily_recency_band_counts(
    spark: SparkSession, source: str | Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count new, active, dormant and lost customers for every day of the order history.

    The counts are running totals of band transition events, which avoids a daily snapshot of every customer.
    """
    order_days = compute_order_day_gaps(open_source(spark, source).header_book())
    dormant_after = rules.active_days + 1
    lost_after = rules.dormant_days + 1
    since_last = col("since_last")
    until_next = col("until_next")
    # "away" counts customers who are either dormant or lost.
    counters = ("orders", "new", "away", "lost")

    def build_event(offset_days: int, **deltas: Column | int) -> Column:
        """Build a struct of counter deltas ``offset_days`` after an order, or null if the customer reorders by then."""
        delta_cols = (
            fill_missing(lit(deltas.get(name)), 0).cast("long").alias(name)
            for name in counters
        )
        is_before_next_order = until_next.isNull() | (until_next > offset_days)
        return when(
            is_before_next_order,
            struct(date_add("day", offset_days).alias("as_of"), *delta_cols),
        )

    order_event = build_event(
        0,
        orders=1,
        new=when(since_last.isNull(), 1),
        away=when(since_last > dormant_after, -1),
        lost=when(since_last > lost_after, -1),
    )
    counter_aggs = [F.sum(name).alias(name) for name in counters]
    events = order_days.select(
        inline(
            array(
                order_event,
                build_event(dormant_after, away=1),
                build_event(lost_after, lost=1),
            )
        )
    )
    daily_deltas = checkpointed(
        events.filter("as_of IS NOT NULL").groupBy("as_of").agg(*counter_aggs)
    )

    first_day, last_day = (
        daily_deltas.filter("orders > 0").agg(F.min("as_of"), F.max("as_of")).first()
    )
    date_spine = spark.range(
        (last_day - first_day).days + 1 if first_day else 0
    ).select(date_add(date_literal(first_day), col("id").cast("int")).alias("as_of"))
    daily = date_spine.join(daily_deltas, "as_of", "left").fillna(0)
    running_total_cols = {f"all_{name}": col(name) for name in ("new", "away", "lost")}
    return add_running_totals(daily, ["as_of"], running_total_cols).selectExpr(
        "as_of",
        "new AS new_customers",
        "all_new - all_away AS active_customers",
        "all_away - all_lost AS dormant_customers",
        "all_lost AS lost_customers",
    )


def purchase_gap_percentiles(
    spark: SparkSession, source: str | Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise the days between purchases per stored RFM segment, to validate the dormant and lost thresholds.

    Gaps are whole days, so the distinct values buffered by the exact percentile are bounded by the date range.
    """
    tables = open_source(spark, source)
    segments = (
        tables.read("stored_segments").select("customer_id", "micro_segment").distinct()
    )
    gap = col("since_last")
    return (
        compute_order_day_gaps(tables.header_book())
        .filter(gap.isNotNull())
        .join(segments, "customer_id")
        .groupBy("micro_segment", gap)
        .count()
        .groupBy("micro_segment")
        .agg(
            F.sum("count").alias("gaps"),
            safe_divide(F.sum(gap * col("count")), F.sum("count")).alias("mean_days"),
            *(
                percentile(gap, percent / 100, col("count")).alias(f"p{percent}_days")
                for percent in (50, 90)
            ),
            *(
                expr(f"sum(if(since_last > {days}, count, 0)) AS over_{days}")
                for days in rules.recency_limits
            ),
        )
    )


def second_order_survival(spark: SparkSession, source: str | Source) -> DataFrame:
    """Compute the Kaplan-Meier curve of the time to a second order day, per first-order year.

    Customers without a second order day are right-censored at the end of the history, which avoids a bias against
    recent cohorts.
    """
    order_days = compute_order_day_gaps(open_source(spark, source).header_book())
    # Repeat order days are kept, aggregated to one row per day, only to find the end of the history.
    is_first = isnull("since_last").alias("is_first")
    day_counts = checkpointed(
        order_days.groupBy(
            "day", is_first, when(is_first, col("until_next")).alias("wait")
        ).count()
    )
    observed_days = datediff(day_counts.agg(F.max("day")).scalar(), "day")

    cohort_window = Window.partitionBy("cohort_year")
    return (
        day_counts.filter("is_first")
        .withColumn("wait_days", coalesce("wait", observed_days).cast("long"))
        .groupBy(calendar_year("day").alias("cohort_year"), "wait_days")
        .agg(
            F.sum("count").alias("customers"),
            expr("sum(if(wait IS NULL, 0, count)) AS returned"),
        )
        .withColumn(
            "at_risk", F.sum("customers").over(cohort_window.orderBy(desc("wait_days")))
        )
        .filter("returned > 0")
        .withColumn(
            "still_oneoff",
            product(1 - safe_divide("returned", "at_risk")).over(
                cohort_window.orderBy("wait_days")
            ),
        )
        .select("cohort_year", "wait_days", "at_risk", "returned", "still_oneoff")
    )
