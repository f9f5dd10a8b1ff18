"""Sales trends over time by customer segment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    extract,
    greatest,
    lead,
    least,
    lit,
    sequence,
    weekofyear,
    when,
    year,
)

from tillsight.config import DEFAULT_RULES, DEFAULT_SCOPE, Rules, Scope
from tillsight.functions.dates import (
    calendar_year,
    date_literal,
    timestamp_ntz_literal,
    month_index,
    month_start,
    week_start,
)
from tillsight.functions.labels import fill_missing, has_values
from tillsight.functions.money import (
    MONEY_TOTAL,
    money_sum,
    to_money_total,
    safe_divide,
)
from tillsight.operators.cleaning import filter_shopper_rows
from tillsight.operators.rollups import sales_measures
from tillsight.operators.sales import reportable_order_totals
from tillsight.operators.skew import HotKeys, skew_join
from tillsight.operators.snapshots import build_snapshot_sequence
from tillsight.plans.rollups.job import build_regional_sales, build_segment_sales
from tillsight.session import checkpointed, materialize_with_stats
from tillsight.sources import Source, open_source

TRAILING_WEEKS = 13
UNPROFILED_LABEL = "Unprofiled"


def segment_share_trend(
    spark: SparkSession, source: str | Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return monthly revenue by region and segment, with revenue share, YTD total and year-over-year change."""
    monthly_df = (
        build_regional_sales(open_source(spark, source), rules)
        .groupBy(
            "region", "trait_segment", month_start("order_date").alias("month_start")
        )
        .agg(money_sum("amount").alias("revenue"))
    )
    revenue_sum = F.sum("revenue")
    region_month_window = Window.partitionBy("region", "month_start")
    ytd_window = Window.partitionBy(
        "region", "trait_segment", year("month_start")
    ).orderBy("month_start")
    segment_window = Window.partitionBy("region", "trait_segment").orderBy(
        month_index("month_start")
    )
    return monthly_df.withColumns(
        {
            "revenue_share": safe_divide(
                "revenue", revenue_sum.over(region_month_window)
            ),
            "year_to_date": to_money_total(revenue_sum.over(ytd_window)),
            "prior_year_revenue": revenue_sum.over(
                segment_window.rangeBetween(-12, -12)
            ).cast(MONEY_TOTAL),
        }
    ).withColumn("change_pct", (safe_divide("revenue", "prior_year_revenue") - 1) * 100)


def iso_week_segment_series(
    spark: SparkSession, source: str | Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a gap-filled ISO week series per segment, with trailing 13-week revenue and customer counts.

    The trailing distinct customer count is a running sum of two events per customer and week: +1 in the week of
    a purchase, and -1 either 13 weeks later or in the week of their next purchase, whichever comes first.
    """
    customer_weeks_df = (
        build_segment_sales(open_source(spark, source), rules)
        .groupBy(
            "trait_segment", "customer_id", week_start("order_date").alias("week_start")
        )
        .agg(F.sum("amount").alias("revenue"))
    )
    next_week = lead("week_start").over(
        Window.partitionBy("trait_segment", "customer_id").orderBy("week_start")
    )
    intervals_df = checkpointed(
        customer_weeks_df.withColumn(
            "leaves", least(next_week, date_add("week_start", 7 * TRAILING_WEEKS))
        )
        .groupBy("trait_segment", "week_start", "leaves")
        .agg(F.sum("revenue").alias("revenue"), count("*").alias("customers"))
    )
    first_week, last_week = intervals_df.agg(
        F.min("week_start"), F.max("week_start")
    ).first()
    day_offsets = sequence(
        lit(0), datediff(date_literal(last_week), date_literal(first_week)), lit(7)
    )
    week_spine_df = (
        intervals_df.select("trait_segment")
        .distinct()
        .withColumn("offset", explode(day_offsets))
        .select(
            "trait_segment",
            date_add(date_literal(first_week), "offset").alias("week_start"),
        )
    )
    entries_df = intervals_df.selectExpr(
        "trait_segment", "week_start", "revenue", "customers", "customers AS change"
    )
    exits_df = intervals_df.selectExpr(
        "trait_segment", "leaves AS week_start", "-customers AS change"
    )
    weekly_df = (
        entries_df.unionByName(
            exits_df.filter(col("week_start") <= date_literal(last_week)),
            allowMissingColumns=True,
        )
        .unionByName(week_spine_df, allowMissingColumns=True)
        .groupBy("trait_segment", "week_start")
        .agg(
            money_sum("revenue").alias("revenue"),
            *(
                fill_missing(F.sum(name), 0).alias(name)
                for name in ("customers", "change")
            ),
        )
    )
    segment_window = Window.partitionBy("trait_segment").orderBy("week_start")
    return weekly_df.select(
        "trait_segment",
        "week_start",
        extract(lit("YEAROFWEEK"), "week_start").cast("long").alias("iso_year"),
        weekofyear("week_start").cast("long").alias("iso_week"),
        "revenue",
        "customers",
        to_money_total(
            F.sum("revenue").over(segment_window.rowsBetween(1 - TRAILING_WEEKS, 0))
        ).alias("revenue_13w"),
        F.sum("change").over(segment_window).alias("customers_13w"),
    )


def point_in_time_segment_revenue(
    spark: SparkSession,
    source: str | Source,
    scope: Scope = DEFAULT_SCOPE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return yearly sales by each customer's segment at order time, rather than their current segment.

    The segment comes from the scope's snapshot that was active when the order was placed. The order is labeled
    ``Unprofiled`` if no snapshot existed yet or the customer is missing from that snapshot.
    """
    order_book, profiles_df = open_source(spark, source).order_book_and(
        "published_profiles"
    )
    history_df = profiles_df.filter(has_values(scope.widget))
    segments_df = history_df.groupBy("customer_id", "published_at").agg(
        F.min("trait_segment").alias("trait_segment")
    )

    orders_df = filter_shopper_rows(
        reportable_order_totals(order_book, rules), order_book
    )
    as_of_df = _join_snapshot_as_of(orders_df, history_df, order_book.headers, rules)
    joined_df = skew_join(
        as_of_df,
        segments_df,
        ["customer_id", "published_at"],
        "left",
        left_hot=order_book.hot_customers,
    )
    return joined_df.groupBy(
        calendar_year("order_date").alias("order_year"),
        fill_missing("trait_segment", UNPROFILED_LABEL).alias("trait_segment"),
    ).agg(*sales_measures())


def _join_snapshot_as_of(
    orders_df: DataFrame, history_df: DataFrame, headers_df: DataFrame, rules: Rules
) -> DataFrame:
    """Add the ``published_at`` of the scope's latest snapshot as of each order, or null if none existed yet.

    The as-of join is implemented as an equi-join on month against the snapshots that were active in that month.
    """
    snapshots_df = build_snapshot_sequence(history_df).select("published_at", "next_at")
    sentinel_df = snapshots_df.agg(
        timestamp_ntz_literal(None).alias("published_at"),
        F.min("published_at").alias("next_at"),
    )
    start = greatest("published_at", timestamp_ntz_literal(rules.report_start))
    end = least("next_at", headers_df.agg(F.max("order_date")).scalar())
    months = when(start <= end, sequence(month_index(start), month_index(end)))
    periods_df = materialize_with_stats(
        snapshots_df.unionByName(sentinel_df).withColumn("month", explode(months))
    )

    order_month = month_index("order_date").alias("month")
    hot_months = HotKeys(headers_df.select(order_month), "month")
    candidates_df = skew_join(
        orders_df.select("*", order_month), periods_df, "month", left_hot=hot_months
    )
    return candidates_df.filter(
        "(published_at IS NULL OR published_at <= order_date) AND (next_at IS NULL OR order_date < next_at)"
    ).drop("month", "next_at")
