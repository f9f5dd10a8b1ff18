"""Customer journey reports: retention, channel switching and revenue growth."""

from tillsight.plans.journeys.channels import channel_switching
from tillsight.plans.journeys.growth import revenue_growth_bridge
from tillsight.plans.journeys.retention import (
    cohort_retention,
    daily_recency_band_counts,
    purchase_gap_percentiles,
    second_order_survival,
)

__all__ = [
    "channel_switching",
    "cohort_retention",
    "daily_recency_band_counts",
    "purchase_gap_percentiles",
    "revenue_growth_bridge",
    "second_order_survival",
]
