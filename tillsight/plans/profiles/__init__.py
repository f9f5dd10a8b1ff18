"""Customer profiles, standalone reports for each profile component, and campaign audiences."""

from tillsight.plans.profiles.behaviour import (
    band_limit_review,
    behaviour_bands,
    channel_preference,
    discount_habits,
    discount_share_habits,
    seasonal_shoppers,
    trait_segments,
)
from tillsight.plans.profiles.campaigns import segment_control_sample, winback_export
from tillsight.plans.profiles.demographics import (
    demographic_bands,
    segment_demographic_mix,
)
from tillsight.plans.profiles.rfm import (
    micro_segment_summary,
    micro_segments,
    population_stats,
    rfm_metrics,
    rfm_quartiles,
    rfm_scores,
    year_end_rfm_backfill,
)
from tillsight.plans.profiles.value import (
    customer_growth,
    lifetime_value,
    revenue_concentration,
)

__all__ = [
    "band_limit_review",
    "behaviour_bands",
    "channel_preference",
    "customer_growth",
    "demographic_bands",
    "discount_habits",
    "discount_share_habits",
    "lifetime_value",
    "micro_segment_summary",
    "micro_segments",
    "population_stats",
    "revenue_concentration",
    "rfm_metrics",
    "rfm_quartiles",
    "rfm_scores",
    "seasonal_shoppers",
    "segment_control_sample",
    "segment_demographic_mix",
    "trait_segments",
    "winback_export",
    "year_end_rfm_backfill",
]
