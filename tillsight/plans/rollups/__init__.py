"""Sales rollups by segment, region and period, and the trends and rankings derived from them."""

from tillsight.plans.rollups.job import (
    audit_counts,
    segment_region_cube,
    segment_rollups,
    segment_sales_lines,
)
from tillsight.plans.rollups.rankings import (
    product_pair_affinity,
    top_customers_per_segment,
    top_products_per_segment,
)
from tillsight.plans.rollups.trends import (
    iso_week_segment_series,
    point_in_time_segment_revenue,
    segment_share_trend,
)

__all__ = [
    "audit_counts",
    "iso_week_segment_series",
    "point_in_time_segment_revenue",
    "product_pair_affinity",
    "segment_region_cube",
    "segment_rollups",
    "segment_sales_lines",
    "segment_share_trend",
    "top_customers_per_segment",
    "top_products_per_segment",
]
