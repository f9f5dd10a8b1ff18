"""Approximate counterparts of the exact reports."""

from tillsight.plans.estimates.sketches import (
    approx_heavy_keys,
    approx_rfm_quartiles,
    approx_rollup_customers,
    approx_year_overlap,
)

__all__ = [
    "approx_heavy_keys",
    "approx_rfm_quartiles",
    "approx_rollup_customers",
    "approx_year_overlap",
]
