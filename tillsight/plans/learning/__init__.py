"""Model training and scoring jobs."""

from tillsight.plans.learning.clusters import (
    loyalty_cluster_sweep,
    loyalty_model_scoring,
    loyalty_tiers,
    loyalty_tiers_repeatable,
    rfm_clusters,
)
from tillsight.plans.learning.forecast import segment_revenue_forecast
from tillsight.plans.learning.lifetime import (
    lifetime_value_backtest,
    probabilistic_lifetime_value,
)
from tillsight.plans.learning.predictions import (
    age_band_imputation,
    dormancy_prediction,
    next_year_spend_prediction,
)

__all__ = [
    "age_band_imputation",
    "dormancy_prediction",
    "lifetime_value_backtest",
    "loyalty_cluster_sweep",
    "loyalty_model_scoring",
    "loyalty_tiers",
    "loyalty_tiers_repeatable",
    "next_year_spend_prediction",
    "probabilistic_lifetime_value",
    "rfm_clusters",
    "segment_revenue_forecast",
]
