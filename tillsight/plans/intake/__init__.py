"""Jobs that ingest, validate and merge incoming orders and update the tables derived from them."""

from tillsight.plans.intake.expiry import expired_customer_purge
from tillsight.plans.intake.feed import order_feed_ingest, order_feed_upsert
from tillsight.plans.intake.segments import stored_segments_merge
from tillsight.plans.intake.updates import (
    incremental_customer_totals,
    late_order_rollup_update,
)

__all__ = [
    "expired_customer_purge",
    "incremental_customer_totals",
    "late_order_rollup_update",
    "order_feed_ingest",
    "order_feed_upsert",
    "stored_segments_merge",
]
