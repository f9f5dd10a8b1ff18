"""Structured Streaming jobs that process new files from a Parquet source.

Each run processes the available files and stops; rerun it with the same target to resume. Orders can arrive
more than a year late, so no job uses a watermark, and results do not depend on micro-batch boundaries.

Rows are joined to other tables as of ingestion time; later changes to those tables are not applied retroactively.
"""

from tillsight.streaming.intake import stream_order_intake
from tillsight.streaming.matching import stream_order_line_match
from tillsight.streaming.spells import stream_active_spells
from tillsight.streaming.totals import stream_customer_rfm, stream_weekly_rollup

__all__ = [
    "stream_active_spells",
    "stream_customer_rfm",
    "stream_order_intake",
    "stream_order_line_match",
    "stream_weekly_rollup",
]
