"""Publish profiles and rollups as snapshots, and maintain the snapshot history."""

from tillsight.plans.publishing.history import (
    profile_drift_report,
    segment_history_intervals,
    segment_migration,
    segment_share_projection,
)
from tillsight.plans.publishing.recovery import refresh_restart
from tillsight.plans.publishing.upkeep import (
    rollup_restatement,
    snapshot_archive,
    snapshot_integrity_audit,
    snapshot_rollback,
    widget_status_update,
)

__all__ = [
    "profile_drift_report",
    "refresh_restart",
    "rollup_restatement",
    "segment_history_intervals",
    "segment_migration",
    "segment_share_projection",
    "snapshot_archive",
    "snapshot_integrity_audit",
    "snapshot_rollback",
    "widget_status_update",
]
