"""Reports on source data quality issues and their impact on published metrics."""

from tillsight.plans.quality.amounts import (
    employee_purchases,
    header_line_reconciliation,
    late_order_report,
    revenue_reconciliation,
)
from tillsight.plans.quality.keys import source_key_audit, state_match_report
from tillsight.plans.quality.returns import customer_returns

__all__ = [
    "customer_returns",
    "employee_purchases",
    "header_line_reconciliation",
    "late_order_report",
    "revenue_reconciliation",
    "source_key_audit",
    "state_match_report",
]
