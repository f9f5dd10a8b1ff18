"""Job configuration: band thresholds, the target report and the run time."""

from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise


@dataclass(frozen=True)
class Rules:
    """Thresholds that map customer metrics to labels. Each threshold is an inclusive upper bound."""

    spend_limits: tuple[int, int, int, int] = (80, 300, 1000, 2000)
    frequency_limits: tuple[int, int] = (1, 4)
    range_limits: tuple[int, int, int] = (1, 4, 15)
    income_limits: tuple[int, int, int] = (49, 100, 150)
    active_days: int = 201
    dormant_days: int = 658
    stagnant_growth_pct: int = 5
    # Rollups cover the years after this one; profiles always use the full history.
    report_after_year: int = 2014
    # If true, compute discount bands from discount / revenue. Existing reports use the inverse ratio.
    upright_discount: bool = False

    def __post_init__(self) -> None:
        counts = {
            "spend_limits": 4,
            "frequency_limits": 2,
            "range_limits": 3,
            "income_limits": 3,
            "recency_limits": 2,
        }
        for name, count in counts.items():
            limits = getattr(self, name)
            if len(limits) != count or any(
                low >= high for low, high in pairwise(limits)
            ):
                raise ValueError(f"{name} must be {count} rising numbers, not {limits}")

    @property
    def recency_limits(self) -> tuple[int, int]:
        return self.active_days, self.dormant_days

    @property
    def report_start(self) -> datetime:
        return datetime(self.report_after_year + 1, 1, 1)


@dataclass(frozen=True)
class Scope:
    """The target report of a refresh, identified by its project, widget and rollup chart."""

    project_id: str
    widget_id: str
    widget_name: str = "SEGMENTCHART"

    @property
    def widget(self) -> dict[str, str]:
        """Key column values for this scope's profiles and status row."""
        return {"project_id": self.project_id, "widget_id": self.widget_id}

    @property
    def chart(self) -> dict[str, str]:
        """Key column values for this scope's rollups."""
        return self.widget | {"widget_name": self.widget_name}


DEFAULT_RULES = Rules()
DEFAULT_SCOPE = Scope("00000000-0000-4000-8000-000000000001", "SEGMENTATIONLIST")
DEFAULT_RUN_TIME = datetime(2020, 2, 1)
DEFAULT_SEED = 42
