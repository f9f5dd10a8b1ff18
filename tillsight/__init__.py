"""Customer segmentation and segment reporting for retail orders, on Apache Spark."""

from tillsight.config import Rules, Scope
from tillsight.session import build_session

__all__ = ["Rules", "Scope", "build_session"]
