"""Registry of jobs by name, for the CLI and other callers that select a job at run time."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsight import streaming
from tillsight.plans import (
    estimates,
    intake,
    journeys,
    learning,
    profiles,
    publishing,
    quality,
    rollups,
)

JOB_MODULES = (
    intake,
    quality,
    profiles,
    rollups,
    publishing,
    journeys,
    estimates,
    learning,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(mod, name) for mod in JOB_MODULES for name in mod.__all__
}
