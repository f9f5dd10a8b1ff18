"""Data sources and targets: Parquet directories, Spark catalogs, versioned tables and relational databases."""

from pyspark.sql import SparkSession

from tillsight.session import new_scratch_path
from tillsight.sources.base import Source, Target
from tillsight.sources.catalog import CatalogSource
from tillsight.sources.layout import Layout, StoredAs
from tillsight.sources.parquet import ParquetSource
from tillsight.sources.warehouse import Warehouse

__all__ = [
    "CatalogSource",
    "Layout",
    "ParquetSource",
    "Source",
    "StoredAs",
    "Target",
    "Warehouse",
    "open_source",
    "open_target",
    "open_warehouse",
]


def open_source(spark: SparkSession, source: str | Source) -> Source:
    """Resolve a job's source, given as a :class:`Source` or the path to a directory of Parquet tables."""
    return source if isinstance(source, Source) else ParquetSource(spark, str(source))


def open_warehouse(source: Source, target: str | Warehouse | None) -> Warehouse:
    """Resolve a job's target, given as a :class:`Warehouse` or a directory path. Defaults to scratch space.

    Tables that do not exist in the directory yet fall back to ``source``, which is never modified.
    """
    if isinstance(target, Warehouse):
        return target
    if isinstance(target, Target):
        raise TypeError(
            "This job stores its tables in a folder and cannot write to a database"
        )
    return Warehouse(
        source.spark, str(target or new_scratch_path(source.spark)), fallback=source
    )


def open_target(source: Source, target: str | Target | None) -> Target:
    """Like :func:`open_warehouse`, for jobs that can also write to a database."""
    return target if isinstance(target, Target) else open_warehouse(source, target)
