"""Spark configuration overrides that keep task size bounded regardless of input size.

Spark sizes tasks by compressed bytes, but hash joins and aggregations on narrow rows need about twenty times that in
memory. With a fixed number of shuffle partitions, tasks also grow with the input.
"""

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Maximum compressed bytes a task should read from files or from a shuffle.
TASK_BYTES = 16 << 20
# Rows are larger in a shuffle than in Parquet. AQE coalesces any partitions that turn out too small.
PARTITIONS_PER_TASK = 2
# ID-only data expands far more in a hash table than other rows do, so this many broadcasts must fit in TASK_BYTES.
BROADCASTS_PER_TASK = 16

_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass
class _ConfOverrideState:
    """A session's original settings and the number of running jobs that override them."""

    settings: dict[str, str | None]
    jobs: int = 0


_lock = threading.Lock()
_active_overrides: dict[str, _ConfOverrideState] = {}


def limit_task_size(*tables: DataFrame, finer: int = 1) -> AbstractContextManager[None]:
    """Limit tasks in this context to about ``TASK_BYTES / finer``, scaling the partition count to the size of ``tables``.

    These settings are session-wide. Stricter values are kept, and all are restored when the last overriding job ends.
    """
    spark = tables[0].sparkSession
    task_bytes = TASK_BYTES // finer
    num_partitions = (
        PARTITIONS_PER_TASK * sum(map(_estimate_source_bytes, tables)) // task_bytes
    )

    def get_overrides() -> Iterator[tuple[str, int]]:
        for key in _PARTITION_SIZE_CONFS:
            if (size := spark.conf.get(key, None)) is None or _parse_size_bytes(
                spark, size
            ) > task_bytes:
                yield key, task_bytes
        if num_partitions > int(
            spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
            or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            yield _INITIAL_PARTITIONS_CONF, num_partitions

    return _override_conf(spark, get_overrides)


def limit_broadcast_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap broadcast thresholds so broadcast tables are small in memory, not just on disk. Lower thresholds are kept.

    Build joins inside this context too: whether they are salted depends on which tables will be broadcast.
    """

    def get_overrides() -> Iterator[tuple[str, int]]:
        static_threshold = spark.conf.get(_BROADCAST_THRESHOLD_CONF)
        aqe_threshold = (
            spark.conf.get(_AQE_BROADCAST_THRESHOLD_CONF, None) or static_threshold
        )
        yield _BROADCAST_THRESHOLD_CONF, min(
            _parse_size_bytes(spark, static_threshold),
            TASK_BYTES // BROADCASTS_PER_TASK,
        )
        yield _AQE_BROADCAST_THRESHOLD_CONF, min(
            _parse_size_bytes(spark, aqe_threshold), TASK_BYTES
        )

    return _override_conf(spark, get_overrides)


def use_concurrent_writers(
    spark: SparkSession, folders: int
) -> AbstractContextManager[None]:
    """Let each task write to a few partition ``folders`` concurrently instead of buffering and sorting all its rows."""
    # Spark falls back to sorting as soon as the limit is reached, so the limit must exceed the number of folders.
    return _override_conf(
        spark,
        lambda: [
            (
                _MAX_FILE_WRITERS_CONF,
                max(int(spark.conf.get(_MAX_FILE_WRITERS_CONF)), folders + 1),
            )
        ],
    )


@contextmanager
def _override_conf(
    spark: SparkSession, overrides: Callable[[], Iterable[tuple[str, int]]]
) -> Iterator[None]:
    """Apply the settings ``overrides`` derives from the current config until the session's last overriding job ends."""
    session_id = spark._jsparkSession.sessionUUID()
    with _lock:
        new_settings = dict(overrides())
        state = _active_overrides.setdefault(session_id, _ConfOverrideState({}))
        for key, value in new_settings.items():
            state.settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)
        state.jobs += 1
    try:
        yield
    finally:
        with _lock:
            state.jobs -= 1
            if not state.jobs:
                for key, value in _active_overrides.pop(session_id).settings.items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def _parse_size_bytes(spark: SparkSession, size: str) -> int:
    """Parse a size setting into bytes. Returns -1 for negative values, which disable the feature."""
    return (
        -1
        if size.startswith("-")
        else spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
    )


def _estimate_source_bytes(table: DataFrame) -> int:
    """Estimate the total size of the sources that ``table`` scans. Sources without statistics count as 0."""
    default_size = (
        table.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    scans = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )
    return sum(size for size in sizes if size != default_size)
