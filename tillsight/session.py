"""Spark session defaults, shared scratch space and small helpers for running actions."""

import io
import re
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.files import HadoopDirectory, TempDirectory

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join over sort-merge join when one side's partitions are small enough at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates more classes than the default codegen cache holds (100), causing repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_session_lock = threading.Lock()
_contexts_with_library = weakref.WeakSet()
_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any other Spark Classic session."""
    builder = SparkSession.builder.appName("tillsight").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillsight-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/tillsight-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so later scans survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, but delete the upstream shuffle files as soon as the checkpoint is written.

    Otherwise they remain until garbage collection, and a multi-step job needs disk space for all of them at once.
    """
    conf = rows.sparkSession.conf
    # A DataFrame captures the session's shuffle cleanup mode when it is created.
    with _session_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            cleanup_enabled_df = rows.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return checkpointed(cleanup_enabled_df)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it even if it is not installed there."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _session_lock:
        if sc in _contexts_with_library or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module_path.relative_to(package_dir.parent)),
                    module_path.read_bytes(),
                )
        shared_dir = HadoopDirectory(spark, get_shared_dir(spark))
        zip_name = f"tillsight-{uuid.uuid4().hex}.zip"
        shared_dir.create(zip_name, zip_buffer.getvalue())
        sc.addPyFile(shared_dir.address(zip_name))
        _contexts_with_library.add(sc)


def materialize_with_stats(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so joins are planned with accurate size statistics.

    Spark estimates the output of a filter or aggregate to be about as large as its input. For a small result from
    a large table, that prevents a broadcast join and shuffles the other side unnecessarily.
    The files are kept until the enclosing :func:`scratch_scope` exits or, without one, until the application ends.
    """
    temp_dir = TempDirectory(rows.sparkSession, get_shared_dir(rows.sparkSession))
    if scope := _scratch_scope.get():
        scope.callback(temp_dir.release)
    rows.write.parquet(f"{temp_dir.path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{temp_dir.path}/rows")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all files written by :func:`materialize_with_stats` within this context on exit.

    Intended for steps that write out their entire result.
    """
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side values, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that a small one does not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
