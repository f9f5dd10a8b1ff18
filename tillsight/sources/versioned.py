"""Versioned tables with atomic commits, since plain files support neither updates nor transactions.

Spark writes each change to a new directory under ``data/``. Only after that write completes is a manifest
created under ``versions/``, listing the directories that now make up the table. Readers use the latest manifest,
so they never see a partial write, and a job can safely read the version that it is about to replace.
"""

import copy
import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, when
from pyspark.sql.types import StructType

from tillsight.files import HadoopDirectory
from tillsight.operators.key_filter import KeyFilter
from tillsight.session import create_literal_df

DEFAULT_PARTITION = "main"

_DATA_DIR_PATTERN = r"(data/[0-9a-f]{32}(/part=[^/]+)?)/[^/]+$"


class ConcurrentWriteError(RuntimeError):
    """Raised when another run modified the table after it was opened. Nothing was committed; rerun the job."""


@dataclass(frozen=True)
class Version:
    number: int = 0
    file_format: str = "parquet"
    schema: dict | None = None
    # Maps each data directory to its partition name.
    folders: dict[str, str] = field(default_factory=dict)
    # Writer progress markers, committed with the data so that a restarted job can skip completed work.
    marks: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A snapshot of a table as of when it was opened, plus any writes made through this instance.

    Rows can be written to named partitions, such as months, which can be read and overwritten independently.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self._newest = self._count_versions()
        self._current = self._version(self._newest)

    @property
    def exists(self) -> bool:
        return self._current.number > 0

    @property
    def marks(self) -> Mapping[str, Any]:
        return self._current.marks

    @property
    def parts(self) -> set[str]:
        return set(self._current.folders.values())

    def paths(self, parts: Collection[str] | None = None) -> list[str]:
        """Return the data directories of the given partitions, or of all partitions by default."""
        data_dirs = self._current.folders.items()
        return [
            f"{self.folder.path}/{data_dir}"
            for data_dir, part in data_dirs
            if parts is None or part in parts
        ]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(
                f"No version of {self.folder.path} has been written"
            )
        schema = StructType.fromJson(self._current.schema)
        paths = self.paths(parts)
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.load(paths, self._current.file_format, schema)

    def rewind(self, marker: str, value: int) -> None:
        """Roll back to the last version before ``marker`` exceeded ``value``. The next write builds on that version."""
        while self.marks.get(marker, value) > value:
            self._current = self._version(self._current.number - 1)

    def as_of(self, marker: str, value: int) -> Self:
        snapshot = copy.copy(self)
        snapshot.rewind(marker, value)
        return snapshot

    def since(self, baseline: Self) -> Self:
        """Return a view of the data written since ``baseline``, an earlier snapshot of this table."""
        return self._limited_to(
            self._current.folders.keys() - baseline._current.folders.keys()
        )

    def write(
        self,
        df: DataFrame,
        part: Column | str = DEFAULT_PARTITION,
        keep: Collection[str] = (),
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit a new version containing ``df`` plus the existing rows of the partitions in ``keep``.

        ``part`` is either the target partition name or an expression that computes it for each row.
        """
        retained_dirs = {
            data_dir: name
            for data_dir, name in self._current.folders.items()
            if name in keep
        }
        self.commit(retained_dirs | self.stage(df, part), df.schema, marks)

    def append(
        self,
        df: DataFrame,
        part: Column | str = DEFAULT_PARTITION,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        self.write(df, part, self.parts, marks)

    def update(
        self,
        condition: Column,
        column: str,
        value: Column,
        part: Column | str,
        marks: Mapping[str, Any],
    ) -> None:
        """Set ``column`` to ``value`` where ``condition`` holds, rewriting only directories with matching rows."""
        affected_view = self._holding(self._located().filter(condition))
        if affected_view.parts:
            updated_df = affected_view.read().withColumn(
                column, when(condition, value).otherwise(col(column))
            )
            self.rewrite(affected_view, updated_df, part, marks)

    def with_keys(self, keys_df: DataFrame) -> Self:
        """Return a view of the directories containing any key in ``keys_df``. Only the key columns are scanned."""
        if not self.parts:
            return self._limited_to(())
        candidates_df = KeyFilter(keys_df, *keys_df.columns).candidates(
            self._located().select(*keys_df.columns, "_folder")
        )
        return self._holding(
            candidates_df.distinct().join(keys_df, keys_df.columns, "semi")
        )

    def rewrite(
        self,
        affected_view: Self,
        df: DataFrame,
        part: Column | str,
        marks: Mapping[str, Any] | None = None,
    ) -> Self:
        """Replace only the directories in ``affected_view`` with ``df`` and return a view of the written data."""
        staged_dirs = self.stage(df, part)
        self.commit(
            self.since(affected_view)._current.folders | staged_dirs, df.schema, marks
        )
        return self._limited_to(staged_dirs)

    def compact(
        self,
        max_dirs: int = 1,
        transform_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact each partition that has more than ``max_dirs`` directories into a single directory."""
        for part, dir_count in Counter(self._current.folders.values()).items():
            if dir_count > max_dirs:
                self.write(
                    transform_fn(self.read({part})), part, keep=self.parts - {part}
                )

    def stage(
        self, df: DataFrame, part: Column | str = DEFAULT_PARTITION
    ) -> dict[str, str]:
        """Write ``df`` without committing it, and return the new directories mapped to their partition names."""
        data_dir = f"data/{uuid.uuid4().hex}"
        if isinstance(part, str):
            df.write.parquet(f"{self.folder.path}/{data_dir}")
            return {data_dir: part}
        df.withColumn("part", part).write.parquet(
            f"{self.folder.path}/{data_dir}", partitionBy="part"
        )
        partition_dirs = (
            name for name in self.folder.names_in(data_dir) if name.startswith("part=")
        )
        return {
            f"{data_dir}/{name}": unquote(name.removeprefix("part="))
            for name in partition_dirs
        }

    def commit(
        self,
        data_dirs: dict[str, str],
        schema: StructType,
        marks: Mapping[str, Any] | None,
    ) -> None:
        """Commit ``data_dirs``, which may be newly staged or existing, as the next version."""
        all_marks = {**self.marks, **(marks or {})}
        version = Version(
            self._newest + 1,
            schema=schema.toNullable().jsonValue(),
            folders=data_dirs,
            marks=all_marks,
        )
        try:
            self.folder.create_text(
                self._version_file(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(self.folder.path) from error
        self._newest, self._current = version.number, version

    def _count_versions(self) -> int:
        """Return the latest version number.

        Version numbers are contiguous, so a binary search avoids listing the many manifests that a stream creates.
        """

        def is_missing(version_no: int) -> bool:
            return not self.folder.exists(self._version_file(version_no))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _located(self) -> DataFrame:
        return self.read().withColumn(
            "_folder", regexp_extract("_metadata.file_path", _DATA_DIR_PATTERN, 1)
        )

    def _holding(self, df: DataFrame) -> Self:
        return self._limited_to(
            {
                unquote(data_dir)
                for (data_dir,) in df.select("_folder").distinct().collect()
            }
        )

    def _limited_to(self, data_dirs: Collection[str]) -> Self:
        view = copy.copy(self)
        view._current = replace(
            self._current,
            folders={name: self._current.folders[name] for name in sorted(data_dirs)},
        )
        return view

    def _version(self, version_no: int) -> Version:
        return (
            Version(**json.loads(self.folder.read_text(self._version_file(version_no))))
            if version_no
            else Version()
        )

    @staticmethod
    def _version_file(version_no: int) -> str:
        return f"versions/{version_no:08d}.json"
