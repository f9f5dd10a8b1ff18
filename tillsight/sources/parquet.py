"""Read-only source for a directory of Parquet tables, with batch and streaming reads."""

import re
from functools import partial
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.files import HadoopDirectory
from tillsight.sources.base import Source
from tillsight.sources.footers import select_one_file_per_schema
from tillsight.sources.layout import Layout, StoredAs
from tillsight.sources.schemas import SCHEMAS, SchemaError


class ParquetSource(Source):
    """Reads tables stored as ``<base_dir>/<table>.parquet``, each a single file or a directory of files.

    Every file is validated against the declared schema, and an empty directory is read as an empty table.
    ``files_per_batch`` limits the number of new files a stream reads per micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        layout: Layout | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        super().__init__(spark)
        self.folder = base_dir.rstrip("/")
        self.layout = layout or Layout()
        self.files_per_batch = files_per_batch

    def read(self, table: str) -> DataFrame:
        return self.layout.assemble(table, partial(self._scan, table))

    def has(self, table: str) -> bool:
        base_dir = HadoopDirectory(self.spark, self.folder)
        return any(
            base_dir.exists(f"{mapping.name}.parquet") for mapping in self.layout[table]
        )

    def absent_columns(self, table: str) -> set[str]:
        return set.intersection(
            *(set(mapping.absent) for mapping in self.layout[table])
        )

    def stream(self, table: str) -> DataFrame:
        """Read ``table`` as a stream that processes each file once, including files added later."""
        return self.layout.assemble(table, partial(self._watch, table))

    def _scan(self, table: str, mapping: StoredAs) -> DataFrame:
        path = f"{self.folder}/{mapping.name}.parquet"
        try:
            df = self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.spark.read.schema(
                mapping.stored_schema(SCHEMAS[table])
            ).parquet(path)
        if len(files := df.inputFiles()) > 1:
            self._check_files(
                path, files, mapping, mapping.conform_columns(df, SCHEMAS[table]).schema
            )
        return df

    def _check_files(
        self, path: str, files: list[str], mapping: StoredAs, schema: StructType
    ) -> None:
        """Validate that all ``files`` conform to ``schema``.

        Spark infers the schema from one file and would silently read columns missing from other files as null.
        """
        for file in map(unquote, select_one_file_per_schema(self.spark, files)):
            df = self.spark.read.option("basePath", path).parquet(
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file)
            )
            try:
                actual_schema = mapping.conform_columns(df, schema).schema
            except SchemaError as error:
                raise SchemaError(f"{error} in {file}") from None
            if actual_schema.simpleString() != schema.simpleString():
                raise SchemaError(
                    f"Table {mapping.name}: {file} holds its ids in other types than the first file"
                )

    def _watch(self, table: str, mapping: StoredAs) -> DataFrame:
        reader = self.spark.readStream.schema(self._scan(table, mapping).schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
        return reader.parquet(f"{self.folder}/{{{mapping.name}.parquet}}")
