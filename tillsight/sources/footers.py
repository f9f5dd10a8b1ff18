"""Detect the distinct schemas in a Parquet table by reading file footers on the executors."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillsight.session import create_literal_df


def select_one_file_per_schema(
    spark: SparkSession, file_uris: Sequence[str]
) -> list[str]:
    """Return one representative file for each distinct schema in ``file_uris``.

    Files that Arrow cannot open, such as those on a filesystem only Spark can access, are always included.
    """

    def read_schema_key(uri: str) -> str:
        try:
            filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
            return repr(
                [
                    (field.name, field.type)
                    for field in pq.read_schema(path, filesystem=filesystem)
                ]
            )
        except (OSError, pa.ArrowException):
            return uri

    def add_schema_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "schema",
                pa.array(map(read_schema_key, batch["file"].to_pylist()), pa.string()),
            )

    files_df = create_literal_df(spark, [(uri,) for uri in file_uris], "file string")
    schemas_df = files_df.mapInArrow(add_schema_column, "file string, schema string")
    return sorted(
        uri for _, uri in schemas_df.groupBy("schema").agg(F.min("file")).collect()
    )
