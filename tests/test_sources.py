"""Test schema enforcement, source layouts and versioned tables."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import DateTimeException, SparkRuntimeException
from pyspark.sql.functions import expr
from tillsight.session import get_shared_dir
from tillsight.sources import Layout, ParquetSource, StoredAs
from tillsight.sources.schemas import SchemaError
from tillsight.sources.versioned import ConcurrentWriteError, VersionedTable


def ids(df):
    return sorted(row.id for row in df.collect())


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    columns = {"order_id": [1], "customer_id": [1.5], "total": ["1"]}
    pq.write_table(pa.table(columns), tmp_path / "order_headers.parquet")
    with pytest.raises(
        SchemaError,
        match="customer_id is double, not bigint; channel is missing; total is string",
    ):
        ParquetSource(spark, str(tmp_path)).read("order_headers")


def test_read_widens_types_and_drops_extra_columns(spark, tmp_path):
    columns = {
        "note": ["x"],
        "order_id": pa.array([1], pa.int32()),
        "customer_id": ["c-1"],
        "channel": ["Retail"],
        "total": [Decimal("1.5")],
        "order_date": [date(2019, 1, 2)],
        "loaded_at": [datetime(2019, 1, 3)],
    }
    pq.write_table(pa.table(columns), tmp_path / "order_headers.parquet")
    types = [
        data_type
        for _, data_type in ParquetSource(spark, str(tmp_path))
        .read("order_headers")
        .dtypes
    ]
    assert types == [
        "bigint",
        "string",
        "string",
        "decimal(18,2)",
        "timestamp_ntz",
        "timestamp_ntz",
    ]


def test_layout_renames_casts_and_fills_columns(spark, tmp_path):
    def write_and_read(table_name, order_dates):
        columns = {
            "Order No.": [1, 2],
            "customer_id": [7, 7],
            "total": [9.99, float("nan")],
            "order_date": order_dates,
        }
        pq.write_table(pa.table(columns), tmp_path / f"{table_name}.parquet")
        column_mapping = {"order_id": "Order No."}
        constant_columns = {"channel": "Retail"}
        stored_as = StoredAs(
            table_name,
            column_mapping,
            absent=["loaded_at"],
            convert=["total", "order_date"],
            fixed=constant_columns,
        )
        return (
            ParquetSource(spark, str(tmp_path), Layout({"order_headers": [stored_as]}))
            .read("order_headers")
            .collect()
        )

    assert write_and_read("good", ["2019-01-02", None]) == [
        (1, 7, "Retail", Decimal("9.99"), datetime(2019, 1, 2), None),
        (2, 7, "Retail", None, None, None),
    ]
    with pytest.raises(DateTimeException):
        write_and_read("bad", ["2019-01-02", "soon"])


def test_absent_column_reads_as_null(spark, tmp_path):
    pq.write_table(pa.table({"customer_id": [1]}), tmp_path / "accounts.parquet")
    layout = Layout({"customer_details": [StoredAs("accounts", absent=["state"])]})
    assert ParquetSource(spark, str(tmp_path), layout).read(
        "customer_details"
    ).collect() == [(1, None)]


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path / "a table"))


def test_overwrite_preserves_existing_reader_snapshot(spark, reopen):
    reopen().write(spark.range(3))
    snapshot_df = reopen().read()
    reopen().write(snapshot_df.selectExpr("id + 10 AS id"))
    assert (ids(snapshot_df), ids(reopen().read())) == ([0, 1, 2], [10, 11, 12])


def test_uncommitted_writes_are_not_visible(spark, reopen):
    with pytest.raises(FileNotFoundError):
        reopen().read()
    reopen().write(spark.range(3))
    reopen().stage(spark.range(5))
    with pytest.raises(SparkRuntimeException):
        reopen().write(
            spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) AS id")
        )
    assert ids(reopen().read()) == [0, 1, 2]


def test_stale_writer_raises_concurrent_write_error(spark, reopen):
    stale_writer, first_writer = reopen(), reopen()
    first_writer.write(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.write(spark.range(2))
    assert ids(reopen().read()) == [0]


def test_retained_partitions_are_not_rewritten(spark, reopen):
    reopen().write(
        spark.range(4), expr("if(id < 2, 'low: 0/1', 'high')"), marks={"step": 1}
    )
    low_paths = reopen().paths({"low: 0/1"})
    reopen().write(spark.range(9, 10), "high", keep={"low: 0/1"}, marks={"step": 2})
    assert reopen().paths({"low: 0/1"}) == low_paths
    assert (ids(reopen().read()), ids(reopen().as_of("step", 1).read())) == (
        [0, 1, 9],
        [0, 1, 2, 3],
    )


def test_shared_dir_uses_checkpoint_dir_and_requires_it_on_a_cluster():
    def make_fake_session(master, conf):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_shared_dir(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", {}))
