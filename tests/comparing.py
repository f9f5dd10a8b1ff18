"""Assertions for Spark results and query plans, plus a DuckDB runner for reference SQL over the same files."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    # Sort by floating-point columns last, since actual and expected values may be rounded differently.
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _normalized_types(table: pa.Table) -> list[pa.DataType]:
    return [
        pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, counting duplicates and ignoring row order."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert _normalized_types(actual) == _normalized_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_scalable_plans(executions: list[dict]) -> None:
    """Assert that no plan contains a Cartesian or nested loop join, a Python UDF or an unpartitioned window."""
    assert executions
    for execution in executions:
        plan = execution["physicalPlanDescription"]
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan
        )
        assert not re.search(
            r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )", plan
        )
