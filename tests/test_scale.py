"""Test the query plan and task properties that jobs rely on to scale to very large inputs."""

import re
from datetime import datetime

import pytest

from tests.comparing import assert_same_rows, run_sql
from tillsight.jobs import JOBS
from tillsight.plain_sql import build_standalone_sql
from tillsight.sources import CatalogSource, ParquetSource
from tillsight.sources.base import ORDER_BOOK_TABLES

FILES, ROWS_PER_FILE = 40, 600
TOTAL_ROWS = FILES * ROWS_PER_FILE


def sum_task_metric(tasks, group, metric):
    return sum(
        task["Task Metrics"][group][metric] for task in tasks if "Task Metrics" in task
    )


def count_scan_stages(spark_events, table_name):
    """Return the number of stages that read rows from the files of ``table_name``."""

    def iter_row_accumulator_ids(node):
        if f"{table_name}.parquet" in node["metadata"].get("Location", ""):
            yield from (
                metric["accumulatorId"]
                for metric in node["metrics"]
                if metric["name"] == "number of output rows"
            )
        for child in node["children"]:
            yield from iter_row_accumulator_ids(child)

    plans = spark_events("SQLExecutionStart") + spark_events(
        "SQLAdaptiveExecutionUpdate"
    )
    accumulator_ids = {
        accumulator_id
        for plan in plans
        for accumulator_id in iter_row_accumulator_ids(plan["sparkPlanInfo"])
    }
    stage_accumulators = (
        stage["Stage Info"]["Accumulables"] for stage in spark_events("StageCompleted")
    )
    return sum(
        accumulator["ID"] in accumulator_ids
        for accumulators in stage_accumulators
        for accumulator in accumulators
    )


@pytest.mark.usefixtures("as_if_large")
def test_incremental_loads_in_one_run_share_scans(spark, sample_shop, spark_events):
    JOBS["incremental_customer_totals"](spark, sample_shop)
    # Expect one scan to count the loads, two for the initial load and one shared by all later loads.
    assert [
        count_scan_stages(spark_events, table_name)
        for table_name in ("order_headers", "order_details")
    ] == [4, 4]


@pytest.mark.usefixtures("as_if_large")
def test_single_day_load_does_not_shuffle_historical_data(
    spark, sample_shop, spark_events, tmp_path
):
    load_end_times = [datetime(2019, 12, 1), datetime(2019, 12, 2)]
    shuffle_records = []
    for num_loads in (1, 2):
        JOBS["incremental_customer_totals"](
            spark, sample_shop, tmp_path, load_end_times[:num_loads]
        )
        shuffle_records.append(
            sum_task_metric(
                spark_events("TaskEnd"),
                "Shuffle Write Metrics",
                "Shuffle Records Written",
            )
        )
    assert shuffle_records[1] - shuffle_records[0] < shuffle_records[0] / 10


def test_rollups_use_predicate_pushdown_and_column_pruning(spark, sample_shop, capsys):
    JOBS["segment_rollups"](spark, sample_shop).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<order_id:bigint,total_computed:decimal(18,2)>" in plan
    assert re.search(r"PushedFilters: .*GreaterThan\(total_computed,0", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_date,2015-01-01", plan
    )
    assert plan.count("order_details.parquet") == 1


@pytest.mark.usefixtures("as_if_large")
def test_bucketed_tables_avoid_shuffle_on_order_id(spark, sample_shop, capsys):
    spark.sql("CREATE NAMESPACE bucketed")
    for table_name in ORDER_BOOK_TABLES:
        writer = ParquetSource(spark, sample_shop).read(table_name).write
        (
            writer.bucketBy(4, "order_id") if table_name.startswith("order") else writer
        ).saveAsTable(f"bucketed.{table_name}")
    source = CatalogSource(spark, "bucketed")
    assert source.has("order_headers") and not source.has("order_feed")

    result_df = JOBS["population_stats"](spark, source)
    result_df.explain()
    assert not re.search(
        r"Exchange hashpartitioning\(.*order_id", capsys.readouterr().out
    )
    assert_same_rows(
        result_df, run_sql(sample_shop, build_standalone_sql("population_stats"))
    )
