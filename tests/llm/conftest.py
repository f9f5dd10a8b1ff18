import pytest


@pytest.fixture
def many_tasks(as_if_large, set_conf):
    """Use large-table query plans and Arrow batches small enough that groups and blocks cross batch boundaries."""
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "37")


@pytest.fixture
def most_rows_in_a_task(spark_events):
    """Return a function that reports the maximum shuffle records read by any task since the test started."""

    def get_max_shuffle_records():
        task_metrics = [
            event["Task Metrics"]
            for event in spark_events("TaskEnd")
            if "Task Metrics" in event
        ]
        return max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in task_metrics
        )

    return get_max_shuffle_records
