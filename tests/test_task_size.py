"""Test that tasks are sized from the input, even if the session would use a single shuffle partition."""

import pytest
from tillsight import task_size

FILES, ORDERS_PER_FILE = 8, 3000
TOTAL_ORDERS = FILES * ORDERS_PER_FILE


def test_session_conf_is_restored_after_last_job_exits(spark, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "1m")
    original_conf = spark.conf.getAll
    large_df = spark.range(1 << 30)
    with pytest.raises(OSError, match="stopped"), task_size.limit_task_size(large_df):
        with task_size.limit_task_size(spark.range(1)):
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
        assert (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "1024"
        )
        raise OSError("stopped by the test")
    assert spark.conf.getAll == original_conf


def is_broadcast(spark_events, table_name):
    """Return whether any plan broadcasts ``table_name`` with no join between the scan and the broadcast."""

    def has_broadcast_scan(node, under_broadcast=False):
        under_broadcast = node["nodeName"] == "BroadcastExchange" or (
            under_broadcast and "Join" not in node["nodeName"]
        )
        is_table_scan = f"/{table_name}" in node["metadata"].get("Location", "")
        return (under_broadcast and is_table_scan) or any(
            has_broadcast_scan(child, under_broadcast) for child in node["children"]
        )

    plans = spark_events("SQLExecutionStart") + spark_events(
        "SQLAdaptiveExecutionUpdate"
    )
    return any(has_broadcast_scan(plan["sparkPlanInfo"]) for plan in plans)


@pytest.mark.parametrize(("limit", "in_bytes"), [("-1", "-1"), ("1k", "1024")])
def test_lower_broadcast_threshold_is_preserved(spark, set_conf, limit, in_bytes):
    set_conf("spark.sql.autoBroadcastJoinThreshold", limit)
    with task_size.limit_broadcast_size(spark):
        assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == in_bytes
        assert (
            spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold") == in_bytes
        )
