"""Test that streaming results match batch results regardless of input file splits, restarts and retries."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tillsight import streaming
from tillsight.sources import Warehouse, batches

# Maps each job to its streaming source tables and the last table written in each micro-batch.
STREAMS = {
    streaming.stream_order_intake: (["order_headers"], "clean_orders"),
    streaming.stream_customer_rfm: (["order_details"], "customer_rfm"),
    streaming.stream_weekly_rollup: (["order_headers"], "weekly_rollup"),
    streaming.stream_active_spells: (["order_headers"], "active_spells"),
    streaming.stream_order_line_match: (
        ["order_headers", "order_details"],
        "order_line_matches",
    ),
}


def delete_last_commit(target_dir):
    """Simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""
    last_commit = max(
        target_dir.glob("_streams/*/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_merge_writes_only_changed_keys_until_compaction(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    counts_table = batches.KeyedTable(warehouse.table("counts"), ["id"])
    for batch_id in range(17):
        updates_df = spark.range(batch_id, batch_id + 2, numPartitions=1).withColumn(
            "n", lit(1)
        )
        counts_table.merge(
            updates_df, batch_id, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
        )
    assert counts_table.table.read().count() == 2 * 17

    warehouse.compact("counts")
    assert sorted(warehouse.read("counts").collect()) == [
        (0, 1),
        *((key, 2) for key in range(1, 17)),
        (17, 1),
    ]
    assert len(warehouse.table("counts").paths()) == 1
