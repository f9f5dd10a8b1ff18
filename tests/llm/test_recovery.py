"""Test that multi-stage operators can recompute any intermediate data lost with an executor."""

import pytest

from tests.comparing import assert_same_rows
from tillsight.llm import queries


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "report",
    [
        queries.repeated_passages,
        queries.simhash_groups,
        queries.packed_pieces,
        queries.embedding_groups,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_shop, spark_events, report
):
    def count_map_tasks():
        return sum(
            event["Task Type"] == "ShuffleMapTask" for event in spark_events("TaskEnd")
        )

    jsc = spark.sparkContext._jsc
    cached_rdd_ids = set(jsc.getPersistentRDDs())
    result_df = report(spark, sample_shop)
    expected = result_df.toArrow()
    map_tasks_before = count_map_tasks()
    assert set(jsc.getPersistentRDDs()) <= cached_rdd_ids

    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.toArrow(), expected)
    assert count_map_tasks() > map_tasks_before
