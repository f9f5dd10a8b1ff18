import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
)
from tillsight.llm.sharding import assign_shards, build_lookup_table, write_shards


@pytest.mark.parametrize(("shards", "size"), [(1, 2), (7, 7), (10, 101), (256, 65_537)])
def test_shards_differ_by_at_most_one_slot(shards, size):
    slot_counts = Counter(build_lookup_table(shards, size))
    assert (
        set(slot_counts) == set(range(shards))
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_adding_or_removing_a_shard_reassigns_few_slots():
    original_table = build_lookup_table(50)
    for shards in (51, set(range(50)) - {17}):
        assert sum(
            old != new for old, new in zip(original_table, build_lookup_table(shards))
        ) < 0.03 * len(original_table)


@pytest.mark.parametrize(("shards", "size"), [(0, 7), (8, 7), (2, 9), (1, 1)])
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


@pytest.mark.usefixtures("as_if_large")
def test_assignment_matches_lookup_table_and_is_balanced_without_shuffle_or_udf(
    spark, capsys
):
    df = spark.range(12_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "string(id) AS text"
    )
    sharded_df = assign_shards(df, 8, 1009)
    lookup_table = build_lookup_table(8, 1009)
    rows = sharded_df.collect()
    assert len(rows) == 12_000 and all(
        row.shard == lookup_table[row.slot] for row in rows
    )
    assert all(
        1350 < count < 1650 for count in Counter(row.shard for row in rows).values()
    )
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not re.search(
        r"Python|Arrow|\bExchange", plan
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    df = make_documents_df(
        spark, [(1, None), (1, ""), (1, ""), (1, "x" * 2_000_000), (None, None)]
    )
    rows = assign_shards(with_conflicting_columns(df)).collect()
    assert (
        len(rows) == 5
        and len({row.shard for row in rows[:4]}) == 1
        and rows[4].shard in range(256)
    )
    assert_conflicting_columns_preserved(rows, replaced=["slot", "shard"])
    assert assign_shards(make_documents_df(spark, [])).select("shard").collect() == []


def test_write_shards_partitions_all_rows_by_shard(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents_df(spark, list(map(str, range(100)))), 4, 101
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    assert sorted(spark.read.parquet(str(tmp_path / "shards")).collect()) == sorted(
        sharded_df.collect()
    )
