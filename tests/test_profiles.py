"""End-to-end tests for the profile job and the campaign export."""

import pytest

from tests.comparing import assert_same_rows
from tillsight.config import Rules
from tillsight.plans import profiles


def test_export_writes_csv_partitioned_by_channel_and_overwrites(
    spark, sample_shop, tmp_path
):
    exported_df = profiles.winback_export(spark, sample_shop, tmp_path)
    partition_dirs = {
        partition_dir.name.removeprefix("part="): partition_dir
        for partition_dir in tmp_path.glob("winback_export/part=*")
    }
    assert_same_rows(
        spark.read.csv(
            list(map(str, partition_dirs.values())), exported_df.schema, header=True
        ),
        exported_df,
    )
    assert set(partition_dirs) == {row.channel_band for row in exported_df.collect()}
    for band, partition_dir in partition_dirs.items():
        header, *rows = next(partition_dir.glob("*.csv")).read_text().splitlines()
        assert header == ",".join(exported_df.columns)
        assert all(row.endswith(band) for row in rows)
    assert profiles.winback_export(
        spark, sample_shop, tmp_path, Rules(active_days=9000, dormant_days=9001)
    ).isEmpty()
