"""Test the output and idempotency of the landing, validation and update jobs."""

import csv

import pytest
from tillsight.plans import profiles
from tillsight.sources import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "target"))


def test_rerunning_export_does_not_duplicate_customers_in_csv_files(
    spark, sample_shop, tmp_path
):
    for _ in range(2):
        audience = profiles.winback_export(spark, sample_shop, tmp_path).collect()
    csv_files = (tmp_path / "winback_export").rglob("*.csv")
    exported_ids = [
        int(row["customer_id"])
        for file in csv_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert audience and sorted(exported_ids) == sorted(
        row.customer_id for row in audience
    )
