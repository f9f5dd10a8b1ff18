"""Test that the profile job's large-table optimisations produce identical monetary amounts."""

import random

import pytest
from pyspark.sql.functions import col
from tillsight.functions.money import MONEY, float_to_money
from tillsight.session import create_literal_df


def test_float_to_money_matches_decimal_cast(spark):
    rng = random.Random(5)
    amounts = [
        None,
        float("nan"),
        float("inf"),
        -0.0,
        0.005,
        1.005,
        2.675,
        0.1 + 0.2,
        9999999999999.99,
        1e13,
        9e15,
    ]
    amounts += [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(16), rng.randint(1, 4))
        for _ in range(20000)
    ]
    df = create_literal_df(spark, [(amount,) for amount in amounts], "amount double")
    assert (
        df.filter(
            ~float_to_money(col("amount")).eqNullSafe(col("amount").cast(MONEY))
        ).collect()
        == []
    )
