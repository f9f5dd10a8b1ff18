"""Test column functions on both sides of each threshold and on parsing and date arithmetic edge cases."""

from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import array, col, lit, struct

from tillsight.config import Rules
from tillsight.functions import bands, dates, metrics, text
from tillsight.session import create_literal_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that maps each input to a column function's result, given types such as ``long, string``."""

    def apply_function(column_fn, input_types, inputs):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        df = create_literal_df(
            spark,
            rows,
            ", ".join(
                f"c{i} {data_type}"
                for i, data_type in enumerate(input_types.split(", "))
            ),
        )
        return dict(
            zip(
                inputs,
                (
                    row[0]
                    for row in df.select(column_fn(*map(col, df.columns))).collect()
                ),
            )
        )

    return apply_function


def test_spend_band_upper_bounds_are_inclusive_to_the_cent(evaluate):
    expected = {}
    for threshold, lower_band, upper_band in zip(
        (80, 300, 1000, 2000), bands.SPEND_BANDS, bands.SPEND_BANDS[1:]
    ):
        for num_orders in (1, 3, 10**15):
            expected |= {
                (Decimal(threshold * num_orders), num_orders): lower_band,
                (threshold * num_orders + Decimal("0.01"), num_orders): upper_band,
            }
    assert evaluate(bands.spend_band, "decimal(28,2), long", expected) == expected


def test_season_band_requires_strict_majority(evaluate):
    def build_season_band(march, december):
        return bands.season_band(
            [lit(0)] * 2 + [march] + [lit(0)] * 8 + [december], march + december
        )

    expected = {
        (2, 2): "Sporadic Shoppers",
        (3, 2): "March Shoppers",
        (0, 1): "December Shoppers",
    }
    assert evaluate(build_season_band, "long, long", expected) == expected


@pytest.mark.parametrize(
    ("upright", "expected"),
    [
        (
            False,
            {
                (10, 0, "Always Offline"): ["Bargain Hunter offline", None],
                (10, 9, "Mostly Online"): [None, "Bargain Hunter Online"],
                (10, 10, "Mostly Offline"): ["Occasional Discounter Offline", None],
                (10, -1, "Always Online"): [None, None],
                (10, 1, "missing"): [None, None],
            },
        ),
        (
            True,
            {
                (10, 0, "Always Offline"): ["Full Price Shopper Offline", None],
                (10, 10, "Always Online"): [None, "Occasional Discounter Online"],
                (10, 11, "Always Online"): [None, "Bargain Hunter Online"],
                (10, -1, "Always Online"): [None, None],
            },
        ),
    ],
)
def test_channel_discount_bands(evaluate, upright, expected):
    def build_discount_bands(*columns):
        return array(
            *bands.channel_discount_bands(
                *columns, Rules(upright_discount=upright)
            ).values()
        )

    assert evaluate(build_discount_bands, "long, long, string", expected) == expected


def test_growth_rate_rounds_half_to_even_without_negative_zero(evaluate):
    inputs = [(9, 8), (11, 8), (999, 1000)]
    actual = evaluate(
        lambda *columns: metrics.growth_rate(*columns, 1), "long, long", inputs
    )
    assert list(map(str, actual.values())) == ["12.0", "38.0", "0.0"]
    assert evaluate(
        lambda *columns: metrics.growth_rate(*columns, 0), "long, long", inputs
    ) == dict.fromkeys(inputs)


def test_value_on_quartile_boundary_scores_in_lower_quartile(evaluate):
    def build_scores(value):
        return array(
            metrics.recency_score(value, [1, 1, 3]),
            metrics.value_score(value, [1, 1, 3]),
        )

    expected = {1: [1, 4], 2: [3, 2], 3: [3, 2], 4: [4, 1]}
    assert evaluate(build_scores, "long", expected) == expected


def test_elapsed_days_counts_full_days_regardless_of_dst(evaluate):
    expected = {
        (datetime(2019, 1, 1, 23), datetime(2019, 1, 2, 1)): 0,
        (datetime(2019, 1, 1, 0, 0, 0, 1), datetime(2019, 1, 2)): 0,
        (datetime(2018, 11, 4, 0, 30), datetime(2018, 11, 5, 0, 30)): 1,
        (datetime(1, 1, 1), datetime(9999, 12, 31)): 3_652_058,
    }
    assert (
        evaluate(dates.elapsed_days, "timestamp_ntz, timestamp_ntz", expected)
        == expected
    )


def test_calendar_parts_pairs_iso_week_with_calendar_year(evaluate):
    expected = {
        datetime(2018, 12, 31): (2018, 4, 12, "Dec", 1),
        datetime(2016, 1, 1): (2016, 1, 1, "Jan", 53),
    }
    assert (
        evaluate(
            lambda ts: struct(*dates.calendar_parts(ts).values()),
            "timestamp_ntz",
            expected,
        )
        == expected
    )


def test_rules_reject_incomplete_or_unordered_thresholds():
    with pytest.raises(ValueError, match="recency_limits"):
        Rules(active_days=700)
    with pytest.raises(ValueError, match="spend_limits must be 4"):
        Rules(spend_limits=(1, 2))
