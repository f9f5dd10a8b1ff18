"""Build small source datasets for tests. All rows, including the malformed strings, are synthetic."""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillsight.config import DEFAULT_SCOPE
from tillsight.sources.schemas import ID_COLUMNS, SCHEMAS, TEXT

PROJECT, WIDGET, CHART = DEFAULT_SCOPE.chart.values()


def make_arrow_table(
    table_name: str, rows: Sequence[tuple | dict], string_ids: bool = False
) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. Decimals and timestamps may be strings."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    columns = {}
    for field in schema:
        column = pa.array(
            [_coerce_value(record.get(field.name), field.type) for record in records],
            field.type,
        )
        columns[field.name] = (
            column.cast(pa.string())
            if string_ids and field.name in ID_COLUMNS
            else column
        )
    return pa.table(columns)


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def append_parquet_file(
    data_dir: str | Path, table_name: str, rows: Sequence, string_ids: bool = False
) -> None:
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows, string_ids),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def worked_example() -> dict[str, list]:
    """Return a dataset of four customers and one employee, small enough to verify every metric by hand."""
    return {
        "customer_details": [(1, " N.Y. "), (2, None), (3, "ca"), (4, "ZZ"), (9, "NY")],
        "employee_details": [(9,)],
        "region_details": [
            ("NY", "New York", "Northeast"),
            ("CA ", "California", "West"),
        ],
        "customer_demographics": [
            (1, "$125K+", "55-64"),
            (2, "<$50K", "n/a"),
            (3, None, "<35"),
        ],
        "order_headers": [
            (10, 1, "Website", 1000, "2016-01-01"),
            (11, 1, "Retail", 3000, "2018-12-31"),
            (20, 2, "Retail", 80, "2018-06-13"),
            (21, 2, "Website", 0, "2018-07-01"),
            (30, 3, "Website", 320, "2018-06-12"),
            (40, 4, "Phone", 500, "2017-03-12"),
            (90, 9, "Retail", 700, "2019-05-05"),
        ],
        "order_details": [
            make_order_line(10, 1, 1000, 100),
            make_order_line(11, 2, 3000, 0),
            make_order_line(20, 1, 80, 0),
            make_order_line(21, 1, 5, 0),
            make_order_line(30, 1, 300, 300),
            make_order_line(30, None, 20, 0),
            make_order_line(40, 3, 500, None),
            make_order_line(40, 4, -5, 0),
            make_order_line(90, 1, 700, 0),
        ],
        "project_widgets": [(PROJECT, WIDGET, "INP"), ("other", WIDGET, "NEW")],
    }


def make_order_line(
    order_id, product_id, amount, discount=None, loaded_at=None
) -> tuple:
    return order_id, 1, product_id, "shipped", discount, amount, loaded_at


def make_published_profile(
    project_id,
    published_at,
    sno,
    customer_id,
    active,
    trait_segment="Core",
    micro_segment="Failed",
) -> dict:
    defaults = {
        field.name: "x" if field.dataType == TEXT else 1
        for field in SCHEMAS["published_profiles"]
    }
    return defaults | {
        "project_id": project_id,
        "widget_id": WIDGET,
        "published_at": published_at,
        "sno": sno,
        "customer_id": customer_id,
        "active": active,
        "trait_segment": trait_segment,
        "micro_segment": micro_segment,
    }


RAW_TOTAL_STRINGS = [
    *("12", "12.5", " 12.50 ", "-0.01", "0007", "9999999999999999.99", "", "  ", None),
    *(
        "12.",
        ".5",
        "+1",
        "1e3",
        "12.345",
        "12,50",
        "$12",
        "NaN",
        "12\n",
        "\t12",
        "１２",
        "10000000000000000",
    ),
]
RAW_DATE_STRINGS = [
    *(
        "2019-03-01",
        " 2016-02-29 ",
        "2019-03-01T23:59:59.999999",
        "2018-11-04 00:30:00",
        "0001-01-01",
        "",
        None,
    ),
    *(
        "1582-10-10",
        "2019-02-29",
        "0000-01-01",
        "2019-3-1",
        "2019-03",
        "2019-03-01 24:00:00",
        "2019-03-01 10:00:60",
    ),
    *(
        "2019-03-01 10:00",
        "2019-03-01T10:00:00Z",
        "2019-03-01 10:00:00.1234567",
        "2019-03-01\n",
        "03/01/2019",
    ),
]
TRAIT_SEGMENTS = ["Core", "Thrifty", "Enthusiasts", "Potential Enthusiasts", "ALL"]
MICRO_SEGMENTS = ["Failed", "Best Customer", "Big Spenders", "ästhetes"]


def generate_dirty_rows(seed: int) -> dict[str, list]:
    """Generate tables with nulls, duplicates, key conflicts, boundary values and skewed customer, order and product IDs."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 5
        return rng.sample(rows, len(rows))

    def random_customer_id():
        return maybe_null(1 if rng.random() < 0.33 else rng.randint(-2, 64))

    def random_order_id():
        return maybe_null(7 if rng.random() < 0.12 else rng.randint(1, 330))

    def random_amount():
        return maybe_null(
            choice(
                [
                    0,
                    -5,
                    "0.01",
                    80,
                    "80.01",
                    300,
                    1000,
                    2000,
                    *[rng.randint(1, 90000) / 100] * 12,
                ]
            )
        )

    def random_timestamp():
        days = choice(
            [0, 201, 202, 203, 658, 659, 660, 1461, *[rng.randint(-700, 1825)] * 14]
        )
        time_of_day = choice([0, 0, 1, 86_399_999_999, rng.randrange(86_400_000_000)])
        return datetime(2014, 12, 31) + timedelta(days=days, microseconds=time_of_day)

    def random_load_time(order_time):
        hours = choice([0, 1, -1, 24, -24, 24.001, -24.001, 30, 24 * 90, 24 * 400])
        return maybe_null(order_time + timedelta(hours=hours))

    order_times = {order_id: random_timestamp() for order_id in [None, *range(1, 331)]}
    headers = []
    for order_id in (random_order_id() for _ in range(320)):
        order_date = choice([order_times[order_id]] * 3 + [random_timestamp()])
        channel = choice(
            ["Retail", "Website"] * 4 + ["Phone", "retail", " Website", None]
        )
        headers.append(
            (
                order_id,
                random_customer_id(),
                channel,
                random_amount(),
                maybe_null(order_date),
                random_load_time(order_times[order_id]),
            )
        )
    lines = []
    for order_id in (random_order_id() for _ in range(700)):
        product_id = maybe_null(choice([1, rng.randint(1, 9), rng.randint(1, 150)]))
        lines.append(
            make_order_line(
                order_id,
                product_id,
                random_amount(),
                choice([None, 0, random_amount()]),
                random_load_time(order_times[order_id]),
            )
        )

    profiles, rollups = [], []
    for project_id, num_runs, run_size in (
        (PROJECT, 5, 40),
        ("other", 3, 6),
        ("OTHER", 1, 3),
    ):
        for run_idx, published_at in enumerate(
            sorted({random_timestamp() for _ in range(num_runs)})
        ):
            active_flags = (
                ["Y"]
                if run_idx == num_runs - 1
                else [["N"], ["Y", "N", None], ["N", "y", None], ["Y"]][run_idx]
            )
            for sno in range(choice([-2, 0, 0, 3]), run_size):
                row = make_published_profile(
                    project_id,
                    published_at,
                    sno,
                    rng.randint(1, run_size),
                    choice(active_flags),
                )
                profiles.append(
                    row
                    | {
                        "trait_segment": choice(TRAIT_SEGMENTS[:2]),
                        "micro_segment": choice(MICRO_SEGMENTS),
                    }
                )
                rollups.append(
                    (
                        project_id,
                        sno,
                        WIDGET,
                        choice([CHART, CHART, "OTHERCHART"]),
                        choice(["year", "month", "decade"]),
                    )
                    + (
                        choice(TRAIT_SEGMENTS),
                        choice(MICRO_SEGMENTS),
                        choice(["West", "others"]),
                        rng.randint(2015, 2019),
                        choice([0, 0, 1]),
                    )
                    + (
                        None,
                        1,
                        choice([80, "12.34"]),
                        1,
                        4,
                        choice(active_flags),
                        published_at,
                    )
                )

    states = [
        "NY",
        " n.y. ",
        "N_Y",
        "ca",
        "C-A\t",
        "öq",
        "OQ",
        "",
        "--",
        None,
        "zz",
        "a note\nover two lines",
        "tx",
    ]
    incomes = [
        "<$50K",
        "$49K",
        "100",
        " 101k",
        "$150K-$199K",
        "$151K",
        "$120,000",
        "0",
        "",
        "８０K",
        "9" * 20,
        None,
    ]
    ages = ["<35", "35-54", "55-64", "55-65", "65+", " 65+", "", None]
    widgets = [
        (project_id, widget)
        for project_id in (PROJECT, "other", "idle")
        for widget in (WIDGET, "TRIAL")
    ]
    return {
        "customer_details": [
            (customer_id, choice(states)) for customer_id in range(-2, 60)
        ],
        "employee_details": with_duplicates([(5,), (6,), (None,), (62,)]),
        "region_details": [
            *[("NY", "New York", "Northeast")] * 2,
            ("CA ", "California", "West"),
            ("c.a.", "California", "Pacific"),
            ("ÖQ", None, "West"),
            ("TX", "Texas", None),
            (".", "No letters", "Nowhere"),
            (None, "No code", "West"),
        ],
        "customer_demographics": with_duplicates(
            [(random_customer_id(), choice(incomes), choice(ages)) for _ in range(70)]
        ),
        "stored_segments": with_duplicates(
            [
                (customer_id, choice(TRAIT_SEGMENTS), choice(MICRO_SEGMENTS))
                for customer_id in range(1, 64)
                if customer_id % 9
            ]
        ),
        "order_headers": with_duplicates(headers),
        "order_details": with_duplicates(lines),
        "order_feed": with_duplicates(
            [
                (
                    feed_id,
                    random_order_id(),
                    random_customer_id(),
                    "Retail",
                    choice(RAW_TOTAL_STRINGS[: choice([9, 9, None])]),
                )
                + (
                    choice(RAW_DATE_STRINGS[: choice([8, 8, None])]),
                    choice([None, "2020-01-01", "2020-01-02"]),
                )
                for feed_id in range(200)
            ]
        ),
        "published_profiles": with_duplicates(profiles),
        "published_rollups": with_duplicates(rollups),
        "project_widgets": [
            (*widget, choice(["NEW", "INP", None])) for widget in widgets
        ],
        "widget_status_changes": with_duplicates(
            [
                (
                    change_id,
                    choice([PROJECT, "other", "unknown", None]),
                    choice([WIDGET, "TRIAL", "trial"]),
                )
                + (
                    choice(["COM", "ERR", None]),
                    choice([None, "2020-01-01", "2020-01-02"]),
                )
                for change_id in range(60)
            ]
        ),
    }


def generate_boundary_rows() -> dict[str, list]:
    """Generate dirty tables plus extreme IDs, amounts and dates, and labels with unusual values or sort order."""
    tables = generate_dirty_rows(seed=14)
    min_id = -(2**63)
    max_id = 2**63 - 1
    max_amount = "9999999999999999.99"
    timestamps = [
        "0001-01-01",
        "1582-10-10 12:00:00",
        "1969-12-31 23:59:59.999999",
        "2018-11-04 00:30:00",
        "2300-12-31",
    ]
    tables["customer_details"] += [(min_id, "ÖQ"), (max_id, "𝒜𝒵")]
    tables["region_details"] += [
        ("𝒜𝒵", None, "𝒜"),
        ("𝒜-𝒵", None, "Ａ"),
        ("zz", None, ""),
    ]
    tables["stored_segments"] += [(min_id, "", "(absent)"), (max_id, "Unprofiled", "")]
    for i, timestamp in enumerate(timestamps * 2):
        order_id, customer_id = (min_id + i, max_id) if i % 2 else (max_id - i, min_id)
        tables["order_headers"] += [
            (order_id, customer_id, "Website", max_amount, timestamp, timestamp)
        ] * 2
        tables["order_details"] += [
            make_order_line(
                order_id, product_id, max_amount, f"-{max_amount}", timestamp
            )
            for product_id in (min_id, max_id, max_id)
        ]
        tables["published_profiles"].append(
            make_published_profile(
                PROJECT, timestamp, min_id + i, max_id, "N", "", "(absent)"
            )
        )
    return tables
