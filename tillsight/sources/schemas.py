"""Declared table schemas and schema validation for sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillsight.functions.money import MONEY, MONEY_TOTAL

FLOAT = DoubleType()
INTEGER = LongType()
TEXT = StringType()
TIME = TimestampNTZType()

# IDs are only compared, never used in arithmetic, so a source may store them as strings instead of integers.
ID_COLUMNS = frozenset(
    {"customer_id", "employee_id", "order_id", "product_id", "item_id"}
)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has an incompatible type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "customer_details": _build_schema(customer_id=INTEGER, state=TEXT),
    "order_headers": _build_schema(
        order_id=INTEGER,
        customer_id=INTEGER,
        channel=TEXT,
        total=MONEY,
        order_date=TIME,
        loaded_at=TIME,
    ),
    "order_details": _build_schema(
        order_id=INTEGER,
        item_id=INTEGER,
        product_id=INTEGER,
        status=TEXT,
        discount=MONEY,
        total_computed=MONEY,
        loaded_at=TIME,
    ),
    "employee_details": _build_schema(employee_id=INTEGER),
    "customer_demographics": _build_schema(
        customer_id=INTEGER, income_group=TEXT, age_group=TEXT
    ),
    "region_details": _build_schema(state_code=TEXT, state_name=TEXT, region=TEXT),
    "order_feed": _build_schema(
        feed_id=INTEGER,
        order_id=INTEGER,
        customer_id=INTEGER,
        channel=TEXT,
        total_text=TEXT,
        order_date_text=TEXT,
        sent_at=TIME,
    ),
    "stored_segments": _build_schema(
        customer_id=INTEGER, trait_segment=TEXT, micro_segment=TEXT
    ),
    "customer_profiles": _build_schema(
        customer_id=INTEGER,
        recency=INTEGER,
        frequency=INTEGER,
        monetary=MONEY_TOTAL,
        product_range=INTEGER,
        r_score=INTEGER,
        f_score=INTEGER,
        m_score=INTEGER,
        rfm_code=TEXT,
        rfm_total=INTEGER,
        micro_segment=TEXT,
        growth_pct=FLOAT,
        spend_band=TEXT,
        frequency_band=TEXT,
        range_band=TEXT,
        recency_band=TEXT,
        channel_band=TEXT,
        season_band=TEXT,
        growth_band=TEXT,
        discount_offline=TEXT,
        discount_online=TEXT,
        trait_segment=TEXT,
        income=INTEGER,
        age_band=TEXT,
        loyalty_tier=TEXT,
    ),
    "published_profiles": _build_schema(
        project_id=TEXT,
        sno=INTEGER,
        widget_id=TEXT,
        customer_id=INTEGER,
        recency=INTEGER,
        frequency=INTEGER,
        monetary=MONEY_TOTAL,
        product_range=INTEGER,
        spend_band=TEXT,
        frequency_band=TEXT,
        range_band=TEXT,
        recency_band=TEXT,
        season_band=TEXT,
        growth_band=TEXT,
        loyalty_tier=TEXT,
        trait_segment=TEXT,
        age_band=TEXT,
        income_band=TEXT,
        segment_order=INTEGER,
        micro_segment=TEXT,
        active=TEXT,
        published_at=TIME,
    ),
    "published_rollups": _build_schema(
        project_id=TEXT,
        sno=INTEGER,
        widget_id=TEXT,
        widget_name=TEXT,
        grain=TEXT,
        trait_segment=TEXT,
        micro_segment=TEXT,
        region=TEXT,
        order_year=INTEGER,
        period_no=INTEGER,
        month_name=TEXT,
        customers=INTEGER,
        revenue=MONEY_TOTAL,
        transactions=INTEGER,
        segment_order=INTEGER,
        active=TEXT,
        published_at=TIME,
    ),
    "published_segments": _build_schema(
        project_id=TEXT,
        sno=INTEGER,
        widget_id=TEXT,
        customer_id=INTEGER,
        trait_segment=TEXT,
        micro_segment=TEXT,
        active=TEXT,
    ),
    "project_widgets": _build_schema(project_id=TEXT, widget_id=TEXT, status=TEXT),
    "widget_status_changes": _build_schema(
        change_id=INTEGER, project_id=TEXT, widget_id=TEXT, status=TEXT, changed_at=TIME
    ),
}


def _can_widen(actual_type: DataType, declared_type: DataType) -> bool:
    if isinstance(declared_type, DecimalType):
        return (
            isinstance(actual_type, DecimalType)
            and actual_type.scale <= declared_type.scale
            and actual_type.precision - actual_type.scale
            <= declared_type.precision - declared_type.scale
        )
    if declared_type == INTEGER:
        return isinstance(actual_type, IntegralType)
    return declared_type == TIME and isinstance(actual_type, (DateType, TimestampType))


def check_id_types(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``SchemaError`` if an ID column's type differs across ``tables``. Employee IDs count as customer IDs."""
    seen = {}
    for table, df in tables.items():
        for name, dtype in df.dtypes:
            if name in ID_COLUMNS:
                first_col, expected = seen.setdefault(
                    name.replace("employee", "customer"), (f"{table}.{name}", dtype)
                )
                if dtype != expected:
                    raise SchemaError(
                        f"{table}.{name} is {dtype}, but {first_col} is {expected}"
                    )


def enforce_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select the declared columns from ``df`` and cast them to their declared types.

    Only lossless widening casts are applied. Any other mismatch raises a ``SchemaError`` listing every invalid
    column, rather than silently producing nulls downstream.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    select_exprs, errors = [], []
    for field in schema:
        name = field.name
        declared_type = field.dataType.simpleString()
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name] == field.dataType or (
            name in ID_COLUMNS and actual_types[name] == TEXT
        ):
            select_exprs.append(name)
        elif _can_widen(actual_types[name], field.dataType):
            select_exprs.append(f"CAST({name} AS {declared_type}) AS {name}")
        else:
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {declared_type}"
            )
    if errors:
        raise SchemaError(f"Table {table}: {'; '.join(errors)}")
    return df if select_exprs == list(actual_types) else df.selectExpr(*select_exprs)
