"""Data quality checks on join keys, to be run before a refresh."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from tillsight.functions.labels import fill_missing
from tillsight.functions.text import normalize_code
from tillsight.operators.regions import OTHER_REGION, build_region_lookup
from tillsight.sources import Source, open_source

TableColumn = tuple[str, str]

# Foreign key mappings from each audited (table, column) to the one it references, grouped by ID type.
CUSTOMER_KEY = ("customer_details", "customer_id")
CUSTOMER_KEY_REFERENCES = {
    ("order_headers", "customer_id"): CUSTOMER_KEY,
    ("employee_details", "employee_id"): CUSTOMER_KEY,
    ("customer_demographics", "customer_id"): CUSTOMER_KEY,
    ("stored_segments", "customer_id"): CUSTOMER_KEY,
}
ORDER_KEY_REFERENCES = {
    ("order_headers", "order_id"): ("order_details", "order_id"),
    ("order_details", "order_id"): ("order_headers", "order_id"),
}


def source_key_audit(spark: SparkSession, source: str | Source) -> DataFrame:
    """Audit every join key in the raw tables for nulls, duplicates, skew and orphan rows, using exact counts."""
    table_names = sorted(
        {
            table
            for table, _ in (
                CUSTOMER_KEY,
                *CUSTOMER_KEY_REFERENCES,
                *ORDER_KEY_REFERENCES,
            )
        }
    )
    tables = dict(
        zip(table_names, open_source(spark, source).read_all(*table_names), strict=True)
    )
    return _audit_keys(tables, CUSTOMER_KEY_REFERENCES).unionByName(
        _audit_keys(tables, ORDER_KEY_REFERENCES)
    )


def _audit_keys(
    tables: Mapping[str, DataFrame], references: Mapping[TableColumn, TableColumn]
) -> DataFrame:
    """Audit keys of the same ID type together, counting rows per value across all their tables in one shuffle."""
    keys = list(dict.fromkeys([*references, *references.values()]))
    tagged_dfs = (
        tables[table].selectExpr(f"{column} AS id", f"{i} AS side")
        for i, (table, column) in enumerate(keys)
    )
    counts = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("id")
        .agg(*(F.expr(f"count_if(side = {i}) AS rows_{i}") for i in range(len(keys))))
    )

    def build_key_stats(key: TableColumn) -> Column:
        count_col, ref_count_col = (
            f"rows_{keys.index(k)}" for k in (key, references[key])
        )
        metric_exprs = {
            "row_count": f"sum({count_col})",
            "null_rows": f"sum({count_col}) FILTER (WHERE id IS NULL)",
            "distinct_keys": f"count(id) FILTER (WHERE {count_col} > 0)",
            "repeated_keys": f"count(id) FILTER (WHERE {count_col} > 1)",
            "max_rows_per_key": f"max({count_col}) FILTER (WHERE id IS NOT NULL)",
            "orphan_rows": f"sum({count_col}) FILTER (WHERE id IS NOT NULL AND {ref_count_col} = 0)",
        }
        return struct(
            lit(key[0]).alias("table_name"),
            lit(key[1]).alias("column_name"),
            *(
                F.expr(f"coalesce({expr}, 0) AS {name}")
                for name, expr in metric_exprs.items()
            ),
        )

    return counts.agg(
        array(*map(build_key_stats, references)).alias("findings")
    ).select(inline("findings"))


def state_match_report(spark: SparkSession, source: str | Source) -> DataFrame:
    """Report how customer-entered states match the region lookup.

    A state with no ``lookup_rows`` falls back to the ``others`` region; one with several has its revenue multiplied
    by join fan-out.
    """
    customers, regions = open_source(spark, source).read_all(
        "customer_details", "region_details"
    )
    states = (
        customers.groupBy("state")
        .count()
        .groupBy(fill_missing(normalize_code("state"), OTHER_REGION).alias("state_key"))
        .agg(F.sum("count").alias("customers"), count("state").alias("spellings"))
    )
    return states.join(build_region_lookup(regions), "state_key", "left").select(
        *states.columns,
        fill_missing(array_size("regions"), 0).cast("long").alias("lookup_rows"),
        fill_missing(sort_array(array_distinct("regions")), [OTHER_REGION]).alias(
            "regions"
        ),
    )
