"""Sales region lookup by customer-entered state code."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode_outer

from tillsight.functions.labels import fill_missing
from tillsight.functions.text import normalize_code
from tillsight.operators.skew import HotKeys, skew_join

OTHER_REGION = "others"


def build_region_lookup(regions: DataFrame) -> DataFrame:
    """Return one row per ``state_key`` with an array of its ``regions``, including duplicates.

    The lookup has roughly one row per state and does not grow with data volume.
    """
    return (
        regions.dropna(subset="state_code")
        .groupBy(normalize_code("state_code").alias("state_key"))
        .agg(collect_list(fill_missing("region", OTHER_REGION)).alias("regions"))
    )


def attach_region(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Return ``customer_id`` and ``region`` per matching lookup row; unmatched customers get one ``others`` row."""
    customer_states = customers.select(
        "customer_id", normalize_code("state").alias("state_key")
    )
    joined = skew_join(
        customer_states,
        build_region_lookup(regions),
        "state_key",
        "left",
        left_hot=HotKeys(customer_states, "state_key"),
    )
    return joined.select(
        "customer_id", explode_outer("regions").alias("region")
    ).fillna({"region": OTHER_REGION})
