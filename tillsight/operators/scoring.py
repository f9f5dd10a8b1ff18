"""Scoring, banding and segmentation for DataFrames with one row per customer."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import ArrayType, DecimalType, StructField, StructType

from tillsight.config import Rules
from tillsight.functions.bands import frequency_band, range_band, spend_band
from tillsight.functions.metrics import recency_score, rfm_code, value_score
from tillsight.functions.money import to_money_total
from tillsight.functions.segments import micro_segment, trait_flags, trait_segment
from tillsight.operators.quantiles import QUARTILES, exact_quantiles
from tillsight.session import create_literal_df

RFM_METRICS = ("recency", "frequency", "monetary")
SCORE_COLUMNS = ("r_score", "f_score", "m_score", "rfm_code", "rfm_total")

# Interpolated quartiles can fall on a quarter of a cent, so they need four decimal places.
CUT_POINTS_TYPE = ArrayType(DecimalType(30, 4))


def compute_rfm_cut_points(
    customers: DataFrame, by: Sequence[str] = (), weight_col: str | None = None
) -> dict[tuple, list[Decimal]]:
    """Compute exact quartiles for all three RFM metrics in shared passes, keyed by ``(*by, metric)``."""
    metric_cols = [to_money_total(metric).alias(metric) for metric in RFM_METRICS]
    unpivoted = customers.unpivot(
        [*by, weight_col] if weight_col else list(by), metric_cols, "metric", "value"
    )
    return exact_quantiles(unpivoted, "value", QUARTILES, [*by, "metric"], weight_col)


def with_rfm_segments(
    customers: DataFrame, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Add the RFM quartile scores, ``rfm_code``, ``rfm_total`` and ``micro_segment``.

    ``customers`` should already be materialized. Quartiles are computed per ``by`` group, which must have low
    cardinality, and are weighted by ``weight_col`` if given.
    """
    cut_points = compute_rfm_cut_points(customers, by, weight_col)
    if by:
        groups = {key[:-1] for key in cut_points}
        rows = [
            (*group, *(cut_points[(*group, metric)] for metric in RFM_METRICS))
            for group in groups
        ]
        fields = [
            StructField(f"{metric}_cuts", CUT_POINTS_TYPE) for metric in RFM_METRICS
        ]
        cuts_df = create_literal_df(
            customers.sparkSession,
            rows,
            StructType([*customers.select(*by).schema, *fields]),
        )
        scoring_df = customers.join(broadcast(cuts_df), list(by))
        cuts = {
            metric: [col(f"{metric}_cuts")[i] for i in range(len(QUARTILES))]
            for metric in RFM_METRICS
        }
    else:
        scoring_df = customers
        cuts = {
            metric: cut_points.get((metric,), [None] * len(QUARTILES))
            for metric in RFM_METRICS
        }

    r = col("r_score")
    f = col("f_score")
    m = col("m_score")
    return scoring_df.select(
        *customers.columns,
        recency_score(col("recency"), cuts["recency"]).alias("r_score"),
        value_score(col("frequency"), cuts["frequency"]).alias("f_score"),
        value_score(col("monetary"), cuts["monetary"]).alias("m_score"),
    ).withColumns(
        {
            "rfm_code": rfm_code(r, f, m),
            "rfm_total": r + f + m,
            "micro_segment": micro_segment(r, f, m),
        }
    )


def with_buying_bands(customers: DataFrame, rules: Rules) -> DataFrame:
    """Add ``spend_band``, ``frequency_band`` and ``range_band``."""
    return customers.withColumns(
        {
            "spend_band": spend_band(col("monetary"), col("frequency"), rules),
            "frequency_band": frequency_band(col("frequency"), rules),
            "range_band": range_band(col("product_range"), rules),
        }
    )


def with_personas(customers: DataFrame, rules: Rules) -> DataFrame:
    """Add the buying bands, the four persona flags and ``trait_segment``."""
    flags = trait_flags(col("frequency_band"), col("spend_band"), col("range_band"))
    flagged = with_buying_bands(customers, rules).withColumns(flags)
    return flagged.withColumn(
        "trait_segment", trait_segment({name: col(name) for name in flags})
    )
