"""Multinomial naive Bayes implemented with joins and aggregations.

The model is a DataFrame with one row per token, so it can be as large as the product catalogue: it needs no feature
hashing and is never collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_distinct,
    element_at,
    lit,
    log,
    when,
)

from tillsight.operators.skew import HotKeys, skew_join
from tillsight.session import materialize_with_stats

# Additive smoothing: each token gets this pseudo-count, split in the overall class proportions, to dampen rare tokens.
PRIOR_PSEUDO_COUNT = 30


def predict_labels(tokens: DataFrame, key: str, classes: Sequence[str]) -> DataFrame:
    """Return the most likely class for each ``key`` as ``prediction``, or null if there is no training data.

    ``tokens`` must be materialised, with one row per ``key`` and ``token``, a ``weight`` column, and a ``label``
    column that is set only for keys to train on.
    """
    labelled = tokens.dropna(subset="label")
    class_stats = labelled.groupBy("label").agg(
        count_distinct(key).alias("keys"), F.sum("weight").alias("weight")
    )
    class_stats = sorted(class_stats.filter(col("label").isin(list(classes))).collect())
    if not class_stats:
        return tokens.select(
            key, lit(None).cast("string").alias("prediction")
        ).distinct()

    total_weight = sum(row.weight for row in class_stats)
    log_likelihoods = [
        log(
            F.sum(when(col("label") == row.label, col("weight")).otherwise(0))
            * (total_weight / row.weight)
            + PRIOR_PSEUDO_COUNT
        )
        for row in class_stats
    ]
    model = materialize_with_stats(
        labelled.groupBy("token").agg(array(*log_likelihoods).alias("evidence"))
    )

    scores = array(
        *(
            coalesce(F.sum(col("evidence")[i] * col("weight")), lit(0.0))
            + math.log(row.keys)
            for i, row in enumerate(class_stats)
        )
    )
    prediction = element_at(
        lit([row.label for row in class_stats]),
        array_position(scores, array_max(scores)).cast("int"),
    )
    joined = skew_join(
        tokens.drop("label"), model, "token", "left", left_hot=HotKeys(tokens, "token")
    )
    return joined.groupBy(key).agg(prediction.alias("prediction"))
