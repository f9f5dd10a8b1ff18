"""Customer segmentation by k-means clustering instead of fixed rules."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, log1p, var_pop, when

from tillsight.config import DEFAULT_SEED
from tillsight.functions.dates import timestamp_ntz_literal
from tillsight.functions.labels import recode
from tillsight.functions.metrics import spend_per_order
from tillsight.models.line_kmeans import (
    best_clusterings,
    clustering_from_quantiles,
    nearest_centre,
)
from tillsight.models.loyalty import TIERS, LoyaltyModel, pick
from tillsight.operators.cleaning import filter_shopper_aggregates
from tillsight.operators.customers import (
    build_customer_base,
    aggregate_customer_totals,
    standardize,
)
from tillsight.operators.facts import build_order_facts
from tillsight.operators.quantiles import QUARTILES
from tillsight.operators.scoring import RFM_METRICS
from tillsight.session import checkpointed
from tillsight.sources import Source, Warehouse, open_source, open_warehouse

DEFAULT_TRAINING_END = datetime(2019, 1, 1)


def _compute_spend_per_order(tables: Source) -> DataFrame:
    totals = aggregate_customer_totals(tables.order_book())
    return checkpointed(
        totals.select("customer_id", spend_per_order().alias("spend_per_order"))
    )


def loyalty_tiers(spark: SparkSession, source: str | Source) -> DataFrame:
    """Assign each buyer a low, medium or high loyalty tier from the optimal three-cluster split of spend per order."""
    customers = _compute_spend_per_order(open_source(spark, source))
    return customers.withColumn(
        "loyalty_tier", LoyaltyModel.fit(customers).tier(col("spend_per_order"))
    )


def loyalty_tiers_repeatable(
    spark: SparkSession, source: str | Source, tolerance: float = 0.01
) -> DataFrame:
    """Assign loyalty tiers by standard k-means initialised at the three quartiles, so other tools can reproduce them.

    Iteration stops when no centre moves by more than ``tolerance``. The result includes each customer's cluster
    centre and the number of iterations.
    """
    customers = _compute_spend_per_order(open_source(spark, source))
    fit = clustering_from_quantiles(customers, "spend_per_order", QUARTILES, tolerance)
    nonempty_centres = sorted(
        centre for centre, size in zip(fit.centres, fit.sizes) if size
    )
    tier_names = [
        TIERS[nonempty_centres.index(centre)] if size else None
        for centre, size in zip(fit.centres, fit.sizes)
    ]
    cluster = nearest_centre(col("spend_per_order"), fit.anchors)
    return customers.withColumns(
        {
            "loyalty_tier": pick(cluster, tier_names, "string"),
            "centre": pick(cluster, fit.centres, "double"),
            "rounds": lit(fit.iterations).cast("long"),
        }
    )


def loyalty_cluster_sweep(
    spark: SparkSession, source: str | Source, max_k: int = 8
) -> DataFrame:
    """Report spend-per-order clusters and squared errors for k = 2 to ``max_k``, to check whether three are enough."""
    customers = _compute_spend_per_order(open_source(spark, source))
    k_values = range(2, max_k + 1)
    fits = best_clusterings(customers, "spend_per_order", k_values)
    centres_by_k = {k: fit.centres for k, fit in fits.items() if len(fit.centres) == k}
    total_customers = max((sum(fit.sizes) for fit in fits.values()), default=0)

    spend = col("spend_per_order")
    cluster_no = recode(
        col("k"), {k: nearest_centre(spend, centres_by_k.get(k, [])) for k in k_values}
    )
    return (
        customers.withColumn("k", explode(lit(list(centres_by_k)).cast("array<long>")))
        .groupBy("k", cluster_no.alias("cluster_no"))
        .agg(
            lit(total_customers).cast("long").alias("all_customers"),
            count("*").alias("customers"),
            F.min(spend).alias("low_spend"),
            F.max(spend).alias("high_spend"),
            avg(spend).alias("centre"),
            (var_pop(spend) * count("*")).alias("squared_error"),
        )
    )


def loyalty_model_scoring(
    spark: SparkSession,
    source: str | Source,
    target: str | Warehouse | None = None,
    training_end: datetime = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Fit the loyalty model on orders before ``training_end``, save it and score current buyers with it.

    Saving the model keeps tier boundaries stable between refreshes. Returns each buyer's spend per order and tier
    for both the training period and the full history.
    """
    tables = open_source(spark, source)
    book = tables.order_book()
    orders = (
        build_order_facts(book)
        .groupBy("customer_id", "order_id")
        .agg(
            F.sum("amount").alias("amount"),
            F.sum(
                when(
                    col("order_date") < timestamp_ntz_literal(training_end),
                    col("amount"),
                )
            ).alias("train_amount"),
        )
    )
    customers = orders.groupBy("customer_id").agg(
        spend_per_order(F.sum("train_amount"), count("train_amount")).alias(
            "train_spend"
        ),
        spend_per_order(F.sum("amount"), count("amount")).alias("spend_per_order"),
    )
    customers = checkpointed(filter_shopper_aggregates(customers, book))

    model_table = LoyaltyModel.fit(customers, "train_spend").to_table(
        customers, "train_spend"
    )
    model = LoyaltyModel.from_table(
        open_warehouse(tables, target).replace("loyalty_model", model_table)
    )
    return customers.withColumns(
        {
            "train_tier": model.tier(col("train_spend")),
            "loyalty_tier": model.tier(col("spend_per_order")),
            "centre": model.centre(col("spend_per_order")),
        }
    )


def rfm_clusters(
    spark: SparkSession, source: str | Source, k: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster buyers on all three RFM metrics together, as a check on the rule-based personas.

    The metrics are log-scaled and standardised. Clusters are numbered by ascending mean monetary value.
    """
    customers, population = build_customer_base(
        aggregate_customer_totals(open_source(spark, source).order_book())
    )
    if population.customers == 0:
        return customers.select(
            "customer_id", *RFM_METRICS, lit(None).cast("long").alias("cluster_no")
        )

    log_metrics = {f"{metric}_z": log1p(metric) for metric in RFM_METRICS}
    features = VectorAssembler(
        inputCols=list(log_metrics), outputCol="features"
    ).transform(standardize(customers, log_metrics))
    # Use one initialisation step per cluster so that rare points are found when there are few distinct points.
    clustered = (
        KMeans(k=k, seed=seed, initSteps=k, maxIter=50, tol=0.01)
        .fit(features)
        .transform(features)
    )

    means = (
        clustered.groupBy("prediction")
        .agg(avg("monetary").alias("mean"))
        .select("mean", "prediction")
        .collect()
    )
    cluster_ranks = {
        row.prediction: rank for rank, row in enumerate(sorted(means), start=1)
    }
    cluster_no = recode(col("prediction"), cluster_ranks).cast("long")
    return clustered.select("customer_id", *RFM_METRICS, cluster_no.alias("cluster_no"))
