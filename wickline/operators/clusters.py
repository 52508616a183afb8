"""Cluster symbols by volatility and by how closely they follow the market."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    median,
    signum,
    stddev_pop,
)

from wickline.functions.clock import HOUR_S
from wickline.operators.indicators import log_returns
from wickline.operators.joins import join_summary
from wickline.scratch import materialize

FEATURES = ("size", "follow")
# Keeps the log in ``size`` finite for pegged symbols, whose median absolute return is 0.
MIN_MOVE = 0.0001
# Restart k-means, up to the limit, while the unexplained share of variance exceeds this ratio.
ACCEPTABLE_COST_RATIO = 0.4
MAX_INITIALIZATIONS = 6


def compute_symbol_features(
    ticks: DataFrame, width_s: int = HOUR_S, min_returns: int = 10
) -> DataFrame:
    """Compute each symbol's ``size`` (log of its median absolute return) and ``follow`` (fraction
    of its returns with the same sign as the majority of symbols)."""
    returns = materialize(log_returns(ticks, width_s))
    direction = signum("log_return")
    market_breadth = returns.groupBy("timestamp").agg(F.sum(direction).alias("balance"))
    return (
        join_summary(returns, market_breadth, ["timestamp"])
        .groupBy("symbol")
        .agg(
            log(MIN_MOVE + median(F.abs("log_return"))).alias("size"),
            (count_if(direction * col("balance") > 0) / count("*")).alias("follow"),
            count("*").alias("returns"),
        )
        .filter(col("returns") >= min_returns)
        .drop("returns")
    )


def assign_clusters(features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add ``cluster`` using k-means on standardized features; cluster 0 is the least volatile."""
    features = materialize(features)
    stats = features.agg(
        count("*").alias("rows"),
        *(array(avg(name), stddev_pop(name)).alias(name) for name in FEATURES),
    ).first()
    varying_stats = {name: stats[name] for name in FEATURES if stats[name][1]}
    if not varying_stats:
        return features.withColumn("cluster", lit(0))
    z_scores = [
        (col(name) - mean) / stddev for name, (mean, stddev) in varying_stats.items()
    ]
    vectors = features.withColumn("features", array_to_vector(array(*z_scores)))
    model = _fit_best_model(
        vectors,
        num_clusters,
        ACCEPTABLE_COST_RATIO * stats["rows"] * len(varying_stats),
    )
    centers = [tuple(center) for center in model.clusterCenters()]
    center_ranks = lit([sorted(centers).index(center) for center in centers])
    cluster = center_ranks[col("prediction")].alias("cluster")
    return model.transform(vectors).select(*features.columns, cluster)


def _fit_best_model(
    vectors: DataFrame, num_clusters: int, acceptable_cost: float
) -> KMeansModel:
    models = []
    for seed in range(MAX_INITIALIZATIONS):
        models.append(KMeans(k=num_clusters, seed=seed, tol=0.01).fit(vectors))
        if models[-1].summary.trainingCost <= acceptable_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
