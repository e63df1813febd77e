"""Data-driven buyer segments.

The fixed-threshold RFM segments cut every dimension at policy values. This
job instead clusters buyers on the same three measures with Spark MLlib's
distributed k-means (k-means|| initialisation, the best of several fixed seeds): recency in days,
order count and net revenue, each log-scaled (``log1p`` of the value, with
negative revenue floored at 0) and standardised so no unit dominates.
Training and assignment run on the executors; only the k centres reach the
driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import ensure_checkpoint_dir

FEATURES = ("recency", "frequency", "monetary")


def rfm_features(metrics: DataFrame) -> DataFrame:
    """Log-scaled recency, frequency and value per buyer with a last order time."""
    buyers = metrics.where(F.col("days_inactive").isNotNull())
    return buyers.select(
        "user_id",
        "days_inactive",
        "order_count",
        F.coalesce(F.col("net_revenue"), F.lit(0.0)).alias("net_revenue"),
        F.log1p(F.greatest(F.col("days_inactive"), F.lit(0)).cast("double")).alias("recency"),
        F.log1p(F.col("order_count").cast("double")).alias("frequency"),
        F.log1p(F.greatest(F.coalesce(F.col("net_revenue"), F.lit(0.0)), F.lit(0.0))).alias("monetary"),
    )


def _best_fit(features: DataFrame, k: int, seeds: Sequence[int], max_rounds: int) -> PipelineModel:
    """The k-means fit with the lowest cost over several starts, each run until its centres rest."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
    ]
    scaling = Pipeline(stages=stages).fit(features)
    scaled = scaling.transform(features).select("_x")
    fits = [
        KMeans(featuresCol="_x", predictionCol="_cluster", k=k, seed=seed, maxIter=max_rounds).fit(scaled)
        for seed in seeds
    ]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    if best.summary.numIter >= max_rounds:
        warnings.warn(f"k-means was still moving after {max_rounds} rounds; raise max_rounds", stacklevel=2)
    return PipelineModel([*scaling.stages, best])


def customer_kmeans_segments(
    metrics: DataFrame, k: int = 4, seed: int = 42, starts: int = 5, max_rounds: int = 500
) -> DataFrame:
    """Assign every buyer to one of ``k`` k-means clusters of its RFM profile.

    Returns ``user_id, days_inactive, order_count, net_revenue, segment,
    distance`` where ``segment`` numbers the clusters 1..k by their mean net
    revenue (1 the highest) and ``distance`` is the buyer's Euclidean
    distance to its centre in the standardised space. No buyers give no rows.
    """
    ensure_checkpoint_dir(metrics.sparkSession)
    features = rfm_features(metrics).checkpoint()
    if features.isEmpty():
        return features.select(
            "user_id", "days_inactive", "order_count", "net_revenue",
            F.lit(0).alias("segment"), F.lit(0.0).alias("distance"),
        )
    model = _best_fit(features, k, range(seed, seed + starts), max_rounds)
    centres = model.stages[-1].clusterCenters()
    assigned = model.transform(features)
    # The k centres are the only model state; a k-row table is broadcast.
    centre_rows = metrics.sparkSession.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centres)], "_cluster int, _centre array<double>"
    )
    with_distance = assigned.join(F.broadcast(centre_rows), "_cluster").withColumn(
        "distance",
        F.sqrt(
            F.aggregate(
                F.zip_with(F.col("_centre"), vector_to_array(F.col("_x")), lambda a, b: (a - b) * (a - b)),
                F.lit(0.0),
                lambda acc, v: acc + v,
            )
        ),
    )
    ranking = (
        with_distance.groupBy("_cluster")
        .agg(F.avg("net_revenue").alias("_value"))
        .withColumn(
            "segment",
            F.row_number().over(Window.orderBy(F.col("_value").desc(), F.col("_cluster").asc())).cast("int"),
        )
    )
    return with_distance.join(F.broadcast(ranking.select("_cluster", "segment")), "_cluster").select(
        "user_id", "days_inactive", "order_count", "net_revenue", "segment", "distance"
    )
