"""Cluster customers by recency, frequency and monetary value (RFM)."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.learning import ModelResult

RFM_FEATURES = ("recency_days", "pedidos", "faturamento")

_POINTS_PER_PARTITION = 250_000


def segment_customers(
    profiles: DataFrame, num_segments: int = 5, seed: int = 42
) -> ModelResult:
    """Add a ``segment`` to materialized customer profiles, numbered from 0 by ascending spend.

    K-means runs on the log-transformed, standardised RFM features. The report gives each
    segment's size and its centroid in the original units.
    """
    log_features = [F.log1p(F.greatest(F.col(name), F.lit(0))) for name in RFM_FEATURES]
    moments = (F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features)
    num_customers, *feature_stats = profiles.agg(F.count("*"), *moments).first()
    if num_customers:
        features = F.array(
            *(
                _standardise(col, *stats)
                for col, stats in zip(log_features, feature_stats)
            )
        )
        segmented = _cluster(profiles, features, num_customers, num_segments, seed)
    else:
        segmented = profiles.withColumn("segment", F.lit(0))
    centroid = (
        F.expm1(F.avg(col)).alias(name) for col, name in zip(log_features, RFM_FEATURES)
    )
    return ModelResult(
        segmented,
        segmented.groupBy("segment").agg(F.count("*").alias("clientes"), *centroid),
    )


def _standardise(value: Column, mean: float, stddev: float) -> Column:
    """Return the z-score, rounding the moments to remove float noise from summation order."""
    mean, stddev = round(mean, 9), round(stddev, 9)
    return (value - mean) / stddev if stddev else F.lit(0.0)


def _cluster(
    profiles: DataFrame,
    features: Column,
    num_customers: int,
    num_segments: int,
    seed: int,
) -> DataFrame:
    points = profiles.withColumn("features", array_to_vector(features))
    # Seeded initialisation depends on partitioning and row order, so both must be deterministic.
    num_partitions = math.ceil(num_customers / _POINTS_PER_PARTITION)
    training = points.repartition(num_partitions, "cliente_id").sortWithinPartitions(
        "cliente_id"
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit(training)
    centroids = model.clusterCenters()
    ids_by_spend = sorted(
        range(len(centroids)), key=lambda i: tuple(reversed(centroids[i]))
    )
    segment = F.array_position(F.lit(ids_by_spend), F.col("prediction")) - 1
    return model.transform(points).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )
