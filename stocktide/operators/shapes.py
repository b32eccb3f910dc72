"""Cluster series by seasonal shape so that planners can share one calendar per cluster."""

import logging
import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.arithmetic import TOLERANCE, array_sum
from stocktide.functions.literals import nested_literal
from stocktide.operators.seasonality import monthly_profiles
from stocktide.operators.series import SERIES_KEY, is_complete, monthly_array
from stocktide.scaling.threads import run_concurrently
from stocktide.sources.scratch import materialize

log = logging.getLogger(__name__)

NUM_CLUSTERS = 6
# Retry with more seeds if the fraction of unexplained variance exceeds this threshold.
ACCEPTANCE_THRESHOLD = 0.3

_SEED_ROUNDS = (range(1, 4), range(4, 12), range(12, 20))
_SHAPES_PER_TASK = 50_000
_MAX_ITERATIONS = 100
_CENTROIDS_TYPE = "array<array<double>>"


def seasonal_shapes(years: DataFrame) -> DataFrame:
    """Compute each series' `shape`: its monthly means divided by their average.

    Only series with 12 positive, finite monthly means are included.
    """
    means = F.col("means")
    return (
        monthly_profiles(years)
        .filter(
            is_complete("means")
            & (F.array_min(means) > 0)
            & (F.array_max(means) < math.inf)
        )
        .withColumn("average", array_sum(means) / 12)
        .select(*SERIES_KEY, monthly_array("means[{slot}] / average").alias("shape"))
    )


def shape_clusters(years: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return each series' k-means `cluster` and its `distance` from that cluster's mean shape."""
    shapes = materialize(seasonal_shapes(years))
    centroids = _fit_centroids(shapes, num_clusters)
    distances = F.transform(
        nested_literal(centroids, _CENTROIDS_TYPE), _euclidean_distance
    )
    nearest_cluster = (
        F.array_position("distances", F.array_min("distances")) - 1
    ).cast("int")
    assigned = shapes.withColumn("distances", distances).withColumn(
        "cluster", nearest_cluster
    )
    # K-means converges within a tolerance, so the fitted centroids only approximate the cluster means.
    cluster_means = dict(
        assigned.groupBy("cluster").agg(monthly_array("avg(shape[{slot}])")).collect()
    )
    exact_centroids = [
        cluster_means.get(cluster_id) for cluster_id in range(len(centroids))
    ]
    distance = _euclidean_distance(
        F.get(nested_literal(exact_centroids, _CENTROIDS_TYPE), F.col("cluster"))
    )
    return assigned.select(*SERIES_KEY, "cluster", distance.alias("distance"))


def _fit_centroids(shapes: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means on all shapes with several seeds and return the best model's sorted centroids."""
    num_shapes, variances = shapes.agg(
        F.count("*"), monthly_array("var_pop(shape[{slot}])")
    ).first()
    if num_shapes == 0:
        return []
    # Initialization samples by partition and row order, so both must depend only on the data.
    num_partitions = math.ceil(num_shapes / _SHAPES_PER_TASK)
    features = (
        shapes.repartition(num_partitions, *SERIES_KEY)
        .sortWithinPartitions(*SERIES_KEY)
        .select(array_to_vector(F.col("shape")).alias("shape"))
    )
    # The block solver fails when there are fewer distinct shapes than clusters.
    estimator = KMeans(
        featuresCol="shape", k=num_clusters, maxIter=_MAX_ITERATIONS, solver="row"
    )
    models = []
    for seeds in _SEED_ROUNDS:
        fit_jobs = [
            partial(estimator.copy({estimator.seed: seed}).fit, features)
            for seed in seeds
        ]
        models += run_concurrently(shapes.sparkSession, *fit_jobs)
        # Round the cost: runs that reach the same clustering differ by floating-point noise.
        best_model = min(
            models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
        )
        if (
            best_model.summary.trainingCost
            <= (ACCEPTANCE_THRESHOLD * sum(variances) + TOLERANCE) * num_shapes
        ):
            break
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        log.warning(
            "The clusters were still moving after %d iterations", _MAX_ITERATIONS
        )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _euclidean_distance(centre: Column) -> Column:
    return F.sqrt(
        array_sum(F.zip_with("shape", centre, lambda x, y: (x - y) * (x - y)))
    )
