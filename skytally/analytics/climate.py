"""Climate similarity and clustering based on mean temperature, humidity and wind speed."""

import functools

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

from skytally.operators.proximity import AXES, nearest
from skytally.session import materialize, run_concurrently
from skytally.sources.tables import publish

_MEAN_COLUMNS = {
    "avg_temp": "temperature",
    "avg_humidity": "humidity",
    "avg_wind": "wind_speed",
}


def build_climate_profiles(observations: DataFrame) -> DataFrame:
    """Compute each location's three means. ``point`` holds them scaled by their standard deviation across locations."""
    profiles = materialize(
        observations.groupBy("location_name")
        .agg(*(avg(measure).alias(name) for name, measure in _MEAN_COLUMNS.items()))
        .dropna()
    )
    stddevs = profiles.agg(*map(stddev_pop, _MEAN_COLUMNS)).first()
    scaled = [
        col(name) / stddev if stddev else lit(0.0)
        for name, stddev in zip(_MEAN_COLUMNS, stddevs)
    ]
    return profiles.withColumn(
        "point", struct(*(value.alias(axis) for value, axis in zip(scaled, AXES)))
    )


def find_similar_locations(observations: DataFrame, k: int = 5) -> DataFrame:
    """Find each location's exact ``k`` nearest neighbours by climate, regardless of geographic distance."""
    points = build_climate_profiles(observations).select(
        col("location_name").alias("id"), "point"
    )
    return nearest(points, k).toDF(
        "location_name", "similar_rank", "similar_name", "distance"
    )


def _fit_best_kmeans(
    profiles: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    """Fit with several seeds and return the lowest-cost model, since k-means can converge to a poor local optimum."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster_no"
        ).fit(profiles)

    models = run_concurrently(
        profiles.sparkSession,
        *(functools.partial(fit, seed) for seed in range(num_runs)),
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def cluster_climates(
    observations: DataFrame,
    centroids_path: str,
    num_clusters: int = 4,
    num_runs: int = 3,
) -> DataFrame:
    """Assign locations to ``num_clusters`` climate clusters and write the centroids to ``centroids_path``."""
    features = array_to_vector(array(*(f"point.{axis}" for axis in AXES)))
    profiles = build_climate_profiles(observations).withColumn("features", features)
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_no", lit(0))
    else:
        clustered = _fit_best_kmeans(profiles, num_clusters, num_runs).transform(
            profiles
        )
    assignments = clustered.select("location_name", *_MEAN_COLUMNS, "cluster_no")
    centroids = assignments.groupBy("cluster_no").agg(
        *(avg(name).alias(name) for name in _MEAN_COLUMNS),
        count("*").alias("locations"),
    )
    publish(centroids, centroids_path)
    return assignments
