"""Proximity analyses of locations based on great-circle distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    size,
    stddev_pop,
    struct,
    try_element_at,
    when,
)

from skytally.analytics.readings import aggregate_hourly
from skytally.functions.columns import is_true
from skytally.functions.geo import chord_km, to_cartesian, great_circle_km, is_position
from skytally.functions.weather import is_plausible
from skytally.operators.frames import join_skewed
from skytally.operators.keyed import get_latest_by_key
from skytally.operators.proximity import (
    cluster_by_distance,
    nearest,
    find_pairs_within_radius,
)
from skytally.session import materialize

_DISTANCE_DECIMALS = 6
# Means of a constant series can differ by floating-point error and should still count as constant.
_CONSTANT_TOLERANCE = 1e-9


def _to_cartesian_points(
    locations: DataFrame, id_column: str = "location_id"
) -> DataFrame:
    return locations.filter(is_position()).select(
        col(id_column).alias("id"), to_cartesian().alias("point")
    )


def find_nearest_neighbours(
    locations: DataFrame, k: int = 3, max_km: float = 100.0
) -> DataFrame:
    """Find each listed location's ``k`` nearest neighbours within ``max_km``, breaking ties by lowest id."""
    neighbours = nearest(
        _to_cartesian_points(locations),
        k,
        limit=chord_km(max_km),
        rank_by=lambda chord: F.round(great_circle_km(chord), _DISTANCE_DECIMALS),
        tolerance=2 * 10**-_DISTANCE_DECIMALS,
    )
    return neighbours.select(
        col("id").alias("location_id"),
        col("rank").alias("neighbour_rank"),
        col("other_id").alias("neighbour_id"),
        great_circle_km(col("distance")).alias("distance_km"),
    )


def cluster_nearby_locations(locations: DataFrame, link_km: float = 10.0) -> DataFrame:
    """Cluster locations by single linkage within ``link_km``. Polling more than one per cluster wastes API quota."""
    assignments = cluster_by_distance(
        _to_cartesian_points(locations), chord_km(link_km)
    ).withColumnRenamed("id", "location_id")
    clusters = assignments.groupBy("component").agg(
        F.min("location_id").alias("group_id"), count("*").alias("group_size")
    )
    without_valid_coords = locations.filter(~is_true(is_position())).select(
        "location_id",
        col("location_id").alias("group_id"),
        lit(1).cast("long").alias("group_size"),
    )
    return (
        join_skewed(assignments, clusters, ["component"])
        .drop("component")
        .unionByName(without_valid_coords)
    )


def compute_temperature_agreement(
    observations: DataFrame,
    locations: DataFrame,
    max_km: float = 25.0,
    min_hours: int = 24,
) -> DataFrame:
    """Compare hourly temperatures for each pair of locations within ``max_km``.

    Only locations with at least ``min_hours`` of data are paired. Each series is packed into daily maps, so the
    joins shuffle one row per pair and day instead of one per hour.
    """
    daily_series = materialize(
        aggregate_hourly(
            observations.filter(is_plausible("temperature")), temp=avg("temperature")
        )
        .groupBy("location_name", floor(col("hour") / 24))
        .agg(map_from_entries(collect_list(struct("hour", "temp"))).alias("series"))
    )
    hour_counts = daily_series.groupBy(col("location_name").alias("name")).agg(
        F.sum(size("series")).alias("hours")
    )
    candidates = get_latest_by_key(
        locations.filter(is_position()), ["name"], ["location_id"]
    )
    candidates = candidates.join(
        hour_counts.filter(col("hours") >= min_hours), "name", "left_semi"
    )
    pairs = find_pairs_within_radius(
        _to_cartesian_points(candidates, "name"), chord_km(max_km)
    ).toDF("location_a", "location_b")
    a, b = col("a"), col("b")
    both_vary = least(F.max(a) - F.min(a), F.max(b) - F.min(b)) > _CONSTANT_TOLERANCE
    return (
        pairs.join(daily_series.toDF("location_a", "day", "series_a"), "location_a")
        .join(daily_series.toDF("location_b", "day", "series_b"), ["location_b", "day"])
        .select(
            "location_a",
            "location_b",
            "series_b",
            explode("series_a").alias("hour", "a"),
        )
        .withColumn("b", try_element_at("series_b", "hour"))
        .filter(b.isNotNull())
        .groupBy("location_a", "location_b")
        .agg(
            count("*").alias("shared_hours"),
            avg(a).alias("avg_temp_a"),
            avg(b).alias("avg_temp_b"),
            avg(F.abs(a - b)).alias("avg_abs_diff"),
            when(both_vary, covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b))).alias(
                "correlation"
            ),
        )
        .filter(col("shared_hours") >= min_hours)
    )
