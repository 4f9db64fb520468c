"""Analytics queries: trends, profiles, anomalies and comparisons."""

from pyspark.sql import DataFrame, SparkSession

from skytally.analytics import (
    baselines,
    climate,
    events,
    outliers,
    places,
    profiles,
    series,
    sketches,
    systems,
)
from skytally.queries._trial import observations
from skytally.session import scratch_path
from skytally.sources.snapshot import read_snapshot
from skytally.sources.tables import publish


def country_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up temperatures by country, location and month, with subtotals at each level."""
    return profiles.build_country_rollup(observations(spark, folder))


def hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each location's temperatures to an hourly series, interpolating short gaps."""
    return series.interpolate_hourly_temperatures(observations(spark, folder))


def rolling_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each location's daily mean temperature, seven-day rolling mean and record highs."""
    return series.compute_rolling_weekly_temperatures(observations(spark, folder))


def temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a long-term linear temperature trend for each location."""
    return series.fit_linear_trends(observations(spark, folder))


def condition_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each location's weather condition episodes, with their duration and the next condition."""
    return series.find_condition_episodes(observations(spark, folder))


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each location's typical temperature, variability and prevailing condition by calendar month."""
    return profiles.build_monthly_profiles(observations(spark, folder))


def diurnal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each location's temperature, humidity and wind by local hour."""
    return profiles.build_diurnal_profiles(observations(spark, folder))


def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings whose temperature is an outlier for their location and month."""
    return outliers.find_temperature_outliers(observations(spark, folder))


def neighbour_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find locations whose temperature deviates from that of their neighbours in the same hour."""
    return outliers.find_spatial_outliers(observations(spark, folder))


def clipped_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each location's baseline temperature range, removing outliers by sigma clipping."""
    return baselines.compute_sigma_clipped_stats(observations(spark, folder))


def detect_unusual_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Detect multivariate anomalies in temperature, humidity, pressure and wind, and distinguish sensor faults."""
    return events.detect_anomaly_events(observations(spark, folder))


def archive_unusual_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Detect weather anomalies and sensor faults in the two-year archive."""
    return events.detect_anomaly_events(
        read_snapshot(spark, folder, "observation_archive")
    )


def precipitation_systems(spark: SparkSession, folder: str) -> DataFrame:
    """Group rain and snow observations that are adjacent in space and time into precipitation systems."""
    return systems.find_precipitation_systems(observations(spark, folder))


def nearest_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Find each listed location's three nearest neighbours within 100 km."""
    return places.find_nearest_neighbours(read_snapshot(spark, folder, "locations"))


def group_nearby_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the listed locations into urban areas: connected components with edges of at most 10 km."""
    return places.cluster_nearby_locations(read_snapshot(spark, folder, "locations"))


def compare_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Measure hourly temperature agreement between locations within 25 km of each other."""
    return places.compute_temperature_agreement(
        observations(spark, folder), read_snapshot(spark, folder, "locations")
    )


def similar_locations(spark: SparkSession, folder: str) -> DataFrame:
    """For each location, find the five locations with the most similar climate."""
    return climate.find_similar_locations(observations(spark, folder))


def climate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster locations into four climate types by temperature, humidity and wind."""
    return climate.cluster_climates(
        observations(spark, folder), scratch_path(spark, "climate_centres")
    )


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate temperature quantiles per country and month."""
    return sketches.compute_temperature_percentiles(observations(spark, folder))


def approx_coverage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct location and job counts per day, per month and overall from persisted daily sketches."""
    daily_sketches = sketches.daily_sketches(observations(spark, folder))
    return sketches.estimate_coverage(
        publish(daily_sketches, scratch_path(spark, "daily_sketches"))
    )
