"""Detect temperature outliers relative to a location's history or to nearby locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, month

from skytally.analytics.readings import filter_complete_readings
from skytally.functions.times import hour_number, hour_start
from skytally.operators.frames import join_skewed
from skytally.operators.medians import exact_medians
from skytally.operators.sizing import broadcast_if_small
from skytally.session import materialize

# Scales a median absolute deviation to the standard deviation of normally distributed values.
_MAD_TO_SIGMA = 1.4826


def find_temperature_outliers(
    observations: DataFrame, threshold: float = 3.5, min_readings: int = 24
) -> DataFrame:
    """Return readings whose absolute robust z-score for their location and calendar month exceeds ``threshold``.

    Medians are used because the outliers themselves would distort a mean.
    """
    keys = ["location_name", "month_no"]
    readings = filter_complete_readings(observations, "temperature").withColumn(
        "month_no", month("api_timestamp")
    )
    baselines = materialize(
        exact_medians(readings, keys, "temperature", with_mad=True)
        .filter((col("value_count") >= min_readings) & (col("mad") > 0))
        .withColumnRenamed("median", "median_temp")
    )
    return (
        readings.join(broadcast_if_small(baselines), keys)
        .withColumn(
            "score",
            (col("temperature") - col("median_temp")) / (_MAD_TO_SIGMA * col("mad")),
        )
        .filter(F.abs("score") > threshold)
        .select(
            "load_seq",
            "location_name",
            "api_timestamp",
            "temperature",
            "median_temp",
            "mad",
            "score",
        )
    )


def find_spatial_outliers(
    observations: DataFrame, max_temp_diff: float = 8.0, min_locations: int = 3
) -> DataFrame:
    """Return locations more than ``max_temp_diff`` from the median of their one-degree grid cell in the same hour."""
    cell_hour_keys = ["cell_lat", "cell_lon", "hour"]
    means = (
        filter_complete_readings(observations, "latitude", "longitude", "temperature")
        .groupBy(
            floor("latitude").alias("cell_lat"),
            floor("longitude").alias("cell_lon"),
            hour_number("api_timestamp").alias("hour"),
            "location_name",
        )
        .agg(avg("temperature").alias("value"))
    )
    # Prune before computing medians: only the few cells with a wide temperature range can contain outliers.
    candidate_cells = (
        means.groupBy(*cell_hour_keys)
        .agg(
            count("*").alias("location_count"),
            (F.max("value") - F.min("value")).alias("range"),
        )
        .filter(
            (col("location_count") >= min_locations) & (col("range") > max_temp_diff)
        )
    )
    candidates = materialize(join_skewed(means, candidate_cells, cell_hour_keys))
    return (
        join_skewed(
            candidates,
            exact_medians(candidates, cell_hour_keys, "value"),
            cell_hour_keys,
        )
        .filter(F.round(F.abs(col("value") - col("median")), 6) > max_temp_diff)
        .select(
            "location_name",
            col("cell_lat").try_cast("int"),
            col("cell_lon").try_cast("int"),
            hour_start("hour").alias("hour_start"),
            col("value").alias("avg_temp"),
            col("median").alias("cell_median"),
            "location_count",
        )
    )
