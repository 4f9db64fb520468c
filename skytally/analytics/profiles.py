"""Typical weather by country, month and time of day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    hour,
    lit,
    month,
    pmod,
    stddev_samp,
    struct,
    try_divide,
)

from skytally.analytics.readings import filter_complete_readings
from skytally.functions.times import month_start, shift_time
from skytally.functions.weather import season
from skytally.operators.frames import rollup_with_total
from skytally.operators.medians import exact_medians

_ROLLUP_LEVELS = ["total", "country", "location", "month"]
_SECONDS_PER_DAY = 86_400


def build_country_rollup(observations: DataFrame) -> DataFrame:
    """Aggregate temperatures by country, location and month, with subtotals at each ``rollup_level``."""
    monthly_stats = (
        observations.filter(col("api_timestamp").isNotNull())
        .groupBy(
            "country",
            "location_name",
            month_start("api_timestamp").alias("month_start"),
        )
        .agg(
            count("*").alias("rows"),
            F.sum("temperature").alias("total"),
            count("temperature").alias("temps"),
            F.min("temperature").alias("low"),
            F.max("temperature").alias("high"),
        )
    )
    totals = rollup_with_total(
        monthly_stats.withColumn("counted_name", col("location_name")),
        ["country", "location_name", "month_start"],
        readings=coalesce(F.sum("rows"), lit(0)),
        location_count=count_distinct("counted_name"),
        avg_temp=try_divide(F.sum("total"), F.sum("temps")),
        min_temp=F.min("low"),
        max_temp=F.max("high"),
    )
    return totals.select(
        get(lit(_ROLLUP_LEVELS), "depth").alias("rollup_level"), "*"
    ).drop("depth")


def build_monthly_profiles(observations: DataFrame) -> DataFrame:
    """Compute temperature statistics and the most frequent condition per location and calendar month, across years."""
    keys = ["location_name", "month_no"]
    readings = filter_complete_readings(observations).withColumn(
        "month_no", month("api_timestamp")
    )
    stats = readings.groupBy(*keys).agg(
        season("month_no", is_southern=F.max("latitude") < 0).alias("season"),
        count("*").alias("readings"),
        avg("temperature").alias("avg_temp"),
        stddev_samp("temperature").alias("stddev_temp"),
    )
    medians = exact_medians(readings, keys, "temperature").withColumnRenamed(
        "median", "median_temp"
    )
    top_conditions = (
        readings.filter(col("weather_main").isNotNull())
        .groupBy(*keys, "weather_main")
        .count()
        .groupBy(*keys)
        .agg(
            F.min(struct(-col("count"), "weather_main"))["weather_main"].alias(
                "top_condition"
            )
        )
    )
    return (
        stats.join(medians, keys, "left")
        .join(top_conditions, keys, "left")
        .select(
            *keys,
            "season",
            "readings",
            "avg_temp",
            "median_temp",
            "stddev_temp",
            "top_condition",
        )
    )


def build_diurnal_profiles(observations: DataFrame) -> DataFrame:
    """Compute mean temperature, humidity and wind speed per location and local hour of day."""
    local_time = shift_time(
        "api_timestamp", pmod("timezone", lit(_SECONDS_PER_DAY)), "SECOND"
    )
    return (
        filter_complete_readings(observations, "timezone")
        .groupBy("location_name", hour(local_time).alias("local_hour"))
        .agg(
            count("*").alias("readings"),
            avg("temperature").alias("avg_temp"),
            avg("humidity").alias("avg_humidity"),
            avg("wind_speed").alias("avg_wind"),
        )
    )
