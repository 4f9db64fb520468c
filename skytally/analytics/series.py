"""Per-location weather time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    regr_slope,
    sequence,
    struct,
    unix_date,
    when,
)

from skytally.analytics.readings import (
    hourly_window,
    filter_complete_readings,
    aggregate_daily,
    aggregate_hourly,
)
from skytally.functions.columns import is_true
from skytally.functions.times import hour_start
from skytally.functions.weather import is_plausible


def interpolate_hourly_temperatures(
    observations: DataFrame, max_gap_hours: int = 3
) -> DataFrame:
    """Resample temperatures to hourly means, linearly interpolating gaps of up to ``max_gap_hours``."""
    mean = col("mean")
    step = col("step")
    hours_to_next = col("distance")
    hours = aggregate_hourly(
        filter_complete_readings(observations, "temperature"),
        mean=avg("temperature"),
        readings=count("*"),
    )
    last_step = when(hours_to_next <= max_gap_hours + 1, hours_to_next - 1).otherwise(0)
    is_filled = step > 0
    return (
        hours.withColumns(
            {
                "distance": lead("hour").over(hourly_window()) - col("hour"),
                "rise": lead(mean).over(hourly_window()) - mean,
            }
        )
        .withColumn("step", explode(sequence(lit(0), last_step)))
        .select(
            "location_name",
            hour_start(col("hour") + step).alias("hour_start"),
            when(is_filled, mean + col("rise") * step / hours_to_next)
            .otherwise(mean)
            .alias("temperature"),
            when(is_filled, 0).otherwise(col("readings")).alias("readings"),
            is_filled.alias("is_filled"),
        )
    )


def compute_rolling_weekly_temperatures(observations: DataFrame) -> DataFrame:
    """Compute the daily mean, seven-day rolling mean and record-high flag per location and date."""
    daily_stats = aggregate_daily(
        filter_complete_readings(observations, "temperature"),
        total=F.sum("temperature"),
        readings=count("*"),
        max_temp=F.max("temperature"),
    ).withColumns(
        {"avg_temp": col("total") / col("readings"), "day": unix_date("weather_date")}
    )
    location_window = Window.partitionBy("location_name").orderBy("day")
    week_window = location_window.rangeBetween(-6, 0)
    previous_high = F.max("max_temp").over(
        location_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return daily_stats.select(
        "location_name",
        "weather_date",
        "avg_temp",
        "max_temp",
        (F.sum("total").over(week_window) / F.sum("readings").over(week_window)).alias(
            "avg_temp_7d"
        ),
        count("*").over(week_window).alias("days_7d"),
        F.max("avg_temp")
        .over(location_window.rangeBetween(-1, -1))
        .alias("prev_day_avg"),
        is_true(col("max_temp") > previous_high).alias("is_record_high"),
    )


def compute_daily_means(observations: DataFrame) -> DataFrame:
    """Compute ``avg_temp`` per location and date, excluding implausible temperatures."""
    return aggregate_daily(
        observations.filter(is_plausible("temperature")), avg_temp=avg("temperature")
    )


def fit_linear_trends(observations: DataFrame) -> DataFrame:
    """Fit a least-squares line to each location's daily means, weighting all dates equally."""
    day = unix_date("weather_date").cast("double")
    slope = regr_slope("avg_temp", day)
    return (
        compute_daily_means(observations)
        .groupBy("location_name")
        .agg(
            count("*").alias("day_count"),
            F.min("weather_date").alias("first_date"),
            F.max("weather_date").alias("last_date"),
            slope.alias("slope_per_day"),
            (avg("avg_temp") + slope * (F.max(day) - avg(day))).alias("fitted_last"),
        )
    )


def find_condition_episodes(observations: DataFrame) -> DataFrame:
    """Return each run of consecutive hours with the same condition, and the condition that follows it."""
    last_reading = F.max(struct("api_timestamp", "load_seq", "weather_main"))
    hours = aggregate_hourly(
        filter_complete_readings(observations, "weather_main"),
        weather_main=last_reading["weather_main"],
    )
    condition = col("weather_main")
    hour = col("hour")
    prev_condition = when(
        lag(hour).over(hourly_window()) == hour - 1,
        lag(condition).over(hourly_window()),
    )
    next_condition = when(
        lead(hour).over(hourly_window()) == hour + 1,
        lead(condition).over(hourly_window()),
    )
    episode_start = F.max(when(~condition.eqNullSafe(col("before")), hour)).over(
        hourly_window()
    )
    return (
        hours.withColumns({"before": prev_condition, "next_condition": next_condition})
        .withColumn("start", episode_start)
        .filter(~condition.eqNullSafe(col("next_condition")))
        .select(
            "location_name",
            hour_start("start").alias("first_hour"),
            hour_start(hour).alias("last_hour"),
            condition,
            (hour - col("start") + 1).alias("duration_hours"),
            "next_condition",
        )
    )
