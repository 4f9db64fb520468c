"""Streaming jobs that maintain the weather tables from incoming readings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, try_divide

from skytally import schemas
from skytally.analytics.readings import filter_complete_readings
from skytally.functions.columns import is_true
from skytally.functions.times import hour_number, hour_start, utc_date
from skytally.functions.weather import null_if_implausible
from skytally.operators.frames import union_by_name
from skytally.plans.edits import upsert_latest
from skytally.plans.stores import BY_WEATHER_DATE
from skytally.reports.daily import SUMMARY_KEY, get_dated_readings
from skytally.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, TIME
from skytally.sources.tables import Partitioning, StoredTable
from skytally.streaming.feeds import FileStreamSource

STORM_GUST_THRESHOLD = 25.0
TEMP_SWING_THRESHOLD = 10.0
ALERT_WINDOW_HOURS = 3

_RUNNING_SUMMARY_SCHEMA = schemas.schema(
    schemas.DAILY_SUMMARY, temp_count=BIGINT, humidity_count=BIGINT, last_batch=BIGINT
)
_CONDITIONS_SCHEMA = schemas.schema(
    location_name=STRING,
    load_seq=BIGINT,
    api_timestamp=TIME,
    weather_main=STRING,
    temperature=DOUBLE,
    humidity=BIGINT,
    wind_speed=DOUBLE,
)
_EXTREMES_SCHEMA = schemas.schema(max_gust=DOUBLE, min_temp=DOUBLE, max_temp=DOUBLE)
_HOURLY_EXTREMES_SCHEMA = schemas.schema(
    schemas.schema(location_name=STRING, hour=BIGINT), _EXTREMES_SCHEMA
)
_ALERTS_SCHEMA = schemas.schema(
    schemas.schema(location_name=STRING, window_start=TIME),
    _EXTREMES_SCHEMA,
    is_storm=BOOLEAN,
    is_swing=BOOLEAN,
)


def _merge_into_summary(
    summary: StoredTable, readings: DataFrame, batch_id: int
) -> None:
    """Merge a batch into the daily summary, skipping date partitions already written by this batch or a later one."""
    existing = summary.read_to_change(summary.partition_sizes(readings))
    needs_update = ~summary.in_partitions(
        summary.partition_sizes(existing.filter(col("last_batch") >= batch_id))
    )
    temperature = col("temperature")
    partial_aggregates = readings.withColumns(
        {
            "weather_condition": col("weather_main"),
            **dict.fromkeys(("avg_temp", "min_temp", "max_temp"), temperature),
            "temp_count": temperature.isNotNull().cast("long"),
            "avg_humidity": col("humidity").cast("double"),
            "humidity_count": col("humidity").isNotNull().cast("long"),
            "data_points": lit(1).cast("long"),
        }
    )
    avg_to_count = {"avg_temp": "temp_count", "avg_humidity": "humidity_count"}
    merged = (
        union_by_name([existing, partial_aggregates])
        .filter(needs_update)
        .groupBy(*SUMMARY_KEY)
        .agg(
            *(
                try_divide(F.sum(col(avg) * col(n)), F.sum(n)).alias(avg)
                for avg, n in avg_to_count.items()
            ),
            *(
                F.sum(count).alias(count)
                for count in (*avg_to_count.values(), "data_points")
            ),
            F.min("min_temp").alias("min_temp"),
            F.max("max_temp").alias("max_temp"),
        )
    )
    summary.replace(merged.withColumn("last_batch", lit(batch_id)))


def maintain_summary(observations: FileStreamSource, folder: str) -> DataFrame:
    """Maintain the daily summary under ``folder``. Readings are aggregated by event date, however late they arrive."""
    summary = StoredTable(
        observations.spark,
        f"{folder}/daily_summary",
        _RUNNING_SUMMARY_SCHEMA,
        BY_WEATHER_DATE,
    )
    observations.follow(
        lambda batch_df, batch_id: _merge_into_summary(
            summary, get_dated_readings(batch_df), batch_id
        ),
        ["location_name", "api_timestamp", "weather_main", "temperature", "humidity"],
    )
    return summary.read().select(*schemas.DAILY_SUMMARY.names)


def maintain_conditions(
    observations: FileStreamSource, folder: str, shards: int = 8
) -> DataFrame:
    """Maintain the latest reading per location under ``folder``. Late data never overwrites a newer reading."""
    by_shard = Partitioning(
        "shard", INT, lambda: pmod(F.hash("location_name"), lit(shards))
    )
    conditions = StoredTable(
        observations.spark, f"{folder}/current_conditions", _CONDITIONS_SCHEMA, by_shard
    )
    observations.follow(
        lambda batch_df, _: upsert_latest(
            conditions,
            filter_complete_readings(batch_df),
            ["location_name"],
            ["api_timestamp", "load_seq"],
        ),
        _CONDITIONS_SCHEMA.names,
    )
    return conditions.read().select(*_CONDITIONS_SCHEMA.names)


def _aggregate_hourly_extremes(df: DataFrame) -> DataFrame:
    return df.groupBy("location_name", "hour").agg(
        F.max("max_gust").alias("max_gust"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
    )


def _detect_alerts(hourly_extremes: DataFrame) -> DataFrame:
    """Return the sliding windows (one-hour slide) that reach the storm gust or temperature swing threshold."""
    window_starts = explode(sequence(col("hour") - (ALERT_WINDOW_HOURS - 1), "hour"))
    return (
        _aggregate_hourly_extremes(hourly_extremes.withColumn("hour", window_starts))
        .withColumns(
            {
                "window_start": hour_start("hour"),
                "is_storm": is_true(col("max_gust") >= STORM_GUST_THRESHOLD),
                "is_swing": is_true(
                    F.round(col("max_temp") - col("min_temp"), 6)
                    >= TEMP_SWING_THRESHOLD
                ),
            }
        )
        .filter("is_storm OR is_swing")
    )


def maintain_alerts(observations: FileStreamSource, folder: str) -> DataFrame:
    """Write alerts for storm gusts and rapid temperature swings under ``folder``, in the batch that triggers them."""
    spark = observations.spark
    by_date = Partitioning("weather_date", derive=lambda: utc_date(hour_start("hour")))
    hourly_extremes = StoredTable(
        spark, f"{folder}/hourly_extremes", _HOURLY_EXTREMES_SCHEMA, by_date
    )
    alerts = StoredTable(spark, f"{folder}/alerts", _ALERTS_SCHEMA, by_date)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        incoming = filter_complete_readings(batch_df).select(
            "location_name",
            hour_number("api_timestamp").alias("hour"),
            col("wind_gust").alias("max_gust"),
            null_if_implausible("temperature").alias("min_temp"),
            null_if_implausible("temperature").alias("max_temp"),
        )
        affected_days = set(hourly_extremes.partition_sizes(incoming))
        hourly_extremes.replace(
            _aggregate_hourly_extremes(
                union_by_name([hourly_extremes.read_to_change(affected_days), incoming])
            )
        )
        # Windows can span midnight, so include the adjacent days.
        start_days = affected_days | {day - timedelta(1) for day in affected_days}
        detected = _detect_alerts(
            hourly_extremes.read(
                start_days | {day + timedelta(1) for day in affected_days}
            )
        )
        alerts.replace(detected.filter(by_date.value().isin(start_days)))

    observations.follow(
        process_batch, ["location_name", "api_timestamp", "temperature", "wind_gust"]
    )
    return alerts.read().select(*_ALERTS_SCHEMA.names)
