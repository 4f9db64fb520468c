"""Data quality reports: rule violations, missing hours, stale readings and lost records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    replace,
    size,
    substring,
    try_divide,
    when,
)

from skytally.functions.columns import is_true, zero_if_null
from skytally.functions.job_keys import parse_job_key_hour, key_name
from skytally.functions.times import hour_start, seconds_between, utc_date
from skytally.functions.weather import is_plausible
from skytally.operators.frames import (
    join_skewed,
    union_by_name,
    with_column_evaluated_once,
)
from skytally.records import ledger

# If this many jobs return the same reading timestamp, the station has stopped reporting.
STUCK_JOBS_THRESHOLD = 3


def _quality_rules() -> dict[str, Column]:
    """Return the data quality rules by name. Each predicate is true for rows that violate the rule."""
    return {
        "missing_location": col("location_name").isNull(),
        "missing_temperature": col("temperature").isNull(),
        "temperature_range": ~is_plausible("temperature"),
        "humidity_range": ~is_plausible("humidity"),
        "pressure_range": ~is_plausible("pressure"),
        "negative_wind": col("wind_speed") < 0,
        "min_above_max": col("temp_min") > col("temp_max"),
        "repeated_key": col("load_seq") > col("first_load_seq"),
    }


def find_failing_rows(observations: DataFrame) -> DataFrame:
    """Return ``load_seq``, ``weather_date`` and ``failed_rules`` for each row that violates a quality rule."""
    duplicate_jobs = (
        observations.groupBy("job_id")
        .agg(F.min("load_seq").alias("first_load_seq"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    failed = array_compact(
        array(*(when(predicate, name) for name, predicate in _quality_rules().items()))
    )
    return (
        with_column_evaluated_once(
            join_skewed(observations, duplicate_jobs, ["job_id"], "left"),
            "failed_rules",
            failed,
        )
        .filter(size("failed_rules") > 0)
        .select(
            "load_seq", utc_date("api_timestamp").alias("weather_date"), "failed_rules"
        )
    )


def count_failures(observations: DataFrame, failures: DataFrame) -> DataFrame:
    """Count checked and failed rows per date and rule, including rules with no failures."""
    checked_counts = (
        observations.groupBy(utc_date("api_timestamp").alias("weather_date"))
        .agg(count("*").alias("checked_rows"))
        .select(
            "weather_date",
            explode(lit(list(_quality_rules()))).alias("rule_name"),
            "checked_rows",
        )
    )
    failed_counts = (
        failures.select("weather_date", explode("failed_rules").alias("rule_name"))
        .groupBy("weather_date", "rule_name")
        .agg(count("*").alias("failed_rows"))
    )
    return join_skewed(
        checked_counts, failed_counts, ["weather_date", "rule_name"], "left"
    ).fillna({"failed_rows": 0})


def find_missing_slots(observations: DataFrame) -> DataFrame:
    """Find the gaps between each location's hourly jobs. Only the ``job_id`` column is read."""
    slots = (
        with_column_evaluated_once(observations, "hour", parse_job_key_hour("job_id"))
        .filter(col("hour").isNotNull())
        .select(key_name("job_id").alias("location_name"), "hour")
        .distinct()
    )
    next_hour = lead("hour").over(Window.partitionBy("location_name").orderBy("hour"))
    return (
        slots.withColumn("missing_hours", next_hour - col("hour") - 1)
        .filter(col("missing_hours") > 0)
        .select(
            "location_name",
            hour_start(col("hour") + 1).alias("gap_start"),
            hour_start(col("hour") + col("missing_hours")).alias("gap_end"),
            "missing_hours",
        )
    )


def compute_freshness(observations: DataFrame) -> DataFrame:
    """Compute freshness per location: reading age at fetch time, and how often the API repeats a stale reading."""
    age = seconds_between("api_timestamp", "processed_at")
    reading_day = replace(utc_date("api_timestamp").cast("string"), lit("-"))
    timestamp_stats = (
        observations.filter(col("api_timestamp").isNotNull())
        .withColumn("age", age)
        .groupBy("location_name", "api_timestamp")
        .agg(
            count("*").alias("readings"),
            F.sum("age").alias("age_total"),
            count("age").alias("ages"),
            F.max("age").alias("max_age"),
            count_if(reading_day != substring("job_id", 1, 8)).alias("other_day"),
            count_distinct("job_id").alias("jobs"),
        )
    )
    return timestamp_stats.groupBy("location_name").agg(
        F.sum("readings").alias("readings"),
        try_divide(F.sum("age_total"), F.sum("ages")).alias("avg_age_seconds"),
        F.max("max_age").alias("max_age_seconds"),
        F.sum("other_day").alias("other_day_readings"),
        count_if(col("jobs") >= STUCK_JOBS_THRESHOLD).alias("stuck_times"),
    )


def trace_jobs(
    entries: DataFrame, staged: DataFrame, exported: DataFrame, observations: DataFrame
) -> DataFrame:
    """Reconcile each job's row counts across stores. A job ``is_lost`` if it was fetched but has no rows in any."""
    stores = {
        "staged_rows": staged,
        "exported_rows": exported,
        "fact_rows": observations,
    }
    job_records = union_by_name(
        [
            entries.select("job_id", "entry_id", "job_state"),
            *(df.select("job_id", lit(1).alias(name)) for name, df in stores.items()),
        ]
    )
    was_fetched = col("current_state").isin(
        ledger.TO_EXPORT, ledger.TO_DELETE, ledger.DONE
    )
    return (
        job_records.filter(col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            max_by("job_state", "entry_id").alias("current_state"),
            *(zero_if_null(F.sum(name)).alias(name) for name in stores),
        )
        .withColumn("is_lost", is_true(was_fetched) & (greatest(*stores) == 0))
    )
