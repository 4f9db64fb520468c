"""Daily weather report queries, for a single day or the full history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skytally import schemas
from skytally.operators.frames import union_by_name
from skytally.plans.loading import find_unloaded_versions
from skytally.plans.stores import Stores
from skytally.plans.summaries import backfill_summary, publish_report, refresh_summary
from skytally.queries._trial import (
    REPORT_DAY,
    read_export_dump,
    observations,
    create_scratch_stores,
)
from skytally.records.conform import get_accepted_rows
from skytally.reports import daily
from skytally.session import run_concurrently, scratch_path
from skytally.sources.snapshot import read_snapshot


def _read_dated_readings(spark: SparkSession, folder: str) -> DataFrame:
    return daily.get_dated_readings(observations(spark, folder))


def filter_day(spark: SparkSession, folder: str, day: date = REPORT_DAY) -> DataFrame:
    """Return the readings observed on the given UTC date."""
    return daily.get_readings_for_dates(observations(spark, folder), day).select(
        "load_seq", *schemas.FLAT_COLUMNS.names
    )


def daily_summary(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Aggregate one day's temperature and humidity by location and weather condition, in report order."""
    return daily.build_ordered_summary(
        daily.get_readings_for_dates(observations(spark, folder), day)
    )


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily summaries for the full history, each in report order."""
    return daily.build_ordered_summary(_read_dated_readings(spark, folder))


def daily_insights(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return one day's hottest and coldest locations, condition counts and overall totals."""
    return daily.insights(observations(spark, folder), day)


def publish_daily_report(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Write one day's full report from the stored fact table, and return its lines."""
    return publish_report(
        create_scratch_stores(spark, folder, "facts").facts,
        day,
        scratch_path(spark, "report"),
    ).lines


def location_avg_temp(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean temperature per location and day."""
    return daily.mean_temperature_by_location(_read_dated_readings(spark, folder))


def condition_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings per weather condition and day."""
    return daily.count_conditions(_read_dated_readings(spark, folder))


def rank_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each day's locations by mean temperature, warmest first."""
    return daily.rank_locations_by_temperature(_read_dated_readings(spark, folder))


def rank_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each day's weather conditions, most frequent first."""
    return daily.rank_conditions_by_frequency(_read_dated_readings(spark, folder))


def temperature_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hottest and coldest location for each day."""
    return daily.compute_daily_extremes(_read_dated_readings(spark, folder))


def daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return reading and location counts, the overall mean and report row counts per day, including empty days."""
    return daily.compute_zero_filled_daily_totals(observations(spark, folder))


def report_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts of the three reports for each day that has readings."""
    totals = daily.compute_daily_totals(_read_dated_readings(spark, folder))
    return totals.select(
        "weather_date", "summary_rows", "location_groups", "condition_groups"
    )


def backfill_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the daily summary table for the full history."""
    summary = Stores.scratch(spark).summary
    backfill_summary(summary, observations(spark, folder))
    return summary.read().select(*schemas.DAILY_SUMMARY.names)


def refresh_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the summary table from files not yet loaded, recomputing only the affected dates."""
    summary = Stores.scratch(spark).summary
    facts = observations(spark, folder)
    source = read_export_dump(spark, folder)
    versions = find_unloaded_versions(
        source, read_snapshot(spark, folder, "load_history")
    )
    new_rows, _ = run_concurrently(
        spark,
        lambda: get_accepted_rows(source.rows(schemas.FACT_COLUMNS, versions=versions)),
        lambda: backfill_summary(summary, facts),
    )
    refreshed_dates = refresh_summary(
        summary, union_by_name([facts, new_rows]), new_rows
    )
    was_refreshed = col("weather_date").isin(refreshed_dates).alias("was_refreshed")
    return summary.read().select(*schemas.DAILY_SUMMARY.names, was_refreshed)
