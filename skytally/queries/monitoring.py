"""Pipeline monitoring queries: run statistics, backlogs, gauges and alerts."""

import dataclasses
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.plans.health import sample_health, get_samples_at
from skytally.plans.stores import Stores
from skytally.plans.transfer import transfer
from skytally.plans.upkeep import delete_finished_jobs
from skytally.queries._trial import (
    DASHBOARD_TIME,
    SAMPLE_TIME,
    SNAPSHOT_TIME,
    TRANSFER_TIME,
    observations,
    create_scratch_stores,
)
from skytally.reports import gauges, queues, service
from skytally.sources.snapshot import read_snapshot, snapshot_table
from skytally.sources.weather_service import get_last_attempts


def sample_metrics(
    spark: SparkSession, folder: str, sample_time: datetime = SAMPLE_TIME
) -> DataFrame:
    """Append one sample of the six health gauges to a metrics table and return the sample."""
    stores = dataclasses.replace(
        Stores.scratch(spark),
        ledger=snapshot_table(spark, folder, "job_ledger"),
        staging=snapshot_table(spark, folder, "staged_records"),
        facts=snapshot_table(spark, folder, "observations"),
    )
    sample_health(stores, sample_time)
    return get_samples_at(stores.metrics, sample_time).select(
        "metric", "ts", "gauge_value"
    )


def sample_to_dashboard(
    spark: SparkSession, folder: str, as_of: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Sample the gauges before and after a transfer, then build all sites' panels from the metrics table."""
    stores = create_scratch_stores(spark, folder, "metrics", "ledger", "staging")
    stores = dataclasses.replace(
        stores, facts=snapshot_table(spark, folder, "observations")
    )
    sample_health(stores, SAMPLE_TIME)
    transfer(stores, TRANSFER_TIME)
    sample_health(stores, as_of)
    return gauges.dashboard(stores.metrics.read(), as_of)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact row counts for the staging and fact tables."""
    return queues.build_row_count_gauges(
        read_snapshot(spark, folder, "staged_records"), observations(spark, folder)
    )


def collection_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count processed and failed jobs per worker, per collection run and overall."""
    return service.count_fetches(
        get_last_attempts(read_snapshot(spark, folder, "api_responses"))
    )


def api_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each site's daily request count with the API quota and count failures by type."""
    return service.compute_quota_usage(read_snapshot(spark, folder, "api_responses"))


def export_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count written records, failed jobs and requeued jobs per export run."""
    return queues.summarize_export_runs(read_snapshot(spark, folder, "job_ledger"))


def purge_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the jobs queued for deletion with the records a purge would delete, per export run."""
    return queues.preview_purge(
        read_snapshot(spark, folder, "job_ledger"),
        read_snapshot(spark, folder, "staged_records"),
    )


def backlog_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the depth and oldest job of each queue at every hour."""
    return queues.compute_hourly_backlog(read_snapshot(spark, folder, "job_ledger"))


def stage_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize wait times between job states and flag invalid transitions."""
    return queues.summarize_transitions(read_snapshot(spark, folder, "job_ledger"))


def compact_ledger(
    spark: SparkSession, folder: str, before: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Delete finished jobs from the ledger and return the remaining entries."""
    ledger = create_scratch_stores(spark, folder, "ledger").ledger
    delete_finished_jobs(ledger, before)
    return ledger.read().select(*ledger.columns.names)


def latest_gauge(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each site's latest queue depths within a six-hour lookback window."""
    return gauges.build_backlog_panels(
        read_snapshot(spark, folder, "gauge_samples"), as_of
    )


def gauge_series(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each site's staging and fact row counts over the last six hours."""
    return gauges.build_storage_panels(
        read_snapshot(spark, folder, "gauge_samples"), as_of
    )


def gauge_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods in which a queue or the staging table continuously breached its alert threshold."""
    return gauges.find_alert_periods(read_snapshot(spark, folder, "gauge_samples"))
