"""Queries that run the streaming jobs on a snapshot's files until all input is processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally import schemas
from skytally.plans.stores import Stores
from skytally.plans.transfer import transfer
from skytally.queries._trial import CATCH_UP_TIME, create_scratch_stores, with_lineage
from skytally.records.ledger import get_current_entries
from skytally.session import scratch_path
from skytally.sources.snapshot import SNAPSHOT_TABLES
from skytally.streaming import ingest, monitoring, weather
from skytally.streaming.feeds import FileStreamSource

_READING_COLUMNS = (
    "processed_at",
    "api_timestamp",
    "weather_main",
    "temperature",
    "humidity",
)


def _create_feed(spark: SparkSession, folder: str, table_name: str) -> FileStreamSource:
    # The file stream source rejects a single file path, but accepts a glob that matches one file.
    return FileStreamSource(
        spark,
        f"{folder}/{{{table_name}.parquet}}",
        SNAPSHOT_TABLES[table_name],
        scratch_path(spark, "progress"),
    )


def stream_drain(spark: SparkSession, folder: str) -> DataFrame:
    """Append all available export rows to an empty fact table in bounded micro-batches."""
    stores = Stores.scratch(spark)
    ingest.append_exports(_create_feed(spark, folder, "export_rows"), stores)
    return stores.facts.read().select(
        "file_path", "row_no", *schemas.FLAT_COLUMNS.names
    )


def stream_merge_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming export rows into the existing fact table."""
    stores = create_scratch_stores(spark, folder, "facts")
    ingest.merge_exports(_create_feed(spark, folder, "export_rows"), stores)
    return with_lineage(stores.facts.read(), "job_id", *_READING_COLUMNS)


def stream_stage_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the response stream into staging, keeping one record per job."""
    stores = Stores.scratch(spark)
    ingest.stage_responses(_create_feed(spark, folder, "api_responses"), stores)
    staged_df = stores.staging.read().select(
        "job_id", "response_id", "location_name", *_READING_COLUMNS
    )
    return staged_df.withColumns(
        {
            name: staged_df[name].cast(schemas.TIME)
            for name in ("processed_at", "api_timestamp")
        }
    )


def stream_stage_to_export(
    spark: SparkSession, folder: str, run_time: datetime = CATCH_UP_TIME
) -> DataFrame:
    """Stage and enqueue streamed responses, run a transfer and return the exported rows with each job's state."""
    stores = Stores.scratch(spark)
    ingest.stage_responses(_create_feed(spark, folder, "api_responses"), stores)
    transfer(stores, run_time)
    exported_df = stores.exports.read().join(
        get_current_entries(stores.ledger.read()), "job_id", "left"
    )
    return exported_df.select("job_id", "location_name", *_READING_COLUMNS, "job_state")


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Update the daily summary incrementally, including late-arriving readings."""
    return weather.maintain_summary(
        _create_feed(spark, folder, "observations"), scratch_path(spark, "live")
    )


def stream_current_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a live table of the latest weather conditions per location."""
    return weather.maintain_conditions(
        _create_feed(spark, folder, "observations"), scratch_path(spark, "live")
    )


def stream_weather_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Generate alerts for storm gusts and rapid temperature changes from the stream of readings."""
    return weather.maintain_alerts(
        _create_feed(spark, folder, "observations"), scratch_path(spark, "live")
    )


def stream_job_states(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each job's current state from the ledger stream."""
    return monitoring.maintain_job_states(
        _create_feed(spark, folder, "job_ledger"), scratch_path(spark, "live")
    )


def stream_gauge_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample the stream of gauge samples to ten-minute windows."""
    return monitoring.maintain_gauge_windows(
        _create_feed(spark, folder, "gauge_samples"), scratch_path(spark, "live")
    )


def stream_outage_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each site's service outages as bursts of failed requests."""
    return monitoring.maintain_outages(
        _create_feed(spark, folder, "api_responses"), scratch_path(spark, "live")
    )
