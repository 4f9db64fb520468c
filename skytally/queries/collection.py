"""Ingestion queries, from parsing location lists to staging records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skytally import schemas
from skytally.operators.frames import align_to_schema
from skytally.plans.collection import collect, resume
from skytally.plans.stores import Stores
from skytally.plans.workflow import run_stages
from skytally.queries._trial import (
    CATCH_UP_TIME,
    RECORDED_SLOTS,
    read_flattened_responses,
    observations,
    create_scratch_stores,
)
from skytally.records.jobs import SlotRange, build_jobs
from skytally.records.ledger import get_current_entries
from skytally.records.responses import extract_extra_fields, parse_raw_responses
from skytally.session import scratch_path
from skytally.sources.location_lists import parse_location_lines
from skytally.sources.snapshot import read_snapshot
from skytally.sources.tables import publish
from skytally.sources.weather_service import ReplayTransport, fetch


def scan_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CSV location lists into typed rows, flagging lines without a valid location."""
    return parse_location_lines(read_snapshot(spark, folder, "location_lines"))


def generate_jobs(
    spark: SparkSession, folder: str, slots: SlotRange = RECORDED_SLOTS
) -> DataFrame:
    """Generate one keyed fetch job per location and hour."""
    return build_jobs(read_snapshot(spark, folder, "locations"), slots)


def fetch_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every recorded fetch under the retry policy, and store one outcome for each."""
    fetches = Stores.scratch(spark).fetches
    responses = read_snapshot(spark, folder, "api_responses")
    fetches.append(
        fetch(
            responses.select("run_id", "job_id").distinct(), ReplayTransport(responses)
        )
    )
    return fetches.read().select(
        "run_id",
        "job_id",
        "succeeded",
        "attempts",
        "response_id",
        "worker_id",
        "http_status",
        "body",
        "error_text",
    )


def flatten_response(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each valid JSON response into a typed record."""
    return read_flattened_responses(spark, folder)


def retain_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw responses as variants, and extract fields that the flattened columns omit."""
    return extract_extra_fields(
        publish(
            parse_raw_responses(observations(spark, folder)),
            scratch_path(spark, "responses"),
        )
    )


def collect_observations(
    spark: SparkSession, folder: str, slots: SlotRange = RECORDED_SLOTS
) -> DataFrame:
    """Ingest the recorded responses for every location and slot, and return the staging table."""
    stores = Stores.scratch(spark)
    transport = ReplayTransport(
        read_snapshot(spark, folder, "api_responses"), every_run=True
    )
    collect(
        stores, read_snapshot(spark, folder, "locations"), slots, transport, slots.last
    )
    return align_to_schema(
        stores.staging.read(),
        schemas.schema(schemas.FLAT_COLUMNS, worker_id=schemas.BIGINT),
    )


def resume_collection(
    spark: SparkSession, folder: str, run_time: datetime = CATCH_UP_TIME
) -> DataFrame:
    """Process the pending fetch jobs, and return every job's state before and after."""
    stores = create_scratch_stores(spark, folder, "ledger")
    resume(
        stores, ReplayTransport(read_snapshot(spark, folder, "api_responses")), run_time
    )

    def get_job_states(entries: DataFrame, alias: str) -> DataFrame:
        return get_current_entries(entries).select(
            "job_id", col("job_state").alias(alias)
        )

    return (
        get_job_states(read_snapshot(spark, folder, "job_ledger"), "state_before")
        .join(get_job_states(stores.ledger.read(), "state_after"), "job_id")
        .join(stores.staging.read().select("job_id", "response_id"), "job_id", "left")
    )


def collect_to_report(
    spark: SparkSession,
    folder: str,
    slots: SlotRange = RECORDED_SLOTS,
    run_time: datetime = CATCH_UP_TIME,
) -> DataFrame:
    """Run all four stages on empty stores, and return the resulting daily summary."""
    stores = Stores.scratch(spark)
    transport = ReplayTransport(
        read_snapshot(spark, folder, "api_responses"), every_run=True
    )
    run_stages(
        stores, read_snapshot(spark, folder, "locations"), slots, transport, run_time
    )
    return stores.summary.read().select(*schemas.DAILY_SUMMARY.names)
