"""Collect weather data for a list of locations and stage the records for export."""

import dataclasses
import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64

from skytally.functions.job_keys import key_name
from skytally.operators.keyed import get_latest_by_key
from skytally.plans.edits import overwrite_keys
from skytally.plans.staging import to_staging_schema, with_version_columns
from skytally.plans.stores import Stores
from skytally.records import ledger
from skytally.records.jobs import SlotRange, deduplicate_locations, build_jobs
from skytally.records.responses import flatten
from skytally.session import materialize
from skytally.sources.location_lists import read_location_list
from skytally.sources.weather_service import FetchPolicy, Transport, fetch

log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class CollectionReport:
    queued: int = 0
    processed: int = 0
    failed: int = 0


def collect(
    stores: Stores,
    locations: DataFrame | str,
    slots: SlotRange,
    transport: Transport,
    run_time: datetime,
    policy: FetchPolicy = FetchPolicy(),
) -> CollectionReport:
    """Queue and run one fetch job per location and slot, then stage the responses and queue them for export.

    ``locations`` is a DataFrame or the path of a CSV file with a header. Failed jobs are recorded in the
    ledger and do not stop the others.
    """
    jobs = build_jobs(_resolve_locations(stores, locations), slots)
    transitions = jobs.drop("exec_time").withColumn("job_state", lit(ledger.TO_FETCH))
    run_id = ledger.make_run_id("collect", run_time)
    queued = materialize(
        ledger.build_next_entries(stores.ledger, transitions, run_id, run_time)
    )
    stores.ledger.append(queued)
    return _process_fetch_jobs(
        stores, queued.drop("job_state", "logged_at"), transport, run_time, policy
    )


def resume(
    stores: Stores,
    transport: Transport,
    run_time: datetime,
    locations: DataFrame | str | None = None,
    policy: FetchPolicy = FetchPolicy(),
) -> CollectionReport:
    """Resume an interrupted collection by processing the jobs still pending in the ledger.

    The ledger does not store coordinates, so ``locations`` is required for a live transport but not for a replay.
    """
    entries = stores.ledger.read(ledger.dates_in_queue(stores.ledger, ledger.TO_FETCH))
    current_entries = ledger.get_current_entries(entries, "run_id")
    pending = current_entries.filter(ledger.in_state(ledger.TO_FETCH)).drop("job_state")
    if locations is not None:
        coordinates = deduplicate_locations(_resolve_locations(stores, locations))
        pending = pending.withColumn("location_name", key_name("job_id")).join(
            coordinates, "location_name", "left"
        )
    return _process_fetch_jobs(
        stores, materialize(pending), transport, run_time, policy
    )


def _resolve_locations(stores: Stores, locations: DataFrame | str) -> DataFrame:
    return (
        read_location_list(stores.spark, locations)
        if isinstance(locations, str)
        else locations
    )


def _process_fetch_jobs(
    stores: Stores,
    entries: DataFrame,
    transport: Transport,
    run_time: datetime,
    policy: FetchPolicy,
) -> CollectionReport:
    """Process ``to_fetch`` entries and record each job's outcome. Each step is persisted before the next starts."""
    queued = entries.withColumnRenamed("entry_id", "queued_as")
    date_stats = (
        queued.groupBy(stores.fetches.partitioning.value())
        .agg(count("*"), F.min("queued_as"))
        .collect()
    )
    if not date_stats:
        return CollectionReport()
    slot_dates, job_counts, min_entry_ids = zip(*date_stats)
    job_count = sum(job_counts)

    def read_fetches() -> DataFrame:
        return stores.fetches.read(slot_dates).filter(
            col("queued_as") >= min(min_entry_ids)
        )

    # Requests consume API quota, so persist responses after each batch in case the run is interrupted.
    pending = queued.join(read_fetches(), "queued_as", "left_anti")
    num_batches = -(-job_count // transport.jobs_per_batch)
    for batch_index in range(num_batches):
        jobs = pending.filter(pmod(xxhash64("job_id"), lit(num_batches)) == batch_index)
        stores.fetches.append(fetch(jobs, transport, policy))
    results = read_fetches().join(queued, "queued_as", "left_semi")
    best_results = materialize(
        get_latest_by_key(
            results, ["job_id"], ["succeeded", "received_at", "response_id"]
        )
    )

    # Use the ID of the ledger entry that queued the job as the record version: it is unique and increases on reruns.
    records = to_staging_schema(
        with_version_columns(flatten(best_results.filter("succeeded")), "queued_as")
    )
    processed_count = overwrite_keys(stores.staging, records)

    next_state = when(col("succeeded"), ledger.TO_EXPORT).otherwise(ledger.FETCH_FAILED)
    transitions = best_results.select(
        "job_id", next_state.alias("job_state"), col("error_text").alias("reason")
    )
    ledger.log_transitions(
        stores.ledger, transitions, ledger.make_run_id("collect", run_time), run_time
    )
    report = CollectionReport(job_count, processed_count, job_count - processed_count)
    log.info("%s", report)
    return report
