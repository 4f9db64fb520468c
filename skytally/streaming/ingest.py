"""Streaming ingestion of API responses into staging, and of export rows into the fact table."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skytally.operators.frames import union_by_name
from skytally.operators.keyed import get_latest_by_key, replace_by_key
from skytally.plans.edits import append_missing, upsert_latest
from skytally.plans.loading import (
    MERGE_ORDER,
    get_source_schema,
    quarantine_rejected_rows,
    store_judged,
    with_load_seq,
)
from skytally.plans.staging import with_version_columns, write_order
from skytally.plans.stores import Stores
from skytally.records import ledger
from skytally.records.conform import get_accepted_rows
from skytally.records.responses import flatten, is_valid_response
from skytally.session import materialize, run_concurrently
from skytally.sources.export_files import ExportDump
from skytally.sources.parquet_files import validate_files
from skytally.streaming.feeds import FileStreamSource


def _consume_exports(
    exports: FileStreamSource,
    stores: Stores,
    process_batch: Callable[[DataFrame], object],
) -> None:
    """Validate each batch and pass it to ``process_batch``. The source holds JSON dumps of export rows or export files.

    Each export file is read with its own schema, so schema drift does not fail the stream.
    """
    stores.facts.ensure()
    target_schema = get_source_schema(stores.facts)
    if "record_json" in exports.columns.names:
        exports.follow(
            lambda batch_df, _: process_batch(ExportDump(batch_df).rows(target_schema))
        )
    else:
        exports.follow_listing(
            lambda files, _: process_batch(validate_files(files, target_schema))
        )


def append_exports(exports: FileStreamSource, stores: Stores) -> None:
    """Append export rows to the fact table without checking for duplicate keys, and quarantine rejected rows."""
    _consume_exports(exports, stores, partial(store_judged, stores))


def _merge_batch(stores: Stores, incoming: DataFrame, stream_id: str) -> None:
    slot_dates = stores.facts.partition_sizes(incoming)
    if not slot_dates:
        return
    order = [*MERGE_ORDER, "modified_at"]
    latest = with_load_seq(
        stores, get_latest_by_key(incoming, ["job_id"], order)
    ).withColumn("merged_by", lit(stream_id))
    existing = stores.facts.read_to_change(slot_dates)
    matched = existing.filter(col("merged_by") == stream_id).join(
        incoming.select("job_id").distinct(), "job_id", "left_semi"
    )
    # Break ties on the lowest load_seq so that a replayed row does not replace its stored copy.
    upserts = get_latest_by_key(
        union_by_name([matched, latest]), ["job_id"], [*order, -col("load_seq")]
    )
    stores.facts.replace(replace_by_key(existing, materialize(upserts), "job_id"))


def merge_exports(exports: FileStreamSource, stores: Stores) -> None:
    """Upsert export rows into the fact table by ``job_id``, so that corrections replace earlier readings.

    An incoming row is ranked against the row this stream previously wrote for the job, so arrival order does not
    matter. All other rows for the job are replaced, even newer ones. A stream is identified by its checkpoint path.
    """

    def process_batch(validated: DataFrame) -> None:
        run_concurrently(
            stores.spark,
            lambda: _merge_batch(
                stores, get_accepted_rows(validated), exports.progress
            ),
            lambda: quarantine_rejected_rows(stores.rejected_rows, validated),
        )

    _consume_exports(exports, stores, process_batch)


def _stage_and_enqueue(stores: Stores, valid_responses: DataFrame) -> None:
    """Stage valid responses, then enqueue their jobs. Replaying a batch adds nothing, even after it was exported."""
    slot_dates = stores.ledger.partition_sizes(valid_responses)
    if not slot_dates:
        return
    entries = stores.ledger.read_to_change(slot_dates)
    unexported = with_version_columns(valid_responses, "response_id").join(
        ledger.get_exported_versions(entries), ["job_id", "seq"], "left_anti"
    )
    upsert_latest(stores.staging, flatten(unexported), ["job_id"], write_order())

    unqueued = (
        unexported.select("job_id")
        .distinct()
        .join(ledger.get_queued_jobs(entries, ledger.TO_EXPORT), "job_id", "anti")
    )
    transitions = unqueued.withColumn("job_state", lit(ledger.TO_EXPORT))
    now = datetime.now(UTC)
    ledger.log_transitions(
        stores.ledger, transitions, ledger.make_run_id("collect", now), now
    )


def stage_responses(responses: FileStreamSource, stores: Stores) -> None:
    """Upsert each job's latest valid response into staging, enqueue it for export, and quarantine invalid responses.

    A batch is committed only after its jobs are enqueued, so a restart leaves no staged job unqueued.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        validated = materialize(
            batch_df.distinct().withColumn("is_good", is_valid_response())
        )
        run_concurrently(
            stores.spark,
            lambda: _stage_and_enqueue(stores, validated.filter("is_good")),
            lambda: append_missing(
                stores.unusable_responses,
                validated.filter("NOT is_good"),
                ["response_id"],
            ),
        )

    responses.follow(process_batch)
