"""Queries that transfer staged records to export files."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    max_by,
)

from skytally import schemas
from skytally.operators.frames import union_by_name
from skytally.plans import transfer
from skytally.plans.drills import (
    expecting_fault,
    make_stop_listener,
    with_failing_exports,
)
from skytally.plans.stores import Stores
from skytally.queries._trial import (
    NEXT_DAY_TRANSFER_TIME,
    TRANSFER_TIME,
    observations,
    create_scratch_stores,
)
from skytally.records import ledger
from skytally.records.cleaning import (
    clean_for_export,
    drop_internal_columns,
    is_convertible,
)
from skytally.session import materialize, run_concurrently
from skytally.sources.snapshot import read_snapshot


def _read_staging_and_ledger(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_snapshot(spark, folder, "staged_records"), read_snapshot(
        spark, folder, "job_ledger"
    )


def _get_export_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return transfer.reconcile_queue(*_read_staging_and_ledger(spark, folder))


def _get_store_counts(stores: Stores, phase: str) -> DataFrame:
    """Return the stores' current job and row counts as a single materialized row."""
    states = {
        "pending_jobs": ledger.TO_EXPORT,
        "failed_jobs": ledger.EXPORT_FAILED,
        "done_jobs": ledger.DONE,
    }
    tables = {
        "staged_rows": stores.staging.read(),
        "exported_rows": stores.exports.read(),
    }
    combined_df = union_by_name(
        [
            ledger.get_current_entries(stores.ledger.read()).select("job_state"),
            *(df.select(lit(True).alias(name)) for name, df in tables.items()),
        ]
    )
    counts_df = combined_df.agg(
        lit(phase).alias("phase"),
        *(
            count_if(ledger.in_state(state)).alias(name)
            for name, state in states.items()
        ),
        *(count(name).alias(name) for name in tables),
    )
    return materialize(counts_df)


def drop_internal(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged records without the internal columns used only by the store and workers."""
    return drop_internal_columns(read_snapshot(spark, folder, "staged_records"))


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Format each staged record's four timestamps as the millisecond-precision strings used in export files."""
    cleaned_df = clean_for_export(read_snapshot(spark, folder, "staged_records"))
    return cleaned_df.select("seq", "job_id", *schemas.TIME_COLUMNS)


def select_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged records that the next transfer will process."""
    return transfer.get_pending_records(
        *_read_staging_and_ledger(spark, folder)
    ).select(*schemas.STAGED_RECORDS.names)


def find_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the jobs pending export that have no staged record."""
    return transfer.find_missing_jobs(*_read_staging_and_ledger(spark, folder))


def export_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each job pending export as exportable, missing or unconvertible."""
    return _get_export_outcomes(spark, folder).drop("staged_seq", "reason")


def successful_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the jobs the next transfer will queue for deletion, with the latest staged version it will log."""
    return (
        _get_export_outcomes(spark, folder)
        .filter("reason IS NULL")
        .select("job_id", "staged_seq")
    )


def failed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the jobs the next transfer will move to the failed queue, with the failure reason."""
    return (
        _get_export_outcomes(spark, folder)
        .filter("reason IS NOT NULL")
        .select("job_id", "reason")
    )


def requeue_ids(
    spark: SparkSession, folder: str, run_time: datetime = TRANSFER_TIME
) -> DataFrame:
    """Requeue all pending jobs as if a write had failed and return the new ledger entries."""
    stores = create_scratch_stores(spark, folder, "ledger")
    max_entry_id = stores.ledger.highest("entry_id")
    transfer.requeue_jobs(
        stores,
        ledger.get_queued_jobs(stores.ledger.read(), ledger.TO_EXPORT),
        "write failed",
        run_time,
    )
    return (
        stores.ledger.read()
        .filter(col("entry_id") > max_entry_id)
        .select("job_id", "job_state", "reason")
    )


def transfer_staged_records(
    spark: SparkSession, folder: str, run_time: datetime = TRANSFER_TIME
) -> DataFrame:
    """Run one transfer and return the exported rows."""
    stores = create_scratch_stores(spark, folder, "ledger", "staging")
    transfer.transfer(stores, run_time)
    return stores.exports.read().drop("raw_response")


def resume_failed_export(
    spark: SparkSession, folder: str, run_time: datetime = TRANSFER_TIME
) -> DataFrame:
    """Simulate a failed export write, retry it and return store counts before, between and after the attempts."""
    stores = create_scratch_stores(spark, folder, "ledger", "staging")
    before_df = _get_store_counts(stores, "before")
    if (
        not transfer.get_pending_records(*_read_staging_and_ledger(spark, folder))
        .filter(is_convertible())
        .isEmpty()
    ):
        with expecting_fault():
            transfer.transfer(with_failing_exports(stores), run_time)
    after_failure_df = _get_store_counts(stores, "after_failure")
    transfer.transfer(stores, run_time)
    return union_by_name(
        [before_df, after_failure_df, _get_store_counts(stores, "after_retry")]
    )


def _run_interruption_drill(
    spark: SparkSession, folder: str, stop_point: str
) -> DataFrame:
    stores = create_scratch_stores(spark, folder, "ledger", "staging")
    with expecting_fault():
        transfer.transfer(stores, TRANSFER_TIME, make_stop_listener(stop_point))
    transfer.transfer(stores, NEXT_DAY_TRANSFER_TIME)
    trace_dfs = [
        read_snapshot(spark, folder, "staged_records").select("job_id"),
        stores.exports.read().select("job_id", lit(True).alias("is_exported")),
        stores.staging.read().select("job_id", lit(True).alias("is_staged")),
        stores.ledger.read().select("job_id", "entry_id", "job_state"),
    ]
    return union_by_name(trace_dfs).withColumn("stop_point", lit(stop_point))


def resume_interrupted_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a crash after each transfer step, rerun the next day and report each job's row counts and state."""
    stop_points = "after_write", "after_log", "after_purge"
    result_dfs = run_concurrently(
        spark,
        *(
            partial(_run_interruption_drill, spark, folder, point)
            for point in stop_points
        ),
    )
    return (
        union_by_name(result_dfs)
        .filter(col("job_id").isNotNull())
        .groupBy("stop_point", "job_id")
        .agg(
            count("is_exported").alias("exported_rows"),
            count("is_staged").alias("staged_rows"),
            max_by("job_state", "entry_id").alias("job_state"),
        )
    )


def purge_exported(
    spark: SparkSession, folder: str, run_time: datetime = TRANSFER_TIME
) -> DataFrame:
    """Process the deletion queue and return the remaining staged records."""
    stores = create_scratch_stores(spark, folder, "ledger", "staging")
    transfer.purge_exported_records(stores, run_time)
    return stores.staging.read().select("seq", "doc_id", "job_id", "temperature")


def requeue_failed(
    spark: SparkSession, folder: str, run_time: datetime = TRANSFER_TIME
) -> DataFrame:
    """Retry the failed exports that still have a staged record and return each failed job's new state."""
    stores = create_scratch_stores(spark, folder, "ledger", "staging")
    failed_df = transfer.retry_failed_exports(stores, run_time)
    new_states_df = ledger.get_current_entries(stores.ledger.read()).select(
        "job_id", col("job_state").alias("state_after")
    )
    return failed_df.join(new_states_df, "job_id")


def export_partitioned(
    spark: SparkSession, folder: str, run_time: datetime = TRANSFER_TIME
) -> DataFrame:
    """Export the full history partitioned by date and summarize each partition from the written files."""
    exports = Stores.scratch(spark).exports
    transfer.export_history(observations(spark, folder), exports, run_time)
    partition_columns = ("year", "month", "day")
    return (
        exports.read()
        .groupBy(*partition_columns)
        .agg(
            format_string("year=%04d/month=%02d/day=%02d", *partition_columns).alias(
                "folder"
            ),
            count("*").alias("row_count"),
            count_distinct("job_id").alias("job_count"),
            F.min("api_timestamp").alias("first_reading"),
            F.max("api_timestamp").alias("last_reading"),
        )
        .drop(*partition_columns)
    )
