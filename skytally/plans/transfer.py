"""Transfer stage: export pending staged records, then purge the exported records from staging.

A run persists a manifest of its exact jobs and records, writes its files to a temporary location, and commits
by writing a marker file. The post-commit steps are idempotent: publish the files, log the outcomes, purge, log done.
Every run first recovers any committed runs that are still open. Regardless of where a run fails or when the next
one starts, each record is exported exactly once and is purged only after it is in a published file.
"""

import dataclasses
import logging
import uuid
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from skytally import schemas
from skytally.functions.columns import is_true, zero_if_null
from skytally.functions.times import (
    as_utc,
    floor_minutes,
    shift_time,
    time_literal,
    utc_date,
)
from skytally.operators.frames import align_to_schema, join_skewed, union_by_name
from skytally.plans.staging import to_staging_schema, record_version
from skytally.plans.stores import Stores
from skytally.records import ledger
from skytally.records.cleaning import (
    clean_for_export,
    is_convertible,
    normalize_time_columns,
)
from skytally.session import materialize, run_concurrently
from skytally.sources.export_files import ExportFolder
from skytally.sources.files import Folder
from skytally.sources.tables import PartitionValue, StoredTable

log = logging.getLogger(__name__)

# Scheduled runs start every three hours, at 15 minutes past the hour.
RUN_EVERY_MINUTES = 180
RUN_OFFSET_MINUTES = 15

# Rows with a ``job_state`` are jobs in that queue. Rows with a ``fate`` (disposition) are staged records:
# ``exported``, ``rejected`` (unconvertible), or ``obsolete`` (already exported by an earlier run).
_MANIFEST_SCHEMA = schemas.schema(
    job_id=schemas.STRING,
    job_state=schemas.STRING,
    entry_id=schemas.BIGINT,
    version=schemas.BIGINT,
    seq=schemas.BIGINT,
    fate=schemas.STRING,
    is_purged=schemas.BOOLEAN,
)


@dataclasses.dataclass(frozen=True)
class TransferReport:
    records_written: int
    files_written: int
    failed_jobs: int
    deleted_records: int
    earlier_runs_completed: int = 0


def get_pending_records(staged: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the staged records whose job is queued for export."""
    return join_skewed(
        staged,
        ledger.get_queued_jobs(entries, ledger.TO_EXPORT),
        ["job_id"],
        "left_semi",
    )


def find_missing_jobs(staged: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the jobs that are queued for export but have no staged record."""
    return ledger.get_queued_jobs(entries, ledger.TO_EXPORT).join(
        staged.select("job_id").distinct(), "job_id", "left_anti"
    )


def reconcile_queue(staged: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each pending job's row counts and expected transfer outcome: successful, missing or unconvertible.

    ``staged_seq`` is the job's latest exportable version, and ``reason`` is the failure reason that would be logged.
    """
    exported = col("exported")
    rejected = col("rejected")
    outcome = (
        when(rejected > 0, "unconvertible")
        .when(exported == 0, "missing")
        .otherwise("successful")
    )
    jobs = _aggregate_job_outcomes(
        _build_manifest(staged, entries, ledger.TO_EXPORT)
    ).filter(ledger.in_state(ledger.TO_EXPORT))
    return jobs.select(
        "job_id",
        (exported + rejected).alias("staged_rows"),
        rejected.alias("rejected_rows"),
        outcome.alias("outcome"),
        "staged_seq",
        "reason",
    )


def requeue_jobs(
    stores: Stores, jobs: DataFrame, reason: str, run_time: datetime
) -> None:
    """Requeue ``jobs`` for export, logging exactly one new ledger entry per job."""
    transitions = jobs.select(
        "job_id", lit(ledger.TO_EXPORT).alias("job_state"), lit(reason).alias("reason")
    )
    ledger.log_transitions(
        stores.ledger,
        transitions.distinct(),
        ledger.make_run_id("export", run_time),
        run_time,
    )


def transfer(
    stores: Stores, run_time: datetime, on_progress: Callable[[str], None] = log.debug
) -> TransferReport:
    """Export all staged rows of pending jobs under the run date, log failures, and purge staging.

    If the write fails, the jobs are requeued, nothing is purged and the error is re-raised. ``on_progress``
    is called with ``after_write``, ``after_log`` and ``after_purge`` as each step completes.
    """
    recovered_runs = sum(
        _TransferRun(stores, name).recover() for name in _TransferRun.open_names(stores)
    )
    run = _TransferRun(
        stores, f"{ledger.make_run_id('export', run_time)}_{uuid.uuid4().hex[:8]}"
    )
    staged, entries = _read_transfer_inputs(stores)
    run.manifest.append(
        _build_manifest(staged, entries, ledger.TO_EXPORT, ledger.TO_DELETE)
    )
    manifest = run.manifest.read()
    record_count, failed_jobs, purge_counts = _count_manifest_outcomes(
        stores.staging, manifest
    )

    try:
        if record_count:
            records = _filter_by_manifest(
                staged, manifest.filter(_has_disposition("exported")), "left_semi"
            )
            stores.exports.prepare(clean_for_export(records), run.name)
    except Exception:
        requeue_jobs(
            stores,
            manifest.filter(ledger.in_state(ledger.TO_EXPORT)),
            "write failed",
            run_time,
        )
        raise

    run.commit(run_time)
    file_count = run.finish(
        run_time,
        _build_outcome_transitions(manifest),
        _build_done_transitions(manifest),
        purge_counts,
        on_progress,
    )
    report = TransferReport(
        record_count,
        file_count,
        failed_jobs,
        sum(purge_counts.values()),
        recovered_runs,
    )
    log.info("%s", report)
    return report


def purge_exported_records(stores: Stores, run_time: datetime) -> int:
    """Delete exported versions from staging, log their jobs as done, and return the number of records deleted.

    Records are matched by version, so a record that was restaged after its export is retained.
    """
    manifest = materialize(
        _build_manifest(*_read_transfer_inputs(stores), ledger.TO_DELETE)
    )
    purge_counts = stores.staging.partition_sizes(manifest.filter("is_purged"))
    _delete_purged_records(stores.staging, manifest, purge_counts)
    ledger.log_transitions(
        stores.ledger,
        _build_done_transitions(manifest),
        ledger.make_run_id("export", run_time),
        run_time,
    )
    return sum(purge_counts.values())


@dataclasses.dataclass(frozen=True)
class _TransferRun:
    """A single transfer attempt. Its state is stored under ``transfers/open`` until the run is closed."""

    stores: Stores
    name: str

    @staticmethod
    def open_names(stores: Stores) -> list[str]:
        return Folder(stores.spark, f"{stores.root}/transfers").names("open")

    @property
    def manifest(self) -> StoredTable:
        return StoredTable(
            self.stores.spark,
            f"{self.stores.root}/transfers/open/{self.name}/manifest",
            _MANIFEST_SCHEMA,
        )

    def commit(self, run_time: datetime) -> None:
        self._folder.write_note(
            f"open/{self.name}/committed.json", as_utc(run_time).isoformat()
        )

    def finish(
        self,
        run_time: datetime,
        outcome_transitions: DataFrame,
        done_transitions: DataFrame,
        purge_counts: dict[PartitionValue, int],
        on_progress: Callable[[str], None] = log.debug,
    ) -> int:
        """Run the post-commit steps and return the number of files published by this call."""
        stores = self.stores
        run_id = ledger.make_run_id("export", run_time)
        file_count = stores.exports.publish(self.name, as_utc(run_time).date())
        on_progress("after_write")
        # A job with both valid and invalid records must end up failed, so its failure entry is ordered last.
        entry_offset = when(
            ledger.in_state(ledger.EXPORT_FAILED), sum(purge_counts.values())
        ).otherwise(0)
        ledger.log_transitions(
            stores.ledger, outcome_transitions, run_id, run_time, entry_offset
        )
        on_progress("after_log")
        _delete_purged_records(stores.staging, self.manifest.read(), purge_counts)
        on_progress("after_purge")
        ledger.log_transitions(stores.ledger, done_transitions, run_id, run_time)
        self._close()
        return file_count

    def recover(self) -> bool:
        """Recover an interrupted run and return whether it had committed. Uncommitted runs have no visible output.

        Transitions that the run already logged are skipped. So are jobs whose state has since changed, because
        logging them would dequeue a newly staged version.
        """
        commit_marker = self._folder.read_note(f"open/{self.name}/committed.json")
        if commit_marker is None:
            self._close()
            return False
        run_time = datetime.fromisoformat(commit_marker)
        manifest = self.manifest.read()
        manifest_jobs = manifest.filter(col("job_state").isNotNull()).select(
            "job_id", col("entry_id").alias("seen_id")
        )
        entries = self.stores.ledger.read_to_change(
            self.stores.ledger.partition_sizes(manifest_jobs)
        )
        newer_entries = materialize(
            join_skewed(entries, manifest_jobs, ["job_id"]).filter("entry_id > seen_id")
        )
        is_own_entry = (
            col("run_id") == ledger.make_run_id("export", run_time)
        ) & ~ledger.in_state(ledger.TO_EXPORT)

        def filter_pending(transitions: DataFrame, *join_keys: str) -> DataFrame:
            transitions = join_skewed(
                transitions,
                newer_entries.filter(~is_own_entry).select("job_id").distinct(),
                ["job_id"],
                "left_anti",
            )
            return join_skewed(
                transitions,
                newer_entries.select(*join_keys).distinct(),
                join_keys,
                "left_anti",
            )

        self.finish(
            run_time,
            filter_pending(
                _build_outcome_transitions(manifest),
                "job_id",
                "job_state",
                "staged_seq",
            ),
            filter_pending(_build_done_transitions(manifest), "job_id", "job_state"),
            self.stores.staging.partition_sizes(manifest.filter("is_purged")),
        )
        return True

    @property
    def _folder(self) -> Folder:
        return Folder(self.stores.spark, f"{self.stores.root}/transfers")

    def _close(self) -> None:
        self._folder.move(f"open/{self.name}", f"closed/{self.name}")


def _read_transfer_inputs(stores: Stores) -> tuple[DataFrame, DataFrame]:
    """Read the staged records, and the ledger entries for dates with staged records or jobs queued for transfer."""
    stores.staging.mend()
    get_queued_dates = partial(
        ledger.dates_in_queue, stores.ledger, ledger.TO_EXPORT, ledger.TO_DELETE
    )
    staged_dates, queued_dates = run_concurrently(
        stores.spark, stores.staging.partitions, get_queued_dates
    )
    return stores.staging.read(staged_dates), stores.ledger.read(
        {*staged_dates, *queued_dates}
    )


def _build_manifest(staged: DataFrame, entries: DataFrame, *queues: str) -> DataFrame:
    """Build a manifest of the jobs in ``queues`` and the staged records to export, reject or purge."""
    jobs = ledger.get_current_entries(entries).filter(ledger.in_state(*queues))
    exported_versions = ledger.get_exported_versions(entries).withColumn(
        "is_logged", lit(True)
    )
    is_valid = is_convertible() if ledger.TO_EXPORT in queues else lit(False)
    records = to_staging_schema(staged).select(
        "job_id", "seq", record_version().alias("version"), is_valid.alias("is_good")
    )
    is_pending = ledger.in_state(ledger.TO_EXPORT)
    disposition = (
        when(is_pending & col("is_good"), "exported")
        .when(is_pending, "rejected")
        .when(col("is_logged"), "obsolete")
    )
    records = (
        join_skewed(
            join_skewed(records, jobs, ["job_id"], "left"),
            exported_versions.dropna(),
            ["job_id", "seq"],
            "left",
        )
        .withColumns(
            {
                "fate": disposition,
                "is_purged": is_true((disposition == "exported") | col("is_logged")),
            }
        )
        .filter(col("fate").isNotNull())
    )
    return align_to_schema(
        union_by_name([jobs, records.drop("job_state", "entry_id")]), _MANIFEST_SCHEMA
    )


def _has_disposition(disposition: str) -> Column:
    return col("fate") == disposition


def _filter_by_manifest(
    staged: DataFrame, manifest_records: DataFrame, how: str
) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the staged rows that match ``manifest_records``."""
    return staged.withColumn("version", record_version()).join(
        manifest_records, ["job_id", "version"], how
    )


def _aggregate_job_outcomes(manifest: DataFrame) -> DataFrame:
    """Aggregate the manifest by job: state, exported, rejected and purged counts, and any failure ``reason``."""
    jobs = manifest.groupBy("job_id").agg(
        F.max("job_state").alias("job_state"),
        F.max(when(_has_disposition("exported"), col("seq"))).alias("staged_seq"),
        count_if("is_purged").alias("purged"),
        *(
            count_if(_has_disposition(disposition)).alias(disposition)
            for disposition in ("exported", "rejected")
        ),
    )
    is_missing = ledger.in_state(ledger.TO_EXPORT) & (col("exported") == 0)
    reason = when(col("rejected") > 0, "conversion failed")
    return jobs.withColumn("reason", reason.when(is_missing, "record missing"))


def _count_manifest_outcomes(
    staging: StoredTable, manifest: DataFrame
) -> tuple[int, int, dict[PartitionValue, int]]:
    """Return the exported record count, the failed job count, and the purged record count per partition."""
    aggregations = (
        F.sum("exported").alias("exported"),
        count("reason").alias("failed"),
        F.sum("purged").alias("purged"),
    )
    partition_stats = (
        _aggregate_job_outcomes(manifest)
        .groupBy(staging.partitioning.value())
        .agg(*aggregations)
        .collect()
    )
    purge_counts = {row[0]: row.purged for row in partition_stats if row.purged}
    return (
        sum(row.exported for row in partition_stats),
        sum(row.failed for row in partition_stats),
        purge_counts,
    )


def _build_outcome_transitions(manifest: DataFrame) -> DataFrame:
    """Build one ``to_delete`` transition per exported record and one ``export_failed`` transition per failed job."""
    exported = manifest.filter(_has_disposition("exported")).select(
        "job_id", col("seq").alias("staged_seq")
    )
    failed = (
        _aggregate_job_outcomes(manifest)
        .filter(col("reason").isNotNull())
        .select("job_id", "reason")
    )
    state = when(col("reason").isNull(), ledger.TO_DELETE).otherwise(
        ledger.EXPORT_FAILED
    )
    return union_by_name([exported, failed]).withColumn("job_state", state)


def _build_done_transitions(manifest: DataFrame) -> DataFrame:
    jobs = _aggregate_job_outcomes(manifest).filter(
        col("job_state").isNotNull() & col("reason").isNull()
    )
    return jobs.select("job_id", lit(ledger.DONE).alias("job_state"))


def _delete_purged_records(
    staging: StoredTable, manifest: DataFrame, partitions: dict[PartitionValue, int]
) -> None:
    if partitions:
        staging.replace(
            _filter_by_manifest(
                staging.read_to_change(partitions),
                manifest.filter("is_purged"),
                "left_anti",
            ),
            partitions,
        )


def retry_failed_exports(stores: Stores, run_time: datetime) -> DataFrame:
    """Requeue the failed exports that still have a staged record.

    Returns every failed job with its ``reason``, cumulative ``failures`` and ``staged_rows``.
    """
    dates = ledger.dates_in_queue(stores.ledger, ledger.EXPORT_FAILED)
    entries = stores.ledger.read(dates)
    has_failed = ledger.in_state(ledger.EXPORT_FAILED)
    failure_counts = (
        entries.filter(has_failed)
        .groupBy("job_id")
        .agg(count_distinct("entry_id").alias("failures"))
    )
    staged_counts = (
        stores.staging.read_to_change(dates)
        .groupBy("job_id")
        .agg(count("*").alias("staged_rows"))
    )
    failed_jobs = materialize(
        ledger.get_current_entries(entries, "reason")
        .filter(has_failed)
        .join(failure_counts, "job_id")
        .join(staged_counts, "job_id", "left")
        .select(
            "job_id",
            "reason",
            "failures",
            zero_if_null("staged_rows").alias("staged_rows"),
        )
    )
    requeue_jobs(stores, failed_jobs.filter(col("staged_rows") > 0), "retry", run_time)
    return failed_jobs


def scheduled_export_run(run_time: datetime) -> Column:
    """Return the time of the first scheduled run after a row's fetch time, or ``run_time`` if that is null."""
    last_run = floor_minutes(
        shift_time("processed_at", -RUN_OFFSET_MINUTES, "MINUTE"), RUN_EVERY_MINUTES
    )
    return coalesce(
        shift_time(last_run, RUN_EVERY_MINUTES + RUN_OFFSET_MINUTES, "MINUTE"),
        time_literal(run_time),
    )


def export_history(
    observations: DataFrame, exports: ExportFolder, run_time: datetime
) -> None:
    """Backfill fact rows into the date partitions that the scheduled runs would have written.

    The affected partitions are overwritten, so a rerun creates no duplicates.
    """
    dated_observations = observations.withColumn(
        "export_date", utc_date(scheduled_export_run(run_time))
    )
    exports.replace(normalize_time_columns(dated_observations), col("export_date"))
