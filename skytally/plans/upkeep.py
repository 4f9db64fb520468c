"""Table maintenance: deduplication, null repair, data quality checks and compaction."""

import dataclasses
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from skytally.functions.times import time_literal
from skytally.operators.keyed import get_latest_by_key
from skytally.plans.edits import delete_rows
from skytally.records.ledger import DONE, FETCH_FAILED, get_current_entries, in_state
from skytally.records.responses import fill_nulls_from_raw
from skytally.reports.quality import count_failures, find_failing_rows
from skytally.session import materialize
from skytally.sources.tables import StoredTable, publish

SMALL_FILE_BYTES = 32_000_000


@dataclasses.dataclass(frozen=True)
class CompactionReport:
    files_before: int
    files_after: int


def get_latest_readings(observations: DataFrame) -> DataFrame:
    """Return the most recently fetched row for each job, with the job's original row count in ``copies``."""
    return get_latest_by_key(
        observations, ["job_id"], ["processed_at", "load_seq"], copies=count("*")
    )


def deduplicate_facts(
    facts: StoredTable,
    into: StoredTable | None = None,
    slot_dates: Collection[date] | None = None,
) -> None:
    """Keep one row per job, dropping duplicates caused by reloads and reruns.

    The result overwrites ``facts`` unless ``into`` specifies another table, whose schema may include ``copies``.
    """
    (into or facts).replace(get_latest_readings(facts.read_to_change(slot_dates)))


def repair_columns(
    facts: StoredTable,
    into: StoredTable | None = None,
    slot_dates: Collection[date] | None = None,
) -> None:
    """Use the raw responses to backfill flattened columns left null by schema drift.

    The result overwrites ``facts`` unless ``into`` specifies another table, whose schema may include
    ``repaired_fields``.
    """
    (into or facts).replace(fill_nulls_from_raw(facts.read_to_change(slot_dates)))


def check_quality(observations: DataFrame, failures_path: str) -> DataFrame:
    """Write rows that fail data quality checks, with their violated rules, and return counts per day and rule."""
    return count_failures(
        observations, publish(find_failing_rows(observations), failures_path)
    )


def compact_files(
    table: StoredTable, small_bytes: int = SMALL_FILE_BYTES
) -> CompactionReport:
    """Compact partitions until each has at most one file smaller than ``small_bytes``.

    Row data and other partitions are unchanged. Each partition is swapped as a unit, so an interrupted run can
    be resumed. Merged rows compress better, so output files may still be small; the next pass then writes fewer.
    """
    aggregations = (
        count("*"),
        count_if(col("file_bytes") < small_bytes),
        F.sum("file_bytes"),
    )
    table.mend()
    file_counts, target_bytes = [], 4 * small_bytes
    while True:
        partition_stats = (
            table.files().groupBy("partition").agg(*aggregations).collect()
        )
        file_counts.append(sum(file_count for _, file_count, _, _ in partition_stats))
        target_file_counts = {
            partition: max(total_bytes // target_bytes, 1)
            for partition, _, small_count, total_bytes in partition_stats
            if small_count > 1
        }
        if not target_file_counts:
            return CompactionReport(file_counts[0], file_counts[-1])
        table.repack(target_file_counts)
        target_bytes *= 2


def delete_finished_jobs(ledger: StoredTable, cutoff: datetime) -> int:
    """Delete the ledger entries of jobs that finished before ``cutoff``, and return the number of entries deleted.

    Every stage reads the ledger, so this keeps the read cost proportional to the active jobs. The job with the
    latest entry is always retained to prevent entry IDs from being reused.
    """
    entries = ledger.read_to_change()
    finished_jobs = get_current_entries(
        entries, "logged_at", logged_at=F.max("logged_at")
    ).filter(
        in_state(DONE, FETCH_FAILED)
        & (col("logged_at") < time_literal(cutoff))
        & (col("entry_id") < ledger.highest("entry_id"))
    )
    finished_flags = materialize(
        finished_jobs.select("job_id", lit(True).alias("is_finished"))
    )
    return delete_rows(
        ledger, "is_finished", entries.join(finished_flags, "job_id", "left")
    )
