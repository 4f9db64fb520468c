"""The job ledger: an append-only log that stores the work queues as data.

A job's current entry is the one with its highest ``entry_id``, and a queue is all jobs in one state::

    to_fetch -> to_export -> to_delete -> done
        |           |-> export_failed -> to_export
        |           '-> to_export        (after a failed write)
        '-> fetch_failed

A rerun can reset a job to ``to_fetch`` from any state.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit, map_from_arrays

from skytally.functions.times import as_utc, time_literal
from skytally.operators.keyed import get_latest_by_key
from skytally.operators.ordering import ID_LANES, assign_ids
from skytally.sources.tables import PartitionValue, StoredTable

TO_FETCH = "to_fetch"
TO_EXPORT = "to_export"
TO_DELETE = "to_delete"
DONE = "done"
FETCH_FAILED = "fetch_failed"
EXPORT_FAILED = "export_failed"

ALLOWED_TRANSITIONS = {
    TO_FETCH: [TO_EXPORT, FETCH_FAILED],
    TO_EXPORT: [TO_EXPORT, TO_DELETE, EXPORT_FAILED],
    EXPORT_FAILED: [TO_EXPORT],
    TO_DELETE: [DONE],
}

# Maps each queue state to the gauge that reports its length.
QUEUE_GAUGES = {
    TO_FETCH: "fetch_queue_length",
    TO_EXPORT: "export_queue_length",
    TO_DELETE: "delete_queue_length",
    EXPORT_FAILED: "failed_queue_length",
}


def in_state(*states: str) -> Column:
    return col("job_state").isin(*states)


def make_run_id(run_type: str, run_time: datetime) -> str:
    """Build a deterministic ``run_id``. A retry has the same run time, so it gets the same ID."""
    return f"{run_type}_{as_utc(run_time):%Y%m%d_%H%M%S}"


def get_current_entries(
    entries: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return the ``entry_id``, ``job_state`` and any additional ``columns`` of each job's latest entry."""
    projected = entries.select("job_id", "entry_id", "job_state", *columns)
    return get_latest_by_key(projected, ["job_id"], ["entry_id"], **aggregates)


def get_queued_jobs(entries: DataFrame, state: str) -> DataFrame:
    """Return the distinct ``job_id`` values of the jobs currently in ``state``."""
    return get_current_entries(entries).filter(in_state(state)).select("job_id")


def get_queue_lengths_by_date(
    ledger: StoredTable,
) -> dict[PartitionValue, dict[str, int]]:
    """Return the queue lengths per partition. They are additive because a job never spans partitions."""
    lengths = map_from_arrays(
        lit(list(QUEUE_GAUGES)), array(*map(count_if, map(in_state, QUEUE_GAUGES)))
    )
    return ledger.digest(
        "queues",
        lengths,
        lambda entries, columns: get_current_entries(entries, *columns),
    )


def dates_in_queue(ledger: StoredTable, *states: str) -> set[PartitionValue]:
    """Return the partitions with a job queued in any of ``states``, so that a stage can prune the rest."""
    ledger.mend()
    return {
        day
        for day, lengths in get_queue_lengths_by_date(ledger).items()
        if any(lengths[state] for state in states)
    }


def get_exported_versions(entries: DataFrame) -> DataFrame:
    """Return the distinct ``(job_id, seq)`` pairs of the staged records logged as exported."""
    return (
        entries.filter(in_state(TO_DELETE))
        .select("job_id", col("staged_seq").alias("seq"))
        .distinct()
    )


def build_next_entries(
    ledger: StoredTable,
    transitions: DataFrame,
    run_id: str,
    logged_at: datetime,
    offset: Column | int = 0,
) -> DataFrame:
    """Convert ``(job_id, job_state)`` rows to ledger entries with IDs above all existing ones.

    The order of the new entries is unspecified, except that ``offset`` sets how many others may precede a transition.
    """
    metadata = {
        "run_id": lit(run_id),
        "logged_at": time_literal(logged_at),
        "_after": lit(offset).cast("long"),
    }
    base_id = col("_after") * ID_LANES + ledger.highest("entry_id")
    unique_key = [
        "_after",
        *(name for name in ("job_id", "staged_seq") if name in transitions.columns),
    ]
    return assign_ids(
        transitions.withColumns(metadata), "entry_id", base_id, unique_key
    ).drop("_after")


def log_transitions(
    ledger: StoredTable,
    transitions: DataFrame,
    run_id: str,
    logged_at: datetime,
    offset: Column | int = 0,
) -> None:
    """Append one entry per ``(job_id, job_state)`` row. ``staged_seq`` and ``reason`` are optional columns."""
    ledger.append(build_next_entries(ledger, transitions, run_id, logged_at, offset))
