"""Reports on the ledger: queue lengths, job state transitions and run summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from skytally.functions.columns import is_true, zero_if_null
from skytally.functions.times import hour_number, hour_start, seconds_between
from skytally.operators.frames import single_row_df
from skytally.operators.keyed import get_latest_by_key
from skytally.operators.ordering import with_adjacent_rows
from skytally.records import ledger

# A job's entries are sorted in chunks of this many IDs to bound the work per task.
_ENTRY_IDS_PER_CHUNK = 2**20


def build_queue_length_gauges(counts: DataFrame) -> DataFrame:
    """Convert ``(job_state, jobs)`` rows to ``(metric, gauge_value)`` for all four queues, including empty ones."""
    lengths = [
        zero_if_null(F.sum(when(ledger.in_state(state), col("jobs"))))
        .cast("double")
        .alias(gauge)
        for state, gauge in ledger.QUEUE_GAUGES.items()
    ]
    return counts.agg(*lengths).unpivot(
        [], list(ledger.QUEUE_GAUGES.values()), "metric", "gauge_value"
    )


def build_row_count_gauges(staged: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the exact row counts of the staging and fact tables as ``(metric, gauge_value)`` rows."""

    def build_gauge(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            lit(name).alias("metric"), count("*").cast("double").alias("gauge_value")
        )

    return build_gauge("staged_record_count", staged).union(
        build_gauge("fact_row_count", observations)
    )


def compute_hourly_backlog(entries: DataFrame) -> DataFrame:
    """Compute hourly snapshots of each queue's length and oldest enqueue time over the ledger's time range.

    Each job is reduced to validity intervals during which one entry is current. Intervals covering the same
    hours are aggregated before being exploded, so a long wait does not produce a row per job per hour.
    """
    hourly_entries = entries.select(
        "job_id", "entry_id", "job_state", "logged_at"
    ).withColumn("from_hour", hour_number("logged_at") + 1)
    first_hour, last_hour = hourly_entries.agg(
        F.min("from_hour"), F.max("from_hour")
    ).first()
    first_hour, last_hour = (lit(hour).cast("long") for hour in (first_hour, last_hour))

    job_window = Window.partitionBy("job_id").orderBy("from_hour")
    queued_intervals = (
        get_latest_by_key(hourly_entries, ["job_id", "from_hour"], ["entry_id"])
        .select(
            "from_hour",
            coalesce(lead("from_hour").over(job_window) - 1, last_hour).alias(
                "to_hour"
            ),
            F.max(struct("entry_id", "job_state", "logged_at"))
            .over(job_window)
            .alias("entry"),
        )
        .select("from_hour", "to_hour", "entry.*")
        .filter(ledger.in_state(*ledger.QUEUE_GAUGES))
        .groupBy("job_state", "from_hour", "to_hour")
        .agg(count("*").alias("jobs"), F.min("logged_at").alias("oldest_since"))
    )
    empty_queues = single_row_df(entries.sparkSession).select(
        explode(lit(list(ledger.QUEUE_GAUGES))).alias("job_state"),
        first_hour.alias("from_hour"),
        last_hour.alias("to_hour"),
    )
    return (
        queued_intervals.unionByName(empty_queues, allowMissingColumns=True)
        .withColumn("hour", explode(sequence("from_hour", "to_hour")))
        .groupBy(hour_start("hour").alias("as_of"), "job_state")
        .agg(
            zero_if_null(F.sum("jobs")).alias("jobs"),
            F.min("oldest_since").alias("oldest_since"),
        )
    )


def summarize_transitions(entries: DataFrame) -> DataFrame:
    """Return the count and wait times of each state transition, and whether it is allowed."""
    transitions = with_adjacent_rows(
        entries.select("job_id", "entry_id", "job_state", "logged_at").distinct(),
        keys=["job_id"],
        order="entry_id",
        chunk=floor(col("entry_id") / _ENTRY_IDS_PER_CHUNK),
        columns=["job_state", "logged_at"],
    )
    is_allowed = col("to_state") == ledger.TO_FETCH
    for state, next_states in ledger.ALLOWED_TRANSITIONS.items():
        is_allowed |= is_true(
            (col("from_state") == state) & col("to_state").isin(next_states)
        )
    wait_time = seconds_between("previous.logged_at", "logged_at")
    return (
        transitions.groupBy(
            col("previous.job_state").alias("from_state"),
            col("job_state").alias("to_state"),
        )
        .agg(
            count("*").alias("moves"),
            avg(wait_time).alias("avg_seconds"),
            F.max(wait_time).alias("max_seconds"),
        )
        .withColumn("is_allowed", is_allowed)
    )


def summarize_export_runs(entries: DataFrame) -> DataFrame:
    """Summarize the records written and the jobs exported, failed and requeued by each export run."""
    job_stats = (
        entries.filter(col("run_id").startswith("export_"))
        .groupBy("run_id", "job_id", "job_state")
        .agg(
            count_distinct("entry_id").alias("entries"),
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
        )
    )
    was_written = ledger.in_state(ledger.TO_DELETE)
    return job_stats.groupBy("run_id").agg(
        F.sum(when(was_written, col("entries")).otherwise(0)).alias("records_written"),
        count_if(was_written).alias("exported_jobs"),
        count_if(ledger.in_state(ledger.EXPORT_FAILED)).alias("failed_jobs"),
        count_if(ledger.in_state(ledger.TO_EXPORT)).alias("requeued_jobs"),
        bool_or(was_written).alias("wrote_output"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )


def preview_purge(entries: DataFrame, staged: DataFrame) -> DataFrame:
    """Compare the jobs that each run queued for deletion with the records that a purge would actually delete."""
    queued = (
        entries.filter(ledger.in_state(ledger.TO_DELETE))
        .select("run_id", "job_id", col("staged_seq").alias("seq"))
        .distinct()
    )
    return (
        queued.join(
            staged.select("job_id", "seq", lit(True).alias("is_staged")),
            ["job_id", "seq"],
            "left",
        )
        .groupBy("run_id", "job_id")
        .agg(count("is_staged").alias("rows"))
        .groupBy("run_id")
        .agg(
            count("*").alias("queued_jobs"),
            F.sum("rows").alias("deleted_rows"),
            count_if(col("rows") == 0).alias("absent_jobs"),
        )
    )
