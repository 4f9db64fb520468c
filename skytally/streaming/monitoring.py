"""Streaming jobs that maintain the monitoring tables: job states, downsampled gauges and service outages."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    max_by,
    when,
)

from skytally import schemas
from skytally.functions.columns import is_true
from skytally.functions.times import (
    floor_minutes,
    hour_number,
    shift_time,
    time_literal,
    utc_date,
)
from skytally.operators.frames import union_by_name
from skytally.plans.edits import append_missing, upsert_latest
from skytally.records import ledger
from skytally.reports.queues import build_queue_length_gauges
from skytally.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIME
from skytally.sources.tables import BY_SLOT_DATE, Partitioning, StoredTable
from skytally.streaming.feeds import FileStreamSource

GAUGE_WINDOW_MINUTES = 10
OUTAGE_GAP_MINUTES = 10
OUTAGE_MIN_FAILURES = 6

_JOB_STATES_SCHEMA = schemas.schema(
    job_id=STRING,
    entry_id=BIGINT,
    job_state=STRING,
    run_id=STRING,
    logged_at=TIME,
    reason=STRING,
    first_logged_at=TIME,
    ever_failed=BOOLEAN,
)
_JOB_COUNTS_SCHEMA = schemas.schema(job_state=STRING, jobs=BIGINT)
_QUEUE_METRICS_SCHEMA = schemas.schema(
    metric=STRING, ts=TIME, gauge_value=DOUBLE, batch_id=BIGINT
)
_BY_BATCH_BLOCK = Partitioning(
    "batch_block", BIGINT, lambda: floor(col("batch_id") / 100)
)
_GAUGE_WINDOWS_SCHEMA = schemas.schema(
    site=STRING,
    metric=STRING,
    window_start=TIME,
    samples=BIGINT,
    null_samples=BIGINT,
    min_value=DOUBLE,
    max_value=DOUBLE,
    avg_value=DOUBLE,
    latest_value=DOUBLE,
)
_FAILURES_SCHEMA = schemas.schema(
    response_id=BIGINT, site=STRING, received_at=TIME, http_status=schemas.INT
)
_SESSIONS_SCHEMA = schemas.schema(
    site=STRING, started_at=TIME, ended_at=TIME, failures=BIGINT, timeouts=BIGINT
)


def maintain_job_states(entries: FileStreamSource, folder: str) -> DataFrame:
    """Maintain each job's current state under ``folder``, and record the four queue lengths after each batch.

    Job counts are also stored by slot date and state, so a batch recomputes them only for the affected dates.
    """
    spark = entries.spark
    states = StoredTable(
        spark, f"{folder}/job_states", _JOB_STATES_SCHEMA, BY_SLOT_DATE
    )
    counts = StoredTable(
        spark, f"{folder}/job_counts", _JOB_COUNTS_SCHEMA, Partitioning("slot_date")
    )
    metrics = StoredTable(
        spark, f"{folder}/queue_metrics", _QUEUE_METRICS_SCHEMA, _BY_BATCH_BLOCK
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_failed = ledger.in_state(ledger.FETCH_FAILED, ledger.EXPORT_FAILED)
        slot_dates = upsert_latest(
            states,
            batch_df.withColumns(
                {"first_logged_at": col("logged_at"), "ever_failed": has_failed}
            ),
            keys=["job_id"],
            order=["entry_id"],
            first_logged_at=F.min("first_logged_at"),
            ever_failed=bool_or("ever_failed"),
        )
        counts.replace(
            states.read(slot_dates)
            .groupBy("slot_date", "job_state")
            .agg(count("*").alias("jobs"))
        )
        batch_metadata = {
            "ts": time_literal(datetime.now(UTC)),
            "batch_id": lit(batch_id).cast("long"),
        }
        append_missing(
            metrics,
            build_queue_length_gauges(counts.read()).withColumns(batch_metadata),
            ["batch_id", "metric"],
        )

    entries.follow(process_batch)
    return states.read().select(*_JOB_STATES_SCHEMA.names)


def _downsample(samples: DataFrame) -> DataFrame:
    value = col("gauge_value")
    return samples.groupBy(
        "site",
        "metric",
        floor_minutes("ts", GAUGE_WINDOW_MINUTES).alias("window_start"),
    ).agg(
        count("*").alias("samples"),
        count_if(value.isNull()).alias("null_samples"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        avg(value).alias("avg_value"),
        max_by(value, when(value.isNotNull(), col("ts"))).alias("latest_value"),
    )


def maintain_gauge_windows(samples: FileStreamSource, folder: str) -> DataFrame:
    """Maintain gauge aggregates over ten-minute tumbling windows under ``folder``.

    Deduplicating across batches requires the earlier samples, so distinct samples are also stored, partitioned
    by hour. Each batch recomputes the aggregates for the affected hours from those samples.
    """
    spark = samples.spark

    def partition_by_hour(timestamp_col: str) -> Partitioning:
        return Partitioning("hour", BIGINT, lambda: hour_number(timestamp_col))

    distinct_samples = StoredTable(
        spark, f"{folder}/gauge_samples", schemas.GAUGE_SAMPLES, partition_by_hour("ts")
    )
    windows = StoredTable(
        spark,
        f"{folder}/gauge_windows",
        _GAUGE_WINDOWS_SCHEMA,
        partition_by_hour("window_start"),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        affected_hours = append_missing(
            distinct_samples, batch_df.distinct(), ["site", "metric", "ts"]
        )
        windows.replace(_downsample(distinct_samples.read(affected_hours)))

    samples.follow(process_batch)
    return windows.read().select(*_GAUGE_WINDOWS_SCHEMA.names)


def _sessionize_failures(failures: DataFrame) -> DataFrame:
    """Group each site's failures into sessions.

    Failures in a time bucket as wide as the session gap always share a session, so only the buckets are sorted.
    """
    buckets = failures.groupBy(
        "site", floor_minutes("received_at", OUTAGE_GAP_MINUTES)
    ).agg(
        F.min("received_at").alias("started_at"),
        F.max("received_at").alias("ended_at"),
        count("*").alias("failures"),
        count_if(col("http_status").isNull()).alias("timeouts"),
    )
    site_window = Window.partitionBy("site").orderBy("started_at")
    session_expiry = shift_time(
        lag("ended_at").over(site_window), OUTAGE_GAP_MINUTES, "MINUTE"
    )
    return (
        buckets.withColumn("is_new", is_true(col("started_at") > session_expiry))
        .withColumn("session", count_if("is_new").over(site_window))
        .groupBy("site", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("failures").alias("failures"),
            F.sum("timeouts").alias("timeouts"),
        )
    )


def _recompute_sessions(
    sessions: StoredTable, failures: StoredTable, earliest_failure_at: datetime
) -> None:
    """Recompute the sessions that could be affected by new failures at or after ``earliest_failure_at``."""
    is_open = col("ended_at") >= time_literal(
        earliest_failure_at - timedelta(minutes=OUTAGE_GAP_MINUTES)
    )
    earliest_open_start = (
        sessions.read_to_change().filter(is_open).agg(F.min("started_at")).first()[0]
    )
    is_affected_day = (
        col("day")
        >= min(earliest_failure_at, earliest_open_start or earliest_failure_at).date()
    )
    existing = sessions.read().filter(is_affected_day)
    recomputed = _sessionize_failures(failures.read().filter(is_affected_day)).filter(
        is_open
    )
    sessions.replace(
        union_by_name([existing.filter(~is_open), recomputed]),
        sessions.partition_sizes(existing),
    )


def maintain_outages(responses: FileStreamSource, folder: str) -> DataFrame:
    """Maintain each site's sessions of failed requests under ``folder``, and return those that qualify as outages.

    Sessions below the outage threshold are also stored, since a late-arriving failure can extend one or merge two.
    """
    spark = responses.spark

    def partition_by_day(timestamp_col: str) -> Partitioning:
        return Partitioning("day", derive=lambda: utc_date(timestamp_col))

    failures = StoredTable(
        spark,
        f"{folder}/failed_requests",
        _FAILURES_SCHEMA,
        partition_by_day("received_at"),
    )
    sessions = StoredTable(
        spark,
        f"{folder}/failure_sessions",
        _SESSIONS_SCHEMA,
        partition_by_day("started_at"),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        failed_requests = batch_df.filter(~is_true(col("http_status") < 400))
        if earliest_failure_at := failed_requests.agg(F.min("received_at")).first()[0]:
            append_missing(failures, failed_requests.distinct(), ["response_id"])
            _recompute_sessions(sessions, failures, earliest_failure_at)

    responses.follow(process_batch, _FAILURES_SCHEMA.names)
    return (
        sessions.read()
        .filter(col("failures") >= OUTAGE_MIN_FAILURES)
        .select(*_SESSIONS_SCHEMA.names)
    )
