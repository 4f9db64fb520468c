"""Test that streaming results match batch results regardless of arrival order, batch size, restarts and replays."""

import os
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skytally import schemas
from skytally.operators.frames import align_to_schema
from skytally.plans.drills import with_failing_table
from skytally.plans.loading import load_new_files
from skytally.plans.transfer import transfer
from skytally.queries import sql_statements
from skytally.sources.snapshot import SNAPSHOT_TABLES, read_snapshot
from skytally.streaming import ingest, monitoring, weather
from skytally.streaming.feeds import FileStreamSource
from tests.awkward_snapshot import write_edge_case_snapshot
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    at,
    make_df,
    get_job_histories,
    make_fact_row,
    collect_rows,
)

SQL_STATEMENTS = sql_statements()


class DuplicateBatchSource(FileStreamSource):
    """Delivers every micro-batch twice, as happens when a job stops just before committing its checkpoint."""

    def follow(self, apply_batch, *args, **kwargs):
        def apply_twice(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            apply_batch(batch_df, batch_id)

        super().follow(apply_twice, *args, **kwargs)


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("snapshot"), seed=1)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def trickle(spark, snapshot, landing, tmp_path):
    """Return a runner that streams two files of randomly ordered rows, then restarts on a late-arriving third."""

    def run_job(table_name, job, target):
        table = pq.read_table(f"{snapshot}/{table_name}.parquet")
        row_indices = random.Random(0).sample(range(table.num_rows), table.num_rows)
        source = DuplicateBatchSource(
            spark,
            str(landing),
            SNAPSHOT_TABLES[table_name],
            str(tmp_path / "progress"),
            1,
        )
        for part in (0, 1):
            pq.write_table(
                table.take(row_indices[part::3]), landing / f"{part}.parquet"
            )
        job(source, target)
        pq.write_table(table.take(row_indices[2::3]), landing / "late.parquet")
        os.utime(landing / "late.parquet", (1e9, 1e9))
        return job(source, target)

    return run_job


@pytest.mark.parametrize(
    "table, job, statement",
    [
        ("observations", weather.maintain_summary, "stream_daily_summary"),
        ("observations", weather.maintain_conditions, "stream_current_conditions"),
        ("observations", weather.maintain_alerts, "stream_weather_alerts"),
        ("gauge_samples", monitoring.maintain_gauge_windows, "stream_gauge_windows"),
        ("api_responses", monitoring.maintain_outages, "stream_outage_sessions"),
    ],
)
def test_streaming_tables_match_sql(trickle, snapshot, tmp_path, table, job, statement):
    assert_matches_sql(
        trickle(table, job, str(tmp_path / "live")), SQL_STATEMENTS[statement], snapshot
    )


def test_job_states_and_queue_lengths_match_sql(spark, trickle, snapshot, tmp_path):
    states_df = trickle("job_ledger", monitoring.maintain_job_states, str(tmp_path))
    assert_matches_sql(states_df, SQL_STATEMENTS["stream_job_states"], snapshot)
    metrics_df = spark.read.parquet(str(tmp_path / "queue_metrics"))
    assert metrics_df.count() == 3 * 4
    queue_sql = f"SELECT metric, gauge_value FROM ({SQL_STATEMENTS['sample_metrics']}) WHERE metric LIKE '%queue%'"
    assert_matches_sql(
        metrics_df.filter("batch_id = 2").select("metric", "gauge_value"),
        queue_sql,
        snapshot,
    )


def test_append_exports_matches_sql(spark, trickle, snapshot, stores):
    trickle("export_rows", ingest.append_exports, stores)
    loaded_df = stores.facts.read().select(
        "file_path", "row_no", *schemas.FLAT_COLUMNS.names
    )
    assert_matches_sql(loaded_df, SQL_STATEMENTS["stream_drain"], snapshot)
    assert (
        loaded_df.count() + stores.rejected_rows.read().count()
        == read_snapshot(spark, snapshot, "export_rows").count()
    )


def test_batch_load_skips_export_files_ingested_by_stream(spark, stores, tmp_path):
    source = FileStreamSource(
        spark, stores.exports.path, schemas.EXPORT_FILE, str(tmp_path / "progress")
    )
    for day in (16, 17):
        records = [
            {"job_id": f"202401{day}_00_a", "sunrise": time}
            for time in ("2024-01-16 07:00:00.000", "soon")
        ]
        stores.exports.append(
            make_df(spark, schemas.EXPORT_FILE, records), date(2024, 1, day)
        )
        ingest.append_exports(source, stores)
    load_new_files(stores, at("2024-01-18"))
    assert (
        collect_rows(stores.facts.read(), "sunrise") == [(at("2024-01-16 07:00"),)] * 2
    )
    assert (
        collect_rows(stores.rejected_rows.read(), "reject_reason")
        == [("bad value for sunrise",)] * 2
    )


def write_landing_file(landing, name, **columns):
    pq.write_table(pa.table(columns), landing / f"{name}.parquet")


def test_byte_limited_stream_tolerates_schema_drift(spark, stores, landing, tmp_path):
    write_landing_file(landing, "plain", job_id=["a"], humidity=[63])
    write_landing_file(landing, "drifted", JOB_ID=["b", "c"], humidity=[64.0, 64.5])
    source = FileStreamSource(
        spark,
        str(landing),
        schemas.EXPORT_FILE,
        str(tmp_path / "progress"),
        max_bytes_per_batch=1,
    )
    ingest.append_exports(source, stores)
    assert_rows(
        stores.facts.read().select("job_id", "humidity"), [("a", 63), ("b", 64)]
    )
    assert collect_rows(stores.rejected_rows.read(), "reject_reason") == [
        ("bad value for humidity",)
    ]
    assert len(list((tmp_path / "progress" / "commits").glob("[0-9]*"))) == 2


def test_streamed_row_overwrites_newer_batch_loaded_row(
    spark, stores, landing, tmp_path
):
    newer_row = {
        "job_id": "20240116_00_a",
        "processed_at": "2024-01-16 09:00:00.000",
        "dt": 1,
    }
    stores.exports.append(
        make_df(spark, schemas.EXPORT_FILE, [newer_row]), date(2024, 1, 16)
    )
    load_new_files(stores, at("2024-01-17"))
    write_landing_file(
        landing,
        "older",
        job_id=[newer_row["job_id"]],
        processed_at=["2024-01-16 08:00:00.000"],
        dt=[2],
    )
    ingest.merge_exports(
        FileStreamSource(
            spark, str(landing), schemas.EXPORT_FILE, str(tmp_path / "progress")
        ),
        stores,
    )
    assert collect_rows(stores.facts.read(), "dt") == [(2,)]


def test_streamed_records_are_queued_after_restart_and_exported_once(
    spark, stores, landing, tmp_path
):
    def run_stream(target_stores, *responses):
        rows = [
            dict(zip(("response_id", "job_id", "http_status"), response), body="{}")
            for response in responses
        ]
        land_and_run(
            spark,
            landing,
            schemas.API_RESPONSES,
            rows,
            lambda source, _: ingest.stage_responses(source, target_stores),
        )

    with pytest.raises(StreamingQueryException):
        run_stream(
            with_failing_table(stores, "ledger"),
            (1, "20240117_00_a", 200),
            (2, "20240117_00_b", 500),
        )
    assert (stores.staging.read().count(), get_job_histories(stores)) == (1, {})
    run_stream(stores)
    assert transfer(stores, at("2024-01-18")).records_written == 1

    run_stream(stores, (1, "20240117_00_a", 200))
    assert stores.staging.read().isEmpty()
    assert get_job_histories(stores) == {
        "20240117_00_a": ["to_export", "to_delete", "done"]
    }


def test_merge_exports_matches_sql(spark, trickle, snapshot, stores):
    stores.facts.append(read_snapshot(spark, snapshot, "observations"))
    trickle("export_rows", ingest.merge_exports, stores)
    columns = ["file_path", "row_no", "job_id", "temperature"]
    statement = (
        f"SELECT {', '.join(columns)} FROM ({SQL_STATEMENTS['stream_merge_facts']})"
    )
    assert_matches_sql(stores.facts.read().select(*columns), statement, snapshot)


def test_stage_responses_matches_sql(trickle, snapshot, stores):
    trickle("api_responses", ingest.stage_responses, stores)
    schema = schemas.schema(
        job_id=schemas.STRING, response_id=schemas.BIGINT, api_timestamp=schemas.TIME
    )
    statement = f"SELECT {', '.join(schema.names)} FROM ({SQL_STATEMENTS['stream_stage_upsert']})"
    assert_matches_sql(
        align_to_schema(stores.staging.read(), schema), statement, snapshot
    )
    assert get_job_histories(stores) == {
        job_id: ["to_export"]
        for (job_id,) in collect_rows(stores.staging.read(), "job_id")
    }
    unusable_sql = f"""
        SELECT response_id FROM api_responses EXCEPT SELECT response_id FROM ({SQL_STATEMENTS["flatten_response"]})
    """
    assert_matches_sql(
        stores.unusable_responses.read().select("response_id"), unusable_sql, snapshot
    )


def land_and_run(spark, landing: Path, schema, rows, job):
    pq.write_table(
        make_arrow_table(schema, rows),
        landing / f"{len(list(landing.iterdir()))}.parquet",
    )
    return job(
        FileStreamSource(spark, str(landing), schema, str(landing.parent / "progress")),
        str(landing.parent / "live"),
    )


def test_late_failure_merges_outage_sessions_across_midnight(spark, landing):
    def run_batch(*times):
        rows = [
            {
                "response_id": int(at(time).timestamp()),
                "site": "a",
                "received_at": at(time),
            }
            for time in times
        ]
        return collect_rows(
            land_and_run(
                spark, landing, schemas.API_RESPONSES, rows, monitoring.maintain_outages
            )
        )

    next_day = [f"2024-01-18 00:1{minute}" for minute in range(6)]
    assert run_batch("2024-01-17 23:39:59", "2024-01-17 23:50", *next_day) == [
        ("a", at(next_day[0]), at(next_day[-1]), 6, 6)
    ]
    assert run_batch("2024-01-18 00:00") == [
        ("a", at("2024-01-17 23:50"), at(next_day[-1]), 8, 8)
    ]
    assert run_batch("2024-01-18 00:25") == [
        ("a", at("2024-01-17 23:50"), at("2024-01-18 00:25"), 9, 9)
    ]
    assert run_batch("2024-01-18 09:00") == [
        ("a", at("2024-01-17 23:50"), at("2024-01-18 00:25"), 9, 9)
    ]


def test_temperature_swing_is_detected_across_midnight_and_batches(spark, landing):
    def run_batch(time, temperature):
        rows = [make_fact_row("a", time, temperature=temperature)]
        return land_and_run(
            spark, landing, schemas.OBSERVATIONS, rows, weather.maintain_alerts
        )

    assert run_batch("2024-01-16 00:59", 1.0).isEmpty()
    expected = [(at("2024-01-15 22:00"), True), (at("2024-01-15 23:00"), True)]
    assert_rows(
        run_batch("2024-01-15 23:00", 11.0).select("window_start", "is_swing"), expected
    )
    assert_rows(
        run_batch("2024-01-17 12:00", 5.0).select("window_start", "is_swing"), expected
    )
