"""Test reports on small synthetic datasets against manually calculated results."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from skytally.queries import named_queries
from skytally.sources.snapshot import SNAPSHOT_TABLES
from tests.support import (
    make_arrow_table,
    assert_rows,
    at,
    make_export_rows,
    numbered,
    make_fact_row,
)

DAY = date(2024, 1, 17)


def make_timestamp(time):
    return at(f"{DAY} {time}")


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        for table, rows in tables.items():
            pq.write_table(
                make_arrow_table(SNAPSHOT_TABLES[table], rows),
                tmp_path / f"{table}.parquet",
            )
        return named_queries()[name](spark, str(tmp_path))

    return run_query


def entries(*transitions):
    """Build ledger entries from ``(job_id, job_state, time, run_id, staged_seq)`` tuples, duplicating each entry."""
    rows = [
        dict(
            zip(
                ("job_id", "job_state", "logged_at", "run_id", "staged_seq"), transition
            )
        )
        for transition in transitions
    ]
    return (
        numbered(
            ({**row, "logged_at": make_timestamp(row["logged_at"])} for row in rows),
            "entry_id",
            run_id="collect_1",
        )
        * 2
    )


def make_gauge_samples(metric, *samples, site="a"):
    return [
        {
            "site": site,
            "metric": metric,
            "ts": make_timestamp(time),
            "gauge_value": value,
        }
        for time, value in samples
    ]


def test_backlog_by_stage(run):
    ledger = entries(
        ("a", "to_fetch", "09:00"),
        ("b", "to_fetch", "09:30"),
        ("a", "to_export", "10:00"),
        ("c", "to_delete", "10:20"),
        ("c", "done", "09:50"),
    )
    backlog_df = run("backlog_by_stage", job_ledger=ledger)
    assert backlog_df.count() == 2 * 4
    assert_rows(
        backlog_df.filter("jobs > 0 OR oldest_since IS NOT NULL"),
        [
            (make_timestamp("10:00"), "to_fetch", 2, make_timestamp("09:00")),
            (make_timestamp("11:00"), "to_fetch", 1, make_timestamp("09:30")),
            (make_timestamp("11:00"), "to_export", 1, make_timestamp("10:00")),
        ],
    )


def test_export_and_purge_stats(run):
    ledger = entries(
        ("a", "to_delete", "09:15", "export_1", 1),
        ("a", "to_delete", "09:16", "export_1", 2),
        ("b", "to_delete", "09:16", "export_1", None),
        ("c", "export_failed", "09:17", "export_1"),
        ("d", "to_export", "10:15", "export_2"),
        ("d", "to_export", "10:15", "export_2"),
        ("a", "to_delete", "11:15", "Export_3", 2),
    )
    assert_rows(
        run("export_stats", job_ledger=ledger),
        [
            (
                "export_1",
                3,
                2,
                1,
                0,
                True,
                make_timestamp("09:15"),
                make_timestamp("09:17"),
            ),
            (
                "export_2",
                0,
                0,
                0,
                1,
                False,
                make_timestamp("10:15"),
                make_timestamp("10:15"),
            ),
        ],
    )
    staged_rows = numbered(({"job_id": job_id} for job_id in "aaab"), "seq")
    assert_rows(
        run("purge_stats", staged_records=staged_rows),
        [("export_1", 2, 2, 1), ("Export_3", 1, 1, 0)],
    )


def test_stage_transitions(run):
    ledger = entries(
        ("a", "to_fetch", "09:00:00"),
        ("b", "to_fetch", "09:00:00"),
        ("a", "to_export", "09:00:10.5"),
        ("b", "to_export", "08:59:59.5"),
        ("b", "done", "09:01:00"),
        ("c", "to_delete", "09:00:00"),
    )
    assert_rows(
        run("stage_transitions", job_ledger=ledger),
        [
            (None, "to_fetch", 2, None, None, True),
            (None, "to_delete", 1, None, None, False),
            ("to_fetch", "to_export", 2, 5.0, 10.5, True),
            ("to_export", "done", 1, 60.5, 60.5, False),
        ],
    )


def test_compact_ledger(run):
    ledger = entries(
        ("finished", "to_delete", "09:00"),
        ("finished", "done", "09:01"),
        ("lost", "fetch_failed", "09:00"),
        ("failed", "export_failed", "09:00"),
        ("recent", "done", "12:00"),
        ("rerun", "done", "09:00"),
        ("rerun", "to_fetch", "10:00"),
        ("newest", "done", "09:00"),
    )
    assert_rows(
        run("compact_ledger", job_ledger=ledger).select("entry_id"),
        [(4,), (5,), (6,), (7,), (8,)] * 2,
    )


def test_merge_stats(run):
    export_rows = [
        *make_export_rows("f", [{"job_id": job_id} for job_id in "aabc"], day=14),
        *make_export_rows("f", [{"job_id": "e", "dt": "bad"}], day=15),
        *make_export_rows("f", [{"job_id": job_id} for job_id in "cd"], day=16),
        *make_export_rows("f", [{"job_id": "f"}], day=32),
    ]
    assert_rows(
        run(
            "merge_stats",
            export_rows=export_rows,
            observations=numbered(({"job_id": key} for key in "aaz"), "load_seq"),
        ),
        [
            (date(2024, 1, 14), "success", 3, 2, 1, 4),
            (date(2024, 1, 15), "skipped", 0, 0, 0, 4),
            (date(2024, 1, 16), "success", 2, 1, 1, 5),
        ],
    )


def test_collection_stats(run):
    attempts = [
        ("r1", "a", 0, 500),
        ("r1", "a", 1, 200),
        ("r1", "a", 0, 200),
        ("r2", "a", 0, 200),
    ]
    attempts += [("r1", "b", 0, status) for status in (500, None, 429, 200)]
    rows = (
        dict(zip(("run_id", "job_id", "worker_id", "http_status"), attempt))
        for attempt in attempts
    )
    assert_rows(
        run(
            "collection_stats",
            api_responses=numbered(rows, "response_id", body="{}") * 2,
        ),
        [
            ("r1", 0, 1, 0, 1, 3),
            ("r1", 1, 1, 1, 0, 2),
            ("r1", None, 2, 1, 1, 5),
            ("r2", 0, 1, 1, 0, 1),
            ("r2", None, 1, 1, 0, 1),
            (None, None, 3, 2, 1, 6),
        ],
    )


def test_payload_path_census(run):
    responses = [
        (
            "13:00",
            200,
            {"main": {"temp": 1.5}, "weather": [{"id": 1}, {"id": 2}], "empty": {}},
        ),
        (
            "14:00",
            200,
            {"main": {"temp": "1"}, "weather": [{"id": 3, "tags": [None, True]}]},
        ),
        ("15:00", 404, {"message": "none"}),
    ]
    rows = (
        {
            "received_at": make_timestamp(time),
            "http_status": status,
            "body": json.dumps(body),
        }
        for time, status, body in responses
    )
    first_ts = make_timestamp("13:00")
    second_ts = make_timestamp("14:00")
    assert_rows(
        run("payload_path_census", api_responses=numbered(rows, "response_id") * 2),
        [
            ("main.temp", "number", 1, 1, first_ts, first_ts),
            ("main.temp", "string", 1, 1, second_ts, second_ts),
            ("weather[].id", "number", 2, 3, first_ts, second_ts),
            ("weather[].tags[]", "null", 1, 1, second_ts, second_ts),
            ("weather[].tags[]", "boolean", 1, 1, second_ts, second_ts),
        ],
    )


def test_rank_locations_and_conditions(run):
    readings = [
        ("b", "Rain", 0.1),
        ("b", "Rain", 0.2),
        ("b", "Fog", 0.3),
        ("B", None, 0.2),
        (None, None, 0.2),
    ]
    readings += [("cold", "rain", -5.0), ("blank", "Fog", None), ("warm", "Rain", 30.0)]
    rows = [
        make_fact_row(
            name, make_timestamp("09:00"), weather_main=condition, temperature=value
        )
        for name, condition, value in readings
    ]
    ranked_locations = [
        ("warm", 30.0),
        ("B", 0.2),
        ("b", 0.2),
        (None, 0.2),
        ("cold", -5.0),
        ("blank", None),
    ]
    assert_rows(
        run(
            "rank_locations",
            observations=numbered([*rows, make_fact_row("undated", None)], "load_seq"),
        ),
        [(DAY, *row, rank) for rank, row in enumerate(ranked_locations, start=1)],
    )
    ranked_conditions = [("Rain", 3), ("Fog", 2), (None, 2), ("rain", 1)]
    assert_rows(
        run("rank_conditions"),
        [(DAY, *row, rank) for rank, row in enumerate(ranked_conditions, start=1)],
    )


def test_gauge_series(run):
    times = ["05:59:30", "06:00", "09:00", "12:00", "12:01"]
    samples = make_gauge_samples(
        "fact_row_count", *zip(times, [1.0, 2.0, None, 4.0, 5.0])
    )
    expected_points = [("06:00", 2.0, 1), ("09:00", None, 2), ("12:00", 4.0, 3)]
    assert_rows(
        run(
            "gauge_series",
            gauge_samples=samples * 2
            + make_gauge_samples("fetch_queue_length", ("09:00", 1.0)),
        ),
        [
            ("a", "fact_row_count", make_timestamp(time), value, position)
            for time, value, position in expected_points
        ],
    )


def test_gauge_alerts(run):
    times = ["08:58", "08:59", "09:00", "11:00", "11:01", "11:02", "11:03"]
    samples = make_gauge_samples(
        "staged_record_count", *zip(times, [79.9, 80.0, None, 95.0, 0.0, 81.0, None])
    )
    assert_rows(
        run(
            "gauge_alerts",
            gauge_samples=samples * 2
            + make_gauge_samples("fact_row_count", ("09:00", 900.0)),
        ),
        [
            (
                "a",
                "staged_record_count",
                make_timestamp("08:59"),
                make_timestamp("11:00"),
                2,
                95.0,
                False,
            ),
            (
                "a",
                "staged_record_count",
                make_timestamp("11:02"),
                make_timestamp("11:02"),
                1,
                81.0,
                True,
            ),
        ],
    )


def test_hourly_series(run):
    readings = [
        ("00:10", 1.0),
        ("00:50", 3.0),
        ("02:00", None),
        ("04:00", 10.0),
        ("09:00", 0.0),
    ]
    rows = [
        make_fact_row("a", make_timestamp(time), temperature=value)
        for time, value in readings
    ]
    expected_series = [
        ("00", 2.0, 2),
        ("01", 4.0, 0),
        ("02", 6.0, 0),
        ("03", 8.0, 0),
        ("04", 10.0, 1),
        ("09", 0.0, 1),
    ]
    assert_rows(
        run("hourly_series", observations=numbered(rows, "load_seq")),
        [
            ("a", make_timestamp(f"{hour}:00"), value, count, count == 0)
            for hour, value, count in expected_series
        ],
    )


def test_condition_episodes(run):
    readings = [
        ("00:00", "Rain"),
        ("01:30", "Fog"),
        ("01:30", "Rain"),
        ("01:10", "Snow"),
        ("02:00", "Fog"),
    ]
    readings += [("03:00", None), ("04:00", "Fog")]
    rows = [
        make_fact_row("a", make_timestamp(time), weather_main=condition)
        for time, condition in readings
    ]
    assert_rows(
        run("condition_episodes", observations=numbered(rows, "load_seq")),
        [
            ("a", make_timestamp("00:00"), make_timestamp("01:00"), "Rain", 2, "Fog"),
            ("a", make_timestamp("02:00"), make_timestamp("02:00"), "Fog", 1, None),
            ("a", make_timestamp("04:00"), make_timestamp("04:00"), "Fog", 1, None),
        ],
    )


def test_dim_location_history(run):
    readings = [
        ("01:00", 1, "One"),
        ("02:00", 9, "Nine"),
        ("02:00", 1, "One"),
        ("03:00", 1, None),
        ("04:00", 1, None),
    ]
    readings += [("05:00", None, "None"), ("06:00", 1, "One")]
    rows = [
        make_fact_row("a", make_timestamp(time), city_id=city_id, city_name=name)
        for time, city_id, name in readings
    ]
    assert_rows(
        run("dim_location_history", observations=numbered(rows, "load_seq")),
        [
            ("a", 1, 1, "One", make_timestamp("01:00"), make_timestamp("03:00")),
            ("a", 2, 1, None, make_timestamp("03:00"), make_timestamp("06:00")),
            ("a", 3, 1, "One", make_timestamp("06:00"), None),
        ],
    )
