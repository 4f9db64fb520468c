from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from skytally import schemas
from skytally.plans.health import sample_health, get_samples_at
from skytally.plans.star import StarSchema, build_star_schema
from skytally.plans.summaries import backfill_summary, publish_report, refresh_summary
from skytally.plans.upkeep import check_quality, deduplicate_facts, repair_columns
from skytally.queries import sql_statements
from skytally.queries.daily import publish_daily_report
from skytally.reports.daily import insights, build_daily_report
from skytally.reports.gauges import build_backlog_panels, dashboard
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    list_parquet_files,
    get_data_dir,
    facts,
    make_df,
    make_ledger_rows,
    make_fact_row,
    collect_rows,
)

DAY = date(2024, 1, 15)
NOON = at("2024-01-15 12:00")


def test_daily_report_summary_and_insights(spark):
    temperatures = (
        [("Hot", 28.5)] * 3
        + [("Cold", 12.3)] * 2
        + [(f"Mild {n}", 19.6) for n in range(5)] * 4
    )
    conditions = ["Clear"] * 15 + ["Clouds"] * 8 + ["Rain"] * 2
    rows = [
        make_fact_row(name, NOON, temperature=t, weather_main=c)
        for (name, t), c in zip(temperatures, conditions)
    ]
    rows += [
        make_fact_row("Hot", time, temperature=99.0)
        for time in ("2024-01-14 23:59:59.999999", "2024-01-16", None)
    ]
    report = build_daily_report(facts(spark, rows), DAY)

    assert (report.summary_rows, report.location_groups, report.condition_groups) == (
        14,
        7,
        3,
    )
    assert report.summary.agg(F.sum("data_points"), F.max("sort_position")).first() == (
        25,
        14,
    )
    assert_rows(
        report.insights,
        [
            ("hottest", "Hot", 28.5, None, None),
            ("coldest", "Cold", 12.3, None, None),
            ("condition", "Clear", None, 15, None),
            ("condition", "Clouds", None, 8, None),
            ("condition", "Rain", None, 2, None),
            ("quality", None, 20.084, 25, 7),
        ],
    )


def test_daily_report_for_date_without_readings(spark):
    report = build_daily_report(facts(spark, [make_fact_row("a", "2024-01-16")]), DAY)
    assert (report.summary_rows, report.summary.count()) == (0, 0)
    assert collect_rows(report.insights) == [("quality", None, None, 0, 0)]


def test_hottest_and_coldest_break_ties_by_ascending_name(spark):
    avg_temps = {None: 0.3, "c": 0.1 + 0.2, "b": 0.3, "a": None}
    insights_df = insights(
        facts(
            spark,
            [make_fact_row(name, NOON, temperature=t) for name, t in avg_temps.items()],
        ),
        DAY,
    )
    assert_rows(
        insights_df.filter("section LIKE '%est'").select("section", "label"),
        [("hottest", "b"), ("coldest", "b")],
    )


def test_backfill_overwrites_only_requested_date_range(spark, stores):
    backfill_summary(
        stores.summary,
        facts(spark, [make_fact_row("old", f"2024-01-{day}") for day in (13, 14, 15)]),
    )
    history_df = facts(
        spark, [make_fact_row("new", f"2024-01-{day}") for day in (13, 15, 16)]
    )
    for _ in range(2):
        backfill_summary(stores.summary, history_df, date(2024, 1, 14), DAY)
    assert_rows(
        stores.summary.read().select(F.day("weather_date"), "location_name"),
        [(13, "old"), (15, "new")],
    )


def test_refresh_uses_event_time_without_rewriting_other_partitions(spark, stores):
    existing_rows = [
        make_fact_row("a", "2024-01-14", temperature=1.0),
        make_fact_row("a", NOON, temperature=1.0),
    ]
    late_rows = [
        make_fact_row("a", "2024-01-14 23:59", temperature=3.0, job_id="20240115_00_a"),
        make_fact_row("a", None),
    ]
    backfill_summary(stores.summary, facts(spark, existing_rows))
    files_before = list_parquet_files(Path(stores.summary.path) / f"weather_date={DAY}")

    assert refresh_summary(
        stores.summary, facts(spark, existing_rows + late_rows), facts(spark, late_rows)
    ) == [date(2024, 1, 14)]
    assert_rows(
        stores.summary.read().select("avg_temp", "data_points"), [(2.0, 2), (1.0, 1)]
    )
    assert (
        list_parquet_files(Path(stores.summary.path) / f"weather_date={DAY}")
        == files_before
    )


def test_reports_prune_partitions_without_readings_for_report_date(
    spark, stores, tmp_path
):
    late_row = {
        **make_fact_row("stray", "2024-01-15 08:00", temperature=1.04),
        "job_id": "20240214_08_stray",
    }
    stores.facts.append(
        facts(
            spark,
            [late_row, *(make_fact_row("a", f"2024-01-{day}") for day in (14, 15, 16))],
        )
    )
    assert (
        publish_report(
            stores.facts, date(2024, 1, 14), str(tmp_path / "reports")
        ).summary_rows
        == 1
    )

    for file in list_parquet_files(stores.facts.path):
        if file.parent.name in ("slot_date=2024-01-14", "slot_date=2024-01-16"):
            # Deliberately corrupt the file so the test fails if it is read.
            file.write_bytes(bytes(file.stat().st_size))
    for _ in range(2):
        report = publish_report(stores.facts, DAY, str(tmp_path / "reports"))
    assert sorted(collect_rows(report.lines, "line_no", "line_text")) == [
        (1, "summary: a, 1 readings"),
        (2, "summary: stray, mean 1.0 °C, low 1.0 °C, high 1.0 °C, 1 readings"),
        (3, "hottest: stray, mean 1.0 °C"),
        (4, "coldest: stray, mean 1.0 °C"),
        (5, "condition: 2 readings"),
        (6, "quality: mean 1.0 °C, 2 readings, 2 locations"),
    ]
    assert refresh_summary(stores.summary, stores.facts, facts(spark, [late_row])) == [
        DAY
    ]
    assert stores.summary.read().count() == 2

    empty_report = publish_report(
        stores.facts, date(2024, 1, 1), str(tmp_path / "reports")
    )
    assert collect_rows(empty_report.lines, "line_no", "section", "readings") == [
        (1, "quality", 0)
    ]
    assert spark.read.parquet(str(tmp_path / "reports")).count() == 3 + 6 + 1


def test_published_report_matches_sql_on_sample_snapshot(spark):
    statements = sql_statements()
    data_dir = get_data_dir("sf0.01")
    expected_sql = f"""
        SELECT row_number() OVER (
                ORDER BY sort_position, list_position(['hottest', 'coldest', 'condition', 'quality'], section),
                    readings DESC, label
            ) AS line_no,
            section, label, weather_condition, avg_temp, min_temp, max_temp, avg_humidity, readings, location_count
        FROM (
            SELECT *, 'summary' AS section, location_name AS label, data_points AS readings
            FROM ({statements["daily_summary"]}) UNION ALL BY NAME FROM ({statements["daily_insights"]})
        )
    """
    assert_matches_sql(
        publish_daily_report(spark, data_dir).drop("line_text"), expected_sql, data_dir
    )


def test_in_place_deduplication_and_repair_are_idempotent(spark, stores):
    body = '{"main": {"temp": 5, "humidity": 64.0}, "visibility": 10}'
    rows = [
        make_fact_row("a", NOON, processed_at=NOON, visibility=7, raw_response=body),
        make_fact_row("a", NOON),
    ]
    stores.facts.append(
        facts(spark, rows + [make_fact_row("a", "2024-01-16", raw_response=body)] * 2)
    )
    for _ in range(2):
        deduplicate_facts(stores.facts, slot_dates=[DAY])
        repair_columns(stores.facts, slot_dates=[DAY])
    assert_rows(
        stores.facts.read().select(
            "load_seq", "temperature", "humidity", "visibility", "raw_response"
        ),
        [
            (1, 5.0, None, 7, body),
            (3, None, None, None, body),
            (4, None, None, None, body),
        ],
    )


def test_quality_check_writes_invalid_rows_with_failed_rules(spark, tmp_path):
    rows = [
        make_fact_row("a", NOON, temperature=60.0, humidity=100),
        make_fact_row("a", NOON, humidity=101),
    ]
    assert check_quality(facts(spark, rows), str(tmp_path / "failures")).count() == 8
    failed_rows = collect_rows(
        spark.read.parquet(str(tmp_path / "failures")), "load_seq", "failed_rules"
    )
    assert failed_rows == [
        (2, ["missing_temperature", "humidity_range", "repeated_key"])
    ]


def test_star_schema_rejects_missing_or_duplicate_dimension_keys(spark, tmp_path):
    star = build_star_schema(
        facts(spark, [make_fact_row("a", NOON)]),
        make_df(spark, schemas.LOCATIONS, []),
        str(tmp_path),
    )
    for locations_df in (star.locations.limit(0), star.locations.union(star.locations)):
        with pytest.raises(ValueError, match="location_key 1"):
            StarSchema(
                star.readings, locations_df, star.dates, star.conditions
            ).check_keys()


def test_health_samples_accumulate_and_report_zero_for_missing_stores(spark, stores):
    next_sample_time = at("2024-01-15 12:00:30")
    sample_health(stores, NOON)
    stores.ledger.append(
        make_df(
            spark,
            schemas.JOB_LEDGER,
            make_ledger_rows(("a", "to_fetch"), ("a", "to_export")),
        )
    )
    sample_health(stores, next_sample_time)
    assert (
        collect_rows(get_samples_at(stores.metrics, NOON), "gauge_value") == [(0,)] * 6
    )
    assert collect_rows(
        stores.metrics.read().filter("gauge_value > 0"), "metric", "ts"
    ) == [("export_queue_length", next_sample_time)]


def test_health_samples_are_upserted_and_shown_on_dashboard(spark, stores):
    noon = at("2024-01-17 12:00")
    sample_health(stores, noon, site="other")
    sample_health(stores, noon)
    stores.ledger.append(
        make_df(
            spark,
            schemas.JOB_LEDGER,
            make_ledger_rows(*((f"job {n}", "to_fetch") for n in range(80))),
        )
    )
    sample_health(stores, noon)
    panels_df = dashboard(stores.metrics.read(), noon)
    assert panels_df.count() == 2 * 6 + 1
    expected = [
        (panel, "local", "fetch_queue_length", noon, 80.0)
        for panel in ("latest", "alert")
    ]
    assert_rows(panels_df.filter("gauge_value > 0"), expected)


def test_sample_health_fails_on_unreadable_store(stores):
    Path(stores.staging.path).mkdir(parents=True)
    # Deliberately corrupted for this test.
    (Path(stores.staging.path) / "broken.parquet").write_bytes(b"no parquet")
    with pytest.raises(Py4JJavaError):
        sample_health(stores, NOON)
    assert stores.metrics.read().isEmpty()


def test_backlog_panel_uses_latest_non_null_value(spark):
    samples = [
        {
            "site": "a",
            "metric": "fetch_queue_length",
            "ts": at(f"2024-01-15 1{hour}:00"),
            "gauge_value": value,
        }
        for hour, value in enumerate([3.0, 5.0, None, 9.0])
    ]
    assert collect_rows(
        build_backlog_panels(make_df(spark, schemas.GAUGE_SAMPLES, samples), NOON),
        "gauge_value",
    ) == [(5.0,)]
