"""End-to-end pipeline tests using the Python API and the CLI."""

import json
import re
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from skytally import cli, schemas
from skytally.plans.drills import with_failing_table
from skytally.plans.workflow import run_stages
from skytally.records.jobs import SlotRange
from skytally.reports.gauges import build_backlog_panels
from skytally.sources.weather_service import ReplayTransport
from tests.support import (
    make_arrow_table,
    assert_rows,
    at,
    get_data_dir,
    facts,
    make_df,
    get_job_histories,
    numbered,
    make_fact_row,
    collect_rows,
)

NINE_AM = at("2024-01-17 09:00")
RESPONSE_BODY = json.dumps(
    {"dt": 1705482000, "main": {"temp": 4.5}, "weather": [{"main": "Rain"}]}
)
RESPONSES = numbered(
    [{"job_id": "20240117_09_Aville"}],
    "response_id",
    run_id="r",
    http_status=200,
    body=RESPONSE_BODY,
)


@pytest.fixture
def location_list(tmp_path):
    (tmp_path / "places.csv").write_text("name,lat,lon\nAville,1,2\nBeton,3,4\n")
    return str(tmp_path / "places.csv")


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_restart_resumes_after_last_completed_stage(spark, stores, location_list):
    transport = ReplayTransport(
        make_df(spark, schemas.API_RESPONSES, RESPONSES), every_run=True
    )

    def run_workflow(stores):
        return list(
            run_stages(
                stores, location_list, SlotRange(NINE_AM, NINE_AM), transport, NINE_AM
            )
        )

    for failing_table in ("load_history", "summary"):
        with pytest.raises(OSError):
            run_workflow(with_failing_table(stores, failing_table))
    assert run_workflow(stores) == ["summarise"]
    assert run_workflow(stores) == []

    assert collect_rows(
        stores.summary.read(), "location_name", "avg_temp", "data_points"
    ) == [("Aville", 4.5, 1)]
    assert stores.staging.read().isEmpty()
    assert get_job_histories(stores) == {
        "20240117_09_Aville": ["to_fetch", "to_export", "to_delete", "done"],
        "20240117_09_Beton": ["to_fetch", "fetch_failed"],
    }
    assert (
        stores.metrics.read().select("ts", "metric").distinct().count()
        == stores.metrics.read().count()
        == 4 * 6
    )
    panels_df = build_backlog_panels(stores.metrics.read(), at("2024-01-17 09:01"))
    assert collect_rows(panels_df, "site", "gauge_value") == [("local", 0.0)] * 4
    assert_rows(
        stores.metrics.read().filter("gauge_value > 0").select("taken_by", "metric"),
        [
            ("collect", "export_queue_length"),
            ("collect", "staged_record_count"),
            ("load", "fact_row_count"),
            ("summarise", "fact_row_count"),
        ],
    )


def test_cli_runs_each_stage_separately(command, tmp_path, location_list):
    pq.write_table(
        make_arrow_table(schemas.API_RESPONSES, RESPONSES),
        tmp_path / "recording.parquet",
    )
    common_args = [
        "--root",
        tmp_path / "stores",
        "--fact-table",
        f"test_{uuid4().hex}.facts",
        "--run-time",
        NINE_AM,
    ]

    collect_output = command(
        "collect",
        *common_args,
        "--locations",
        location_list,
        "--replay",
        tmp_path / "recording.parquet",
    )
    assert json.loads(collect_output) == {"queued": 2, "processed": 1, "failed": 1}
    assert json.loads(command("transfer", *common_args))["records_written"] == 1
    assert '"rows_loaded": 1' in command("load", *common_args)
    assert '"updated_keys": 1' in command(
        "merge", *common_args, "--export-date", "2024-01-17"
    )
    report = command("report", *common_args, "--day", "2024-01-17")
    assert '"summary_rows": 1' in report and "Aville" in report and "hottest" in report
    assert "fetch_failed" in command(
        "stream", "job-states", *common_args, "--input", tmp_path / "stores" / "ledger"
    )


def test_cli_runs_reporting_and_maintenance_commands(spark, stores, command, tmp_path):
    stores.facts.append(
        facts(
            spark,
            [
                make_fact_row(f"place {number:03d}", NINE_AM, temperature=1.0)
                for number in range(500)
            ],
        )
    )
    common_args = [
        "--root",
        stores.root,
        "--fact-table",
        stores.facts.name,
        "--run-time",
        NINE_AM,
    ]
    assert '"summary_rows": 500' in command(
        "report", *common_args, "--day", "2024-01-17", "--output", tmp_path / "report"
    )
    assert sorted(pq.read_table(tmp_path / "report")["line_no"].to_pylist()) == list(
        range(1, 505)
    )

    command("sample-health", *common_args, "--site", "north")
    assert re.search(
        r"series *\|north *\|fact_row_count.*500", command("dashboard", *common_args)
    )
    assert json.loads(command("check-schema", *common_args))["mismatched"] == []
    assert json.loads(command("compact-facts", *common_args)) == {
        "files_before": 1,
        "files_after": 1,
    }


def test_cli_runs_named_query(command, tmp_path):
    command(
        "query",
        "table_row_counts",
        get_data_dir("sf0.001"),
        "--output",
        tmp_path / "result",
    )
    assert pq.read_table(tmp_path / "result").num_rows == 2


def test_live_service_requires_api_key(command, monkeypatch, tmp_path, location_list):
    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.API_KEY_VARIABLE):
        command(
            "collect",
            "--root",
            tmp_path,
            "--locations",
            location_list,
            "--service-url",
            "https://weather.invalid",
        )
