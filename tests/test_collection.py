import dataclasses
import io
import itertools
import json
import urllib.error
from pathlib import Path
from types import SimpleNamespace

import pytest

from skytally import schemas
from skytally.plans.collection import CollectionReport, collect, resume
from skytally.plans.drills import (
    expecting_fault,
    make_stop_listener,
    with_failing_table,
)
from skytally.records.jobs import SlotRange
from skytally.records.responses import (
    extract_extra_fields,
    flatten_responses,
    parse_raw_responses,
)
from skytally.sources.location_lists import read_location_list
from skytally.sources.weather_service import (
    FetchPolicy,
    HttpTransport,
    ReplayTransport,
    http_get,
)
from tests.support import (
    assert_rows,
    at,
    facts,
    make_df,
    get_job_histories,
    job_states,
    numbered,
    collect_rows,
)

NINE_AM = at("2024-01-17 09:00")
ONE_SLOT = SlotRange(NINE_AM, NINE_AM)
NO_DELAY_POLICY = FetchPolicy(pause_seconds=0)
# Dummy endpoint and API key. The tests make no network requests.
URL = "https://weather.invalid/now"
KEY = "made-up-key"


@pytest.fixture
def location_list(tmp_path):
    path = tmp_path / "places.csv"
    path.write_text(
        '﻿name,lat,long\r\nSteady,9,9\r\n"Flaky, Süd",2,0\r\nDown,3,0\r\nbad\r\nSteady,1,0\r\n',
        "utf-8",
    )
    return str(path)


@pytest.fixture
def request_log(tmp_path):
    return tmp_path / "requests.log"


@pytest.fixture
def service(request_log):
    """Return a fake transport: latitude 1 always succeeds, 2 succeeds on every third request and 3 times out."""

    def fake_get(url, query, timeout_seconds):
        line = json.dumps({**query, "timeout": timeout_seconds}) + "\n"
        with open(request_log, "a") as log:
            log.write(line)
        attempt_in_cycle = request_log.read_text().count(line) % 3
        if query["lat"] == 3:
            raise TimeoutError(f"{url}?appid={query['appid']}")
        if query["lat"] == 2 and attempt_in_cycle:
            return [(503, "{}"), (200, '{"main": ')][attempt_in_cycle - 1]
        return 200, json.dumps({"main": {"temp": query["lat"]}, "rain": {"1h": 2}})

    return HttpTransport(URL, KEY, fake_get)


def read_request_log(log_path: Path) -> list[dict]:
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def test_location_csv_is_read_by_column_position_in_row_order(spark, location_list):
    expected = [
        (1, "Steady", 9.0, 9.0),
        (2, "Flaky, Süd", 2.0, 0.0),
        (3, "Down", 3.0, 0.0),
        (4, "Steady", 1.0, 0.0),
    ]
    assert_rows(read_location_list(spark, location_list), expected)


def test_default_policy():
    policy = FetchPolicy()
    assert (policy.attempts, policy.pause_seconds, policy.timeout_seconds) == (3, 2, 30)


def test_slot_range_rejects_end_before_start():
    with pytest.raises(ValueError):
        SlotRange(NINE_AM, at("2024-01-17 08:00"))


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "slow down", {}, io.BytesIO(url.encode())
        )

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert http_get(URL, {"lat": 1.5, "units": "metric"}, 30) == (
        429,
        f"{URL}?lat=1.5&units=metric",
    )


def test_collection_retries_and_accounts_for_every_job(
    stores, location_list, service, request_log
):
    assert collect(
        stores, location_list, ONE_SLOT, service, NINE_AM, NO_DELAY_POLICY
    ) == CollectionReport(3, 2, 1)

    sent_requests = read_request_log(request_log)
    assert sorted(request["lat"] for request in sent_requests) == [1, 2, 2, 2, 3, 3, 3]
    assert {
        (request["units"], request["appid"], request["timeout"])
        for request in sent_requests
    } == {("metric", KEY, 30)}
    assert_rows(
        stores.fetches.read().select("location_name", "attempts", "error_text"),
        [
            ("Steady", 1, None),
            ("Flaky, Süd", 3, None),
            ("Down", 3, "no answer: TimeoutError"),
        ],
    )
    assert get_job_histories(stores) == {
        "20240117_09_Steady": ["to_fetch", "to_export"],
        "20240117_09_Flaky, Süd": ["to_fetch", "to_export"],
        "20240117_09_Down": ["to_fetch", "fetch_failed"],
    }
    staged_rows = collect_rows(
        stores.staging.read(), "latitude", "temperature", "raw_response"
    )
    assert [
        (lat, temp, json.loads(raw)["rain"]) for lat, temp, raw in sorted(staged_rows)
    ] == [
        (1, 1, {"1h": 2}),
        (2, 2, {"1h": 2}),
    ]


def test_max_concurrent_limits_fetch_workers(stores, location_list, service):
    collect(
        stores,
        location_list,
        ONE_SLOT,
        service,
        NINE_AM,
        dataclasses.replace(NO_DELAY_POLICY, max_concurrent=1),
    )
    assert set(collect_rows(stores.fetches.read(), "worker_id")) == {(0,)}


def test_rerun_stages_newer_version_of_each_record(stores, location_list, service):
    versions = []
    for _ in range(2):
        collect(stores, location_list, ONE_SLOT, service, NINE_AM, NO_DELAY_POLICY)
        versions.append(sorted(collect_rows(stores.staging.read(), "job_id", "seq")))
    assert len(versions[1]) == 2
    assert all(old[0] == new[0] and old[1] < new[1] for old, new in zip(*versions))


def test_resume_fetches_pending_jobs(stores, location_list, service, request_log):
    with pytest.raises(OSError):
        collect(
            with_failing_table(stores, "fetches"),
            location_list,
            ONE_SLOT,
            service,
            NINE_AM,
            NO_DELAY_POLICY,
        )
    assert set(job_states(stores).values()) == {"to_fetch"}

    assert resume(
        stores, service, NINE_AM, location_list, NO_DELAY_POLICY
    ) == CollectionReport(3, 2, 1)
    assert resume(
        stores, service, NINE_AM, location_list, NO_DELAY_POLICY
    ) == CollectionReport(0, 0, 0)
    assert len(read_request_log(request_log)) == 7


def test_resume_does_not_refetch_stored_responses(
    stores, location_list, service, request_log
):
    with pytest.raises(OSError):
        collect(
            with_failing_table(stores, "staging"),
            location_list,
            ONE_SLOT,
            service,
            NINE_AM,
            NO_DELAY_POLICY,
        )
    assert set(job_states(stores).values()) == {"to_fetch"}

    assert resume(
        stores, service, NINE_AM, location_list, NO_DELAY_POLICY
    ) == CollectionReport(3, 2, 1)
    assert len(read_request_log(request_log)) == 7
    assert stores.staging.read().count() == 2


def test_interrupted_fetch_keeps_completed_batches(spark, stores, service, request_log):
    locations = ({"name": f"place {i}", "lat": 1.0, "lon": float(i)} for i in range(12))
    locations = make_df(spark, schemas.LOCATIONS, numbered(locations, "location_id"))
    call_counter = itertools.count()

    def fail_on_second_batch(jobs, policy):
        make_stop_listener("1")(str(next(call_counter)))
        return service.request(jobs, policy)

    with expecting_fault():
        collect(
            stores,
            locations,
            ONE_SLOT,
            SimpleNamespace(jobs_per_batch=6, request=fail_on_second_batch),
            NINE_AM,
        )
    assert 0 < stores.fetches.read().count() == len(read_request_log(request_log)) < 12
    assert resume(
        stores, service, NINE_AM, locations, NO_DELAY_POLICY
    ) == CollectionReport(12, 12, 0)
    assert len(read_request_log(request_log)) == 12


def test_parses_response_with_duplicate_json_keys(spark):
    body = '{"x":1,"x":2,"rain":{"1h":3},"weather":[{"main":"Fog","main":"Rain"}]}'
    parsed_df = parse_raw_responses(
        facts(spark, [{"job_id": "a", "raw_response": body}])
    )
    assert collect_rows(
        extract_extra_fields(parsed_df), "rain_1h", "condition_count"
    ) == [(3.0, 1)]
    responses_df = make_df(
        spark, schemas.API_RESPONSES, [{"http_status": 200, "body": body}]
    )
    assert collect_rows(flatten_responses(responses_df), "weather_main") == [("Rain",)]


def test_replay_ignores_responses_beyond_max_attempts(spark, stores):
    statuses = {"Third": [500, None, 200], "Fourth": [500, 500, 500, 200]}
    responses = [
        {"job_id": f"20240117_09_{name}", "http_status": status}
        for name in statuses
        for status in statuses[name]
    ]
    responses_df = make_df(
        spark,
        schemas.API_RESPONSES,
        numbered(responses, "response_id", run_id="r", body="{}") * 2,
    )
    locations_df = make_df(
        spark,
        schemas.LOCATIONS,
        numbered(({"name": name} for name in [*statuses, "Never"]), "location_id"),
    )
    report = collect(
        stores,
        locations_df,
        ONE_SLOT,
        ReplayTransport(responses_df, every_run=True),
        NINE_AM,
    )
    assert report == CollectionReport(3, 1, 2)
    assert collect_rows(stores.staging.read(), "location_name") == [("Third",)]
