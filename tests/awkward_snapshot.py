"""Generate a small synthetic snapshot of edge cases: nulls, ties, duplicates, boundary values and malformed text."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from skytally import schemas
from skytally.functions.type_families import family_of
from skytally.sources.snapshot import SNAPSHOT_TABLES
from tests.support import make_arrow_table, make_export_rows, numbered

# Includes names that differ only in case, whitespace or Unicode normalization. The first is repeated to add skew.
LOCATION_NAMES = ["Hub"] * 6 + [
    "hub",
    "Hub ",
    "Ä_b",
    "Ä_b",
    'x, "y"',
    "",
    "～",
    "\U0001f327",
    None,
]
CONDITIONS = ["Rain", "Rain", "rain", "Snow", "Clear", "Clear", "Fog", "", None]
TEMPERATURES = [-90.0, 60.0, 60.25, 293.25, None]
COORDINATES = [
    (10.0, 20.0),
    (10.0, 20.05),
    (10.1, 20.1),
    (-0.5, 179.99),
    (-0.5, -180.0),
    (-0.5, 180.0),
]
COORDINATES += [(90.0, 0.0), (90.0, 77.0), (89.95, -100.0), (91.0, 0.0), (None, 20.0)]
JOB_STATES = [
    "to_fetch",
    "to_export",
    "to_export",
    "to_delete",
    "done",
    "export_failed",
    "fetch_failed",
    "paused",
]
METRICS = [
    "fetch_queue_length",
    "failed_queue_length",
    "staged_record_count",
    "fact_row_count",
    "other",
]
TIMESTAMP_STRINGS = [
    "2024-01-17",
    "2024-03-10T02:30:07.999999",
    "2024-01-17 23:59:59.5",
    "2024-01-17T10:00:00",
]
TIMESTAMP_STRINGS += [
    "2024-02-30",
    "2024-01-17T24:00:00",
    "2024-01-17 10:00",
    "2024-01-17T10:00:00Z",
    " 2024-01-17",
]
TIMESTAMP_STRINGS += ["2024-01-17T10:00:00.1234567", "2024-01-17\n", "now", "", None]
MALFORMED_JSON = ['{"dt": 17', "", "<html>", '{"dt": 1} trailing', "{'dt': 1}", "{}{}"]
NON_OBJECT_JSON = ["[]", "null", "7", '"text"', '[{"dt": 1}]']
CSV_LINES = [
    "A,1.5,2.5\r",
    '"B, ""b""",-90,180',
    " C , 1 , 2 ",
    ",1,2",
    '"",1,2',
    "D,1",
    "D,1,2,",
    "D,1,2,3",
]
CSV_LINES += [
    "E,90.1,0",
    "E,0,-180.5",
    "F,NaN,1",
    "F,1e1,1",
    "F,1d,1",
    "F,,",
    '#G,"1.",.5',
    "",
    "\r",
    " ",
    "H\\,+1,2",
]
SQL_TYPE_STRINGS = [
    " varchar(9) ",
    "NUMBER(38,0)",
    "NUMBER(38, 0)",
    "decimal(9,0)",
    "NUMBER",
    "INT4",
    "FLOAT8",
    "TIME(9)",
]
SQL_TYPE_STRINGS += [
    "timestamp_ntz",
    "datetime",
    "array<int>",
    "bool",
    "BINARY(16)",
    "",
]


def _generate_job_id(rng: random.Random, day: int = 17) -> str:
    return f"202401{day}_{rng.randrange(3):02d}_{rng.choice(LOCATION_NAMES)}"


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_response_body(rng: random.Random) -> str:
    def fuzz(value):
        return (
            value
            if rng.random() < 0.7
            else rng.choice([None, "7", 7.0, 7.5, 7, True, [], {"a": 1}])
        )

    epoch = rng.choice([0, -1, 1705449599, 1705449600, 1710037800, 10**12])
    weather = [
        fuzz(
            {"id": fuzz(500), "main": fuzz(rng.choice(CONDITIONS)), "icon": fuzz("1d")}
        )
        for _ in range(2)
    ]
    body = {
        "weather": fuzz(weather[: rng.randrange(3)]),
        "main": fuzz(
            {
                "temp": fuzz(rng.randrange(80) / 4),
                "humidity": fuzz(64),
                "Pressure": 1000,
            }
        ),
        "wind": fuzz({"gust": fuzz(1e-3)}),
        "sys": fuzz({"country": fuzz("QQ"), "id": fuzz(5), "sunrise": fuzz(epoch)}),
        "rain": fuzz({"1h": fuzz(0.25)}),
        "notices": fuzz([{"text": fuzz('say "ä"\n'), "tags": [[1, None], "a"]}]),
        "dt": fuzz(epoch),
        "name": fuzz("Town"),
        "visibility": fuzz(100),
    }
    sampled_fields = {key: value for key, value in body.items() if rng.random() < 0.9}
    return json.dumps(sampled_fields, indent=rng.choice([None, 1]))


def _generate_stored_body(rng: random.Random) -> str | None:
    return (
        _generate_response_body(rng)
        if rng.random() < 0.7
        else rng.choice([*MALFORMED_JSON, *NON_OBJECT_JSON, "{}", None])
    )


def _generate_api_responses(rng: random.Random) -> list[dict]:
    rows = [
        {
            "site": rng.choice(["a", "a", "A"]),
            "run_id": rng.choice(["collect_1", "collect_2"]),
            "job_id": _generate_job_id(rng, rng.choice([17, 17, 19])),
            "location_name": rng.choice(LOCATION_NAMES),
            "lat": rng.choice([1.0, None]),
            "exec_time": "2024-01-17T00:00:00+00:00",
            "worker_id": rng.randrange(2),
            "received_at": datetime(2024, 1, 17, 21)
            + timedelta(minutes=5 * rng.randrange(70)),
            "http_status": rng.choice([200, 200, 200, 200, 399, 400, 429, 503, None]),
            "body": _generate_stored_body(rng),
        }
        for _ in range(300)
    ]
    return _add_duplicates(rng, numbered(rows, "response_id"))


def _generate_staged_records(rng: random.Random) -> list[dict]:
    rows = [
        {
            "job_id": rng.choice(
                [
                    _generate_job_id(rng),
                    _generate_job_id(rng),
                    _generate_job_id(rng, 16),
                    "no slot",
                    None,
                ]
            ),
            "location_name": rng.choice(LOCATION_NAMES),
            "weather_main": rng.choice(CONDITIONS),
            "temperature": rng.choice(TEMPERATURES),
            "wind_speed": rng.choice([9.99, 10.0, None]),
            "humidity": rng.choice([100, 100, 101, None]),
            "dt": rng.choice([0, 1705449600, 1705449600, None]),
            "raw_response": _generate_stored_body(rng),
            **{name: rng.choice(TIMESTAMP_STRINGS) for name in schemas.TIME_COLUMNS},
        }
        for _ in range(120)
    ]
    return numbered(rows, "seq", doc_id="doc")


def _generate_job_ledger(rng: random.Random, staged_records: list[dict]) -> list[dict]:
    rows = [
        {
            "entry_id": index * 50_000,
            "job_id": rng.choice([record["job_id"], None])
            or _generate_job_id(rng, rng.choice([17, 19])),
            "job_state": rng.choice(JOB_STATES),
            "run_id": rng.choice(
                [
                    "collect_1",
                    "collect_2",
                    "export_1",
                    "export_2",
                    "Export_3",
                    "exportX",
                ]
            ),
            "logged_at": datetime(2024, 1, 17)
            + timedelta(minutes=30 * rng.randrange(12), microseconds=index % 2),
            "staged_seq": rng.choice([record["seq"], record["seq"], 1, None]),
            "reason": rng.choice(["made up", None]),
        }
        for index, record in enumerate(rng.choices(staged_records, k=300))
    ]
    return _add_duplicates(rng, rows)


def _generate_export_record(rng: random.Random) -> dict | str:
    def fuzz(value, *alternatives):
        return (
            value if rng.random() < 0.8 else rng.choice([None, True, [], *alternatives])
        )

    record = {
        "job_id": fuzz(_generate_job_id(rng, rng.choice([15, 16])), 7, "no slot"),
        "location_name": fuzz(rng.choice(LOCATION_NAMES), 7),
        "processed_at": fuzz(
            f"2024-01-16 0{rng.randrange(2)}:00:00.250", "2024-01-16 00:00:00"
        ),
        "api_timestamp": fuzz(
            f"2024-01-1{rng.choice('356')} 23:59:59.999", "2024-02-30 00:00:00.000", 7
        ),
        "temperature": fuzz(1.25, "-12.5", "12,5", "1e2", "NaN", "", 3, 1e-7),
        "humidity": fuzz(64, 64.0, "64", "64.0", 64.5, "abc", 2**63, 1e16),
        "raw_response": fuzz({"a": [1]}, "text"),
        "Extra": 1,
    }
    fields = {
        rng.choice([key, key, key.upper()]): value
        for key, value in record.items()
        if rng.random() < 0.95
    }
    if rng.random() < 0.1:
        fields[rng.choice(["Humidity", "extra"])] = None
    return (
        fields if rng.random() < 0.9 else rng.choice(MALFORMED_JSON + NON_OBJECT_JSON)
    )


def _generate_export_rows(rng: random.Random) -> list[dict]:
    rows = make_export_rows("all_bad", ["{}", "{"], day=14)
    for index, day in enumerate([12, 15, 16, 16, 16, 17, 32]):
        rows += make_export_rows(
            f"file_{index}", [_generate_export_record(rng) for _ in range(40)], day
        )
    return rows


def _generate_load_history(rng: random.Random, export_rows: list[dict]) -> list[dict]:
    paths = sorted({row["file_path"] for row in export_rows})
    versions = [
        (paths[2], 1),
        (paths[2], 2),
        (paths[3], 2),
        (paths[4], 1),
        (paths[4], 1),
        ("archived", 1),
    ]
    modified_at = export_rows[0]["modified_at"]
    rows = [
        {
            "file_path": path,
            "file_size": size,
            "modified_at": modified_at,
            "loaded_at": modified_at + timedelta(hours=hours),
        }
        for hours, (path, size) in enumerate(versions)
    ]
    return _add_duplicates(rng, rows)


def _generate_observation(rng: random.Random) -> dict:
    # The second date has a one-hour daylight saving gap in the test session's time zone.
    day = rng.choice(
        [datetime(2022, 12, 31), datetime(2023, 3, 12)]
        + [datetime(2024, 1, d) for d in (8, 14, 15, 15)]
    )
    event_time = day + timedelta(
        hours=rng.choice([0, 1, 2, 3, 5, 9, 14, 23]),
        seconds=rng.choice([0, 0, 3599.999999]),
    )
    name, (latitude, longitude) = rng.choice(LOCATION_NAMES), rng.choice(COORDINATES)
    slot = event_time + timedelta(hours=rng.choice([0, 0, 0, 1, 2]))
    return {
        "job_id": rng.choice(
            [f"{slot:%Y%m%d_%H}_{name}"] * 20
            + ["no slot", "20240230_01_Hub", "20240115_25_Hub"]
        ),
        "location_name": name,
        "latitude": latitude,
        "longitude": longitude,
        "api_timestamp": rng.choice([event_time] * 9 + [None]),
        "processed_at": rng.choice([slot, slot - timedelta(seconds=0.5), None]),
        "weather_id": rng.choice([500, 800, 801, None]),
        "weather_main": rng.choice(CONDITIONS),
        "weather_description": rng.choice(["a", "A", None]),
        "temperature": (
            rng.randrange(60) / 4 if rng.random() < 0.9 else rng.choice(TEMPERATURES)
        ),
        "temp_min": rng.choice([1.0, 2.0, None]),
        "temp_max": 1.0,
        "humidity": rng.choice([0, 50, 100, 101, -1, None]),
        "pressure": rng.choice([849, 850, 1100, None]),
        "wind_speed": rng.choice([-0.25, 0.0, 5.0, None]),
        "wind_gust": rng.choice([24.99, 25.0, 1.0, None, None, None]),
        "timezone": rng.choice([-1800, 0, 45_000, -90_000, None]),
        "city_id": rng.choice([1, 1, 1, 2, None]),
        "city_name": rng.choice(["One", "One", "One", None]),
        "country": rng.choice(["QQ", "XA", None]),
        "raw_response": _generate_stored_body(rng),
    }


def _generate_gauge_samples(rng: random.Random) -> list[dict]:
    rows = []
    for site, low_value_rate in (("a", 0.03), ("A", 0.4)):
        for metric in METRICS:
            for step in sorted({12, 84, *rng.sample(range(90), 70)}):
                values = (
                    [0.0, 79.5]
                    if rng.random() < low_value_rate
                    else [80.0, 200.0, None]
                )
                timestamp = datetime(2024, 1, 17, 5) + timedelta(minutes=5 * step)
                rows.append(
                    {
                        "site": site,
                        "metric": metric,
                        "ts": timestamp,
                        "gauge_value": rng.choice(values),
                    }
                )
    return _add_duplicates(rng, rows)


def _build_expected_columns() -> list[dict]:
    rows = [
        {
            "column_name": field.name,
            "type_family": family_of(field.dataType),
            "is_nullable": field.nullable,
        }
        for field in schemas.FACT_COLUMNS
    ]
    rows += [
        {"column_name": "note", "type_family": "STRING", "default_text": "it's \\ odd"},
        {"column_name": "select", "type_family": "INTEGER", "default_text": "0"},
        {
            "column_name": "since",
            "type_family": "TIMESTAMP",
            "default_text": "2024-03-10 02:30:00",
        },
        {"column_name": "details", "type_family": "VARIANT"},
        {"column_name": "owner", "type_family": "STRING", "is_nullable": False},
    ]
    return numbered(rows, "column_no", is_nullable=True)


def write_edge_case_snapshot(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    staged_records = _generate_staged_records(rng)
    export_rows = _generate_export_rows(rng)
    locations = [
        dict(
            zip(
                ("name", "lat", "lon"),
                (rng.choice(LOCATION_NAMES), *rng.choice(COORDINATES)),
            )
        )
        for _ in range(50)
    ]
    column_metadata = [
        {
            "dataset": rng.choice("aAb"),
            "column_name": rng.choice([name, name.upper()]),
            "data_type": data_type,
        }
        for name in ("job_id", "humidity", "temperature", "sunrise", "unknown")
        for data_type in rng.sample(SQL_TYPE_STRINGS, 6)
    ]
    tables = {
        "locations": numbered(locations, "location_id"),
        "location_lines": numbered(
            ({"line_text": line} for line in ["X,1,2", *CSV_LINES]),
            "line_no",
            list_file="a",
        ),
        "api_responses": _generate_api_responses(rng),
        "staged_records": staged_records,
        "record_patches": _add_duplicates(
            rng,
            [
                {
                    "patch_id": patch_id,
                    "job_id": rng.choice(
                        [
                            _generate_job_id(rng),
                            _generate_job_id(rng, 11),
                            "no slot",
                            None,
                        ]
                    ),
                    "field_name": rng.choice(
                        ["temperature", "wind_speed", "wind_gust", "Temperature", "dt"]
                    ),
                    "new_value": rng.choice([float(patch_id), None]),
                }
                for patch_id in range(80)
            ],
        ),
        "job_ledger": _generate_job_ledger(rng, staged_records),
        "export_rows": export_rows,
        "load_history": _generate_load_history(rng, export_rows),
        "observations": numbered(
            (_generate_observation(rng) for _ in range(2000)), "load_seq"
        ),
        "gauge_samples": _generate_gauge_samples(rng),
        "table_columns": numbered(column_metadata, "column_no", is_nullable=True),
        "expected_columns": _build_expected_columns(),
    }
    archive_columns = schemas.OBSERVATION_ARCHIVE.names[1:]
    readings = (
        {name: row[name] for name in archive_columns} for row in tables["observations"]
    )
    tables["observation_archive"] = numbered(readings, "archive_seq")
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SNAPSHOT_TABLES[name], rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
