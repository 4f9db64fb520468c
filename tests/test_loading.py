import dataclasses
import itertools
import json
import math
from datetime import UTC, date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructField, StructType

from skytally import schemas
from skytally.plans.drills import (
    expecting_fault,
    make_stop_listener,
    with_failing_table,
)
from skytally.plans.edits import delete_rows
from skytally.plans.loading import load_new_files, merge_export_date
from skytally.plans.upkeep import get_latest_readings
from skytally.queries import drift, loading, sql_statements
from skytally.records.conform import get_accepted_rows, conform_json, rejected
from skytally.sources.catalog import DEFAULT_TEXT_KEY
from skytally.sources.export_files import ExportDump, ExportFolder
from skytally.sources.parquet_files import validate_files
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    list_parquet_files,
    get_data_dir,
    make_export_rows,
    facts,
    make_df,
    collect_rows,
)

NOW = at("2024-01-17 12:30")
DAY = date(2024, 1, 16)
A = "20240114_00_a"
B = "20240115_00_b"
C = "20240116_00_c"
D = "20240116_00_d"


def write_export(stores, name, columns, day=16):
    path = (
        Path(stores.exports.path) / f"year=2024/month=01/day={day}" / f"{name}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return path


def dump(spark, *files):
    return ExportDump(
        make_df(spark, schemas.EXPORT_ROWS, [row for file in files for row in file])
    )


def counts(report):
    return tuple(
        value for name, value in vars(report).items() if name != "files_with_rejects"
    )


def test_invalid_rows_are_rejected_individually_with_reason(spark):
    records = {
        '{"JOB_ID": "a", "Humidity": "64.0", "unknown": 1, "UNKNOWN": 2, "raw_response": {"x": [1]}}': None,
        '{"job_id": "a", "humidity": 64.5}': "bad value for humidity",
        '{"job_id": 7}': "bad value for job_id",
        '{"job_id": null}': "job_id is missing",
        '{"job_id": "a", "dt": 1, "DT": null}': "two keys match one column",
        '{"job_id": "a", "dt": 1, "dt": 1}': "two keys match one column",
        '[{"job_id": "a"}]': "record is no JSON object",
    }
    conformed_df = conform_json(
        dump(spark, make_export_rows("f", list(records))).export_rows
    )
    assert_rows(
        rejected(conformed_df).select("record_json", "reject_reason"),
        list(records.items())[1:],
    )
    assert collect_rows(
        get_accepted_rows(conformed_df), "humidity", "pressure", "raw_response"
    ) == [(64, None, '{"x":[1]}')]


def test_integer_columns_accept_only_in_range_integers(spark):
    valid_cases = {
        "64.00": 64,
        "9007199254740993": 9007199254740993,
        2**63 - 1: 2**63 - 1,
        4.4e9: 4_400_000_000,
    }
    values = [
        *valid_cases,
        "64.5",
        str(2**63),
        1e30,
        "12,5",
        "1e3",
        "NaN",
        "1d",
        " 1",
        "1\n",
        "",
    ]
    export_df = dump(
        spark, make_export_rows("f", [{"job_id": "a", "dt": value} for value in values])
    ).export_rows
    assert_rows(
        get_accepted_rows(conform_json(export_df)).select("row_no", "dt"),
        enumerate(valid_cases.values(), start=1),
    )


def test_numeric_literals_are_validated_without_precision_loss(spark):
    valid_cases = {
        "9007199254740993.0": 9007199254740993,
        "6.4e1": 64,
        "-0e-5": 0,
        "1200E-2": 12,
        "-5.000": -5,
    }
    valid_cases["1e18"] = 10**18
    literals = [
        *valid_cases,
        "1e-30",
        "1e-400",
        "1.00000000000000000001",
        "0.95",
        "9223372036854775808.0",
        "1e999999999",
    ]
    records = [
        f'{{"base": "a \\" 1.5", "job_id": "a", "x": {{"y": 1, "y": -2}}, "dt": {text}}}'
        for text in literals
    ]
    conformed_df = conform_json(dump(spark, make_export_rows("f", records)).export_rows)
    assert_rows(
        get_accepted_rows(conformed_df).select("row_no", "dt"),
        enumerate(valid_cases.values(), start=1),
    )
    assert set(collect_rows(get_accepted_rows(conformed_df), "base")) == {('a " 1.5',)}


def test_json_column_round_trips_any_json_value(spark):
    values = ["hello", '{"a": 1}', '[say "7"]', "", 7, 1.5, True, [1], {"a": "{"}]
    export_df = dump(
        spark,
        make_export_rows(
            "f", [{"job_id": "a", "raw_response": value} for value in values]
        ),
    ).export_rows
    accepted_rows = sorted(
        collect_rows(
            get_accepted_rows(conform_json(export_df)), "row_no", "raw_response"
        )
    )
    assert [json.loads(text) for _, text in accepted_rows] == values


def test_json_like_strings_remain_strings(spark):
    names = ["7", "true", '{"a": 1}', "[1]", "null"]
    records = [
        {"job_id": "a", "City_Name": value}
        for value in [*names, 7, True, {"a": 1}, [1]]
    ]
    conformed_df = conform_json(dump(spark, make_export_rows("f", records)).export_rows)
    assert_rows(
        get_accepted_rows(conformed_df).select("row_no", "city_name"),
        enumerate(names, start=1),
    )


def test_conform_json_supports_custom_target_schema(spark):
    target_schema = schemas.schema(**{"Is Wet": schemas.BOOLEAN, "a.b": schemas.INT})
    export_df = dump(
        spark, make_export_rows("f", [{"is wet": False, "A.B": "3"}, {"a.b": 2**31}])
    ).export_rows
    assert collect_rows(
        get_accepted_rows(conform_json(export_df, target_schema)).drop(
            *schemas.FILE_ROW.names
        )
    ) == [(False, 3)]


def test_incremental_load_reads_only_new_modified_and_late_arriving_files(stores):
    write_export(stores, "first", {"job_id": [A, A, None]})
    report = load_new_files(stores, NOW)
    assert counts(report) == (1, 2, 1)
    assert collect_rows(report.files_with_rejects.drop("file_path")) == [
        (3, 2, 1, 3, "job_id is missing", "partial")
    ]
    assert counts(load_new_files(stores, NOW)) == (0, 0, 0)

    write_export(stores, "first", {"job_id": [A, B]})
    write_export(stores, "late [1] 100%", {"job_id": [C]}, day=12)
    assert counts(load_new_files(stores, NOW, DAY)) == (1, 2, 0)
    assert counts(load_new_files(stores, NOW)) == (1, 1, 0)
    assert counts(load_new_files(stores, NOW)) == (0, 0, 0)

    loaded_job_ids = [
        job_id
        for _, job_id in sorted(collect_rows(stores.facts.read(), "load_seq", "job_id"))
    ]
    assert loaded_job_ids == [A, A, A, B, C]


def test_load_resumes_after_last_committed_batch(stores, monkeypatch):
    for i in range(5):
        write_export(stores, f"f{i}", {"job_id": [A], "dt": [i]})
    read_rows = ExportFolder.rows
    call_counter = itertools.count()

    def fail_on_second_batch(*args):
        make_stop_listener("1")(str(next(call_counter)))
        return read_rows(*args)

    monkeypatch.setattr(ExportFolder, "rows", fail_on_second_batch)
    with expecting_fault():
        load_new_files(stores, NOW, files_per_batch=2)
    assert stores.load_history.read().count() == 2
    assert counts(load_new_files(stores, NOW, files_per_batch=2)) == (3, 3, 0)
    assert sorted(collect_rows(stores.facts.read(), "load_seq", "dt")) == [
        (i + 1, i) for i in range(5)
    ]
    assert (
        validate_files(
            stores.exports.versions(), schemas.FACT_COLUMNS, files_per_batch=2
        ).count()
        == 5
    )


def test_latest_correction_takes_precedence_in_load_and_merge(spark, stores):
    job_ids = [f"{A}{i}" for i in range(100)]
    stores.facts.append(
        facts(
            spark,
            [
                {"job_id": job_id, "load_seq": 2**62 + i}
                for i, job_id in enumerate(job_ids)
            ],
        )
    )
    write_export(
        stores, "b", {"job_id": job_ids[::-1] * 2, "dt": [2] * 100 + [3] * 100}
    )
    write_export(stores, "a", {"job_id": job_ids, "dt": [1] * 100})
    load_new_files(stores, NOW)
    assert_rows(
        get_latest_readings(stores.facts.read()).select("job_id", "dt"),
        [(job_id, 3) for job_id in job_ids],
    )
    merge_export_date(stores, DAY)
    assert_rows(
        stores.facts.read().select("job_id", "dt"), [(job_id, 3) for job_id in job_ids]
    )


def test_columns_differing_by_case_conflict_only_when_both_are_non_null(stores):
    write_export(
        stores,
        "mixed",
        {
            "job_id": [A, None, C],
            "JOB_ID": [None, B, C],
            "Dt": [1.7054496e9, math.nan, 1.0],
        },
    )
    write_export(
        stores,
        "upper",
        {"JOB_ID": [D], "row_no": [9], "a.`b": [1], "raw_response": ['{"cod": 200}']},
    )
    load_new_files(stores, NOW)
    loaded_df = stores.facts.read().select("job_id", "row_no", "dt", "raw_response")
    assert_rows(loaded_df, [(A, 1, 1705449600, None), (D, 1, None, '{"cod": 200}')])
    expected_rejects = [(2, "bad value for dt"), (3, "two keys match one column")]
    assert_rows(
        stores.rejected_rows.read().select("row_no", "reject_reason"), expected_rejects
    )


def test_loads_files_with_conflicting_schemas(stores):
    timestamp = at("2024-03-10 02:30:00.250")
    write_export(
        stores,
        "plain",
        {"job_id": [A], "humidity": [64], "sunrise": ["2024-03-10 02:30:00.250"]},
    )
    write_export(
        stores,
        "floats",
        {
            "JOB_ID": [B, B],
            "Humidity": [65.0, 65.5],
            "sunrise": [timestamp] * 2,
            "x": [1, 2],
        },
    )
    write_export(
        stores,
        "text",
        {
            "job_id": [C],
            "humidity": ["66"],
            "sunrise": [timestamp.replace(tzinfo=UTC)],
            "raw_response": [{"cod": 200}],
        },
    )
    write_export(stores, "ambiguous", {"job_id": [D], "JOB_ID": [D]})
    write_export(
        stores,
        "nanoseconds",
        {"job_id": [D], "sunset": pa.array([timestamp], pa.timestamp("ns"))},
    )
    # Deliberately corrupted for this test.
    write_export(stores, "corrupt", {"job_id": [D]}).write_bytes(b"no parquet")

    assert counts(load_new_files(stores, NOW)) == (6, 3, 4)
    assert_rows(
        stores.facts.read().select("job_id", "humidity", "sunrise", "raw_response"),
        [
            (A, 64, timestamp, None),
            (B, 65, timestamp, None),
            (C, 66, timestamp, '{"cod":200}'),
        ],
    )
    (record,) = collect_rows(
        stores.rejected_rows.read().filter("reject_reason LIKE 'bad%'"), "record_json"
    )
    assert json.loads(record[0])["Humidity"] == 65.5


def test_load_evolves_schema_and_populates_new_columns(stores):
    write_export(stores, "old", {"job_id": [A], "rain_1h": [9.0]})
    load_new_files(stores, NOW)
    rain_schema = StructType(
        [StructField("rain_1h", schemas.DOUBLE, metadata={DEFAULT_TEXT_KEY: "0"})]
    )
    evolved_table = dataclasses.replace(
        stores.facts, columns=schemas.schema(stores.facts.columns, rain_schema)
    )
    write_export(stores, "new", {"job_id": [B], "rain_1h": [1.5]})
    load_new_files(dataclasses.replace(stores, facts=evolved_table), NOW)
    assert_rows(evolved_table.read().select("job_id", "rain_1h"), [(A, 0.0), (B, 1.5)])


@pytest.mark.parametrize("lost_rows", [None, f"job_id = '{B}'"])
def test_interrupted_load_resumes_without_duplicates(spark, stores, lost_rows):
    source = dump(
        spark,
        make_export_rows("f", [{"job_id": A}, {"job_id": A}, {"job_id": B}, {}]),
        make_export_rows("g", [{}]),
    )
    with pytest.raises(OSError):
        load_new_files(with_failing_table(stores, "load_history"), NOW, source=source)
    delete_rows(stores.facts, lost_rows)

    load_new_files(stores, NOW, source=source)
    assert_rows(
        stores.facts.read().select("load_seq", "job_id"), [(1, A), (2, A), (3, B)]
    )
    assert (
        stores.rejected_rows.read().count(),
        stores.load_history.read().count(),
    ) == (2, 2)


def test_merge_upserts_without_rewriting_other_partitions(spark, stores):
    stores.facts.append(
        facts(
            spark, [{"job_id": job_id, "temperature": 1.0} for job_id in (A, A, B, B)]
        )
    )
    files_before = list_parquet_files(Path(stores.facts.path) / "slot_date=2024-01-14")
    write_export(
        stores, "f", {"job_id": [B, B, C, None], "temperature": [2.0, None, 3.0, 4.0]}
    )
    write_export(stores, "other_date", {"job_id": [D]}, day=17)
    expected = [(A, 1.0), (A, 1.0), (B, None), (C, 3.0)]

    assert counts(merge_export_date(stores, DAY)) == ("success", 2, 1, 1, 3)
    assert_rows(stores.facts.read().select("job_id", "temperature"), expected)
    assert counts(merge_export_date(stores, DAY)) == ("success", 2, 0, 2, 3)

    delete_rows(stores.facts, f"job_id = '{C}'")
    merge_export_date(stores, DAY)
    assert_rows(stores.facts.read().select("job_id", "temperature"), expected)
    assert (
        list_parquet_files(Path(stores.facts.path) / "slot_date=2024-01-14")
        == files_before
    )
    assert stores.rejected_rows.read().count() == 1


def test_merge_skips_date_without_exports(spark, stores):
    stores.facts.append(facts(spark, [{"job_id": A}]))
    files_before = list_parquet_files(stores.root)
    assert counts(merge_export_date(stores, DAY)) == ("skipped", 0, 0, 0, 1)
    assert list_parquet_files(stores.root) == files_before


def test_reject_report_matches_sql_on_sample_snapshot(spark):
    data_dir = get_data_dir("sf0.01")
    report_df = loading.load_rejects(spark, data_dir)
    expected_sql = f"""
        SELECT file_path, count(*) AS rows_parsed, count(job_id) AS rows_loaded,
            count(*) - count(job_id) AS rows_rejected, min(row_no) FILTER (job_id IS NULL) AS first_error_row,
            CASE WHEN rows_loaded = 0 THEN 'failed' ELSE 'partial' END AS load_status
        FROM export_rows LEFT JOIN ({sql_statements()["conform_by_name"]}) USING (file_path, row_no)
        GROUP BY file_path HAVING rows_rejected > 0
    """
    assert_matches_sql(
        report_df.filter("first_error <> ''").drop("first_error"),
        expected_sql,
        data_dir,
    )


def test_existing_snapshot_rows_use_defaults_after_schema_evolution(spark):
    defaults_df = (
        drift.evolve_table(spark, get_data_dir("sf0.001"))
        .drop("load_seq", "job_id")
        .distinct()
    )
    assert [row.asDict() for row in defaults_df.collect()] == [
        {"rain_1h": 0.0, "snow_1h": None, "unit_system": "metric", "is_backfill": False}
    ]
