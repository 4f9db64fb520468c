from contextlib import nullcontext
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from skytally import schemas
from skytally.plans.drills import (
    expecting_fault,
    make_stop_listener,
    with_failing_exports,
    with_failing_table,
)
from skytally.plans.staging import append_records
from skytally.plans.transfer import (
    TransferReport,
    export_history,
    purge_exported_records,
    requeue_jobs,
    retry_failed_exports,
    transfer,
)
from skytally.sources.files import Folder
from tests.support import (
    assert_rows,
    at,
    list_parquet_files,
    facts,
    make_df,
    get_job_histories,
    job_states,
    make_ledger_rows,
    numbered,
    make_fact_row,
    collect_rows,
)

NOON = at("2024-01-05 12:15")
THREE = at("2024-01-05 15:15")
NEXT_DAY = at("2024-01-06 00:15")
TWICE, MIXED, MISSING, IDLE, RESTAGED = (
    f"2024010{day}_00_place" for day in range(1, 6)
)
# Deliberately corrupted for the tests.
TRUNCATED_JSON = '{"main": '

CLEAN_HISTORIES = {
    TWICE: ["to_export", "to_export", "to_delete", "to_delete", "to_delete", "done"],
    MIXED: ["to_export", "to_delete", "export_failed"],
    MISSING: ["to_export", "export_failed"],
    RESTAGED: ["to_delete", "done"],
}


def stage_records(stores, *records):
    stores.staging.append(make_df(stores.spark, schemas.STAGED_RECORDS, records))


@pytest.fixture
def loaded(spark, stores):
    records = [
        {"job_id": job_id}
        for job_id in (TWICE, TWICE, MIXED, MIXED, IDLE, RESTAGED, RESTAGED, None)
    ]
    records[2]["raw_response"] = TRUNCATED_JSON
    stage_records(
        stores,
        *numbered(records, "seq", processed_at="2024-01-05T00:00:07.999999"),
        {"job_id": TWICE},
    )
    transitions = [
        (job_id, "to_export") for job_id in (TWICE, TWICE, MIXED, MISSING)
    ] + [(RESTAGED, "to_delete", 6)]
    stores.ledger.append(
        make_df(spark, schemas.JOB_LEDGER, make_ledger_rows(*transitions))
    )
    return stores


def assert_transferred_once(stores):
    assert_rows(stores.exports.read().select("job_id"), [(TWICE,)] * 3 + [(MIXED,)])
    assert_rows(stores.staging.read().select("seq"), [(3,), (5,), (7,), (8,)])
    assert job_states(stores) == {
        TWICE: "done",
        MIXED: "export_failed",
        MISSING: "export_failed",
        RESTAGED: "done",
    }


def test_transfer_exports_and_purges_records_idempotently(loaded):
    report = transfer(loaded, NOON)
    assert report == TransferReport(
        records_written=4, files_written=1, failed_jobs=2, deleted_records=5
    )
    assert_transferred_once(loaded)
    assert get_job_histories(loaded) == CLEAN_HISTORIES
    assert_rows(
        loaded.ledger.read().filter("staged_seq IS NOT NULL").select("staged_seq"),
        [(1,), (2,), (4,), (6,)],
    )

    (file,) = list_parquet_files(loaded.exports.path)
    assert file.parent == Path(loaded.exports.path) / "year=2024/month=01/day=05"
    assert pq.read_schema(file).names == schemas.FACT_COLUMNS.names
    assert set(pq.ParquetFile(file).read()["processed_at"].to_pylist()) == {
        "2024-01-05 00:00:07.999",
        None,
    }

    assert transfer(loaded, NOON) == TransferReport(0, 0, 0, 0)
    assert_transferred_once(loaded)


def test_failed_write_requeues_once_and_purges_nothing(loaded):
    with pytest.raises(PySparkException):
        transfer(with_failing_exports(loaded), NOON)
    assert not list_parquet_files(loaded.exports.path)
    assert loaded.staging.read().count() == 9
    assert get_job_histories(loaded)[MISSING] == ["to_export", "to_export"]

    transfer(loaded, NOON)
    assert_transferred_once(loaded)


@pytest.mark.parametrize("broken", ["ledger", "staging"])
def test_failure_after_write_does_not_duplicate_or_orphan_records(loaded, broken):
    with pytest.raises(OSError):
        transfer(with_failing_table(loaded, broken), NOON)
    assert "done" not in job_states(loaded).values()
    transfer(loaded, NOON)
    assert_transferred_once(loaded)


@pytest.mark.parametrize("next_run", [THREE, NEXT_DAY])
@pytest.mark.parametrize("stop_point", ["after_write", "after_log", "after_purge"])
def test_later_run_completes_interrupted_transfer_with_same_result(
    loaded, stop_point, next_run
):
    with expecting_fault():
        transfer(loaded, NOON, make_stop_listener(stop_point))
    assert transfer(loaded, next_run) == TransferReport(
        0, 0, 0, 0, earlier_runs_completed=1
    )
    assert_transferred_once(loaded)
    assert get_job_histories(loaded) == CLEAN_HISTORIES
    assert set(collect_rows(loaded.exports.read(), "day")) == {(5,)}


@pytest.mark.parametrize("lost_step, day", [("write_note", 6), ("move", 5)])
def test_failure_just_before_or_after_commit_exports_exactly_once(
    loaded, monkeypatch, lost_step, day
):
    with monkeypatch.context() as patch, expecting_fault():
        patch.setattr(
            Folder, lost_step, lambda *_: make_stop_listener(lost_step)(lost_step)
        )
        transfer(loaded, NOON)
    assert loaded.exports.read().isEmpty() and loaded.exports.versions().isEmpty()
    transfer(loaded, NEXT_DAY)
    assert_transferred_once(loaded)
    assert set(collect_rows(loaded.exports.read(), "day")) == {(day,)}


@pytest.mark.parametrize("stop_point", [None, "after_write"])
@pytest.mark.parametrize("seqs", [(1, 2), (None, None)])
def test_restaged_identical_record_is_exported_again(spark, stores, seqs, stop_point):
    def stage_and_queue(seq):
        record_df = make_df(
            spark,
            schemas.STAGED_RECORDS,
            [{"job_id": TWICE, "seq": seq, "temperature": 1.0}],
        )
        append_records(stores.staging, record_df)
        requeue_jobs(stores, record_df, "staged", NOON)

    stage_and_queue(seqs[0])
    with expecting_fault() if stop_point else nullcontext():
        transfer(stores, NOON, make_stop_listener(stop_point))
    stage_and_queue(seqs[1])
    assert transfer(stores, THREE) == TransferReport(
        1, 1, 0, 1, earlier_runs_completed=bool(stop_point)
    )
    assert (stores.exports.read().count(), stores.staging.read().count()) == (2, 0)
    assert job_states(stores) == {TWICE: "done"}


def test_later_run_preserves_existing_files_and_exports_corrections(spark, loaded):
    transfer(loaded, NOON)
    files_before = list_parquet_files(loaded.exports.path)
    stage_records(loaded, {"job_id": TWICE, "seq": 20, "temperature": 1.0})
    requeue_jobs(loaded, loaded.staging.read().filter("seq = 20"), "corrected", THREE)
    assert transfer(loaded, THREE) == TransferReport(1, 1, 0, 1)
    assert files_before < list_parquet_files(loaded.exports.path)
    assert loaded.exports.read().count() == 5


def test_completed_ledger_partitions_are_not_rescanned(spark, loaded):
    completed_entries = [
        {"entry_id": 0, "job_id": "20230101_00_place", "job_state": "done"}
    ]
    loaded.ledger.append(make_df(spark, schemas.JOB_LEDGER, completed_entries))
    purge_exported_records(loaded, NOON)
    (file,) = list_parquet_files(Path(loaded.ledger.path) / "slot_date=2023-01-01")
    # Deliberately corrupt the file so that any attempt to read it fails.
    file.write_bytes(bytes(file.stat().st_size))
    assert transfer(loaded, NOON).records_written == 4


def test_failures_are_logged_even_if_nothing_is_exported(spark, stores):
    stores.ledger.append(
        make_df(spark, schemas.JOB_LEDGER, make_ledger_rows((MISSING, "to_export")))
    )
    assert transfer(stores, NOON) == TransferReport(0, 0, 1, 0)
    assert job_states(stores) == {MISSING: "export_failed"}
    assert not Path(stores.exports.path).exists()


def test_purge_preserves_restaged_record(loaded):
    assert [
        purge_exported_records(loaded, NOON),
        purge_exported_records(loaded, NOON),
    ] == [1, 0]
    assert collect_rows(
        loaded.staging.read().filter(f"job_id = '{RESTAGED}'"), "seq"
    ) == [(7,)]
    assert get_job_histories(loaded)[RESTAGED] == ["to_delete", "done"]


def test_retry_requeues_only_failed_jobs_with_records_and_is_idempotent(loaded):
    transfer(loaded, NOON)
    assert_rows(
        retry_failed_exports(loaded, THREE),
        [(MIXED, "conversion failed", 1, 1), (MISSING, "record missing", 1, 0)],
    )
    retry_failed_exports(loaded, THREE)
    histories = get_job_histories(loaded)
    assert histories[MIXED] == ["to_export", "to_delete", "export_failed", "to_export"]
    assert histories[MISSING] == ["to_export", "export_failed"]


def test_export_history_partitions_by_next_run_date_and_is_idempotent(spark, stores):
    processed_times = [at("2024-01-01 21:14:59.999999"), at("2024-01-01 21:15"), None]
    history_df = facts(
        spark, [make_fact_row("a", None, processed_at=time) for time in processed_times]
    )
    for _ in range(2):
        export_history(history_df, stores.exports, NOON)
    assert_rows(stores.exports.read().select("day"), [(1,), (2,), (5,)])
    assert collect_rows(stores.exports.read(date(2024, 1, 2)), "processed_at") == [
        ("2024-01-01 21:15:00.000",)
    ]


def test_expecting_fault_propagates_unexpected_errors():
    with pytest.raises(OSError), expecting_fault():
        raise OSError("made-up disk failure")


def test_expecting_fault_raises_when_no_fault_occurs():
    with pytest.raises(RuntimeError, match="did not occur"), expecting_fault():
        pass
