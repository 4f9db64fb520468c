from pathlib import Path

import pytest
from pyspark.sql.functions import col

from skytally import schemas
from skytally.plans.staging import append_records, patch_records, upsert_records
from skytally.plans.stores import STAGING_SCHEMA
from skytally.sources.documents import read_documents, write_documents
from tests.support import (
    assert_rows,
    at,
    list_parquet_files,
    make_df,
    numbered,
    collect_rows,
)

A = "20240116_00_a"
B = "20240117_00_b"
C = "20240118_00_c"
INCOMING_SCHEMA = schemas.schema(schemas.FACT_COLUMNS, response_id=schemas.BIGINT)
RECORDS = numbered(
    [
        {"job_id": A, "temperature": 1.0, "wind_speed": 5.0, "city_id": 7},
        {"job_id": A, "temperature": 2.0, "city_id": 7},
        {
            "job_id": B,
            "temperature": 3.0,
            "city_id": 8,
            "raw_response": '{"cut\n"ä',
            "base": "",
        },
        {"job_id": None, "temperature": 4.0},
    ],
    "seq",
    doc_id="doc",
)


@pytest.fixture
def staging(spark, stores):
    stores.staging.append(make_df(spark, STAGING_SCHEMA, RECORDS))
    return stores.staging


def make_patches_df(spark, *patches):
    rows = (
        dict(zip(("job_id", "field_name", "new_value"), patch)) for patch in patches
    )
    return make_df(spark, schemas.RECORD_PATCHES, numbered(rows, "patch_id"))


def test_documents_round_trip(spark, tmp_path):
    records_df = make_df(spark, schemas.STAGED_RECORDS, RECORDS)
    write_documents(records_df, str(tmp_path / "dump"))
    assert_rows(read_documents(spark, str(tmp_path / "dump")), records_df)
    assert collect_rows(
        read_documents(spark, str(tmp_path / "dump"), col("wind_speed") > 1), "seq"
    ) == [(1,)]


def test_empty_batch_writes_nothing(spark, stores):
    append_records(stores.staging, make_df(spark, INCOMING_SCHEMA, []))
    assert not Path(stores.staging.path).exists()


def test_upsert_keeps_latest_record_with_nulls_and_quarantines_null_keys(
    spark, stores, staging
):
    incoming = [
        {"job_id": B, "processed_at": at("2024-01-17 10:00:00.5"), "temperature": None},
        {"job_id": B, "processed_at": at("2024-01-17 10:00:00"), "temperature": 9.0},
        {"job_id": None, "temperature": 5.0},
    ]
    for _ in range(2):
        upsert_records(
            staging,
            stores.keyless_records,
            make_df(spark, INCOMING_SCHEMA, numbered(incoming, "response_id")),
        )
        assert_rows(
            staging.read().select("job_id", "temperature", "city_id"),
            [(A, 2.0, 7), (B, None, None)],
        )
        assert_rows(
            stores.keyless_records.read().select("temperature"), [(4.0,), (5.0,)]
        )


def test_upsert_skips_deduplicated_partitions_without_incoming_records(
    spark, stores, staging
):
    unaffected_files = list_parquet_files(Path(staging.path) / "slot_date=2024-01-17")
    upsert_records(
        staging,
        stores.keyless_records,
        make_df(spark, INCOMING_SCHEMA, [{"job_id": C}]),
    )
    assert_rows(staging.read().select("job_id", "seq"), [(A, 2), (B, 3), (C, None)])
    assert (
        list_parquet_files(Path(staging.path) / "slot_date=2024-01-17")
        == unaffected_files
    )


def test_upsert_on_custom_key_can_move_record_between_partitions(
    spark, stores, staging
):
    upsert_records(
        staging,
        stores.keyless_records,
        make_df(spark, INCOMING_SCHEMA, [{"job_id": C, "city_id": 7}]),
        "city_id",
    )
    assert_rows(staging.read().select("city_id", "job_id"), [(7, C), (8, B)])


@pytest.mark.parametrize("insert_unknown", [True, False])
def test_patches_write_nulls_and_preserve_other_fields(spark, staging, insert_unknown):
    patches_df = make_patches_df(
        spark, (A, "temperature", 8.0), (A, "temperature", None), (C, "wind_speed", 6.0)
    )
    expected = [
        (1, None, 5.0, 7),
        (2, 2.0, None, 7),
        (3, 3.0, None, 8),
        (4, 4.0, None, None),
    ]
    expected += [(None, None, 6.0, None)] * insert_unknown
    for _ in range(2):
        patch_records(staging, patches_df, insert_unknown)
        assert_rows(
            staging.read().select("seq", "temperature", "wind_speed", "city_id"),
            expected,
        )


def test_empty_patch_batch_rewrites_no_files(spark, staging):
    files_before = list_parquet_files(staging.path)
    patch_records(staging, make_patches_df(spark))
    assert list_parquet_files(staging.path) == files_before
