"""Queries that read and modify the staging table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nvl

from skytally import schemas
from skytally.operators.frames import union_by_name
from skytally.operators.keyed import split_null_keys
from skytally.plans.edits import delete_rows
from skytally.plans.staging import (
    PATCHABLE_FIELDS,
    append_records,
    patch_records,
    upsert_records,
)
from skytally.queries._trial import read_flattened_responses, create_scratch_stores
from skytally.session import scratch_path
from skytally.sources.documents import read_documents, write_documents
from skytally.sources.snapshot import read_snapshot

WET_OR_WINDY = (
    "weather_main IN ('Drizzle', 'Rain', 'Snow', 'Thunderstorm') OR wind_speed >= 10"
)
# Observed before 2024-01-17 00:00 UTC, or with an out-of-range humidity.
OLD_OR_IMPOSSIBLE = "dt < 1705449600 OR humidity > 100"


def scan_staging(
    spark: SparkSession, folder: str, predicate: Column | str = WET_OR_WINDY
) -> DataFrame:
    """Dump staging as JSON documents and read back those that match a predicate."""
    dump_path = scratch_path(spark, "documents")
    write_documents(read_snapshot(spark, folder, "staged_records"), dump_path)
    return read_documents(spark, dump_path, predicate).select(
        "seq",
        "doc_id",
        "job_id",
        "processed_at",
        "weather_main",
        "wind_speed",
        "raw_response",
    )


def require_key(spark: SparkSession, folder: str) -> DataFrame:
    """Label each staged record by whether a keyed write would accept it or quarantine it for a null key."""
    valid_df, null_key_df = split_null_keys(
        read_snapshot(spark, folder, "staged_records"), "job_id"
    )
    return union_by_name(
        df.select("seq", "doc_id", "job_id", lit(outcome).alias("fate"))
        for outcome, df in (("taken", valid_df), ("set_aside", null_key_df))
    )


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append the flattened responses to staging without a key check."""
    staging = create_scratch_stores(spark, folder, "staging").staging
    append_records(staging, read_flattened_responses(spark, folder))
    return staging.read().select(
        "seq", "response_id", "job_id", "worker_id", "dt", "temperature"
    )


def upsert_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the flattened responses into staging by job key, with last-write-wins semantics."""
    stores = create_scratch_stores(spark, folder, "staging")
    staging = stores.staging.with_columns(upsert_action=schemas.STRING)
    upsert_records(
        staging, stores.keyless_records, read_flattened_responses(spark, folder)
    )
    return staging.read().select(
        "job_id",
        nvl("upsert_action", lit("kept")).alias("upsert_action"),
        coalesce("response_id", "seq").alias("source_id"),
        *("location_name", "dt", "weather_main", "temperature", "humidity"),
    )


def patch_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Apply single-field patches to staging, inserting records for unmatched keys."""
    staging = create_scratch_stores(spark, folder, "staging").staging.with_columns(
        was_patched=schemas.BOOLEAN
    )
    patch_records(staging, read_snapshot(spark, folder, "record_patches"))
    patched_df = staging.read().fillna({"was_patched": False})
    return patched_df.select(
        "seq", "job_id", "location_name", *PATCHABLE_FIELDS, "was_patched"
    )


def delete_where(
    spark: SparkSession, folder: str, predicate: Column | str = OLD_OR_IMPOSSIBLE
) -> DataFrame:
    """Delete the staged records that match a predicate and return the remaining records."""
    staging = create_scratch_stores(spark, folder, "staging").staging
    delete_rows(staging, predicate)
    return staging.read().select("seq", "job_id", "dt", "humidity")
