"""Append, upsert and patch records in the staging table. Use ``edits.delete_rows`` for deletes."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    lower,
    lpad,
    when,
    xxhash64,
)

from skytally.operators.frames import align_to_schema
from skytally.operators.keyed import apply_field_patches, split_null_keys, upsert
from skytally.plans.stores import STAGING_SCHEMA
from skytally.session import materialize
from skytally.sources.tables import StoredTable

PATCHABLE_FIELDS = ("temperature", "wind_speed", "wind_gust")


def to_staging_schema(records: DataFrame) -> DataFrame:
    """Align records to the staging schema by column name, with timestamps as strings."""
    return align_to_schema(records, STAGING_SCHEMA)


def with_version_columns(records: DataFrame, seq_col: str) -> DataFrame:
    """Derive ``seq`` and ``doc_id`` for new records from a unique, monotonically increasing column."""
    return records.withColumns(
        {"seq": col(seq_col), "doc_id": lower(lpad(F.hex(seq_col), 24, "0"))}
    )


def write_order() -> list[Column]:
    """Return the sort columns that order staged records with the same key from earliest to latest write."""
    return [col("processed_at").try_cast("timestamp_ntz"), col("response_id")]


def record_version() -> Column:
    """Return a staged record's version: its ``seq``, falling back to a hash of its write ID and response."""
    return coalesce("seq", xxhash64("write_id", "response_id", "raw_response"))


def append_records(staging: StoredTable, records: DataFrame) -> None:
    """Append records without checking for duplicate keys. An empty batch is a no-op."""
    if not records.isEmpty():
        staging.append(records.withColumn("write_id", _new_write_id()))


def upsert_records(
    staging: StoredTable,
    null_key_table: StoredTable,
    records: DataFrame,
    key: str = "job_id",
) -> None:
    """Upsert records by ``key``, leaving the table with one row per key.

    The latest incoming record replaces all staged rows with its key, nulls included. Existing and incoming records
    with a null key are moved to ``null_key_table``. For the job key, only partitions with incoming records, duplicate
    keys or null keys are rewritten. Rewritten rows record the action in ``upsert_action`` if the table declares it.
    """
    records = materialize(
        to_staging_schema(records.withColumn("write_id", _new_write_id()))
    )
    staging.mend()
    if key == "job_id":
        surplus_counts = staging.digest(
            "surplus_rows", F.count("*") - count_distinct(key)
        )
        partitions = {
            *staging.partition_sizes(records),
            *(day for day, count in surplus_counts.items() if count),
        }
    else:
        partitions = staging.partitions()
    existing, existing_null_keys = split_null_keys(
        to_staging_schema(staging.read(partitions)), key
    )
    incoming, incoming_null_keys = split_null_keys(records, key)
    null_key_table.append(
        existing_null_keys.union(incoming_null_keys)
        .drop("write_id")
        .exceptAll(null_key_table.read().drop("write_id"))
    )
    staging.replace(
        upsert(
            existing, incoming, key, stored_order=["seq"], incoming_order=write_order()
        ),
        partitions,
    )


def patch_records(
    staging: StoredTable,
    patches: DataFrame,
    insert_unknown: bool = True,
    fields: Sequence[str] = PATCHABLE_FIELDS,
) -> None:
    """Apply single-field patches by job key. By default, insert a record for each unmatched key.

    Patched rows are flagged in ``was_patched`` if the table declares it.
    """
    partitions = staging.partition_sizes(patches.filter(col("job_id").isNotNull()))
    if partitions:
        patched = apply_field_patches(
            staging.read_to_change(partitions),
            patches,
            fields,
            insert_unknown=insert_unknown,
        )
        write_id = when(col("was_patched"), _new_write_id()).otherwise(col("write_id"))
        staging.replace(patched.withColumn("write_id", write_id))


def _new_write_id() -> Column:
    return lit(uuid.uuid4().hex)
