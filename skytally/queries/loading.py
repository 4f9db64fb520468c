"""Queries that load export files into the fact table."""

import dataclasses
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from skytally import schemas
from skytally.operators.keyed import replace_by_key
from skytally.plans.drills import expecting_fault, with_failing_table
from skytally.plans.loading import (
    load_new_files,
    merge_export_date,
    deduplicate_for_merge,
    quarantine_rejected_rows,
    find_unloaded_versions,
)
from skytally.plans.stores import Stores
from skytally.plans.transfer import export_history
from skytally.queries._trial import (
    LOAD_TIME,
    MERGE_DATE,
    TRANSFER_TIME,
    read_export_dump,
    read_validated_exports,
    observations,
    create_scratch_stores,
    with_lineage,
)
from skytally.records.conform import get_accepted_rows
from skytally.reports.loads import (
    compute_catch_up_counts,
    get_file_statuses,
    files_with_rejects,
)
from skytally.sources.snapshot import read_snapshot

_FLAT_COLUMN_NAMES = schemas.FLAT_COLUMNS.names


def _validate_and_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    validated_df = read_export_dump(spark, folder).rows(schemas.FACT_COLUMNS)
    quarantine_rejected_rows(Stores.scratch(spark).rejected_rows, validated_df)
    return validated_df


def scan_day_partition(
    spark: SparkSession, folder: str, export_date: date = MERGE_DATE
) -> DataFrame:
    """Export the history and read back one date partition without listing the others."""
    exports = Stores.scratch(spark).exports
    export_history(observations(spark, folder), exports, TRANSFER_TIME)
    return exports.read(export_date).select(
        "job_id", "processed_at", "temperature", "year", "month", "day"
    )


def conform_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Conform export rows to the fact table schema, quarantining invalid rows."""
    return get_accepted_rows(_validate_and_quarantine(spark, folder)).select(
        "file_path", "row_no", *_FLAT_COLUMN_NAMES
    )


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export files that contain rejected rows."""
    return files_with_rejects(_validate_and_quarantine(spark, folder))


def file_load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of each export file: loaded, modified since loading or never loaded."""
    return get_file_statuses(
        read_snapshot(spark, folder, "export_rows"),
        read_snapshot(spark, folder, "load_history"),
    )


def load_incremental(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Append the files that have not been loaded yet and return the full fact table."""
    stores = create_scratch_stores(spark, folder, "facts", "load_history")
    load_new_files(stores, load_time, source=read_export_dump(spark, folder))
    return with_lineage(stores.facts.read(), *_FLAT_COLUMN_NAMES)


def resume_interrupted_load(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Simulate a load failing before it writes its history, rerun it and count the rows added per file version."""
    stores = create_scratch_stores(spark, folder, "facts", "load_history")
    source = read_export_dump(spark, folder)
    if not find_unloaded_versions(source, stores.load_history.read()).isEmpty():
        with expecting_fault():
            load_new_files(
                with_failing_table(stores, "load_history"), load_time, source=source
            )
    load_new_files(stores, load_time, source=source)

    join_keys = schemas.FILE_VERSION.names
    new_history_df = stores.load_history.read().exceptAll(
        read_snapshot(spark, folder, "load_history")
    )
    counts_df = source.versions()
    for name, df in (
        ("appended_rows", stores.facts.read()),
        ("history_added", new_history_df),
    ):
        counts_df = counts_df.join(
            df.groupBy(*join_keys).agg(count("*").alias(name)), join_keys, "left"
        ).fillna({name: 0})
    return counts_df


def load_merge_input(
    spark: SparkSession, folder: str, export_date: date = MERGE_DATE
) -> DataFrame:
    """Return the merge source for one export date, deduplicated to one row per job."""
    validated_df = read_export_dump(spark, folder).rows(
        schemas.FACT_COLUMNS, export_date
    )
    return deduplicate_for_merge(validated_df).select(
        "file_path", "row_no", *_FLAT_COLUMN_NAMES
    )


def merge_upsert(
    spark: SparkSession, folder: str, export_date: date = MERGE_DATE
) -> DataFrame:
    """Preview the result of merging one export date into the fact table, without writing it."""
    updates_df = load_merge_input(spark, folder, export_date)
    return replace_by_key(observations(spark, folder), updates_df, "job_id").select(
        "load_seq", "file_path", "row_no", *_FLAT_COLUMN_NAMES
    )


def load_merge_upsert(
    spark: SparkSession, folder: str, export_date: date = MERGE_DATE
) -> DataFrame:
    """Merge one export date on the job key and return the full fact table with each row's merge action."""
    stores = create_scratch_stores(spark, folder, "facts")
    stores = dataclasses.replace(
        stores, facts=stores.facts.with_columns(merge_action=schemas.STRING)
    )
    merge_export_date(stores, export_date, read_export_dump(spark, folder))
    return (
        stores.facts.read()
        .select(*_FLAT_COLUMN_NAMES, "merge_action")
        .fillna({"merge_action": "kept"})
    )


def merge_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged, new, updated and total keys for a catch-up run that merges each export date in order."""
    return compute_catch_up_counts(
        read_validated_exports(spark, folder), observations(spark, folder)
    )
