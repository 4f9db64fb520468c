"""Data quality checks and repairs for the fact table."""

from pyspark.sql import DataFrame, SparkSession

from skytally import schemas
from skytally.plans.stores import Stores
from skytally.plans.upkeep import check_quality, deduplicate_facts, repair_columns
from skytally.queries._trial import read_validated_exports, observations
from skytally.records.conform import get_accepted_rows
from skytally.records.responses import REPAIRABLE_COLUMNS
from skytally.reports.quality import compute_freshness, find_missing_slots, trace_jobs
from skytally.session import scratch_path
from skytally.sources.snapshot import read_snapshot, snapshot_table


def dedupe_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a deduplicated fact table, keeping the latest row per job."""
    deduplicated_table = Stores.scratch(spark).facts.with_columns(copies=schemas.BIGINT)
    deduplicate_facts(
        snapshot_table(spark, folder, "observations"), into=deduplicated_table
    )
    return deduplicated_table.read().select(
        "job_id",
        "load_seq",
        "location_name",
        "processed_at",
        "api_timestamp",
        "weather_main",
        "temperature",
        "copies",
    )


def repair_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the fact table with missing values backfilled from the raw responses."""
    repaired_table = Stores.scratch(spark).facts.with_columns(
        repaired_fields=schemas.INT
    )
    repair_columns(snapshot_table(spark, folder, "observations"), into=repaired_table)
    return repaired_table.read().select(
        "load_seq", *REPAIRABLE_COLUMNS, "repaired_fields"
    )


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the data quality checks and count failures per day and rule."""
    return check_quality(
        observations(spark, folder), scratch_path(spark, "failed_rows")
    )


def collection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranges of consecutive hours missing from each location's history."""
    return find_missing_slots(observations(spark, folder))


def reading_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the age of readings at fetch time and how often stale readings repeat, per location."""
    return compute_freshness(observations(spark, folder))


def reconcile_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile jobs across the ledger, staging, export files and fact table to find missing records."""
    return trace_jobs(
        read_snapshot(spark, folder, "job_ledger"),
        read_snapshot(spark, folder, "staged_records"),
        get_accepted_rows(read_validated_exports(spark, folder)),
        observations(spark, folder),
    )
