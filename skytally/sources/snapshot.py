"""Snapshots: read-only directories with one ``<table>.parquet`` file or directory per input and stored table."""

from pyspark.sql import DataFrame, SparkSession

from skytally import schemas
from skytally.sources.tables import StoredTable

SNAPSHOT_TABLES = {
    "locations": schemas.LOCATIONS,
    "location_lines": schemas.LOCATION_LINES,
    "api_responses": schemas.API_RESPONSES,
    "staged_records": schemas.STAGED_RECORDS,
    "record_patches": schemas.RECORD_PATCHES,
    "job_ledger": schemas.JOB_LEDGER,
    "export_rows": schemas.EXPORT_ROWS,
    "load_history": schemas.LOAD_HISTORY,
    "observations": schemas.OBSERVATIONS,
    "observation_archive": schemas.OBSERVATION_ARCHIVE,
    "gauge_samples": schemas.GAUGE_SAMPLES,
    "table_columns": schemas.TABLE_COLUMNS,
    "expected_columns": schemas.EXPECTED_COLUMNS,
}


def snapshot_table(
    spark: SparkSession, snapshot_dir: str, table_name: str
) -> StoredTable:
    return StoredTable(
        spark, f"{snapshot_dir}/{table_name}.parquet", SNAPSHOT_TABLES[table_name]
    )


def read_snapshot(spark: SparkSession, snapshot_dir: str, table_name: str) -> DataFrame:
    """Read a table from a snapshot. Unlike ``StoredTable.read``, this fails if the table does not exist."""
    table = snapshot_table(spark, snapshot_dir, table_name)
    return spark.read.schema(table.columns).parquet(table.path)
