"""Storage layout for a deployment's tables and files."""

import dataclasses
import uuid
from typing import Self

from pyspark.sql import SparkSession

from skytally import schemas
from skytally.functions.times import plausible_date, utc_date
from skytally.records.conform import REJECTED_ROWS
from skytally.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, TIME
from skytally.session import scratch_path
from skytally.sources.catalog import CatalogTable
from skytally.sources.export_files import ExportFolder, parse_export_date
from skytally.sources.tables import BY_SLOT_DATE, Partitioning, StoredTable

FACT_TABLE = "weather.observations"

BY_WEATHER_DATE = Partitioning("weather_date")
BY_EXPORT_DATE = Partitioning(
    "export_date", derive=lambda: plausible_date(parse_export_date())
)
BY_SAMPLE_DATE = Partitioning("sample_date", derive=lambda: utc_date("ts"))

# ``queued_as`` is the ID of the ledger entry that queued the fetch.
FETCHES_SCHEMA = schemas.schema(
    queued_as=BIGINT,
    run_id=STRING,
    job_id=STRING,
    location_name=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    succeeded=BOOLEAN,
    attempts=INT,
    response_id=BIGINT,
    worker_id=BIGINT,
    received_at=TIME,
    http_status=INT,
    body=STRING,
    error_text=STRING,
)
# ``write_id`` identifies the write that staged a record. It is used to version records that have no ``seq``.
STAGING_SCHEMA = schemas.schema(
    schemas.STAGED_RECORDS, response_id=BIGINT, write_id=STRING
)
# Each row records its source file and row number so a restarted load can detect rows already loaded.
# ``merged_by`` identifies the stream that merged the row, if any.
FACTS_SCHEMA = schemas.schema(schemas.OBSERVATIONS, schemas.FILE_ROW, merged_by=STRING)
# Tracks files whose append has started. A row's ``load_seq`` is its file's ``base_seq`` plus its row number.
LOAD_STARTS_SCHEMA = schemas.schema(
    schemas.FILE_VERSION, base_seq=BIGINT, last_seq=BIGINT
)
# ``taken_by`` identifies the pipeline step that took the sample.
METRICS_SCHEMA = schemas.schema(schemas.GAUGE_SAMPLES, taken_by=STRING)


@dataclasses.dataclass(frozen=True)
class Stores:
    """Tables and folders used to pass data between pipeline stages. Each location can be overridden."""

    spark: SparkSession
    root: str
    ledger: StoredTable
    fetches: StoredTable
    staging: StoredTable
    keyless_records: StoredTable
    unusable_responses: StoredTable
    exports: ExportFolder
    facts: CatalogTable
    load_starts: StoredTable
    load_history: StoredTable
    rejected_rows: StoredTable
    summary: StoredTable
    metrics: StoredTable

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, fact_table: str = FACT_TABLE
    ) -> Self:
        """Return stores with the default layout: one folder per store under ``root``."""
        return cls(
            spark=spark,
            root=root,
            ledger=StoredTable(
                spark, f"{root}/ledger", schemas.JOB_LEDGER, BY_SLOT_DATE
            ),
            fetches=StoredTable(spark, f"{root}/fetches", FETCHES_SCHEMA, BY_SLOT_DATE),
            staging=StoredTable(spark, f"{root}/staging", STAGING_SCHEMA, BY_SLOT_DATE),
            keyless_records=StoredTable(
                spark, f"{root}/keyless_records", STAGING_SCHEMA
            ),
            unusable_responses=StoredTable(
                spark, f"{root}/unusable_responses", schemas.API_RESPONSES, BY_SLOT_DATE
            ),
            exports=ExportFolder(spark, f"{root}/exports"),
            facts=CatalogTable(
                spark,
                f"{root}/observations",
                FACTS_SCHEMA,
                BY_SLOT_DATE,
                name=fact_table,
            ),
            load_starts=StoredTable(spark, f"{root}/load_starts", LOAD_STARTS_SCHEMA),
            load_history=StoredTable(
                spark, f"{root}/load_history", schemas.LOAD_HISTORY
            ),
            rejected_rows=StoredTable(
                spark, f"{root}/rejected_rows", REJECTED_ROWS, BY_EXPORT_DATE
            ),
            summary=StoredTable(
                spark, f"{root}/daily_summary", schemas.DAILY_SUMMARY, BY_WEATHER_DATE
            ),
            metrics=StoredTable(
                spark, f"{root}/metrics", METRICS_SCHEMA, BY_SAMPLE_DATE
            ),
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return empty stores in the shared scratch folder for a trial run."""
        return cls.under(
            spark,
            scratch_path(spark, "stores"),
            f"skytally_scratch.facts_{uuid.uuid4().hex}",
        )
