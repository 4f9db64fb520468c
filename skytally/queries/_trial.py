"""Shared query helpers: default snapshot timestamps and scratch copies of the snapshot's stores."""

import functools
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.frames import spread
from skytally.plans.stores import Stores
from skytally.records.conform import conform_json
from skytally.records.jobs import SlotRange
from skytally.records.responses import flatten_responses
from skytally.session import run_concurrently
from skytally.sources.export_files import ExportDump
from skytally.sources.snapshot import read_snapshot

SNAPSHOT_TIME = datetime(2024, 1, 17, 12, 0)
SAMPLE_TIME = datetime(2024, 1, 17, 12, 0, 30)
TRANSFER_TIME = datetime(2024, 1, 17, 12, 15)
NEXT_DAY_TRANSFER_TIME = datetime(2024, 1, 18, 0, 15)
DASHBOARD_TIME = datetime(2024, 1, 17, 12, 20)
LOAD_TIME = datetime(2024, 1, 17, 12, 30)
REPORT_DAY = date(2024, 1, 15)
MERGE_DATE = date(2024, 1, 16)
TRAINING_CUTOFF = datetime(2024, 1, 13)
# The hourly slots covered by the recorded responses, and the first transfer time after they have all arrived.
RECORDED_SLOTS = SlotRange(datetime(2024, 1, 17, 0), datetime(2024, 1, 18, 23))
CATCH_UP_TIME = datetime(2024, 1, 19, 12, 15)

_SNAPSHOT_NAMES = {
    "ledger": "job_ledger",
    "staging": "staged_records",
    "facts": "observations",
    "load_history": "load_history",
    "metrics": "gauge_samples",
}


def create_scratch_stores(
    spark: SparkSession, folder: str, *store_names: str
) -> Stores:
    """Create scratch stores, seeding those in ``store_names`` from the snapshot."""
    stores = Stores.scratch(spark)

    def seed_store(name: str) -> None:
        getattr(stores, name).append(
            read_snapshot(spark, folder, _SNAPSHOT_NAMES[name])
        )

    run_concurrently(
        spark, *(functools.partial(seed_store, name) for name in store_names)
    )
    return stores


def with_lineage(facts: DataFrame, *columns: str) -> DataFrame:
    """Select each row's lineage (snapshot ``load_seq``, or source file and row number), followed by ``columns``."""
    return facts.selectExpr(
        "IF(file_path IS NULL, load_seq, NULL) AS load_seq",
        "file_path",
        "row_no",
        *columns
    )


def observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_snapshot(spark, folder, "observations")


def read_export_dump(spark: SparkSession, folder: str) -> ExportDump:
    return ExportDump(read_snapshot(spark, folder, "export_rows"))


def read_validated_exports(spark: SparkSession, folder: str) -> DataFrame:
    return conform_json(spread(read_snapshot(spark, folder, "export_rows")))


def read_flattened_responses(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_responses(read_snapshot(spark, folder, "api_responses"))
