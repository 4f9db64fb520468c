"""Load export files into the fact table by appending new files or merging an export date on the job key."""

import dataclasses
import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)
from pyspark.sql.types import StructType

from skytally import schemas
from skytally.functions.times import time_literal
from skytally.operators.frames import union_by_name
from skytally.operators.keyed import get_latest_by_key, replace_by_key
from skytally.operators.ordering import assign_ids
from skytally.operators.sizing import broadcast_if_small
from skytally.plans.edits import append_missing
from skytally.plans.stores import Stores
from skytally.records.conform import get_accepted_rows, rejected
from skytally.reports.loads import files_with_rejects
from skytally.session import materialize, run_concurrently
from skytally.sources.export_files import ExportSource
from skytally.sources.parquet_files import FILES_PER_BATCH
from skytally.sources.tables import StoredTable

log = logging.getLogger(__name__)

# When a job has multiple export rows, a merge keeps the latest by these columns.
MERGE_ORDER = ("processed_at", "file_path", "row_no")

_LOAD_METADATA_COLUMNS = {
    "load_seq",
    "merge_action",
    "merged_by",
    *schemas.FILE_ROW.names,
}


@dataclasses.dataclass(frozen=True)
class LoadReport:
    files_loaded: int
    rows_loaded: int
    rows_rejected: int
    files_with_rejects: DataFrame = dataclasses.field(repr=False)


@dataclasses.dataclass(frozen=True)
class MergeReport:
    status: str
    staged_keys: int
    new_keys: int
    updated_keys: int
    total_keys: int
    files_with_rejects: DataFrame = dataclasses.field(repr=False)


def get_source_schema(facts: StoredTable) -> StructType:
    """Return the fact table's declared schema without the load metadata columns."""
    return StructType(
        [field for field in facts.columns if field.name not in _LOAD_METADATA_COLUMNS]
    )


def find_unloaded_versions(
    source: ExportSource, history: DataFrame, export_date: date | None = None
) -> DataFrame:
    """Return the file versions missing from the load history. A modified file counts as a new version."""
    loaded = history.select(*schemas.FILE_VERSION.names).distinct()
    return source.versions(export_date).join(
        loaded, schemas.FILE_VERSION.names, "left_anti"
    )


def get_max_load_seq(stores: Stores) -> int:
    """Return the highest ``load_seq`` in use or reserved for a file whose append has started."""
    return max(stores.facts.highest("load_seq"), stores.load_starts.highest("last_seq"))


def with_load_seq(stores: Stores, rows: DataFrame) -> DataFrame:
    """Assign ``load_seq`` values above the current maximum. Expects one row per job."""
    return assign_ids(rows, "load_seq", get_max_load_seq(stores), ["job_id"])


def quarantine_rejected_rows(quarantine_table: StoredTable, judged: DataFrame) -> int:
    """Store each rejected row once, with its file, row number and reason. Returns the number rejected."""
    return sum(
        append_missing(
            quarantine_table, rejected(judged), schemas.FILE_ROW.names
        ).values()
    )


def store_judged(stores: Stores, judged: DataFrame) -> tuple[int, int]:
    """Idempotently append accepted rows to the fact table and quarantine rejected rows."""
    rows_loaded, rows_rejected = run_concurrently(
        stores.spark,
        lambda: _append_in_order(stores, get_accepted_rows(judged)),
        lambda: quarantine_rejected_rows(stores.rejected_rows, judged),
    )
    return rows_loaded, rows_rejected


def _append_in_order(stores: Stores, rows: DataFrame) -> int:
    """Append a batch of files, assigning ``load_seq`` by file path and row number. Returns the input row count.

    Each file's sequence range is reserved before any row is written, so a restart assigns the same values.
    Only batches containing a previously started file need to be deduplicated against existing rows.
    """
    version_cols = schemas.FILE_VERSION.names
    file_stats = rows.groupBy(*version_cols).agg(
        F.max("row_no").alias("last_row"), count("*").alias("rows")
    )
    reservations = get_latest_by_key(
        stores.load_starts.read(), version_cols, ["last_seq"]
    )
    # A stream may deliver a file in parts, and a later part can exceed the reserved range.
    needs_range = col("last_seq").isNull() | (
        col("base_seq") + col("last_row") > col("last_seq")
    )
    # This unpartitioned window only processes one row per file in the batch.
    end_offset = F.sum(when(needs_range, col("last_row"))).over(
        Window.orderBy("file_path", "modified_at", "file_size")
    )
    base_seq = when(
        needs_range, end_offset - col("last_row") + get_max_load_seq(stores)
    ).otherwise(col("base_seq"))
    files = materialize(
        file_stats.join(reservations, version_cols, "left").withColumns(
            {
                "was_begun": col("last_seq").isNotNull(),
                "is_new": needs_range,
                "base_seq": base_seq,
            }
        )
    )
    row_count, any_started = files.agg(F.sum("rows"), bool_or("was_begun")).first()
    if row_count:
        stores.load_starts.append(
            files.filter("is_new").withColumn(
                "last_seq", col("base_seq") + col("last_row")
            )
        )
        numbered = rows.join(
            broadcast_if_small(files.select(*version_cols, "base_seq")), version_cols
        )
        numbered = numbered.withColumn("load_seq", col("base_seq") + col("row_no"))
        if any_started:
            append_missing(stores.facts, numbered, schemas.FILE_ROW.names)
        else:
            stores.facts.append(numbered)
    return row_count or 0


def load_new_files(
    stores: Stores,
    load_time: datetime,
    export_date: date | None = None,
    source: ExportSource | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> LoadReport:
    """Append all file versions not yet loaded, in path order, without deduplicating on the job key.

    Without an ``export_date``, late-arriving files for any date are included. Files are processed in batches. Each
    batch's load history is written last, so the next run completes an interrupted load.
    """
    source = source or stores.exports
    stores.facts.ensure()
    batch_counts, reject_reports = [], []
    while not batch_counts or batch_counts[-1][0] == files_per_batch:
        unloaded = find_unloaded_versions(
            source, stores.load_history.read(), export_date
        )
        versions = materialize(
            unloaded.orderBy("file_path", "modified_at", "file_size").limit(
                files_per_batch
            )
        )
        validated = source.rows(get_source_schema(stores.facts), export_date, versions)
        batch_counts.append((versions.count(), *store_judged(stores, validated)))
        reject_reports.append(files_with_rejects(validated))
        if batch_counts[-1][0]:
            stores.load_history.append(
                versions.withColumn("loaded_at", time_literal(load_time))
            )
    report = LoadReport(*map(sum, zip(*batch_counts)), union_by_name(reject_reports))
    log.info("%s", report)
    return report


def get_rows_loaded_since(stores: Stores, load_time: datetime) -> DataFrame:
    """Return the fact rows from files loaded at or after ``load_time``."""
    versions = stores.load_history.read().filter(
        col("loaded_at") >= time_literal(load_time)
    )
    min_mtime = versions.agg(F.min("modified_at")).first()[0] or datetime.max
    # The lower bound on modification time prunes partitions, and files within them, written only by earlier loads.
    max_mtime_by_date = stores.facts.digest(
        "newest_file", F.max("modified_at").cast("string")
    )
    slot_dates = [
        day
        for day, mtime in max_mtime_by_date.items()
        if datetime.fromisoformat(mtime) >= min_mtime
    ]
    recent_rows = stores.facts.read(slot_dates).filter(
        col("modified_at") >= time_literal(min_mtime)
    )
    return recent_rows.join(versions, schemas.FILE_VERSION.names, "left_semi")


def deduplicate_for_merge(judged: DataFrame) -> DataFrame:
    """Return the latest accepted row for each job according to ``MERGE_ORDER``."""
    return get_latest_by_key(get_accepted_rows(judged), ["job_id"], MERGE_ORDER)


def merge_export_date(
    stores: Stores, export_date: date, source: ExportSource | None = None
) -> MergeReport:
    """Merge one export date's files on the job key, including files that were already loaded.

    Each job's latest export row replaces all its fact rows, nulls included, or is inserted. Only the affected
    slot date partitions are rewritten. The action is recorded in ``merge_action`` if the table declares it.
    """
    facts = stores.facts
    facts.ensure()
    validated = (source or stores.exports).rows(get_source_schema(facts), export_date)
    (staged_keys, new_keys), _ = run_concurrently(
        stores.spark,
        lambda: _upsert_facts(stores, validated),
        lambda: quarantine_rejected_rows(stores.rejected_rows, validated),
    )
    # Each key belongs to exactly one slot date, so per-partition distinct counts can be summed.
    total_keys = sum(facts.digest("keys", count_distinct("job_id")).values())
    status = "success" if staged_keys else "skipped"
    report = MergeReport(
        status,
        staged_keys,
        new_keys,
        staged_keys - new_keys,
        total_keys,
        files_with_rejects(validated),
    )
    log.info("%s", report)
    return report


def _upsert_facts(stores: Stores, judged: DataFrame) -> tuple[int, int]:
    """Upsert the latest accepted row for each job and return the upserted and newly inserted row counts."""
    facts = stores.facts
    slot_dates = facts.partition_sizes(get_accepted_rows(judged))
    if not slot_dates:
        return 0, 0
    existing = facts.read_to_change(slot_dates)
    existing_keys = existing.select(
        "job_id", lit("updated").alias("merge_action")
    ).distinct()
    incoming = (
        deduplicate_for_merge(judged)
        .join(existing_keys, "job_id", "left")
        .fillna({"merge_action": "inserted"})
    )
    upserts = materialize(with_load_seq(stores, incoming))
    facts.replace(replace_by_key(existing, upserts, "job_id"))
    return tuple(
        upserts.agg(count("*"), count_if(col("merge_action") == "inserted")).first()
    )
