"""Read Parquet files whose schemas are not known in advance and may differ between files.

Footers are read on the executors, and files with the same schema are scanned together. Files matching the export
schema take a fast path. The rest are normalized to a common format so they can share a single conversion.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally import schemas
from skytally.functions.times import instant_to_utc
from skytally.operators.frames import align_to_schema, empty, spread, union_by_name
from skytally.records.conform import (
    columns_to_cells,
    conform_cells,
    conform_exported,
    build_validated_schema,
)
from skytally.session import materialize, run_concurrently, scratch_path

# Maximum number of file paths processed per batch.
FILES_PER_BATCH = 10_000

LISTING_SCHEMA = schemas.schema(schemas.FILE_VERSION, path=schemas.STRING)

_SCANS_PER_JOB = 64

# Spark error substrings for files that are not valid Parquet or use unsupported types, such as nanosecond timestamps.
_UNREADABLE_ERROR_MARKERS = (
    "[PARQUET_TYPE_",
    "CANNOT_READ_FILE_FOOTER",
    "[COLUMN_ALREADY_EXISTS",
)


def listing_columns() -> list[Column]:
    """Return the ``LISTING_SCHEMA`` columns for a ``binaryFile`` scan. Selecting them does not open any files."""
    return [*_file_version_columns(), col("path")]


def validate_files(
    files_df: DataFrame, target: StructType, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Materialize the rows of all listed files, each conformed to ``target`` or marked as rejected.

    A file that cannot be read as Parquet produces a single rejected row.
    """
    spark = files_df.sparkSession
    fingerprints_df = spread(files_df.select("file_path", "path")).mapInArrow(
        _fingerprint_file_schemas, "path string, layout string"
    )
    file_iter = materialize(fingerprints_df).toLocalIterator()
    batch_dfs = []
    while batch := list(islice(file_iter, files_per_batch)):
        groups = defaultdict(list)
        for path, fingerprint in batch:
            groups[fingerprint].append(_escape_glob(path))
        batch_dfs.append(
            materialize(union_by_name(_validate_file_groups(spark, groups, target)))
        )
    return (
        union_by_name(batch_dfs)
        if batch_dfs
        else empty(spark, build_validated_schema(target))
    )


def _validate_file_groups(
    spark: SparkSession, groups: dict[str, list[str]], target: StructType
) -> Iterator[DataFrame]:
    unreadable_paths: list[str] = []
    if export_paths := groups.pop(
        _hash_schema(to_arrow_schema(schemas.EXPORT_FILE)), None
    ):
        export_df = spark.read.schema(schemas.EXPORT_FILE).parquet(
            *export_paths, recursiveFileLookup=True
        )
        yield conform_exported(export_df, _file_row_columns(), target)

    # Column names in a file may differ only by case, which requires a separate case-sensitive session.
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")

    group_iter = iter(groups.values())
    scratch_paths = []
    while batch := list(islice(group_iter, _SCANS_PER_JOB)):
        cell_dfs = run_concurrently(
            spark,
            *(
                partial(_scan_cells, case_sensitive_spark, paths, target)
                for paths in batch
            ),
        )
        unreadable_paths += [
            path for paths, df in zip(batch, cell_dfs) if df is None for path in paths
        ]
        if readable_dfs := [df for df in cell_dfs if df is not None]:
            scratch_paths.append(scratch_path(spark, "cells"))
            union_by_name(readable_dfs).write.parquet(scratch_paths[-1])
    if scratch_paths:
        yield conform_cells(spark.read.parquet(*scratch_paths), target)
    if unreadable_paths:
        reject_cols = [
            lit(1).alias("row_no"),
            lit("file is not readable as Parquet").alias("reject_reason"),
        ]
        files_df = spark.read.load(
            unreadable_paths, "binaryFile", recursiveFileLookup=True
        )
        yield align_to_schema(
            files_df.select(*_file_version_columns(), *reject_cols),
            build_validated_schema(target),
        )


def _scan_cells(
    spark: SparkSession, paths: list[str], target: StructType
) -> DataFrame | None:
    """Read files with the same schema as cells. Return ``None`` if they are unreadable or have no columns."""
    try:
        df = spark.read.parquet(*paths, recursiveFileLookup=True)
    except (PySparkException, Py4JJavaError) as error:
        if not any(marker in str(error) for marker in _UNREADABLE_ERROR_MARKERS):
            raise
        return None
    return columns_to_cells(df, _file_row_columns(), target) if df.columns else None


def _fingerprint_file_schemas(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            _read_schema_fingerprint(uri) for uri in batch["file_path"].to_pylist()
        ]
        yield pa.record_batch(
            {"path": batch["path"], "layout": pa.array(fingerprints, pa.string())}
        )


def _read_schema_fingerprint(uri: str) -> str:
    """Return a hash of the schema in a file's footer.

    If Arrow cannot access or parse the footer, return the URI so the file gets its own group. Spark then decides
    whether it is readable, so a transient outage fails the load instead of rejecting the file.
    """
    try:
        file_system, path = FileSystem.from_uri(uri)
        return _hash_schema(pq.read_schema(path, filesystem=file_system))
    except (pa.ArrowException, OSError):
        return uri


def _hash_schema(schema: pa.Schema) -> str:
    return hashlib.sha256(
        repr(sorted((field.name, str(field.type)) for field in schema)).encode()
    ).hexdigest()


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark treats the path literally."""
    return path.translate({ord(char): f"\\{char}" for char in "\\*?[]{}"})


def _file_version_columns() -> list[Column]:
    return [
        col("_metadata.file_path"),
        col("_metadata.file_size"),
        instant_to_utc("_metadata.file_modification_time").alias("modified_at"),
    ]


def _file_row_columns() -> list[Column]:
    return [
        *_file_version_columns(),
        (col("_metadata.row_index") + 1).cast("int").alias("row_no"),
    ]
