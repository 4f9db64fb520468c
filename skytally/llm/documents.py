"""Shared helpers for operators on document DataFrames."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from skytally.functions.columns import quote_text
from skytally.llm.words import iter_text_slices
from skytally.operators.frames import with_column_evaluated_once
from skytally.operators.sizing import broadcast_if_small
from skytally.session import scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def row_key_columns() -> list[Column]:
    """Return the composite key ``doc_id, text_hash``, which identifies a row even if its ID is null or duplicated."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitized_text()).alias("text_hash"),
    ]


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_measures(
    docs: DataFrame, measure_fn: Callable[[pa.Array], pa.RecordBatch], schema: str
) -> DataFrame:
    """Add the ``schema`` columns that ``measure_fn`` computes per text batch. Only the text is sent to Python, once."""
    output_type = StructType.fromDDL(schema)

    @arrow_udf(output_type)
    def compute_measures(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                measure_fn(texts[chunk]).to_struct_array()
                for chunk in iter_text_slices(texts)
            ]
        )

    struct_column = temp_column_name()
    return (
        with_column_evaluated_once(
            docs, struct_column, compute_measures(sanitized_text())
        )
        .withColumns({name: col(struct_column)[name] for name in output_type.names})
        .drop(struct_column)
    )


def without(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``row_key_columns``. ``excluded_df`` is evaluated twice."""
    join_key = temp_column_name()
    keys_df = broadcast_if_small(excluded_df.select("doc_id", "text_hash").distinct())
    return (
        docs.withColumn(join_key, struct(*row_key_columns()))
        .join(
            keys_df.select(struct("doc_id", "text_hash").alias(join_key)),
            join_key,
            "left_anti",
        )
        .drop(join_key)
    )


def sample_ids(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``limit`` distinct non-null IDs."""
    ids_df = df.select("doc_id").dropna().distinct()
    return ids_df.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch storage and read it back.

    Unlike a checkpoint, the result is compressed and supports column pruning.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with _shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def bucket_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, capped at Spark's default bucket limit."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), 100_000)


def append_to_buckets(
    df: DataFrame, path: str, num_buckets: int, key: str
) -> DataFrame:
    """Append ``df`` to the bucketed table at ``path`` and return the table. Grouping it by ``key`` needs no shuffle."""
    spark = df.sparkSession
    table_name = f"skytally{temp_column_name()}"
    spark.sql(
        f"CREATE TABLE {table_name} ({df.schema.toNullable().toDDL()}) USING parquet OPTIONS (compression 'zstd') "
        f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION {quote_text(path)}"
    )
    try:
        with _shuffle_cleanup(spark):
            df.write.insertInto(table_name)
        return spark.table(table_name)
    finally:
        # The query plan retains the files and bucket spec, so the catalog entry is no longer needed.
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when an action ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
