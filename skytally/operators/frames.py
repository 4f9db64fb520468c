"""Reusable DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    col,
    explode,
    expr,
    grouping_id,
    lit,
    struct,
)
from pyspark.sql.types import StructField, StructType

from skytally.functions.columns import quote_name


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. Missing columns get their table default, or null."""
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    casts = {}
    for field in schema:
        source_type = source_types.get(field.name.lower())
        value_sql = (
            quote_name(field.name)
            if source_type is not None
            else field.metadata.get("CURRENT_DEFAULT")
        )
        if value_sql is not None and source_type != field.dataType:
            casts[field.name] = expr(
                f"CAST({value_sql} AS {field.dataType.simpleString()})"
            )
    schema_without_metadata = StructType(
        [StructField(field.name, field.dataType) for field in schema]
    )
    return df.withColumns(casts).to(schema_without_metadata.toNullable())


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return align_to_schema(single_row_df(spark), schema).limit(0)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, numPartitions=1).select()


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add or replace a column that is evaluated once per row.

    Spark inlines a regular column's expression into every downstream filter that references it.
    Generator output is never inlined, so ``explode`` prevents re-evaluation.
    """
    return df.withColumn(name, expression).withColumn(name, explode(array(name)))


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key. The join is null-safe.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
    shuffle. Joining on a struct key forces that shuffle for ``lookup`` even if it was just grouped by ``keys``.
    """
    join_key = struct(*keys)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return df.withColumn("_key", join_key).join(keyed_lookup, "_key", how).drop("_key")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions so that expensive parsing uses every core.

    A scan with enough partitions is returned unchanged, which avoids shuffling large inputs.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def row_hash(df: DataFrame) -> Column:
    """Hash the first four bigint or string columns, which is enough to distribute rows evenly."""
    hash_columns = [
        quote_name(name) for name, dtype in df.dtypes if dtype in ("bigint", "string")
    ]
    return expr(f"xxhash64({', '.join(['0', *hash_columns[:4]])})")


def rebalance_for_write(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance by the output partition columns to avoid writing many small files.

    Rebalancing also splits partitions that are too large for one task.
    """
    return df.hint("rebalance", *partition_columns)


def rollup_with_total(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by every prefix of ``keys``, adding the prefix length as ``depth``.

    Spark's built-in rollup omits the grand total for empty input. An all-null placeholder row preserves
    it, so the aggregates must ignore nulls.
    """
    depth = len(keys) - bit_count(grouping_id())
    return (
        union_by_name(
            [df.withColumn("_is_real", lit(True)), single_row_df(df.sparkSession)]
        )
        .rollup(*keys)
        .agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
            depth.alias("depth"),
            bool_or("_is_real").alias("_is_real"),
        )
        .filter(col("_is_real") | (col("depth") == 0))
        .drop("_is_real")
    )
