"""Size-based query planning: use a fast path when the data is measured to be small, and a general plan otherwise."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl, octet_length

from skytally.session import materialize

BROADCAST_BYTES = 32 * 2**20

# Target number of narrow rows per task: roughly 50 MB per sort or aggregation.
TASK_ROWS = 250_000

# Per-row and per-field overhead in a broadcast hash table, excluding string data.
_ROW_BYTES, _FIELD_BYTES = 32, 16


def broadcast_if_small(keys: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most ``limit`` bytes, otherwise a sort-merge join hint.

    Broadcasting up front avoids shuffling the other side of the join, which AQE would already have started.
    The table should have only primitive columns and be persisted or materialized, as sizing needs an extra scan.
    """
    string_sizes = [
        nvl(octet_length(name), lit(0))
        for name, dtype in keys.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, lit(_ROW_BYTES + _FIELD_BYTES * len(keys.columns)))
    total_bytes = keys.agg(F.sum(row_bytes)).first()[0] or 0
    return keys.hint("broadcast" if total_bytes <= limit else "merge")


def split_large_groups(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split the input into rows from groups of at most ``limit`` rows and rows from larger groups.

    The second result is ``None`` if no group exceeds the limit. The keys must not be null.
    """
    large_group_keys = materialize(
        rows.groupBy(*keys).count().filter(col("count") > limit).drop("count")
    )
    if large_group_keys.isEmpty():
        return rows, None
    large_group_keys = broadcast_if_small(large_group_keys)
    return rows.join(large_group_keys, list(keys), "left_anti"), rows.join(
        large_group_keys, list(keys), "left_semi"
    )


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to use every core and limit each task to about ``TASK_ROWS`` rows.

    Spark sizes tasks by compressed bytes, but narrow numeric rows are many times larger in memory.
    """
    return max(math.ceil(row_count / TASK_ROWS), spark.sparkContext.defaultParallelism)


def split_for_aggregation(rows: DataFrame, key: str) -> list[DataFrame]:
    """Split the input into DataFrames with disjoint values of the non-null ``key`` for a high-cardinality aggregation.

    Map-side aggregation would hold nearly an entire input split in memory, so rows are first repartitioned
    by key. Skewed keys with too many rows for one task go into a second DataFrame that is still aggregated map-side.
    """
    row_count = rows.count()
    if row_count <= TASK_ROWS:
        return [rows]
    non_skewed_df, skewed_df = split_large_groups(rows, [key], TASK_ROWS)
    repartitioned_df = non_skewed_df.repartition(
        estimate_task_count(rows.sparkSession, row_count), key
    )
    return [repartitioned_df] if skewed_df is None else [repartitioned_df, skewed_df]
