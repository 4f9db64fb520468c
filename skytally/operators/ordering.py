"""Row numbering and lag/lead that, unlike a plain window, avoid sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from skytally.functions.columns import ColumnOrName
from skytally.operators.frames import join_skewed
from skytally.session import materialize

# Number of hash buckets in ``assign_ids``, and so the maximum number of ids consumed per row.
ID_LANES = 4096


def add_row_numbers(
    df: DataFrame, name: str, order: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers per ``within`` group, for groups of any size.

    Rows are range-partitioned evenly and sorted. A row's number is its position in its partition plus the
    group's row count in earlier partitions, so the window only processes one count per group and partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order)
        .sortWithinPartitions(*within, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    keys = [*within, "_slice"]
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy("_slice")
    )
    offsets = (
        partitioned.groupBy(*keys)
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last_place"))
        .select(*keys, (cumulative_count - col("_last_place")).alias("_offset"))
    )
    return join_skewed(partitioned, offsets, keys).select(
        *df.columns, (col("_place") + col("_offset")).alias(name)
    )


def assign_ids(
    df: DataFrame, name: str, id_offset: int | Column, unique_keys: Sequence[str]
) -> DataFrame:
    """Assign each row a unique id greater than ``id_offset``, leaving only small gaps.

    The ids depend only on the ``unique_keys`` columns, so they are deterministic across task retries.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*unique_keys))
        .cast("long")
    )
    return (
        df.withColumn("_lane", pmod(xxhash64(*unique_keys), lit(ID_LANES)))
        .withColumn(name, id_offset + row_number * ID_LANES - col("_lane"))
        .drop("_lane")
    )


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous`` and ``following`` structs holding the lag and lead of ``columns`` within each key.

    ``order`` must be unique within a key, and ``chunk`` must split it into contiguous ranges (e.g. the date
    of a timestamp). Each chunk is processed independently. Only its first and last rows are then missing a
    neighbour, so only those boundary rows share a window partition across chunks.
    """
    row_struct = struct(*columns)
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(order)
    is_interior = col("previous").isNotNull() & col("following").isNotNull()
    boundary_window = Window.partitionBy(
        *keys, when(is_interior, col("_chunk"))
    ).orderBy(order)
    return (
        df.withColumn("_chunk", chunk)
        .withColumns(
            {
                "previous": lag(row_struct).over(chunk_window),
                "following": lead(row_struct).over(chunk_window),
            }
        )
        .select(
            *df.columns,
            coalesce("previous", lag(row_struct).over(boundary_window)).alias(
                "previous"
            ),
            coalesce("following", lead(row_struct).over(boundary_window)).alias(
                "following"
            ),
        )
    )
