"""Exact medians for groups of any size. The built-in ``median`` collects all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    rint,
    sort_array,
    transform,
)

from skytally.operators.frames import join_skewed
from skytally.operators.sizing import split_large_groups
from skytally.session import materialize

# Maximum number of values per group to collect in a single task (under 1 MB).
MAX_VALUES_PER_TASK = 100_000


def histogram(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each distinct ``value`` per group, as ``copies``."""
    return values.groupBy(*keys, "value").agg(count("*").alias("copies"))


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    with_mad: bool = False,
    task_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Compute the ``value_count`` and ``median`` of ``column`` per group of non-null ``keys``, ignoring nulls.

    ``with_mad`` adds ``mad``, the median absolute deviation. Even-sized groups use the mean of the two
    middle values. Groups are counted first, and only those that fit in one task are collected.
    """
    values = df.select(*keys, col(column).alias("value")).filter(
        col("value").isNotNull()
    )
    small_groups, large_groups = split_large_groups(values, keys, task_values)
    medians = _medians_by_sorting(small_groups, keys, with_mad)
    return (
        medians
        if large_groups is None
        else medians.unionByName(_medians_by_counting(large_groups, keys, with_mad))
    )


def _medians_by_sorting(
    values: DataFrame, keys: Sequence[str], with_mad: bool
) -> DataFrame:
    median_expr = expr(
        "(sorted[(value_count - 1) div 2] + sorted[value_count div 2]) / 2"
    )
    groups = (
        values.groupBy(*keys)
        .agg(
            count("*").alias("value_count"),
            sort_array(collect_list("value")).alias("sorted"),
        )
        .withColumn("median", median_expr)
    )
    if with_mad:
        deviations = transform("sorted", lambda value: F.abs(value - col("median")))
        groups = groups.withColumn("sorted", sort_array(deviations)).withColumn(
            "mad", median_expr
        )
    return groups.drop("sorted")


def _medians_by_counting(
    values: DataFrame, keys: Sequence[str], with_mad: bool
) -> DataFrame:
    counts = materialize(histogram(values, keys))
    medians = _median_from_histogram(counts, keys)
    if not with_mad:
        return medians
    medians = materialize(medians)
    deviations = join_skewed(counts, medians, keys).select(
        *keys, F.abs(col("value") - col("median")).alias("value"), "copies"
    )
    return medians.join(
        _median_from_histogram(deviations, keys).select(
            *keys, col("median").alias("mad")
        ),
        keys,
    )


def _median_from_histogram(
    counts: DataFrame, keys: Sequence[str], bin_width: float = 1 / 256
) -> DataFrame:
    """Compute medians by binning values, finding the median bins from cumulative counts and sorting only those."""
    cumulative_count = col("reached")
    frequency = col("copies")
    total = col("value_count")
    contains_median = (cumulative_count * 2 >= total) & (
        (cumulative_count - frequency) * 2 <= total
    )

    binned = counts.withColumn("band", rint(col("value") / bin_width))
    bin_window = Window.partitionBy(*keys).orderBy("band")
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_bins = (
        binned.groupBy(*keys, "band")
        .agg(F.sum(frequency).alias("copies"))
        .withColumns(
            {
                "reached": F.sum(frequency).over(bin_window),
                "value_count": F.sum(frequency).over(group_window),
            }
        )
        .filter(contains_median)
        .select(*keys, "band", total, (cumulative_count - frequency).alias("below"))
    )
    value_window = (
        Window.partitionBy(*keys, "band")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        binned.join(median_bins, [*keys, "band"])
        .withColumn("reached", col("below") + F.sum(frequency).over(value_window))
        .filter(contains_median)
        .groupBy(*keys, total)
        .agg(((F.min("value") + F.max("value")) / 2).alias("median"))
    )
