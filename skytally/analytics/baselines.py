"""Per-location temperature baselines using sigma clipping: iteratively remove outliers until none remain."""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, greatest, lit, sqrt, struct, when

from skytally.operators.frames import join_skewed, union_by_name
from skytally.operators.medians import MAX_VALUES_PER_TASK, histogram
from skytally.operators.sizing import split_large_groups
from skytally.session import materialize

_GROUP_KEYS = ["location_name"]
_TOLERANCE = 1e-9
_CLIPPED_STATS_SCHEMA = """
    location_name string, readings bigint, kept_readings bigint, rounds int, mean_temp double, stddev_temp double
"""


def compute_sigma_clipped_stats(
    observations: DataFrame, sigmas: float = 3.0, task_values: int = MAX_VALUES_PER_TASK
) -> DataFrame:
    """Compute each location's temperature mean and standard deviation after iterative clipping at ``sigmas``.

    A location with at most ``task_values`` readings is clipped in a single task. So is a larger one whose
    distinct values fit that limit, which is likely given sensor resolution. The rest use distributed joins.
    """
    values = observations.select(
        *_GROUP_KEYS, col("temperature").alias("value")
    ).dropna()
    small_groups, large_groups = split_large_groups(values, _GROUP_KEYS, task_values)
    clipped = [_clip_in_tasks(small_groups.withColumn("copies", lit(1)), sigmas)]
    if large_groups is not None:
        low_cardinality, high_cardinality = split_large_groups(
            materialize(histogram(large_groups, _GROUP_KEYS)), _GROUP_KEYS, task_values
        )
        clipped.append(_clip_in_tasks(low_cardinality, sigmas))
        if high_cardinality is not None:
            clipped += _clip_by_joins(high_cardinality, sigmas)
    inlier_count = col("kept_readings")
    return union_by_name(clipped).select(
        *_GROUP_KEYS,
        inlier_count,
        (col("readings") - inlier_count).alias("dropped_readings"),
        "rounds",
        "mean_temp",
        when(inlier_count > 1, col("stddev_temp")).alias("stddev_temp"),
    )


def _clip_in_tasks(values: DataFrame, sigmas: float) -> DataFrame:
    grouped = values.groupBy(*_GROUP_KEYS).agg(
        collect_list(struct("value", "copies")).alias("values")
    )
    return grouped.mapInArrow(
        functools.partial(_clip_batches, sigmas=sigmas), _CLIPPED_STATS_SCHEMA
    )


def _clip_batches(
    batches: Iterator[pa.RecordBatch], sigmas: float
) -> Iterator[pa.RecordBatch]:
    """Apply vectorised sigma clipping to all locations in each batch. Outliers stay in the array with zero weight."""
    for batch in batches:
        group_ids = batch["values"].value_parent_indices().to_numpy()
        values, weights = (
            column.to_numpy() for column in batch["values"].flatten().flatten()
        )
        reading_counts = np.bincount(group_ids, weights)
        iterations = np.zeros(batch.num_rows, dtype=np.int32)
        while True:
            inlier_counts = np.bincount(group_ids, weights)
            mean = np.bincount(group_ids, weights * values) / inlier_counts
            residuals = values - mean[group_ids]
            stddev = np.sqrt(
                np.bincount(group_ids, weights * residuals**2)
                / np.maximum(inlier_counts - 1, 1)
            )
            is_outlier = (weights > 0) & (
                np.abs(residuals) > sigmas * stddev[group_ids] + _TOLERANCE
            )
            if not is_outlier.any():
                break
            iterations[np.unique(group_ids[is_outlier])] += 1
            weights = np.where(is_outlier, 0, weights)
        yield pa.record_batch(
            {
                "location_name": batch["location_name"],
                "readings": reading_counts.astype(np.int64),
                "kept_readings": inlier_counts.astype(np.int64),
                "rounds": iterations,
                "mean_temp": mean,
                "stddev_temp": stddev,
            }
        )


def _clip_by_joins(values: DataFrame, sigmas: float) -> Iterator[DataFrame]:
    """Yield statistics for the locations that converge in each iteration, and continue clipping the rest."""
    weight = col("copies")
    residual = col("value") - col("mean_temp")
    threshold = sigmas * col("stddev_temp") + _TOLERANCE
    has_outlier = col("farthest") > threshold
    values = join_skewed(
        values,
        values.groupBy(*_GROUP_KEYS).agg(F.sum(weight).alias("readings")),
        _GROUP_KEYS,
    )
    for iteration in itertools.count():
        values = materialize(values)
        if values.isEmpty():
            return
        means = values.groupBy(*_GROUP_KEYS).agg(
            (F.sum(col("value") * weight) / F.sum(weight)).alias("mean_temp")
        )
        variance = F.sum(weight * residual**2) / greatest(F.sum(weight) - 1, lit(1))
        stats = materialize(
            join_skewed(values, means, _GROUP_KEYS)
            .groupBy(*_GROUP_KEYS, "readings", "mean_temp")
            .agg(
                F.sum(weight).alias("kept_readings"),
                sqrt(variance).alias("stddev_temp"),
                F.max(F.abs(residual)).alias("farthest"),
            )
        )
        yield stats.filter(~has_outlier).withColumn("rounds", lit(iteration))
        inliers = values.join(
            stats.filter(has_outlier), [*_GROUP_KEYS, "readings"]
        ).filter(F.abs(residual) <= threshold)
        values = inliers.select(*values.columns)
