"""Detect weather anomalies and distinguish them from sensor faults.

Faults are detected with physical plausibility rules: out-of-range values, stale readings, frozen values and
single-hour spikes. The remaining hours are used to fit each location's baseline: a level per calendar month,
a diurnal cycle and the covariance of the four measures. An hour is a weather anomaly if its Mahalanobis
distance from the baseline is large, which also catches unusual combinations of values that are individually
normal.

Each hour is scored on its available measures. Estimates for locations with little history are shrunk towards
the pooled estimates across all locations.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    median,
    nvl,
    pmod,
    row_number,
    size,
    sqrt,
    when,
)

from skytally.analytics.readings import hourly_window, aggregate_hourly
from skytally.functions.matrices import gram_matrix, mahalanobis_contributions
from skytally.functions.times import hour_start, shift_time
from skytally.functions.weather import is_plausible, null_if_implausible
from skytally.operators.sizing import estimate_task_count
from skytally.session import materialize

# Per measure: the change above which a value counts as a spike, and the sensor noise floor.
_SPIKE_THRESHOLDS = {
    "temperature": 8.0,
    "humidity": 45.0,
    "pressure": 10.0,
    "wind_speed": 20.0,
}
_SENSOR_NOISE = {
    "temperature": 0.3,
    "humidity": 2.0,
    "pressure": 0.5,
    "wind_speed": 0.3,
}
_MEASURES = list(_SPIKE_THRESHOLDS)

_STUCK_AFTER_HOURS = 2
_FROZEN_HOURS = 6

# Prior weights, in equivalent hours of local data, for the global level, a flat diurnal cycle and the pooled covariance.
_LEVEL_PRIOR_HOURS = 0.25
_CYCLE_PRIOR_HOURS = 1.0
_COVARIANCE_PRIOR_HOURS = 12.0

# Residuals beyond this many median absolute deviations (about four standard deviations) are excluded from fitting.
_EXTREME_MEDIANS = 6.0

# Mahalanobis distance that normally distributed weather exceeds in 0.1% of hours.
ANOMALY_DISTANCE_THRESHOLD = 4.3


def _is_spike(measure: str) -> Column:
    value, window = col(measure), hourly_window()
    prev_diff = value - lag(value).over(window)
    next_diff = value - lead(value).over(window)
    has_close_neighbours = lead("hour").over(window) - lag("hour").over(window) <= 4
    threshold = _SPIKE_THRESHOLDS[measure]
    return has_close_neighbours & (
        (least(prev_diff, next_diff) > threshold)
        | (greatest(prev_diff, next_diff) < -threshold)
    )


def _flag_frozen_runs(hours: DataFrame) -> DataFrame:
    """Set ``is_frozen`` on long runs of hours in which at least two measures are present and none changes."""
    values = array(*(F.round(measure, 6) for measure in _MEASURES))
    window = hourly_window()
    run_length = count("*").over(Window.partitionBy("location_name", "run"))
    return (
        hours.withColumn("has_changed", ~values.eqNullSafe(lag(values).over(window)))
        .withColumn("run", count_if("has_changed").over(window))
        .withColumn(
            "is_frozen",
            (run_length >= _FROZEN_HOURS) & (size(array_compact(values)) > 1),
        )
    )


def _detect_hourly_faults(observations: DataFrame, num_partitions: int) -> DataFrame:
    """Compute each hour's measure means and ``fault`` type. Means are null for faulty hours."""
    fetched_at = col(
        "processed_at" if "processed_at" in observations.columns else "api_timestamp"
    )
    hours = aggregate_hourly(
        observations,
        **{measure: avg(null_if_implausible(measure)) for measure in _MEASURES},
        is_out_of_range=bool_or(~least(*map(is_plausible, _MEASURES))),
        is_stuck=bool_or(
            fetched_at > shift_time("api_timestamp", _STUCK_AFTER_HOURS, "HOUR")
        ),
    ).repartition(num_partitions, "location_name")
    fault = (
        when(col("is_out_of_range"), "out_of_range")
        .when(col("is_stuck"), "stuck")
        .when(col("is_frozen"), "frozen")
        .when(greatest(*map(_is_spike, _MEASURES)), "spike")
    )
    valid_measures = (
        when(col("fault").isNull(), col(measure)).alias(measure)
        for measure in _MEASURES
    )
    month = F.month(hour_start("hour")).alias("month")
    return (
        _flag_frozen_runs(hours)
        .withColumn("fault", fault)
        .select("location_name", "hour", month, "fault", *valid_measures)
    )


def _compute_residuals(hours: DataFrame, num_partitions: int) -> DataFrame:
    """Subtract each measure's monthly level and diurnal cycle, and set ``is_extreme`` if any measure is an outlier.

    Levels use medians and cycles exclude extreme hours, so an event cannot mask itself in a short history.
    """
    month_window = Window.partitionBy("location_name", "month")
    location_window = Window.partitionBy("location_name")
    hour_of_day_window = Window.partitionBy("location_name", pmod("hour", lit(24)))

    def subtract_monthly_level(measure: str) -> Column:
        weight = count(measure).over(month_window) + _LEVEL_PRIOR_HOURS
        local_median = median(measure).over(month_window)
        level = (
            local_median
            + (col(f"common_{measure}") - local_median) * _LEVEL_PRIOR_HOURS / weight
        )
        # Correct for in-sample bias: each value contributes to its own level, which shrinks its residual.
        return when(weight > 1, (col(measure) - level) * sqrt(weight / (weight - 1)))

    def is_extreme(measure: str) -> Column:
        return F.abs(measure) > _EXTREME_MEDIANS * (
            median(F.abs(measure)).over(location_window) + _SENSOR_NOISE[measure]
        )

    def subtract_diurnal_cycle(measure: str) -> Column:
        inlier_value = when(~col("is_extreme"), col(measure))
        total = nvl(F.sum(inlier_value).over(hour_of_day_window), lit(0))
        return col(measure) - total / (
            count(inlier_value).over(hour_of_day_window) + _CYCLE_PRIOR_HOURS
        )

    global_monthly_means = hours.groupBy("month").agg(
        *(avg(name).alias(f"common_{name}") for name in _MEASURES)
    )
    return (
        hours.repartition(num_partitions, "location_name")
        .join(broadcast(global_monthly_means), "month")
        .select(
            "location_name",
            "hour",
            "fault",
            *(subtract_monthly_level(name).alias(name) for name in _MEASURES),
        )
        .withColumn("is_extreme", greatest(*map(is_extreme, _MEASURES)))
        .withColumns(
            {measure: subtract_diurnal_cycle(measure) for measure in _MEASURES}
        )
    )


def _add_mahalanobis_scores(residuals: DataFrame, is_training_row: Column) -> DataFrame:
    """Add the Mahalanobis distance as ``score`` (leave-one-out for training rows) and the top contributing ``measure``."""
    num_measures = len(_MEASURES)
    training_rows = residuals.filter(is_training_row)
    sums = gram_matrix([f"nvl({measure}, 0)" for measure in _MEASURES]).alias("sums")
    counts = array(*map(count, _MEASURES)).alias("counts")
    pooled_sums, pooled_counts = (
        np.nan_to_num(np.array(field, float))
        for field in training_rows.agg(sums, counts).first()
    )
    pooled_covariance = (
        pooled_sums
        / np.sqrt(np.maximum(np.outer(pooled_counts, pooled_counts), 1)).ravel()
    )

    def estimate_covariance(row: int, column: int) -> Column:
        row_weight, column_weight = (
            nvl(col("counts")[index], lit(0)) + _COVARIANCE_PRIOR_HOURS
            for index in (row, column)
        )
        index = row * num_measures + column
        local_sum = nvl(col("sums")[index], lit(0))
        return (
            local_sum + _COVARIANCE_PRIOR_HOURS * float(pooled_covariance[index])
        ) / sqrt(row_weight * column_weight)

    covariance = array(
        *(
            estimate_covariance(row, column)
            for row in range(num_measures)
            for column in range(num_measures)
        )
    )
    contributions = mahalanobis_contributions(
        array(*_MEASURES), covariance, [noise**2 for noise in _SENSOR_NOISE.values()]
    )
    squared_distance = F.abs(sum(col("shares")[index] for index in range(num_measures)))
    weight = array_max("counts") + _COVARIANCE_PRIOR_HOURS
    leave_one_out_squared = (
        squared_distance * (weight - 1) / greatest(weight - squared_distance, lit(1e-3))
    )
    distance = sqrt(
        when(is_training_row, leave_one_out_squared).otherwise(squared_distance)
    )
    top_measure = element_at(
        lit(_MEASURES), array_position("shares", array_max("shares")).cast("int")
    )
    # A shuffle hash join builds on one row per location, whereas a sort-merge join would sort all hourly rows.
    location_stats = (
        training_rows.groupBy("location_name").agg(sums, counts).hint("shuffle_hash")
    )
    return (
        residuals.join(location_stats, "location_name", "left")
        .withColumn("shares", contributions)
        .withColumns(
            {
                "score": when(coalesce(*_MEASURES).isNotNull(), distance),
                "measure": top_measure,
            }
        )
        .drop("sums", "counts", "shares")
    )


def _flag_isolated_spikes(scored: DataFrame, distance: float) -> DataFrame:
    """Flag anomalous hours as spikes when adjacent hours score much lower, since real weather changes gradually."""
    score, window = col("score"), hourly_window()
    is_isolated = (score > distance) & (
        greatest(lag(score).over(window), lead(score).over(window)) < score / 2
    )
    return scored.withColumn(
        "fault", when(is_isolated, "spike").otherwise(col("fault"))
    )


def score_hourly_anomalies(
    observations: DataFrame, distance: float = ANOMALY_DISTANCE_THRESHOLD
) -> DataFrame:
    """Return the ``fault``, or else the ``score`` and top contributing ``measure``, per location and observed hour.

    The covariance is fitted twice. The second fit excludes anomalies found by the first, so a strong event
    cannot mask itself. The partition count of every step that sorts hourly rows scales with the input size.
    """
    num_partitions = estimate_task_count(
        observations.sparkSession, observations.count()
    )
    residuals = materialize(
        _compute_residuals(
            materialize(_detect_hourly_faults(observations, num_partitions)),
            num_partitions,
        )
    )
    initial_scores = materialize(_add_mahalanobis_scores(residuals, ~col("is_extreme")))
    scored = _add_mahalanobis_scores(initial_scores, col("score") <= distance)
    return _flag_isolated_spikes(
        scored.repartition(num_partitions, "location_name"), distance
    )


def detect_anomaly_events(
    observations: DataFrame, distance: float = ANOMALY_DISTANCE_THRESHOLD
) -> DataFrame:
    """Return one row per run of consecutive anomalous hours at a location.

    ``kind`` is ``weather`` or ``sensor_fault``. ``cause`` is the top contributing measure at the peak
    of a weather event, or the fault type.
    """
    scored = score_hourly_anomalies(observations, distance)
    anomalous_hours = scored.filter(
        col("fault").isNotNull() | (col("score") > distance)
    )
    run_id = col("hour") - row_number().over(
        Window.partitionBy("location_name", "fault").orderBy("hour")
    )
    return (
        anomalous_hours.withColumn("run", run_id)
        .groupBy("location_name", "fault", "run")
        .agg(
            hour_start(F.min("hour")).alias("first_hour"),
            hour_start(F.max("hour")).alias("last_hour"),
            count("*").alias("hours"),
            when(col("fault").isNull(), "weather")
            .otherwise("sensor_fault")
            .alias("kind"),
            coalesce("fault", max_by("measure", "score")).alias("cause"),
            F.max("score").alias("peak_score"),
        )
        .drop("fault", "run")
    )
