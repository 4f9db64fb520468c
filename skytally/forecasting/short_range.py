"""Forecasts a few hours ahead, trained on data before a cutoff time and evaluated on data after it.

A single model covers all locations. Features compare each hour with the location's own recent history, so the
model generalises to unseen locations. No feature uses data from after the forecast origin.
"""

import dataclasses
import logging
import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, count, lit, pmod, sin, try_divide, when

from skytally.analytics.readings import (
    hourly_window,
    filter_complete_readings,
    aggregate_hourly,
)
from skytally.forecasting.linear import LinearModel
from skytally.functions.columns import zero_if_null
from skytally.functions.times import hour_number, hour_start, time_literal
from skytally.functions.weather import is_plausible, is_wet, null_if_implausible
from skytally.session import materialize

log = logging.getLogger(__name__)

_DAY, _WEEK = 24, 168


@dataclasses.dataclass(frozen=True)
class Backtest:
    """Test-period forecasts, with error metrics for the model and a naive baseline."""

    forecasts: DataFrame
    model_error: float | None
    baseline_error: float | None


def _trailing_mean(column: str, window_hours: int) -> Column:
    """Return the rolling mean, including the current hour. Cumulative sums keep the cost independent of window size."""
    cumulative_window = hourly_window().rangeBetween(Window.unboundedPreceding, 0)
    lagged_window = hourly_window().rangeBetween(
        Window.unboundedPreceding, -window_hours
    )
    rolling_sum = F.sum(column).over(cumulative_window) - zero_if_null(
        F.sum(column).over(lagged_window)
    )
    return try_divide(
        rolling_sum,
        count(column).over(cumulative_window) - count(column).over(lagged_window),
    )


def _deviation_from_trailing_mean(column: str, window_hours: int) -> Column:
    return col(column) - _trailing_mean(column, window_hours)


def _with_features(
    hourly_df: DataFrame, features: dict[str, Column], target: str, lead_hours: int
) -> DataFrame:
    """Add ``features`` with nulls filled with 0, and a ``later`` column holding ``target`` ``lead_hours`` ahead."""
    future_target = F.max(target).over(
        hourly_window().rangeBetween(lead_hours, lead_hours)
    )
    feature_columns = (
        zero_if_null(expr).cast("double").alias(name) for name, expr in features.items()
    )
    return materialize(
        hourly_df.select(
            "location_name",
            "hour",
            target,
            future_target.alias("later"),
            *feature_columns
        )
    )


def _train_and_predict(
    train_df: DataFrame,
    features: dict[str, Column],
    label: Column,
    family: str,
    path: str,
) -> Column:
    """Fit and save a model, then reload it and return its prediction expression."""
    LinearModel.fit(train_df, list(features), label, family).save(
        train_df.sparkSession, path
    )
    return LinearModel.load(train_df.sparkSession, path).prediction()


def _evaluate_forecasts(
    name: str, forecasts_df: DataFrame, model_loss: Column, baseline_loss: Column
) -> Backtest:
    result = Backtest(
        forecasts_df, *forecasts_df.agg(avg(model_loss), avg(baseline_loss)).first()
    )
    log.info(
        "%s forecast: error %s, baseline %s",
        name,
        result.model_error,
        result.baseline_error,
    )
    return result


def backtest_temperature(
    observations: DataFrame, cut: datetime, model_path: str, lead_hours: int = 6
) -> Backtest:
    """Backtest hourly mean temperature forecasts against a persistence baseline, using mean absolute error."""
    hourly_df = aggregate_hourly(
        observations.filter(is_plausible("temperature")),
        temp=avg("temperature"),
        longitude=F.max("longitude"),
    )
    solar_phase = (pmod("hour", lit(_DAY)) + col("longitude") / 15) * (
        2 * math.pi / _DAY
    )
    features = {
        "above_last_hours": _deviation_from_trailing_mean("temp", 4),
        "above_last_day": _deviation_from_trailing_mean("temp", _DAY),
        "above_last_week": _deviation_from_trailing_mean("temp", _WEEK),
        "solar_sin": sin(solar_phase),
        "solar_cos": cos(solar_phase),
    }
    features_df = _with_features(hourly_df, features, "temp", lead_hours).filter(
        col("later").isNotNull()
    )
    hour = col("hour")
    cutoff_hour = hour_number(time_literal(cut))
    train_df = features_df.filter(hour + lead_hours < cutoff_hour)
    predicted_change = _train_and_predict(
        train_df, features, col("later") - col("temp"), "gaussian", model_path
    )
    forecasts_df = features_df.filter(hour >= cutoff_hour).select(
        "location_name",
        hour_start(hour).alias("origin_hour"),
        col("temp").alias("origin_temp"),
        col("later").alias("actual_temp"),
        (col("temp") + predicted_change).alias("predicted_temp"),
    )
    losses = (
        F.abs(col(column) - col("actual_temp"))
        for column in ("predicted_temp", "origin_temp")
    )
    return _evaluate_forecasts("Temperature", forecasts_df, *losses)


def backtest_precipitation(
    observations: DataFrame, cut: datetime, model_path: str, lead_hours: int = 3
) -> Backtest:
    """Backtest hourly precipitation probabilities against the historical wet-hour rate, using the Brier score."""
    hourly_df = aggregate_hourly(
        filter_complete_readings(observations, "weather_main"),
        wet=F.max(is_wet().cast("double")),
        cloud=avg(when(col("clouds_all").between(0, 100), col("clouds_all"))) / 100,
        humidity=avg(null_if_implausible("humidity")) / 100,
        pressure=avg(null_if_implausible("pressure")) / 10,
    )
    features = {
        "wet_now": col("wet"),
        "wet_last_hours": _trailing_mean("wet", 4),
        "wet_last_week": _trailing_mean("wet", _WEEK),
        "cloud_cover": col("cloud") - 0.5,
        "cloud_trend": _deviation_from_trailing_mean("cloud", 4),
        "humidity_level": _deviation_from_trailing_mean("humidity", _WEEK),
        "humidity_trend": _deviation_from_trailing_mean("humidity", 4),
        "pressure_level": _deviation_from_trailing_mean("pressure", _WEEK),
        "pressure_trend": _deviation_from_trailing_mean("pressure", 4),
    }
    features_df = _with_features(hourly_df, features, "wet", lead_hours)
    hour = col("hour")
    cutoff_hour = hour_number(time_literal(cut))
    base_rate = features_df.filter(hour < cutoff_hour).agg(avg("wet")).first()[0]
    features_df = features_df.filter(col("later").isNotNull())
    probability = _train_and_predict(
        features_df.filter(hour + lead_hours < cutoff_hour),
        features,
        col("later"),
        "binomial",
        model_path,
    )
    forecasts_df = features_df.filter(hour >= cutoff_hour).select(
        "location_name",
        hour_start(hour).alias("origin_hour"),
        (col("later") == 1).alias("is_wet"),
        probability.alias("wet_probability"),
    )
    losses = (
        (prediction - col("is_wet").cast("double")) ** 2
        for prediction in (col("wet_probability"), lit(base_rate))
    )
    return _evaluate_forecasts("Precipitation", forecasts_df, *losses)
