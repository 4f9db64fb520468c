"""Forecasting and backtesting queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.forecasting.short_range import (
    backtest_precipitation,
    backtest_temperature,
)
from skytally.forecasting.smoothing import forecast_next_day_means
from skytally.forecasting.week_ahead import backtest_week, forecast_week
from skytally.queries._trial import TRAINING_CUTOFF, observations
from skytally.session import scratch_path
from skytally.sources.snapshot import read_snapshot


def forecast_temperature(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast temperatures six hours ahead, training on data before ``cutoff`` and predicting after it."""
    return backtest_temperature(
        observations(spark, folder), cutoff, scratch_path(spark, "model")
    ).forecasts


def forecast_precipitation(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast rain or snow probability three hours ahead, training before ``cutoff`` and predicting after it."""
    return backtest_precipitation(
        observations(spark, folder), cutoff, scratch_path(spark, "model")
    ).forecasts


def forecast_next_day(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each location's next daily mean temperature using exponential smoothing."""
    return forecast_next_day_means(observations(spark, folder))


def forecast_week_ahead(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast hourly temperature, humidity and pressure for the next week, with 90% prediction intervals."""
    return forecast_week(observations(spark, folder))


def backtest_week_ahead(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate week-ahead forecast error and prediction interval coverage on the two-year archive's last week."""
    return backtest_week(read_snapshot(spark, folder, "observation_archive"))
