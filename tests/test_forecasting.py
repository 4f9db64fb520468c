"""Evaluate forecasts on hours held out from model training."""

import math
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col

from skytally.forecasting.short_range import (
    backtest_precipitation,
    backtest_temperature,
)
from skytally.forecasting.week_ahead import backtest_week, forecast_week
from skytally.functions.times import time_literal
from skytally.sources.snapshot import read_snapshot
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_data_dir,
    facts,
    make_fact_row,
)

START = datetime(2024, 1, 3)
CUT = datetime(2024, 1, 13)


def generate_synthetic_weather(name, start_hour, end_hour):
    """Yield hourly fact rows combining a daily cycle, a periodic weather front and random noise."""
    rng = random.Random(name)
    for offset in range(start_hour, end_hour):
        front = math.sin(offset / 9)
        yield make_fact_row(
            name,
            START + timedelta(hours=offset, minutes=rng.randrange(60)),
            longitude=0.0,
            temperature=10
            + 5 * math.sin(offset * math.pi / 12)
            + front
            + rng.gauss(0, 0.3),
            humidity=round(70 + 20 * front),
            pressure=round(1010 - 8 * front),
            weather_main="Rain" if front > 0.5 else "Clear",
        )


def test_temperature_forecast_beats_persistence_on_sample(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    result = backtest_temperature(
        read_snapshot(spark, data_dir, "observations"), CUT, str(tmp_path / "model")
    )
    assert result.model_error <= 0.85 * result.baseline_error
    query = """
        WITH hours AS (
            SELECT location_name, date_trunc('hour', api_timestamp) AS hour, avg(temperature) AS temp
            FROM observations WHERE temperature BETWEEN -90 AND 60 GROUP BY ALL
        )
        SELECT location_name, now.hour AS origin_hour, now.temp AS origin_temp, later.temp AS actual_temp
        FROM hours AS now JOIN hours AS later USING (location_name)
        WHERE later.hour = now.hour + INTERVAL 6 HOUR AND now.hour >= '2024-01-13'
    """
    assert_matches_sql(
        result.forecasts.where("abs(predicted_temp) < 99").drop("predicted_temp"),
        query,
        data_dir,
    )


def test_precipitation_forecast_beats_base_rate_on_sample(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    result = backtest_precipitation(
        read_snapshot(spark, data_dir, "observations"), CUT, str(tmp_path / "model")
    )
    assert result.model_error <= 0.8 * result.baseline_error
    query = """
        WITH hours AS (
            SELECT location_name, date_trunc('hour', api_timestamp) AS hour,
                bool_or(weather_main IN ('Drizzle', 'Rain', 'Snow', 'Thunderstorm')) AS is_wet
            FROM observations WHERE weather_main IS NOT NULL GROUP BY ALL
        )
        SELECT location_name, now.hour AS origin_hour, later.is_wet
        FROM hours AS now JOIN hours AS later USING (location_name)
        WHERE later.hour = now.hour + INTERVAL 3 HOUR AND now.hour >= '2024-01-13'
    """
    valid_df = result.forecasts.where("wet_probability BETWEEN 0 AND 1")
    assert_matches_sql(valid_df.drop("wet_probability"), query, data_dir)


@pytest.mark.parametrize(
    "backtest, column",
    [
        (backtest_temperature, "predicted_temp"),
        (backtest_precipitation, "wet_probability"),
    ],
)
class TestShortRange:
    def test_no_leakage_from_future_readings(self, spark, tmp_path, backtest, column):
        rows = [
            *generate_synthetic_weather("seen", 0, 300),
            *generate_synthetic_weather("unseen", 240, 300),
        ]
        overrides = {
            "temperature": -30.0,
            "weather_main": "Snow",
            "pressure": 900,
            "longitude": 90.0,
        }
        altered_rows = [
            row | overrides if row["api_timestamp"] >= CUT + timedelta(hours=1) else row
            for row in rows
        ]
        original_df, altered_df = (
            backtest(facts(spark, history), CUT, str(tmp_path / name))
            .forecasts.where(col("origin_hour") == time_literal(CUT))
            .select("location_name", column)
            for name, history in (("first", rows), ("second", altered_rows))
        )
        assert original_df.dropna().count() == 2
        assert_rows(original_df, altered_df)

    @pytest.mark.parametrize("first_hour", [200, 240])
    def test_constant_or_absent_history_still_gives_forecasts(
        self, spark, tmp_path, backtest, column, first_hour
    ):
        timestamps = (
            START + timedelta(hours=offset) for offset in range(first_hour, 260)
        )
        rows = [
            make_fact_row("a", ts, temperature=5.0, weather_main="Clear")
            for ts in timestamps
        ]
        forecasts = backtest(
            facts(spark, rows), CUT, str(tmp_path / "model")
        ).forecasts.toPandas()[column]
        assert len(forecasts) and forecasts.map(math.isfinite).all()


def test_week_ahead_forecast_accuracy_and_prediction_interval_coverage(spark):
    rows = [
        row for name in "abc" for row in generate_synthetic_weather(name, 0, 240 + 168)
    ]
    train_rows = [row for row in rows if row["api_timestamp"] < CUT]
    edge_cases = [
        make_fact_row("once", START, temperature=5.0, humidity=500),
        make_fact_row(None, START),
        make_fact_row("a", None),
    ]
    forecast = forecast_week(facts(spark, train_rows + edge_cases)).toPandas()

    assert len(forecast) == (3 * 3 + 1) * 168
    assert (
        (forecast.lower <= forecast.forecast) & (forecast.forecast <= forecast.upper)
    ).all()
    assert forecast[forecast.measure == "humidity"].upper.max() <= 100

    actuals = pd.DataFrame(rows).assign(
        forecast_hour=lambda pdf: pdf.api_timestamp.dt.floor("h")
    )
    actuals = actuals.melt(
        ["location_name", "forecast_hour"],
        ["temperature", "humidity", "pressure"],
        "measure",
    )
    joined = forecast.merge(actuals)
    assert len(joined) == 3 * 3 * 168
    assert joined.value.between(joined.lower, joined.upper).mean() >= 0.85

    temperature = joined[joined.measure == "temperature"]
    interval_width = (
        (temperature.upper - temperature.lower).groupby(temperature.lead_hours).mean()
    )
    assert (temperature.forecast - temperature.value).abs().mean() < 0.3 * (
        temperature.value - 10
    ).abs().mean()
    assert interval_width[1] < interval_width[168] < 4


@pytest.mark.parametrize("table", ["observations", "observation_archive"])
def test_week_ahead_backtest_meets_coverage_and_error_targets_on_sample(spark, table):
    daily_metrics = backtest_week(
        read_snapshot(spark, get_data_dir("sf0.1"), table)
    ).toPandas()
    weekly_metrics = daily_metrics.groupby("measure").mean()
    assert (
        len(daily_metrics) == 3 * 7 and weekly_metrics.covered.between(0.86, 0.97).all()
    )
    error_ratio = weekly_metrics.mean_error / weekly_metrics.plain_error
    assert (
        error_ratio.temperature < 0.8
        and error_ratio.humidity < 0.97
        and error_ratio.pressure < 1.05
    )
