"""Hourly week-ahead forecasts with prediction intervals.

A harmonic regression with yearly and daily seasonality is fitted per location and measure. The forecast adds
the latest residual, decayed at a rate estimated from past residuals. The prediction interval widens at the same
rate, up to the full residual variance plus the uncertainty of fitting the seasonal terms on a short history.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    cos,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    sin,
    sqrt,
    try_divide,
    when,
)

from skytally.analytics.readings import aggregate_hourly
from skytally.functions.matrices import (
    gram_matrix,
    ridge_inverse,
    matrix_vector_product_sql,
)
from skytally.functions.times import hour_number, hour_start
from skytally.functions.weather import PLAUSIBLE_RANGES, null_if_implausible
from skytally.session import materialize

# Prior standard deviation per measure, for locations with little history, and the prior's weight in hours of data.
_PRIOR_STDDEVS = {"temperature": 4.0, "humidity": 15.0, "pressure": 8.0}
_PRIOR_HOURS = 4

_SEASONAL_PERIOD_HOURS = {"year": 365.2425 * 24, "day": 24.0, "half_day": 12.0}
_REGRESSION_TERMS = [
    "level",
    *(
        f"{season}_{func}"
        for season in _SEASONAL_PERIOD_HOURS
        for func in ("sin", "cos")
    ),
]
# Shrink the seasonal terms, but not the intercept, towards zero when the history is too short to estimate them.
# Yearly terms get a larger penalty because a few days of weather can be mistaken for seasonality.
_RIDGE_PENALTIES = [
    0.0 if term == "level" else 8.0 if term.startswith("year") else 2.0
    for term in _REGRESSION_TERMS
]

# Approximate degrees of freedom used by the intercept and the yearly terms.
_SLOW_TERMS = 2

# Estimate residual decay at a lag of several hours. At a one-hour lag, a smooth series would appear not to decay.
_DECAY_HOURS = 4

_SERIES_KEYS = ["location_name", "measure"]


def _add_fourier_terms(df: DataFrame) -> DataFrame:
    terms = {"level": lit(1.0)}
    for season, period_hours in _SEASONAL_PERIOD_HOURS.items():
        angle = col("hour") * (2 * math.pi / period_hours)
        terms |= {f"{season}_sin": sin(angle), f"{season}_cos": cos(angle)}
    return df.withColumns(terms)


def _seasonal_value() -> Column:
    return F.expr(
        " + ".join(
            f"weights[{index}] * {term}" for index, term in enumerate(_REGRESSION_TERMS)
        )
    )


def _lookup_by_measure(values: dict[str, float]) -> Column:
    return coalesce(
        *(when(col("measure") == name, float(values[name])) for name in _PRIOR_STDDEVS)
    )


def _fit_harmonic_regression(series_df: DataFrame) -> DataFrame:
    """Solve the normal equations per series from aggregated sums, so no task holds a full series in memory."""
    xty_aggs = {
        f"sum_{term}": F.sum(col(term) * col("value")) for term in _REGRESSION_TERMS
    }
    sums_df = series_df.groupBy(*_SERIES_KEYS).agg(
        gram_matrix(_REGRESSION_TERMS).alias("sums"),
        *(expr.alias(name) for name, expr in xty_aggs.items()),
    )
    weights = F.expr(
        f"array({', '.join(matrix_vector_product_sql('inverse', list(xty_aggs)))})"
    )
    return sums_df.withColumn(
        "inverse", ridge_inverse(col("sums"), _RIDGE_PENALTIES)
    ).select(*_SERIES_KEYS, weights.alias("weights"))


def _unpivot_hourly_means(observations: DataFrame) -> DataFrame:
    mean_aggs = {
        measure: avg(null_if_implausible(measure)) for measure in _PRIOR_STDDEVS
    }
    hourly_df = materialize(aggregate_hourly(observations, **mean_aggs))
    return hourly_df.unpivot(
        ["location_name", "hour"], list(mean_aggs), "measure", "value"
    ).dropna()


def fit_models(observations: DataFrame) -> DataFrame:
    """Return seasonal ``weights`` and the residual stddev, persistence and latest value per location and measure."""
    series_df = _add_fourier_terms(_unpivot_hourly_means(observations))

    residual = col("departure")
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("hour")
    lagged_residual = F.max(residual).over(
        series_window.rangeBetween(-_DECAY_HOURS, -_DECAY_HOURS)
    )
    sum_of_squares = (
        F.sum(residual**2) + _PRIOR_HOURS * _lookup_by_measure(_PRIOR_STDDEVS) ** 2
    )
    lag_coefficient = try_divide(
        F.sum(residual * col("earlier")), F.sum(col("earlier") ** 2)
    )
    persistence = greatest(lag_coefficient, lit(0.0)) ** (1 / _DECAY_HOURS)
    return (
        series_df.join(_fit_harmonic_regression(series_df), _SERIES_KEYS)
        .withColumn("departure", col("value") - _seasonal_value())
        .withColumn("earlier", lagged_residual)
        .groupBy(*_SERIES_KEYS)
        .agg(
            first("weights").alias("weights"),
            sqrt(sum_of_squares / (count("*") + _PRIOR_HOURS)).alias("spread"),
            least(persistence, lit(0.98)).alias("persistence"),
            count("*").alias("hours"),
            F.max("hour").alias("last_hour"),
            max_by(residual, "hour").alias("last_departure"),
        )
    )


def forecast_week(
    observations: DataFrame, horizon_hours: int = 168, coverage: float = 0.9
) -> DataFrame:
    """Forecast temperature, humidity and pressure for ``horizon_hours`` after the latest reading across locations.

    Returns one row per location, ``measure`` and hour. ``lower`` and ``upper`` bound a prediction interval
    with the given nominal ``coverage``.
    """
    models_df = materialize(fit_models(observations))
    origin_hour = lit(models_df.agg(F.max("last_hour")).first()[0]).cast("long")
    horizon_df = models_df.withColumn(
        "lead_hours", explode(sequence(lit(1), lit(horizon_hours)))
    )
    decay_factor = F.pow("persistence", col("hour") - col("last_hour"))
    prediction = _seasonal_value() + decay_factor * col("last_departure")
    # Nearby hours are autocorrelated, which reduces the effective sample size.
    effective_n = greatest(
        col("hours") * (1 - col("persistence")) / (1 + col("persistence")), lit(1.0)
    )
    variance = (
        col("spread") ** 2 * (1 - decay_factor**2) * (1 + _SLOW_TERMS / effective_n)
    )
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * sqrt(variance)
    min_value, max_value = (
        _lookup_by_measure(
            {name: bounds[i] for name, bounds in PLAUSIBLE_RANGES.items()}
        )
        for i in (0, 1)
    )
    forecast_columns = {
        "forecast": prediction,
        "lower": prediction - margin,
        "upper": prediction + margin,
    }
    return _add_fourier_terms(
        horizon_df.withColumn("hour", origin_hour + col("lead_hours"))
    ).select(
        *_SERIES_KEYS,
        hour_start("hour").alias("forecast_hour"),
        "lead_hours",
        *(
            least(greatest(expr, min_value), max_value).alias(name)
            for name, expr in forecast_columns.items()
        ),
    )


def backtest_week(
    observations: DataFrame, horizon_hours: int = 168, coverage: float = 0.9
) -> DataFrame:
    """Hold out the last ``horizon_hours``, train on the rest, and evaluate per ``measure`` and ``lead_day``.

    ``covered`` is the fraction of actuals within the prediction interval. ``mean_error`` is the mean absolute error
    (MAE). ``plain_error`` is the MAE of a baseline: each location's mean over the preceding ``horizon_hours``.
    """
    hour = hour_number("api_timestamp")
    cutoff_hour = (observations.agg(F.max(hour)).first()[0] or 0) - horizon_hours
    recent_df = _unpivot_hourly_means(
        observations.filter(hour > cutoff_hour - horizon_hours)
    )
    baseline_df = (
        recent_df.filter(col("hour") <= cutoff_hour)
        .groupBy(*_SERIES_KEYS)
        .agg(avg("value").alias("plain"))
    )
    actuals_df = recent_df.filter(col("hour") > cutoff_hour).withColumn(
        "forecast_hour", hour_start("hour")
    )
    actual = col("value")
    return (
        forecast_week(observations.filter(hour <= cutoff_hour), horizon_hours, coverage)
        .join(actuals_df, [*_SERIES_KEYS, "forecast_hour"])
        .join(baseline_df, _SERIES_KEYS, "left")
        .groupBy("measure", ceil(col("lead_hours") / 24).alias("lead_day"))
        .agg(
            count("*").alias("hours"),
            avg(actual.between(col("lower"), col("upper")).cast("int")).alias(
                "covered"
            ),
            avg(F.abs(actual - col("forecast"))).alias("mean_error"),
            avg(F.abs(actual - col("plain"))).alias("plain_error"),
        )
    )
