"""Next-day mean temperature forecasts using simple exponential smoothing, with alpha tuned per location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count,
    date_add,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from skytally.analytics.series import compute_daily_means

ALPHAS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def _apply_exponential_smoothing(series: Column, alpha: Column) -> Column:
    """Smooth ``series`` with ``alpha`` and return a struct that sorts by sum of squared errors, lowest first."""

    def update_state(state: Column, value: Column) -> Column:
        error = value - state["level"]
        return struct(
            (state["level"] + alpha * error).alias("level"),
            (state["sse"] + error * error).alias("sse"),
        )

    def build_result(state: Column) -> Column:
        return struct(
            F.round(state["sse"], 6).alias("rank"),
            alpha.alias("alpha"),
            state.alias("end"),
        )

    # The level is initialised to the first value, so the first step has zero error and is a no-op.
    return aggregate(
        series,
        struct(series[0].alias("level"), lit(0.0).alias("sse")),
        update_state,
        build_result,
    )


def forecast_next_day_means(observations: DataFrame, min_days: int = 3) -> DataFrame:
    """Return the alpha that minimises one-day-ahead error for each location, along with its forecast.

    Smoothing is sequential, so each series is collected into an array with one value per date.
    """
    series_df = (
        compute_daily_means(observations)
        .groupBy("location_name")
        .agg(
            sort_array(collect_list(struct("weather_date", "avg_temp")))[
                "avg_temp"
            ].alias("series"),
            count("*").alias("day_count"),
            date_add(F.max("weather_date"), 1).alias("forecast_date"),
        )
        .filter(col("day_count") >= min_days)
    )
    best_fit = array_min(
        transform(
            lit(ALPHAS),
            lambda alpha: _apply_exponential_smoothing(col("series"), alpha),
        )
    )
    return series_df.withColumn("best", best_fit).select(
        "location_name",
        "day_count",
        "best.alpha",
        sqrt(col("best.end.sse") / (col("day_count") - 1)).alias("rmse"),
        col("best.end.level").alias("forecast_temp"),
        "forecast_date",
    )
