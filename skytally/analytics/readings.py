"""Fact table filters and aggregations shared by most analyses."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec

from skytally.functions.times import hour_number, utc_date
from skytally.operators.frames import union_by_name
from skytally.operators.sizing import split_for_aggregation


def filter_complete_readings(observations: DataFrame, *required: str) -> DataFrame:
    """Return readings whose location, timestamp and ``required`` columns are all non-null."""
    non_null_columns = ("location_name", "api_timestamp", *required)
    return observations.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in non_null_columns)
    )


def aggregate_hourly(observations: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate to one row per location and observed ``hour`` number. Triggers a count of the readings first."""
    keys = "location_name", hour_number("api_timestamp").alias("hour")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    splits = split_for_aggregation(
        filter_complete_readings(observations), "location_name"
    )
    return union_by_name(split.groupBy(*keys).agg(*agg_exprs) for split in splits)


def aggregate_daily(observations: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate to one row per location and observed ``weather_date``."""
    grouped = filter_complete_readings(observations).groupBy(
        "location_name", utc_date("api_timestamp").alias("weather_date")
    )
    return grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def hourly_window() -> WindowSpec:
    """Return a window over ``aggregate_hourly`` rows, partitioned by location and ordered by hour."""
    return Window.partitionBy("location_name").orderBy("hour")
