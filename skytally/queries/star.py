"""Star schema queries. Each query writes its table and reads it back."""

from pyspark.sql import DataFrame, SparkSession

from skytally.analytics import dimensions
from skytally.plans.star import build_star_schema
from skytally.queries._trial import observations
from skytally.session import scratch_path
from skytally.sources.snapshot import read_snapshot
from skytally.sources.tables import publish


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every configured or observed location with its latest city, coordinates and country."""
    locations_df = dimensions.build_location_dimension(
        observations(spark, folder), read_snapshot(spark, folder, "locations")
    )
    return publish(locations_df, scratch_path(spark, "dim_location"))


def dim_location_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the validity periods of each location-to-city mapping returned by the weather service."""
    return publish(
        dimensions.city_history(observations(spark, folder)),
        scratch_path(spark, "city_history"),
    )


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a date dimension covering the readings' date range, with week, month and season."""
    return publish(
        dimensions.build_date_dimension(observations(spark, folder)),
        scratch_path(spark, "dim_date"),
    )


def dim_weather_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every condition code with its most common description and its category."""
    conditions_df = dimensions.build_condition_dimension(observations(spark, folder))
    return publish(conditions_df, scratch_path(spark, "dim_weather_condition"))


def fact_weather_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full star schema and return one reading per job with its dimension keys resolved."""
    locations_df = read_snapshot(spark, folder, "locations")
    return build_star_schema(
        observations(spark, folder), locations_df, scratch_path(spark, "star")
    ).resolved()
