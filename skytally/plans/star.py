"""Build the star schema: a narrow fact table of readings and three dimension tables."""

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from skytally.analytics.dimensions import (
    build_condition_dimension,
    build_date_dimension,
    date_key,
    build_location_dimension,
)
from skytally.functions.times import utc_date
from skytally.operators.frames import union_by_name
from skytally.plans.upkeep import get_latest_readings
from skytally.session import run_concurrently
from skytally.sources.tables import publish

_MEASUREMENTS = ("api_timestamp", "temperature", "humidity", "pressure")


@dataclasses.dataclass(frozen=True)
class StarSchema:
    readings: DataFrame
    locations: DataFrame
    dates: DataFrame
    conditions: DataFrame

    def resolved(self) -> DataFrame:
        """Return the readings joined with their main dimension attributes."""
        return (
            self.readings.join(self.locations, "location_key", "left")
            .join(self.dates, "date_key", "left")
            .join(self.conditions, "weather_id", "left")
            .select(
                "job_id",
                *("location_key", "location_name", "country"),
                *("date_key", "season"),
                *("weather_id", "category"),
                *_MEASUREMENTS,
            )
        )

    def check_keys(self) -> None:
        """Raise ``ValueError`` unless every non-null foreign key matches exactly one dimension row."""
        dimensions = {
            "location_key": self.locations,
            "date_key": self.dates,
            "weather_id": self.conditions,
        }
        invalid_keys = union_by_name(
            self.readings.select(key)
            .dropna()
            .distinct()
            .join(
                dimension.groupBy(key).count().filter(col("count") == 1),
                key,
                "left_anti",
            )
            .select(lit(key).alias("name"), col(key).cast("long").alias("value"))
            for key, dimension in dimensions.items()
        )
        count, example = invalid_keys.agg(
            F.count("*"), F.min(struct("name", "value"))
        ).first()
        if count:
            raise ValueError(
                f"{count} keys do not resolve, such as {example.name} {example.value}."
            )


def build_star_schema(
    observations: DataFrame, locations: DataFrame, output_dir: str
) -> StarSchema:
    """Write the dimensions and one reading per job under ``output_dir``, then check referential integrity."""
    dim_location, dim_date, dim_condition = run_concurrently(
        observations.sparkSession,
        lambda: publish(
            build_location_dimension(observations, locations),
            f"{output_dir}/dim_location",
        ),
        lambda: publish(build_date_dimension(observations), f"{output_dir}/dim_date"),
        lambda: publish(
            build_condition_dimension(observations),
            f"{output_dir}/dim_weather_condition",
        ),
    )
    projected = observations.select(
        "job_id",
        "processed_at",
        "load_seq",
        "location_name",
        "weather_id",
        *_MEASUREMENTS,
    )
    readings = (
        get_latest_readings(projected)
        .join(
            dim_location.select("location_name", "location_key"),
            "location_name",
            "left",
        )
        .withColumn("date_key", date_key(utc_date("api_timestamp")))
        .select("job_id", "location_key", "date_key", "weather_id", *_MEASUREMENTS)
    )
    star = StarSchema(
        publish(readings, f"{output_dir}/fact_weather_readings"),
        dim_location,
        dim_date,
        dim_condition,
    )
    star.check_keys()
    return star
