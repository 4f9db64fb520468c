"""Dimension tables for the star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_part,
    dayofmonth,
    expr,
    lit,
    month,
    struct,
    weekday,
    weekofyear,
    when,
    year,
)

from skytally.analytics.readings import filter_complete_readings
from skytally.functions.times import utc_date
from skytally.functions.weather import condition_category, season
from skytally.operators.frames import union_by_name
from skytally.operators.keyed import get_latest_by_key
from skytally.operators.ordering import add_row_numbers, with_adjacent_rows
from skytally.reports.daily import build_date_spine

_LOCATION_COLUMNS = ("latitude", "longitude", "city_name", "country")
_CITY_COLUMNS = ("city_id", "city_name")


def build_location_dimension(
    observations: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return each listed or observed location with the coordinates, city and country of its latest complete reading.

    ``location_key`` is a sequential surrogate key assigned in name order. Unlike a hash, it cannot collide.
    """
    location_records = union_by_name(
        [
            observations.select(
                "location_name", "api_timestamp", "load_seq", *_LOCATION_COLUMNS
            ),
            locations.select(
                col("name").alias("location_name"), lit(True).alias("is_listed")
            ),
        ]
    )
    is_complete = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in _LOCATION_COLUMNS)
    )
    dimension = (
        location_records.filter(col("location_name").isNotNull())
        .groupBy("location_name")
        .agg(
            F.max(
                when(
                    is_complete, struct("api_timestamp", "load_seq", *_LOCATION_COLUMNS)
                )
            ).alias("latest"),
            F.min("api_timestamp").alias("first_seen"),
            F.max("api_timestamp").alias("last_seen"),
            (count("is_listed") > 0).alias("is_listed"),
        )
        .select(
            "location_name",
            *(f"latest.{name}" for name in _LOCATION_COLUMNS),
            "first_seen",
            "last_seen",
            "is_listed",
        )
    )
    return add_row_numbers(dimension, "location_key", ["location_name"]).select(
        "location_key", *dimension.columns
    )


def city_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the city the API matched to each location, with no gaps or overlaps."""
    readings = filter_complete_readings(observations, "city_id").select(
        "location_name", "api_timestamp", "load_seq", *_CITY_COLUMNS
    )
    deduplicated = get_latest_by_key(
        readings, ["location_name", "api_timestamp"], ["load_seq"]
    ).drop("load_seq")

    def add_lag_and_lead(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        return with_adjacent_rows(
            df, ["location_name"], "api_timestamp", utc_date("api_timestamp"), columns
        )

    changes = add_lag_and_lead(deduplicated, _CITY_COLUMNS).filter(
        ~col("previous").eqNullSafe(struct(*_CITY_COLUMNS))
    )
    versions = add_lag_and_lead(
        changes.select(*deduplicated.columns), ("api_timestamp",)
    ).select(
        "location_name",
        *_CITY_COLUMNS,
        col("api_timestamp").alias("valid_from"),
        col("following.api_timestamp").alias("valid_to"),
    )
    numbered = add_row_numbers(
        versions, "version_no", ["valid_from"], within=["location_name"]
    )
    return numbered.select(
        "location_name", "version_no", *_CITY_COLUMNS, "valid_from", "valid_to"
    )


def date_key(date_col: Column) -> Column:
    """Encode a date as a ``yyyyMMdd`` integer."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def build_date_dimension(observations: DataFrame) -> DataFrame:
    """Return every date in the observed range, with its ISO week and northern hemisphere season."""
    date_col = col("weather_date")
    return build_date_spine(observations).select(
        date_col,
        date_key(date_col).alias("date_key"),
        year(date_col).alias("year_no"),
        month(date_col).alias("month_no"),
        date_part(lit("YEAROFWEEK"), date_col).alias("iso_year"),
        weekofyear(date_col).alias("iso_week"),
        (weekday(date_col) + 1).alias("weekday_no"),
        season(month(date_col)).alias("season"),
    )


def build_condition_dimension(observations: DataFrame) -> DataFrame:
    """Return each condition code with its most frequent label and description, and the derived category."""
    main = col("weather_main")
    description = col("weather_description")
    candidate = when(
        main.isNotNull() & description.isNotNull(),
        struct(-col("count"), main, description),
    )
    return (
        observations.filter(col("weather_id").isNotNull())
        .groupBy("weather_id", main, description)
        .count()
        .groupBy("weather_id")
        .agg(F.min(candidate).alias("usual"), F.sum("count").alias("readings"))
        .select(
            "weather_id",
            "usual.weather_main",
            "usual.weather_description",
            condition_category("usual.weather_main").alias("category"),
            "readings",
        )
    )
