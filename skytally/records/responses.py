"""Parsing and flattening of the weather API's nested JSON responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    try_parse_json,
    try_variant_get,
    when,
)

from skytally import schemas
from skytally.functions.columns import is_true, zero_if_null
from skytally.functions.json_text import (
    allow_duplicate_keys,
    is_json_object,
    parse_object,
    variant_integer,
    variant_number,
    variant_text,
)
from skytally.functions.times import from_epoch_seconds

# Text fields are declared as variant because a string field would accept any JSON value. The weather
# array is also a variant, since one malformed element would otherwise null out the first element too.
_RESPONSE_SCHEMA = """
    coord struct<lon: double, lat: double>,
    weather variant,
    main struct<
        temp: double, feels_like: double, temp_min: double, temp_max: double,
        pressure: bigint, humidity: bigint, sea_level: bigint, grnd_level: bigint>,
    wind struct<speed: double, deg: bigint, gust: double>,
    clouds struct<all: bigint>,
    sys struct<type: bigint, id: bigint, country: variant, sunrise: bigint, sunset: bigint>,
    visibility bigint, dt bigint, timezone bigint, id bigint, name variant, base variant, cod bigint
"""

# Maps each flattened column to its JSON path in the response.
_NUMBER_PATHS = {
    "coord_lon": "coord.lon",
    "coord_lat": "coord.lat",
    "temperature": "main.temp",
    "feels_like": "main.feels_like",
    "temp_min": "main.temp_min",
    "temp_max": "main.temp_max",
    "pressure": "main.pressure",
    "humidity": "main.humidity",
    "sea_level": "main.sea_level",
    "grnd_level": "main.grnd_level",
    "wind_speed": "wind.speed",
    "wind_deg": "wind.deg",
    "wind_gust": "wind.gust",
    "visibility": "visibility",
    "clouds_all": "clouds.all",
    "dt": "dt",
    "timezone": "timezone",
    "city_id": "id",
    "sys_type": "sys.type",
    "sys_id": "sys.id",
    "cod": "cod",
}
_TEXT_PATHS = {"city_name": "name", "country": "sys.country", "base": "base"}
_EPOCH_PATHS = {"api_timestamp": "dt", "sunrise": "sys.sunrise", "sunset": "sys.sunset"}
_CONDITION_TEXT_PATHS = {
    "weather_main": "main",
    "weather_description": "description",
    "weather_icon": "icon",
}
_REQUEST_COLUMN_MAPPING = {
    "lat": "latitude",
    "lon": "longitude",
    "received_at": "processed_at",
    "body": "raw_response",
}

REPAIRABLE_COLUMNS = ("temperature", "humidity", "wind_gust", "visibility", "sys_id")


def is_valid_response() -> Column:
    """Return whether a response has a non-error HTTP status and a JSON object body. Never null."""
    return is_true(col("http_status") < 400) & is_json_object("body")


def flatten(responses: DataFrame) -> DataFrame:
    """Flatten valid responses into the fact columns, placed after any passthrough columns.

    A missing, null or mistyped value nulls only its own column, and only the first weather condition
    is used. The full body is kept as ``raw_response``, so fields outside the schema are not lost.
    """

    def get_condition_field(key: str) -> Column:
        return expr(f"try_variant_get(_parsed.weather, '$[0].{key}')")

    allow_duplicate_keys(responses.sparkSession)
    renamed = responses.withColumnsRenamed(_REQUEST_COLUMN_MAPPING)
    derived_columns = {
        "weather_id": variant_integer(get_condition_field("id")),
        **{
            name: variant_text(get_condition_field(key))
            for name, key in _CONDITION_TEXT_PATHS.items()
        },
        **{
            name: variant_text(col(f"_parsed.{path}"))
            for name, path in _TEXT_PATHS.items()
        },
        **{
            name: from_epoch_seconds(f"_parsed.{path}")
            for name, path in _EPOCH_PATHS.items()
        },
        **{name: expr(f"_parsed.{path}") for name, path in _NUMBER_PATHS.items()},
    }
    passthrough_columns = [
        name for name in renamed.columns if name not in schemas.FACT_COLUMNS.names
    ]
    parsed = renamed.withColumn(
        "_parsed", parse_object("raw_response", _RESPONSE_SCHEMA)
    )
    return parsed.withColumns(derived_columns).selectExpr(
        *passthrough_columns, *schemas.FACT_COLUMNS.names
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate and flatten the valid recorded responses, keeping ``response_id`` and ``worker_id``."""
    projected = responses.select(
        "response_id",
        "worker_id",
        "job_id",
        "location_name",
        "http_status",
        *_REQUEST_COLUMN_MAPPING,
    )
    return flatten(projected.filter(is_valid_response()).drop("http_status").distinct())


def parse_raw_responses(observations: DataFrame) -> DataFrame:
    """Parse each ``raw_response`` JSON object into a ``response`` variant that can be stored and queried by path."""
    allow_duplicate_keys(observations.sparkSession)
    parseable = observations.filter(
        col("raw_response").isNotNull() & is_json_object("raw_response")
    )
    return parseable.select(
        "load_seq", "job_id", try_parse_json("raw_response").alias("response")
    )


def extract_extra_fields(responses: DataFrame) -> DataFrame:
    """Extract unflattened fields from ``parse_raw_responses`` output: rain, snow, extra conditions and notices."""

    def get_field(path: str, data_type: str = "variant") -> Column:
        return try_variant_get("response", path, data_type)

    return responses.select(
        "load_seq",
        "job_id",
        variant_number(get_field("$.rain['1h']")).alias("rain_1h"),
        variant_number(get_field("$.snow['1h']")).alias("snow_1h"),
        zero_if_null(array_size(get_field("$.weather", "array<variant>"))).alias(
            "condition_count"
        ),
        variant_text(get_field("$.weather[1].main")).alias("second_condition"),
        variant_text(get_field("$.notices[0].text")).alias("notice_text"),
    )


def fill_nulls_from_raw(
    observations: DataFrame, columns: tuple[str, ...] = REPAIRABLE_COLUMNS
) -> DataFrame:
    """Fill nulls in numeric ``columns`` from each row's ``raw_response``, counting them in ``repaired_fields``.

    Non-null values are never overwritten. Rows with no nulls in ``columns`` are not parsed.
    """
    needs_repair = expr(
        f"raw_response IS NOT NULL AND ({' OR '.join(f'{name} IS NULL' for name in columns)})"
    )
    parsed = when(
        needs_repair & is_json_object("raw_response"),
        parse_object("raw_response", _RESPONSE_SCHEMA),
    )
    raw_values = {name: col(f"_parsed.{_NUMBER_PATHS[name]}") for name in columns}
    repaired_count = sum(
        (col(name).isNull() & value.isNotNull()).cast("int")
        for name, value in raw_values.items()
    )
    repaired_columns = {
        name: coalesce(name, value) for name, value in raw_values.items()
    }
    return (
        observations.withColumn("_parsed", parsed)
        .withColumns({**repaired_columns, "repaired_fields": repaired_count})
        .drop("_parsed")
    )
