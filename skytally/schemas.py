"""Schemas for input data and stored tables. Timestamps are ``timestamp_ntz`` values in UTC."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIME = TimestampNTZType()

# Field metadata key that marks a string column as containing JSON.
JSON_METADATA_KEY = "holds_json"


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


FLAT_COLUMNS = schema(
    StructType([StructField("job_id", STRING, nullable=False)]),
    location_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    processed_at=TIME,
    coord_lon=DOUBLE,
    coord_lat=DOUBLE,
    weather_id=BIGINT,
    weather_main=STRING,
    weather_description=STRING,
    weather_icon=STRING,
    temperature=DOUBLE,
    feels_like=DOUBLE,
    temp_min=DOUBLE,
    temp_max=DOUBLE,
    pressure=BIGINT,
    humidity=BIGINT,
    sea_level=BIGINT,
    grnd_level=BIGINT,
    wind_speed=DOUBLE,
    wind_deg=BIGINT,
    wind_gust=DOUBLE,
    visibility=BIGINT,
    clouds_all=BIGINT,
    dt=BIGINT,
    api_timestamp=TIME,
    timezone=BIGINT,
    city_id=BIGINT,
    city_name=STRING,
    country=STRING,
    sunrise=TIME,
    sunset=TIME,
    sys_type=BIGINT,
    sys_id=BIGINT,
    base=STRING,
    cod=BIGINT,
)
FACT_COLUMNS = schema(
    FLAT_COLUMNS,
    StructType(
        [StructField("raw_response", STRING, metadata={JSON_METADATA_KEY: True})]
    ),
)
TIME_COLUMNS = [field.name for field in FACT_COLUMNS if field.dataType == TIME]

# Staging and export files store the four timestamp columns as strings.
EXPORT_FILE = schema(
    **{f.name: STRING if f.dataType == TIME else f.dataType for f in FACT_COLUMNS}
)

FILE_VERSION = schema(file_path=STRING, file_size=BIGINT, modified_at=TIME)
FILE_ROW = schema(FILE_VERSION, row_no=INT)

LOCATIONS = schema(location_id=BIGINT, name=STRING, lat=DOUBLE, lon=DOUBLE)
LOCATION_LINES = schema(list_file=STRING, line_no=INT, line_text=STRING)
API_RESPONSES = schema(
    response_id=BIGINT,
    site=STRING,
    run_id=STRING,
    job_id=STRING,
    location_name=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    exec_time=STRING,
    worker_id=BIGINT,
    received_at=TIME,
    http_status=INT,
    body=STRING,
)
STAGED_RECORDS = schema(
    schema(seq=BIGINT, doc_id=STRING, worker_id=BIGINT), EXPORT_FILE
)
RECORD_PATCHES = schema(
    patch_id=BIGINT, job_id=STRING, field_name=STRING, new_value=DOUBLE
)
JOB_LEDGER = schema(
    entry_id=BIGINT,
    job_id=STRING,
    job_state=STRING,
    run_id=STRING,
    logged_at=TIME,
    staged_seq=BIGINT,
    reason=STRING,
)
EXPORT_ROWS = schema(FILE_ROW, record_json=STRING)
LOAD_HISTORY = schema(FILE_VERSION, loaded_at=TIME)
OBSERVATIONS = schema(schema(load_seq=BIGINT), FACT_COLUMNS)
OBSERVATION_ARCHIVE = schema(
    archive_seq=BIGINT,
    location_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    api_timestamp=TIME,
    temperature=DOUBLE,
    humidity=BIGINT,
    pressure=BIGINT,
    wind_speed=DOUBLE,
)
GAUGE_SAMPLES = schema(site=STRING, metric=STRING, ts=TIME, gauge_value=DOUBLE)
TABLE_COLUMNS = schema(
    dataset=STRING,
    column_no=INT,
    column_name=STRING,
    data_type=STRING,
    is_nullable=BOOLEAN,
    default_text=STRING,
)
EXPECTED_COLUMNS = schema(
    column_name=STRING,
    column_no=INT,
    type_family=STRING,
    is_nullable=BOOLEAN,
    default_text=STRING,
)
DAILY_SUMMARY = schema(
    location_name=STRING,
    weather_date=DATE,
    avg_temp=DOUBLE,
    min_temp=DOUBLE,
    max_temp=DOUBLE,
    avg_humidity=DOUBLE,
    weather_condition=STRING,
    data_points=BIGINT,
)
