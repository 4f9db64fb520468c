"""Prepare staged records and fact rows for export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from skytally import schemas
from skytally.functions.json_text import is_json
from skytally.functions.times import millisecond_text, parse_time

INTERNAL_COLUMNS = ("doc_id", "worker_id")


def drop_internal_columns(df: DataFrame) -> DataFrame:
    return df.drop(*INTERNAL_COLUMNS)


def normalize_time_columns(df: DataFrame) -> DataFrame:
    """Format any timestamp columns present as millisecond-precision strings. Unparseable values become null."""
    column_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: millisecond_text(
                parse_time(name) if column_types[name] == "string" else name
            )
            for name in schemas.TIME_COLUMNS
            if name in column_types
        }
    )


def clean_for_export(df: DataFrame) -> DataFrame:
    return normalize_time_columns(drop_internal_columns(df))


def is_convertible() -> Column:
    """Return whether a record is exportable: its raw response is null or valid JSON. The result is never null."""
    return col("raw_response").isNull() | is_json("raw_response")
