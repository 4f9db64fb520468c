"""CSV location lists with a header row. Fields are parsed by position, since headers use ``lon`` or ``long``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    monotonically_increasing_id,
    regexp_replace,
    trim,
    when,
)

from skytally.functions.columns import is_true
from skytally.functions.geo import is_position
from skytally.functions.numbers import parse_decimal
from skytally.operators.ordering import add_row_numbers

# Read coordinates as strings so that a malformed number only invalidates its own line.
_CSV_SCHEMA = "name string, lat string, lon string, malformed string"
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
}


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``name``, ``lat``, ``lon`` and ``is_valid``, skipping empty lines."""
    line_text = regexp_replace("line_text", r"\r\z", "")
    is_valid = col("fields.malformed").isNull() & (col("name") != "") & is_position()
    return (
        lines_df.filter(line_text != "")
        .withColumn("fields", from_csv(line_text, _CSV_SCHEMA, _CSV_OPTIONS))
        .withColumn("name", col("fields.name"))
        .withColumns(
            {axis: parse_decimal(trim(f"fields.{axis}")) for axis in ("lat", "lon")}
        )
        .withColumn("is_valid", is_true(is_valid))
        .withColumns(
            {
                field: when(col("is_valid"), col(field))
                for field in ("name", "lat", "lon")
            }
        )
        .drop("line_text", "fields")
    )


def parse_location_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``(list_file, line_no, line_text)`` rows from multiple lists into typed columns.

    Invalid lines are kept, with ``is_valid`` set to false and null location fields, so they can be
    identified and fixed.
    """
    return _parse_lines(lines_df.filter(col("line_no") != 1))


def read_location_list(spark: SparkSession, path: str) -> DataFrame:
    """Read valid locations from the CSV files at ``path``, assigning ``location_id`` in file and line order."""
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    # Headers have no numeric coordinates, so they are filtered out as invalid lines.
    valid_df = _parse_lines(lines_df).filter("is_valid")
    numbered_df = add_row_numbers(
        valid_df, "location_id", ["file_path", "file_block_start", "place"]
    )
    return numbered_df.select("location_id", "name", "lat", "lon")
