"""Strict numeric string parsing. Unlike Spark's casts, these patterns reject ``NaN``, ``1e3`` and ``1d``."""

from pyspark.sql import Column
from pyspark.sql.functions import when

DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
WHOLE_NUMBER_PATTERN = r"^[+-]?\d+(\.0*)?\z"


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``-12.5`` as a double, returning null for any other format."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
