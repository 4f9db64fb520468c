"""Strict JSON validation and typed extraction of JSON values."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)

from skytally.functions.columns import ColumnOrName, is_true

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _sentinel_hash(text: ColumnOrName) -> Column:
    return xxhash64(text).cast("string")


def _parse_with_sentinel(
    text: ColumnOrName, value_type: str, sentinel_template: str = '{"end":"%s"}'
) -> Column:
    """Parse ``[text,sentinel]``, which has two elements if ``text`` is a single value of ``value_type``.

    Spark's parser stops after the first complete value. The sentinel forces it to consume the whole input, exposing
    trailing characters and extra values. The sentinel contains the input's hash, so the input cannot spoof it.
    """
    sentinel_prefix, sentinel_suffix = f",{sentinel_template}]".split("%s")
    wrapped = concat(
        lit("["), text, lit(sentinel_prefix), _sentinel_hash(text), lit(sentinel_suffix)
    )
    return from_json(wrapped, f"array<{value_type}>", _STRICT_JSON_OPTIONS)


def _is_single_object(parsed: Column, text: ColumnOrName) -> Column:
    def is_valid_element(element: Column, index: Column) -> Column:
        return when(index == 0, element.isNotNull()).otherwise(
            element["end"] == _sentinel_hash(text)
        )

    return transform(parsed, is_valid_element) == expr("array(true, true)")


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one JSON object. Never returns null."""
    return is_true(
        _is_single_object(_parse_with_sentinel(text, "struct<end: string>"), text)
    )


def is_json(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type. Never returns null."""
    return is_true(
        F.slice(_parse_with_sentinel(text, "string", '"%s"'), 2, 2)
        == array(_sentinel_hash(text))
    )


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to keep the last value of a duplicate variant key. By default, Spark rejects the input."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: ColumnOrName, schema: str) -> Column:
    """Parse text that passes ``is_json_object``. A type mismatch nulls only the affected field."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_fields_as_map(text: ColumnOrName) -> Column:
    """Parse top-level fields into a string map, keeping duplicate keys. Returns null unless ``is_json_object``."""
    parsed = array(_parse_with_sentinel(text, "map<string, string>"))
    return get(
        get(F.filter(parsed, lambda values: _is_single_object(values, text)), 0), 0
    )


def variant_text(value: Column) -> Column:
    """Return the variant as a string if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def variant_integer(value: Column) -> Column:
    """Return the variant as a bigint if it is an integer literal, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def variant_number(value: Column) -> Column:
    """Return the variant as a double if it is a JSON number, otherwise null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
