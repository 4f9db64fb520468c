import json
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BinaryType, DecimalType, ShortType, TimestampType

from skytally import schemas
from skytally.functions import (
    job_keys,
    json_text,
    numbers,
    times,
    type_families,
    weather,
)
from tests.support import at, make_df


def evaluate(spark, column_fn, values, data_type=schemas.STRING):
    df = make_df(
        spark, schemas.schema(value=data_type), ({"value": value} for value in values)
    )
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn, expected, data_type=schemas.STRING):
    actual = dict(
        zip(expected, evaluate(spark, column_fn, expected, data_type), strict=True)
    )
    assert {
        value: result for value, result in actual.items() if result != expected[value]
    } == {}


@given(st.lists(st.datetimes(), min_size=20, max_size=50))
def test_time_helpers_match_python(spark, timestamps):
    timestamps.append(at("2024-03-10 02:30:07.999999"))
    checks = {
        times.millisecond_text: lambda ts: ts.isoformat(" ", "milliseconds"),
        lambda c: times.hour_start(times.hour_number(c)): lambda ts: ts.replace(
            minute=0, second=0, microsecond=0
        ),
        lambda c: times.floor_minutes(c, 10): lambda ts: ts.replace(
            minute=ts.minute // 10 * 10, second=0, microsecond=0
        ),
    }
    for column_fn, reference_fn in checks.items():
        assert evaluate(spark, column_fn, timestamps, schemas.TIME) == [
            reference_fn(ts) for ts in timestamps
        ]


def test_timezone_aware_datetimes_are_converted_to_utc():
    assert times.as_utc(
        datetime(2024, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    ) == at("2023-12-31 23:00")


def test_zero_and_out_of_range_epoch_seconds_return_null(spark):
    expected = {
        0: None,
        -1: at("1969-12-31 23:59:59"),
        253402300799: at("9999-12-31 23:59:59"),
        2**62: None,
    }
    assert_maps(spark, times.from_epoch_seconds, expected, schemas.BIGINT)


def test_json_validation_requires_single_complete_value(spark):
    objects = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}', '{"end": [1]}']
    non_objects = ["[]", "[{}]", "null", "1", '"{}"', '""']
    # Deliberately corrupted for this test.
    malformed = [
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{},null",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
    ]
    malformed += [
        '{"a": [1,,2]}',
        '{"a": "\t"}',
        '{"a":1},null] junk',
        '{},{"end":"0"}]',
        '1,"0"]',
        None,
    ]
    texts = objects + non_objects + malformed
    assert_maps(
        spark, json_text.is_json_object, {text: text in objects for text in texts}
    )
    assert_maps(
        spark, json_text.is_json, {text: text not in malformed for text in texts}
    )


def parse_json_with_python(text):
    try:
        return [json.loads(text, parse_constant=int)]
    except ValueError:
        return []


def test_json_validation_matches_python_on_fuzzed_input(spark):
    rng = random.Random(0)
    texts = set()
    # Deliberately corrupted for this test: mutate one or two characters of a valid record.
    while len(texts) < 20_000:
        chars = list('{"a":{"b":[1,-2.5e1,{"c":null}],"d":"x\\n"},"e":[true,[]],"f":7}')
        for _ in range(rng.choice([1, 2])):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", *'{}[]",:\\ 0e.nx'])
        texts.add("".join(chars))
    expected_is_object = {
        text: any(isinstance(value, dict) for value in parse_json_with_python(text))
        for text in texts
    }
    assert_maps(
        spark,
        json_text.is_json,
        {text: bool(parse_json_with_python(text)) for text in texts},
    )
    assert_maps(spark, json_text.is_json_object, expected_is_object)
    assert_maps(
        spark,
        lambda text: json_text.parse_fields_as_map(text).isNotNull(),
        expected_is_object,
    )


def test_parse_decimal_accepts_only_plain_decimal_strings(spark):
    invalid_cases = dict.fromkeys(["12,5", "1e3", "NaN", "1d", " 1", "1\n", "", None])
    assert_maps(
        spark, numbers.parse_decimal, {"-12.5": -12.5, "64": 64.0, **invalid_cases}
    )


def test_builds_and_parses_job_keys(spark):
    slot = at("2024-03-10 02:00")
    key = "20240310_02_a_b: c-d "
    assert evaluate(
        spark, lambda c: job_keys.job_key(c, lit("a_b: c-d ")), [slot], schemas.TIME
    ) == [key]
    assert evaluate(spark, job_keys.key_name, [key]) == ["a_b: c-d "]
    expected_slots = {
        key: slot,
        **dict.fromkeys(["20240230_01_a", "20240115_24_a", "a", None]),
    }
    assert_maps(
        spark,
        lambda c: times.hour_start(job_keys.parse_job_key_hour(c)),
        expected_slots,
    )
    assert_maps(
        spark,
        job_keys.key_date,
        {key: date(2024, 3, 10), **dict.fromkeys(["a", "2024", "00000101_", None])},
    )


def test_seasons_are_reversed_in_southern_hemisphere(spark):
    months = [12, 2, 3, 6, 11]
    assert evaluate(spark, weather.season, months, schemas.INT) == [
        "winter",
        "winter",
        "spring",
        "summer",
        "autumn",
    ]
    southern_seasons = evaluate(
        spark, lambda c: weather.season(c, lit(True)), months, schemas.INT
    )
    assert southern_seasons == ["summer", "summer", "autumn", "winter", "spring"]


def test_maps_sql_type_names_to_type_families(spark):
    families = {
        "STRING": ["VARCHAR(16)", " text ", "String", "CHAR"],
        "INTEGER": [
            "INT",
            "integer",
            "BIGINT",
            "SMALLINT",
            "TINYINT",
            "NUMBER(38,0)",
            "decimal(9,0)",
        ],
        "FLOAT": [
            "FLOAT",
            "DOUBLE PRECISION",
            "REAL",
            "NUMBER(10,2)",
            "NUMBER",
            "NUMBER(38, 0)",
        ],
        "TIMESTAMP": ["TIMESTAMP_NTZ(9)", "timestamptz"],
        "VARIANT": ["VARIANT", "OBJECT", "array<int>"],
        "BOOLEAN": ["BOOLEAN", "bool"],
        "DATE": ["date"],
        "TIME": ["TIME(9)"],
        "BINARY(16)": ["binary(16)"],
        "DATETIME": ["datetime"],
    }
    assert_maps(
        spark,
        type_families.type_family,
        {
            name: family
            for family, type_names in families.items()
            for name in type_names
        },
    )


def test_maps_spark_types_to_type_families():
    data_types = [
        ShortType(),
        DecimalType(20, 0),
        DecimalType(9, 4),
        TimestampType(),
        BinaryType(),
    ]
    assert list(map(type_families.family_of, data_types)) == [
        "INTEGER",
        "INTEGER",
        "FLOAT",
        "TIMESTAMP",
        "BINARY",
    ]
    with pytest.raises(ValueError, match="GEOGRAPHY"):
        type_families.spark_type("GEOGRAPHY")
