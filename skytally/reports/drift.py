"""Schema drift detection for catalog tables, export files and API responses."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_intersect,
    arrays_zip,
    col,
    collect_set,
    explode,
    inline,
    json_object_keys,
    lit,
    lower,
    max_by,
    posexplode_outer,
    transform,
    when,
)

from skytally.functions.json_text import is_json_object
from skytally.functions.type_families import type_family
from skytally.records.responses import is_valid_response
from skytally.session import collect_bounded
from skytally.sources.catalog import MAX_COLUMNS


def audit_tables(table_columns: DataFrame, expected_columns: DataFrame) -> DataFrame:
    """Classify each dataset's expected columns as ``fine``, ``addable``, ``blocked`` or ``mismatched``.

    Extra columns and nullability changes are ignored because they do not break a load.
    """
    expected_rows = collect_bounded(expected_columns, MAX_COLUMNS, "wanted columns")
    names, families, nullable = (
        lit([row[field] for row in expected_rows])
        .cast(f"array<{data_type}>")
        .alias(field)
        for field, data_type in (
            ("column_name", "string"),
            ("type_family", "string"),
            ("is_nullable", "boolean"),
        )
    )
    expected = (
        table_columns.select("dataset")
        .distinct()
        .select("*", inline(arrays_zip(names, families, nullable)))
    )
    actual = table_columns.groupBy(
        "dataset", lower("column_name").alias("folded_name")
    ).agg(max_by("data_type", "column_no").alias("data_type"))
    family = col("current_family")
    status = (
        when(family.isNull() & col("is_nullable"), "addable")
        .when(family.isNull(), "blocked")
        .when(family != col("type_family"), "mismatched")
        .otherwise("fine")
    )
    return (
        expected.withColumn("folded_name", lower("column_name"))
        .join(actual, ["dataset", "folded_name"], "left")
        .withColumn("current_family", type_family("data_type"))
        .select("dataset", "column_name", "current_family", status.alias("verdict"))
    )


def audit_files(export_rows: DataFrame, fact_columns: list[str]) -> DataFrame:
    """Report each export file's ``missing`` and ``extra`` columns, which a load would silently null or drop."""
    expected = lit(fact_columns).cast("array<string>")
    # Rows in a file nearly always have the same JSON keys, so pre-aggregate by key list.
    key_list_counts = (
        export_rows.filter(is_json_object("record_json"))
        .groupBy("file_path", json_object_keys("record_json").alias("keys"))
        .agg(F.count("*").alias("rows"))
        .withColumn("keys", transform("keys", lambda key: lower(key)))
    )
    # A null "extra" marks the file-level group, which collects the fact columns present in any of the file's rows.
    is_file_level = col("extra").isNull()
    present = array_intersect(expected, "keys")
    extras = array_append(array_except("keys", expected), lit(None))
    return (
        key_list_counts.select(
            "file_path", "rows", present.alias("found"), explode(extras).alias("extra")
        )
        .select(
            "*",
            posexplode_outer(when(is_file_level, col("found"))).alias("place", "name"),
        )
        .groupBy("file_path", "extra")
        .agg(
            F.sum(when(col("place") > 0, 0).otherwise(col("rows"))).alias(
                "affected_rows"
            ),
            collect_set("name").alias("present"),
        )
        .select(
            "file_path",
            explode(
                when(is_file_level, array_except(expected, "present")).otherwise(
                    array("extra")
                )
            ),
            when(is_file_level, "missing").otherwise("extra"),
            "affected_rows",
        )
        .toDF("file_path", "column_name", "drift", "affected_rows")
    )


_JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def _count_document_leaves(document: dict) -> Counter:
    """Count the leaves of a JSON object by ``(path, type)``."""
    leaf_counts = Counter()
    stack = list(document.items())
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", item) for key, item in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", item) for item in value]
        else:
            leaf_counts[path, _JSON_TYPES[type(value)]] += 1
    return leaf_counts


def _count_batch_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of responses to one row per JSON path and type."""
    for batch in batches:
        leaves = [
            (row_index, *leaf, count)
            for row_index, body in enumerate(batch["body"].to_pylist())
            for leaf, count in _count_document_leaves(json.loads(body)).items()
        ]
        if not leaves:
            continue
        indices, paths, types, counts = map(pa.array, zip(*leaves))
        table = pa.table(
            {
                "json_path": paths,
                "json_type": types,
                "n": counts,
                "at": batch["received_at"].take(indices),
            }
        )
        aggregates = [("n", "count"), ("n", "sum"), ("at", "min"), ("at", "max")]
        yield from table.group_by(
            ["json_path", "json_type"], use_threads=False
        ).aggregate(aggregates).to_batches()


def profile_json_paths(responses: DataFrame) -> DataFrame:
    """Return counts and first and last seen timestamps for each leaf path and type in the valid responses.

    A path that appears, disappears or changes type indicates an upstream schema change.
    """
    bodies = (
        responses.filter(is_valid_response())
        .select("response_id", "received_at", "body")
        .distinct()
    )
    partial_aggregates = bodies.drop("response_id").mapInArrow(
        _count_batch_leaves,
        "json_path string, json_type string, n_count bigint, n_sum bigint, at_min timestamp_ntz, at_max timestamp_ntz",
    )
    return partial_aggregates.groupBy("json_path", "json_type").agg(
        F.sum("n_count").alias("responses"),
        F.sum("n_sum").alias("occurrences"),
        F.min("at_min").alias("first_seen"),
        F.max("at_max").alias("last_seen"),
    )
