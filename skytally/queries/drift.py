"""Schema drift and schema evolution queries."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from skytally import schemas
from skytally.operators.frames import spread
from skytally.plans.stores import Stores
from skytally.queries._trial import observations
from skytally.reports.drift import audit_files, audit_tables, profile_json_paths
from skytally.session import materialize, scratch_path
from skytally.sources.catalog import (
    CatalogTable,
    SchemaChanges,
    default_sql,
    build_expected_schema,
)
from skytally.sources.snapshot import read_snapshot

_RECHECK_RESULT_TYPE = "array<struct<run_no int, column_name string, stored_family string, verdict string, filled_rows bigint>>"


def _create_evolved_table(
    spark: SparkSession, folder: str
) -> tuple[CatalogTable, SchemaChanges]:
    """Write the observations unchanged to a table, then evolve it to the expected schema."""
    table = dataclasses.replace(
        Stores.scratch(spark).facts, columns=schemas.OBSERVATIONS, partitioning=None
    )
    table.append(observations(spark, folder))
    table = dataclasses.replace(
        table,
        columns=build_expected_schema(read_snapshot(spark, folder, "expected_columns")),
    )
    return table, table.ensure()


def ensure_table(spark: SparkSession, folder: str) -> DataFrame:
    """Add missing nullable columns to the fact table, and return non-null and default value counts per column."""
    table, changes = _create_evolved_table(spark, folder)
    df = table.read()
    defaults = {name: default_sql(table.columns[name]) for name in changes.added}
    column_stats = (
        struct(
            lit(name.lower()).alias("column_name"),
            lit(name in changes.added).alias("was_added"),
            count("*").alias("row_count"),
            count(df[index]).alias("filled_rows"),
            (
                count_if(df[index] == expr(defaults[name]))
                if defaults.get(name)
                else lit(None)
            )
            .cast("long")
            .alias("default_rows"),
        )
        for index, name in enumerate(df.columns)
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def evolve_table(spark: SparkSession, folder: str) -> DataFrame:
    """Add missing nullable columns to the fact table, and return their values for the existing rows."""
    table, changes = _create_evolved_table(spark, folder)
    return table.read().select("load_seq", "job_id", *changes.added)


def recheck_stored_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Check and evolve a table's schema in two runs that share only its files, and return each run's results."""
    expected_columns = read_snapshot(spark, folder, "expected_columns")
    path = scratch_path(spark, "observations")
    observations(spark, folder).write.parquet(path)

    def run_schema_check(run_no: int) -> DataFrame:
        table = CatalogTable(
            spark,
            path,
            build_expected_schema(expected_columns),
            name=Stores.scratch(spark).facts.name,
        )
        changes, df = table.ensure(), table.read()
        actual_columns = {
            name.lower(): df[index] for index, name in enumerate(df.columns)
        }
        column_stats = (
            struct(
                lit(run_no).alias("run_no"),
                lit(name).alias("column_name"),
                lit(changes.found.get(name.lower()))
                .cast("string")
                .alias("stored_family"),
                lit(changes.verdict(name)).alias("verdict"),
                (
                    count(actual_columns[name.lower()])
                    if name.lower() in actual_columns
                    else lit(None)
                ).alias("filled_rows"),
            )
            for name in table.columns.names
        )
        return materialize(
            df.agg(array(*column_stats).cast(_RECHECK_RESULT_TYPE).alias("all")).select(
                inline("all")
            )
        )

    return run_schema_check(1).union(run_schema_check(2))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Audit table schemas, classifying each expected column as matching, addable, blocked or a type mismatch."""
    return audit_tables(
        read_snapshot(spark, folder, "table_columns"),
        read_snapshot(spark, folder, "expected_columns"),
    )


def file_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns that differ between each export file and the fact table."""
    expected_columns = read_snapshot(spark, folder, "expected_columns")
    fact_schema = build_expected_schema(
        expected_columns.filter(col("column_no") <= len(schemas.FACT_COLUMNS))
    )
    return audit_files(
        spread(read_snapshot(spark, folder, "export_rows")), fact_schema.names
    )


def payload_path_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each JSON path and value type in the responses, with its frequency and when it was first seen."""
    return profile_json_paths(read_snapshot(spark, folder, "api_responses"))
