"""Reports on export files: load status, rejected rows and merge dry runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    count,
    count_if,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from skytally import schemas
from skytally.functions.columns import zero_if_null
from skytally.sources.export_files import parse_export_date


def files_with_rejects(validated_rows: DataFrame) -> DataFrame:
    """Return row counts and the first error for each file that has at least one rejected row."""
    rejected_row_no = when(col("reject_reason").isNotNull(), col("row_no"))
    return (
        validated_rows.groupBy("file_path")
        .agg(
            count("*").alias("rows_parsed"),
            count_if(col("reject_reason").isNull()).alias("rows_loaded"),
            count("reject_reason").alias("rows_rejected"),
            F.min(rejected_row_no).alias("first_error_row"),
            min_by("reject_reason", rejected_row_no).alias("first_error"),
        )
        .filter(col("rows_rejected") > 0)
        .withColumn(
            "load_status", when(col("rows_loaded") == 0, "failed").otherwise("partial")
        )
    )


def get_file_statuses(export_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Classify each export file as ``loaded``, ``changed`` since it was loaded, or ``new``."""
    version_key = schemas.FILE_VERSION.names
    loaded_versions = history.select(
        *version_key, lit(True).alias("is_loaded")
    ).distinct()
    load_stats = (
        history.distinct()
        .groupBy("file_path")
        .agg(count("*").alias("past_loads"), F.max("loaded_at").alias("last_loaded_at"))
    )
    status = (
        when(col("is_loaded"), "loaded")
        .when(col("past_loads") > 0, "changed")
        .otherwise("new")
    )
    return (
        export_rows.groupBy(*version_key)
        .agg(count("*").alias("row_count"))
        .join(loaded_versions, version_key, "left")
        .join(load_stats, "file_path", "left")
        .select(
            *version_key,
            "row_count",
            status.alias("load_status"),
            zero_if_null("past_loads").alias("past_loads"),
            "last_loaded_at",
        )
    )


def compute_catch_up_counts(
    validated_rows: DataFrame, observations: DataFrame
) -> DataFrame:
    """Count the keys that merging each export date in order would stage, insert and update.

    A key counts as an insert on the first date it appears, so no merge has to run. Keys already in
    the fact table count as inserts on a null date, which sorts first.
    """
    accepted_key = when(col("reject_reason").isNull(), col("job_id")).alias("job_id")
    exported = validated_rows.select(
        accepted_key, parse_export_date().alias("date")
    ).filter(col("date").isNotNull())
    key_dates = (
        exported.unionByName(observations.select("job_id"), allowMissingColumns=True)
        .groupBy("job_id")
        .agg(sort_array(collect_set(struct("date"))).alias("dates"))
        .select(
            col("job_id").isNotNull().alias("is_key"),
            posexplode("dates.date").alias("turn", "export_date"),
        )
    )
    staged_count = col("staged_keys")
    insert_count = col("new_keys")
    return (
        key_dates.groupBy("export_date")
        .agg(
            count_if("is_key").alias("staged_keys"),
            count_if(col("is_key") & (col("turn") == 0)).alias("new_keys"),
        )
        .select(
            "export_date",
            when(staged_count == 0, "skipped")
            .otherwise("success")
            .alias("merge_status"),
            staged_count,
            insert_count,
            (staged_count - insert_count).alias("updated_keys"),
            # Only one row per date remains, so an unpartitioned window is safe.
            F.sum(insert_count)
            .over(Window.orderBy(asc_nulls_first("export_date")))
            .alias("total_keys"),
        )
        .filter(col("export_date").isNotNull())
    )
