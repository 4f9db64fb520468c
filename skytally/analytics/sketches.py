"""Approximate aggregations using fixed-size sketches, where exact results would require shuffling every reading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from skytally.functions.columns import zero_if_null
from skytally.functions.times import month_start
from skytally.operators.frames import rollup_with_total
from skytally.reports.daily import get_dated_readings

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_HLL_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

_PERIOD_KINDS = ["total", "month", "day"]
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily_sketches(observations: DataFrame) -> DataFrame:
    """Compute the reading count and HyperLogLog sketches of locations and jobs for each date."""

    def build_sketch(column_name: str) -> Column:
        # HLL sketches ignore empty strings, so append a suffix to count them like any other value.
        return hll_sketch_agg(concat(column_name, lit(".")), _HLL_PRECISION)

    return (
        get_dated_readings(observations)
        .groupBy("weather_date")
        .agg(
            count("*").alias("row_count"),
            build_sketch("location_name").alias("locations"),
            build_sketch("job_id").alias("jobs"),
        )
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct location and job counts per day, per month and overall, using only ``daily_sketches`` output."""
    periods = rollup_with_total(
        sketches.withColumn("month", month_start("weather_date")),
        ["month", "weather_date"],
        readings=zero_if_null(F.sum("row_count")),
        approx_locations=hll_sketch_estimate(hll_union_agg("locations", True)),
        approx_jobs=hll_sketch_estimate(hll_union_agg("jobs", True)),
    )
    return periods.select(
        get(lit(_PERIOD_KINDS), "depth").alias("period_kind"),
        coalesce("weather_date", "month").alias("period_start"),
        "readings",
        "approx_locations",
        "approx_jobs",
    )


def compute_temperature_percentiles(observations: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per country and month."""
    estimates = percentile_approx(
        "temperature", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        observations.filter(
            col("api_timestamp").isNotNull() & col("temperature").isNotNull()
        )
        .groupBy("country", month_start("api_timestamp").alias("month_start"))
        .agg(
            count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
