"""Health dashboard panels and alerts, built from ``(site, metric, ts, gauge_value)`` samples."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    desc_nulls_first,
    lit,
    max_by,
    when,
)

from skytally.functions.times import hour_number, time_literal
from skytally.operators.frames import union_by_name
from skytally.operators.ordering import add_row_numbers
from skytally.records.ledger import QUEUE_GAUGES

GAUGE_KEY = ("site", "metric")
COUNT_GAUGES = ("staged_record_count", "fact_row_count")
DASHBOARD_RANGE = timedelta(hours=6)
ALERT_THRESHOLD = 80.0

_SAMPLE_COLUMNS = (*GAUGE_KEY, "ts", "gauge_value")


def _filter_dashboard_samples(
    samples: DataFrame, metrics: Iterable[str], as_of: datetime, lookback: timedelta
) -> DataFrame:
    in_range = col("ts").between(time_literal(as_of - lookback), time_literal(as_of))
    return samples.filter(col("metric").isin(*metrics) & in_range).select(
        *_SAMPLE_COLUMNS
    )


def build_backlog_panels(
    samples: DataFrame, as_of: datetime, lookback: timedelta = DASHBOARD_RANGE
) -> DataFrame:
    """Return the latest non-null value of each queue gauge in the lookback window ending at ``as_of``."""
    return (
        _filter_dashboard_samples(samples, QUEUE_GAUGES.values(), as_of, lookback)
        .filter(col("gauge_value").isNotNull())
        .groupBy(*GAUGE_KEY)
        .agg(F.max("ts").alias("ts"), max_by("gauge_value", "ts").alias("gauge_value"))
    )


def build_storage_panels(
    samples: DataFrame, as_of: datetime, lookback: timedelta = DASHBOARD_RANGE
) -> DataFrame:
    """Return both row-count series in the lookback window, numbered by time. Nulls are kept as gaps in the chart."""
    points = _filter_dashboard_samples(
        samples, COUNT_GAUGES, as_of, lookback
    ).distinct()
    return add_row_numbers(points, "sort_position", ["ts"], within=GAUGE_KEY)


def find_alert_periods(
    samples: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Find the periods in which a queue length or the staging row count stayed at or above ``threshold``.

    Only a value below the threshold ends a period; null samples and gaps do not. Each period is therefore
    keyed by its closing sample. That sample is first looked up within each hour, and segments that touch
    an hour boundary are then merged, so no task has to sort a gauge's full history.
    """
    is_breach = col("gauge_value") >= threshold
    # The fact table only ever grows, so its row count is excluded from alerting.
    monitored = samples.filter(
        (col("metric") != "fact_row_count") & col("gauge_value").isNotNull()
    )
    rest_of_hour_window = Window.partitionBy(*GAUGE_KEY, "hour").orderBy(desc("ts"))
    segments = (
        monitored.select(*_SAMPLE_COLUMNS)
        .distinct()
        .withColumn("hour", hour_number("ts"))
        .withColumn(
            "closed_at", F.min(when(~is_breach, col("ts"))).over(rest_of_hour_window)
        )
        .groupBy(*GAUGE_KEY, "hour", "closed_at")
        .agg(
            F.min(when(is_breach, col("ts"))).alias("started_at"),
            F.max(when(is_breach, col("ts"))).alias("last_at"),
            count_if(is_breach).alias("samples"),
            F.max("gauge_value").alias("peak_value"),
        )
    )
    first_closed_at = F.min("closed_at").over(Window.partitionBy(*GAUGE_KEY, "hour"))
    merge_window = Window.partitionBy(*GAUGE_KEY, "inside_hour").orderBy(
        desc("hour"), desc_nulls_first("closed_at")
    )
    return (
        segments.withColumn(
            "inside_hour", when(col("closed_at") > first_closed_at, col("hour"))
        )
        .filter((col("samples") > 0) | col("inside_hour").isNull())
        .withColumn("closed_at", F.min("closed_at").over(merge_window))
        .filter(col("samples") > 0)
        .groupBy(*GAUGE_KEY, "closed_at")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_at").alias("last_at"),
            F.sum("samples").alias("samples"),
            F.max("peak_value").alias("peak_value"),
        )
        .withColumn("is_open", col("closed_at").isNull())
        .drop("closed_at")
    )


def dashboard(
    samples: DataFrame, as_of: datetime, lookback: timedelta = DASHBOARD_RANGE
) -> DataFrame:
    """Union all sites' ``latest`` queue lengths, row count ``series`` and open ``alert``s into one panel table.

    Alert rows hold the alert's start time and peak value.
    """
    alerts = find_alert_periods(samples).filter("is_open")
    panels = {
        "latest": build_backlog_panels(samples, as_of, lookback),
        "series": _filter_dashboard_samples(
            samples, COUNT_GAUGES, as_of, lookback
        ).distinct(),
        "alert": alerts.withColumnsRenamed(
            {"started_at": "ts", "peak_value": "gauge_value"}
        ),
    }
    return union_by_name(
        df.select(lit(name).alias("panel"), *_SAMPLE_COLUMNS)
        for name, df in panels.items()
    )
