"""Maintain the daily summary table and publish the daily report by overwriting individual date partitions."""

import dataclasses
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit

from skytally.functions.times import utc_date
from skytally.reports.daily import (
    get_dated_readings,
    get_readings_for_dates,
    build_daily_report,
    format_report_lines,
    summarise,
)
from skytally.sources.tables import Partitioning, StoredTable

# A DataFrame of fact rows, or the stored fact table, which allows partition pruning.
FactSource = DataFrame | StoredTable

BY_REPORT_DATE = Partitioning("report_date")


@dataclasses.dataclass(frozen=True)
class PublishedReport:
    path: str
    summary_rows: int
    location_groups: int
    condition_groups: int
    lines: DataFrame = dataclasses.field(repr=False)


def read_facts_for_dates(
    facts: FactSource, date_filter: Callable[[str], bool]
) -> DataFrame:
    """Return a superset of the fact rows observed on dates matching ``date_filter``, which takes an ISO date string.

    The table is partitioned by slot date, and a reading's timestamp can be arbitrarily far from its slot. An exact
    index of the observation dates in each partition is used for partition pruning.
    """
    if isinstance(facts, DataFrame):
        return facts
    if facts.partitioning is None:
        return facts.read()
    date_index = facts.digest(
        "observation_dates",
        collect_set(utc_date("api_timestamp")).cast("array<string>"),
    )
    return facts.read(
        [
            partition
            for partition, days in date_index.items()
            if any(map(date_filter, days))
        ]
    )


def backfill_summary(
    summary: StoredTable,
    facts: FactSource,
    start: date | None = None,
    end: date | None = None,
) -> None:
    """Rebuild dates from ``start`` to ``end`` inclusive (all by default). Dates without readings are cleared."""
    observations = read_facts_for_dates(
        facts, lambda day: str(start or day) <= day <= str(end or day)
    )
    existing_dates = [
        day for day in summary.partitions() if (start or day) <= day <= (end or day)
    ]
    summary.replace(
        summarise(get_dated_readings(observations, start, end)), existing_dates
    )


def refresh_summary(
    summary: StoredTable, facts: FactSource, new_rows: DataFrame
) -> list[date]:
    """Recompute the summary from all ``facts`` for the observation dates in ``new_rows``, and return those dates.

    A reading may arrive days late or fall on a different date than its slot, so only its observation time is used.
    """
    affected_dates = sorted(summary.partition_sizes(get_dated_readings(new_rows)))
    if affected_dates:
        observations = read_facts_for_dates(
            facts, set(map(str, affected_dates)).__contains__
        )
        summary.replace(
            summarise(get_readings_for_dates(observations, *affected_dates)),
            affected_dates,
        )
    return affected_dates


def publish_report(facts: FactSource, report_date: date, path: str) -> PublishedReport:
    """Write the full report for ``report_date`` under ``path``, overwriting any existing report for that date."""
    report = build_daily_report(
        read_facts_for_dates(facts, lambda day: day == str(report_date)), report_date
    )
    lines = format_report_lines(report)
    table = StoredTable(lines.sparkSession, path, lines.schema, BY_REPORT_DATE)
    table.replace(lines.withColumn(BY_REPORT_DATE.column, lit(report_date)))
    published_lines = table.read([report_date]).select(*lines.columns)
    return PublishedReport(
        path,
        report.summary_rows,
        report.location_groups,
        report.condition_groups,
        published_lines,
    )
