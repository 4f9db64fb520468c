"""Daily weather reports.

Readings are grouped by the UTC date of their event time, never by their scheduled slot or load date.
Duplicate readings are all counted, and a null location name or condition forms its own group.
"""

import dataclasses
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    asc_nulls_last,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    format_string,
    inline,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from skytally import schemas
from skytally.functions.columns import zero_if_null
from skytally.functions.times import utc_date
from skytally.operators.frames import union_by_name
from skytally.operators.ordering import add_row_numbers

SUMMARY_KEY = ("location_name", "weather_date", "weather_condition")

# Means are compared at this precision so that floating-point summation order cannot break a tie.
_TIE_DECIMALS = 9


@dataclasses.dataclass(frozen=True)
class DailyReport:
    summary: DataFrame
    insights: DataFrame
    summary_rows: int
    location_groups: int
    condition_groups: int


def get_dated_readings(
    observations: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return readings from ``start`` to ``end`` inclusive, with ``weather_date``. The filter is pushed down."""
    event_date = utc_date("api_timestamp")
    predicate = col("api_timestamp").isNotNull()
    if start is not None:
        predicate &= event_date >= start
    if end is not None:
        predicate &= event_date <= end
    return observations.filter(predicate).withColumn("weather_date", event_date)


def get_readings_for_dates(observations: DataFrame, *days: date) -> DataFrame:
    """Return readings for one or more dates. Each run of consecutive dates is pushed down as one range filter."""
    ordinals = {day.toordinal() for day in days}
    starts, ends = (
        [date.fromordinal(n) for n in sorted(ordinals) if n + step not in ordinals]
        for step in (-1, 1)
    )
    day = "CAST(api_timestamp AS date)"
    predicates = (
        f"{day} >= DATE '{start}' AND {day} <= DATE '{end}'"
        for start, end in zip(starts, ends)
    )
    return get_dated_readings(observations.filter(" OR ".join(predicates)))


def build_date_spine(observations: DataFrame) -> DataFrame:
    """Return every ``weather_date`` from the first reading to the last, including dates without readings."""
    date_range = sequence(
        utc_date(F.min("api_timestamp")), utc_date(F.max("api_timestamp"))
    )
    return observations.agg(date_range.alias("dates")).select(
        explode("dates").alias("weather_date")
    )


def summarise(readings: DataFrame) -> DataFrame:
    """Aggregate temperature and humidity by location, date and condition. A location can have several rows a day."""
    return (
        readings.withColumn("weather_condition", col("weather_main"))
        .groupBy(*SUMMARY_KEY)
        .agg(
            avg("temperature").alias("avg_temp"),
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
            avg("humidity").alias("avg_humidity"),
            count("*").alias("data_points"),
        )
        .select(*schemas.DAILY_SUMMARY.names)
    )


def build_ordered_summary(readings: DataFrame) -> DataFrame:
    """Build the summary with each day's rows numbered by location, then condition."""
    sort_keys = [asc_nulls_last("location_name"), asc_nulls_last("weather_condition")]
    return add_row_numbers(
        summarise(readings), "sort_position", sort_keys, within=["weather_date"]
    )


def mean_temperature_by_location(readings: DataFrame) -> DataFrame:
    """Compute the mean temperature per date and location from individual readings, not the summary's means."""
    return readings.groupBy("weather_date", "location_name").agg(
        avg("temperature").alias("avg_temp")
    )


def rank_locations_by_temperature(readings: DataFrame) -> DataFrame:
    """Rank each day's locations by descending mean temperature, nulls last, breaking ties by name."""
    sort_keys = [
        F.round("avg_temp", _TIE_DECIMALS).desc_nulls_last(),
        asc_nulls_last("location_name"),
    ]
    return add_row_numbers(
        mean_temperature_by_location(readings),
        "sort_position",
        sort_keys,
        within=["weather_date"],
    )


def count_conditions(readings: DataFrame) -> DataFrame:
    return readings.groupBy("weather_date", "weather_main").agg(
        count("*").alias("frequency")
    )


def rank_conditions_by_frequency(readings: DataFrame) -> DataFrame:
    """Rank each day's conditions by frequency. The window input is pre-aggregated to one row per condition."""
    window = Window.partitionBy("weather_date").orderBy(
        desc("frequency"), asc_nulls_last("weather_main")
    )
    return count_conditions(readings).withColumn(
        "sort_position", row_number().over(window).cast("long")
    )


def _extremes_agg() -> Column:
    """Aggregate location means into an array of the hottest and coldest, which is empty if all means are null."""
    name = col("location_name")
    mean = col("avg_temp")

    def select_extreme(label: str, sign: int) -> Column:
        sort_key = struct(sign * F.round(mean, _TIE_DECIMALS), name.isNull(), name)
        return min_by(
            struct(lit(label).alias("extreme"), name, mean),
            when(mean.isNotNull(), sort_key),
        )

    return array_compact(
        array(select_extreme("hottest", -1), select_extreme("coldest", 1))
    )


def compute_daily_extremes(readings: DataFrame) -> DataFrame:
    """Return each day's hottest and coldest location by mean temperature. Both break ties by ascending name."""
    extremes = (
        mean_temperature_by_location(readings)
        .groupBy("weather_date")
        .agg(_extremes_agg().alias("extremes"))
    )
    return extremes.select("weather_date", inline("extremes"))


def insights(observations: DataFrame, day: date) -> DataFrame:
    """Return one day's ``hottest`` and ``coldest`` location, ``condition`` counts and ``quality`` totals."""
    readings = get_readings_for_dates(observations, day)
    totals = (
        readings.groupBy("location_name")
        .agg(
            avg("temperature").alias("avg_temp"),
            count("temperature").alias("temps"),
            count("*").alias("n"),
        )
        .agg(
            _extremes_agg().alias("extremes"),
            try_divide(F.sum(col("avg_temp") * col("temps")), F.sum("temps")).alias(
                "overall_temp"
            ),
            zero_if_null(F.sum("n")).alias("readings"),
            count("location_name").alias("location_count"),
        )
    )
    is_quality_row = col("winner").isNull()
    overall = totals.withColumn(
        "winner", explode(array_append("extremes", lit(None)))
    ).select(
        coalesce("winner.extreme", lit("quality")).alias("section"),
        col("winner.location_name").alias("label"),
        when(is_quality_row, col("overall_temp"))
        .otherwise(col("winner.avg_temp"))
        .alias("avg_temp"),
        when(is_quality_row, col("readings")).alias("readings"),
        when(is_quality_row, col("location_count")).alias("location_count"),
    )
    conditions = count_conditions(readings).select(
        lit("condition").alias("section"),
        col("weather_main").alias("label"),
        col("frequency").alias("readings"),
    )
    return union_by_name([overall, conditions])


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Compute data quality totals and report row counts for each date that has readings."""
    groups = readings.groupBy("weather_date", "location_name", "weather_main").agg(
        count("*").alias("records"),
        F.sum("temperature").alias("total"),
        count("temperature").alias("temps"),
    )
    location_groups = count_distinct(struct("location_name"))
    has_null_location = bool_or(col("location_name").isNull())
    return groups.groupBy("weather_date").agg(
        F.sum("records").alias("total_records"),
        (location_groups - has_null_location.cast("int")).alias("location_count"),
        try_divide(F.sum("total"), F.sum("temps")).alias("global_avg_temp"),
        location_groups.alias("location_groups"),
        count_distinct(struct("weather_main")).alias("condition_groups"),
        count("*").alias("summary_rows"),
    )


def compute_zero_filled_daily_totals(observations: DataFrame) -> DataFrame:
    """Run ``compute_daily_totals`` over the full history, with zero counts for dates without readings."""
    totals = compute_daily_totals(get_dated_readings(observations))
    count_columns = [name for name, data_type in totals.dtypes if data_type == "bigint"]
    return (
        build_date_spine(observations)
        .join(totals, "weather_date", "left")
        .fillna(0, count_columns)
    )


def build_daily_report(observations: DataFrame, day: date) -> DailyReport:
    """Build one day's summary and insights, along with their row and group counts."""
    readings = get_readings_for_dates(observations, day)
    counts = (
        compute_daily_totals(readings)
        .select("summary_rows", "location_groups", "condition_groups")
        .first()
    )
    return DailyReport(
        build_ordered_summary(readings),
        insights(observations, day),
        *(counts or (0, 0, 0)),
    )


def format_report_lines(report: DailyReport) -> DataFrame:
    """Format a daily report as numbered lines, each with its unrounded values and a human-readable ``line_text``."""
    summary = report.summary.withColumnsRenamed(
        {"location_name": "label", "data_points": "readings"}
    )
    summary = summary.withColumns(
        {"section": lit("summary"), "line_no": col("sort_position")}
    )
    section_order = array_position(
        lit(["hottest", "coldest", "condition", "quality"]), col("section")
    )
    insight_lines = add_row_numbers(
        report.insights,
        "line_no",
        [section_order, desc("readings"), asc_nulls_last("label")],
    )
    lines = union_by_name(
        [
            summary,
            insight_lines.withColumn("line_no", col("line_no") + report.summary_rows),
        ]
    )

    def format_column(fmt: str, name: str) -> Column:
        return when(col(name).isNotNull(), format_string(fmt, name))

    formats = {
        "label": "%s",
        "weather_condition": "%s",
        "avg_temp": "mean %.1f °C",
        "min_temp": "low %.1f °C",
        "max_temp": "high %.1f °C",
        "avg_humidity": "humidity %.1f %%",
        "readings": "%d readings",
        "location_count": "%d locations",
    }
    text = concat_ws(
        ": ",
        "section",
        concat_ws(", ", *(format_column(fmt, name) for name, fmt in formats.items())),
    )
    return lines.select("line_no", "section", *formats, text.alias("line_text"))
