"""Build fetch jobs, one per location name and hour."""

import dataclasses
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, lit, sequence, translate

from skytally.functions.job_keys import job_key
from skytally.functions.times import as_utc, hour_number, hour_start, time_literal
from skytally.operators.keyed import get_latest_by_key


@dataclasses.dataclass(frozen=True)
class SlotRange:
    """An inclusive range of hourly slots from ``first`` to ``last``, both truncated to the hour.

    A scheduled run covers one slot; a backfill covers many.
    """

    first: datetime
    last: datetime

    def __post_init__(self) -> None:
        if as_utc(self.last) < as_utc(self.first):
            raise ValueError("The last slot lies before the first.")


def deduplicate_locations(locations_df: DataFrame) -> DataFrame:
    """Return one ``(location_name, lat, lon)`` row per non-null name.

    Locations with the same name would share a job key, so the one with the highest ``location_id`` is kept.
    """
    deduplicated_df = get_latest_by_key(
        locations_df.filter(col("name").isNotNull()), ["name"], ["location_id"]
    )
    return deduplicated_df.select(col("name").alias("location_name"), "lat", "lon")


def build_jobs(locations_df: DataFrame, slots: SlotRange) -> DataFrame:
    """Build one job per named location and hourly slot."""
    hours = sequence(
        hour_number(time_literal(slots.first)), hour_number(time_literal(slots.last))
    )
    slot_start = hour_start("hour")
    exec_time = concat(translate(slot_start.cast("string"), " ", "T"), lit("+00:00"))
    return (
        deduplicate_locations(locations_df)
        .withColumn("hour", explode(hours))
        .withColumns(
            {"job_id": job_key(slot_start, "location_name"), "exec_time": exec_time}
        )
        .select("job_id", "location_name", "lat", "lon", "exec_time")
    )
