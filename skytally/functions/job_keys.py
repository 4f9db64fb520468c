"""Build and parse job keys. A key identifies an hourly slot and a location name as ``yyyyMMdd_HH_<name>``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    substr,
    substring,
    translate,
    unix_date,
    when,
)

from skytally.functions.columns import ColumnOrName, as_column

_JOB_KEY_PREFIX_LENGTH = len("yyyyMMdd_HH_")


def job_key(slot: ColumnOrName, location_name: ColumnOrName) -> Column:
    """Build a job key. The location name is neither escaped nor trimmed."""
    prefix = translate(
        substring(as_column(slot).cast("string"), 1, len("yyyy-MM-dd HH:")), " :-", "__"
    )
    return concat(prefix, location_name)


def parse_job_key_hour(job_id: ColumnOrName) -> Column:
    """Return the ``hour_number`` of a key's slot, or null if the key is malformed or its date or hour is invalid."""
    hour = unix_date(key_date(job_id)).cast("long") * 24 + substring(
        job_id, 10, 2
    ).try_cast("int")
    return when(as_column(job_id).rlike(r"^\d{8}_([01]\d|2[0-3])_"), hour)


def key_name(job_id: ColumnOrName) -> Column:
    return substr(job_id, lit(_JOB_KEY_PREFIX_LENGTH + 1))


def key_date(job_id: ColumnOrName = "job_id") -> Column:
    """Parse the date prefix of a job key, returning null if it is invalid."""
    year, month, day = (
        substring(job_id, start, length) for start, length in ((1, 4), (5, 2), (7, 2))
    )
    return when(year >= "0001", concat_ws("-", year, month, day).try_cast("date"))
