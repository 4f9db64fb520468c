"""Date and time arithmetic on UTC values stored as ``timestamp_ntz``.

Built-ins such as ``date_trunc`` and ``date_format`` convert through the session time zone and shift timestamps
that fall in a daylight saving gap. These helpers are independent of the session time zone.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    lit,
    minute,
    overlay,
    pmod,
    rpad,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from skytally.functions.columns import ColumnOrName, as_column

# A date with an optional time of day and up to six fractional-second digits.
ISO_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?)?\z"
# The only timestamp format used in export files.
MILLISECOND_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def time_literal(moment: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ '{as_utc(moment).isoformat()}'")


def _epoch() -> Column:
    return time_literal(datetime(1970, 1, 1))


def shift_time(time: ColumnOrName, amount: Column | int, unit: str) -> Column:
    """Add ``amount`` seconds, minutes or hours to ``time``."""
    return as_column(time) + expr(f"INTERVAL 1 {unit}") * amount


def utc_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def plausible_date(day: Column) -> Column:
    """Return ``day`` if it is a plausible collection date (1970 to 2099), otherwise null."""
    return when(day.between(date(1970, 1, 1), date(2099, 12, 31)), day)


def month_start(time: ColumnOrName) -> Column:
    return trunc(utc_date(time), "month")


def hour_number(time: ColumnOrName) -> Column:
    """Return whole hours since the Unix epoch, so that consecutive hours map to consecutive integers."""
    return unix_date(utc_date(time)).cast("long") * 24 + hour(time)


def hour_start(epoch_hour: ColumnOrName) -> Column:
    """Convert an ``hour_number`` to the timestamp at the start of that hour."""
    return shift_time(_epoch(), as_column(epoch_hour), "HOUR")


def floor_minutes(time: ColumnOrName, window_minutes: int) -> Column:
    """Round ``time`` down to the start of its tumbling window of ``window_minutes``."""
    epoch_minute = hour_number(time) * 60 + minute(time)
    return shift_time(
        _epoch(), epoch_minute - pmod(epoch_minute, lit(window_minutes)), "MINUTE"
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of seconds from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp. The API's 0 (no value, e.g. sunrise in polar night) becomes null."""
    seconds = as_column(seconds)
    return when(
        (seconds != 0) & seconds.between(*_EPOCH_RANGE),
        shift_time(_epoch(), seconds, "SECOND"),
    )


def instant_to_utc(instant: ColumnOrName) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return _epoch() + expr("INTERVAL '0.000001' SECOND") * unix_micros(instant)


def parse_time(text: ColumnOrName, pattern: str = ISO_TIME_PATTERN) -> Column:
    """Parse a timestamp matching the regex ``pattern``. Returns null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def millisecond_text(time: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSS``, truncating so that a timestamp never rounds up to the next second."""
    with_decimal_point = overlay(as_column(time).cast("string"), lit("."), 20, 1)
    return rpad(with_decimal_point, 23, "0")
