"""Arithmetic on ``timestamp_ntz`` values.

Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session time zone and
shift wall-clock times that fall in a daylight-saving gap. These functions are independent of that time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_12H_PATTERN = r"\A(?:0[1-9]|1[0-2]):[0-5][0-9] [AP]M\z"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def to_epoch_hour(column: str) -> Column:
    """Convert a timestamp to whole hours since 1970-01-01 00:00, rounding down."""
    return F.unix_date(F.col(column).cast("date")).cast("long") * 24 + F.hour(column)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of ``epoch_hour``; the inverse of :func:`to_epoch_hour`."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + F.make_dt_interval(
        hours=epoch_hour.cast("int")
    )


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.col(column).cast("date"), "month")


def minute_of_day(column: str) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(column) * 60 + F.minute(column)


def count_distinct_hours_of_day(column: Column | str) -> Column:
    """Count the distinct hours of the day in a group, using a bitmask to avoid the shuffle of a distinct count."""
    return F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour(column))))


def seconds_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.col(end) - F.col(start)).cast("decimal(20,6)").cast("double")


def parse_minute_of_day(column: str) -> Column:
    """Parse a time formatted exactly like ``06:05 AM`` into minutes since midnight; null for any other format."""
    hour = F.substring(column, 1, 2).cast("int") % 12 + F.when(
        F.col(column).endswith("PM"), 12
    ).otherwise(0)
    return F.when(
        F.col(column).rlike(_TIME_12H_PATTERN),
        hour * 60 + F.substring(column, 4, 2).cast("int"),
    )
