"""Strict casts from JSON leaf strings to typed values. Invalid input becomes null.

Spark's built-in casts are too permissive for ingestion: they accept "2025" as a date, "1d" and "NaN" as numbers,
and silently drop time zone suffixes. Each function validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d(?::\d\d(?:\.\d+)?)?"


def _cast_if_matches(text: Column, pattern: str, type_name: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(type_name))


def read_number(text: Column) -> Column:
    """Parse a decimal string as a finite double."""
    is_finite = F.abs(text.try_cast("double")) < float("inf")
    return F.when(is_finite, _cast_if_matches(text, _NUMBER_PATTERN, "double"))


def read_whole_number(text: Column) -> Column:
    """Parse a decimal string as an int, rounding half away from zero; a plain cast would truncate 70.5 to 70."""
    return F.round(_cast_if_matches(text, _NUMBER_PATTERN, "double")).try_cast("int")


def read_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def read_time(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm timestamp with optional seconds and fraction, without time zone conversion."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")
