"""Date range filters and range joins."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``. None leaves that side unbounded.

    Bounds may be passed as yyyy-MM-dd strings. They are validated here and passed to Spark as typed literals,
    so user input is never interpolated into SQL.
    """

    start: date | None = None
    end: date | None = None

    def __post_init__(self):
        object.__setattr__(self, "start", _validate_date(self.start))
        object.__setattr__(self, "end", _validate_date(self.end))

    def contains(self, column: str = "date") -> Column:
        """Return whether the column's date is in the range. Null dates never match."""
        in_range = F.col(column).isNotNull()
        if self.start:
            in_range &= F.col(column) >= self.start
        if self.end:
            in_range &= F.col(column) <= self.end
        return in_range


def _validate_date(value: date | str | None) -> date | None:
    if isinstance(value, str):
        return date.fromisoformat(value)
    if value is None or (isinstance(value, date) and not isinstance(value, datetime)):
        return value
    raise TypeError(f"expected a date, got {value!r}")


ALL_DATES = DateRange()


def join_ranges(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each row to every range where its ``date`` is between ``start_date`` and ``end_date``.

    Joining on BETWEEN alone would require a nested loop join. Exploding each range into the months it spans
    allows an equi-join instead. Reversed ranges and ranges with a null bound match nothing.
    """
    months = F.sequence(_month_number("start_date"), _month_number("end_date"))
    ranges_by_month = ranges.filter(
        F.col("start_date") <= F.col("end_date")
    ).withColumn("month_number", F.explode(months))
    return (
        daily.withColumn("month_number", _month_number("date"))
        .join(ranges_by_month, "month_number")
        .filter(F.col("date").between(F.col("start_date"), F.col("end_date")))
        .drop("month_number", "start_date", "end_date")
    )


def _month_number(column: str) -> Column:
    return F.year(column) * 12 + F.month(column)
