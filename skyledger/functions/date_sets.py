"""Collect the dates in one DataFrame to prune the scan of another. Their cardinality is bounded by the calendar.

Dates are passed as yyyy-MM-dd strings. PySpark would convert date values through Java's legacy calendar, which
shifts or rejects some dates with a mistyped, very early year.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

Dates = Collection[date | str]


def collect_dates(column: Column | str = "date") -> Column:
    """Aggregate the distinct dates into an array of strings."""
    return F.collect_set(column).cast("array<string>")


def date_in_sql(column: str, dates: Dates) -> str:
    """Build a SQL predicate that checks whether ``column`` is in ``dates``."""
    literals = ", ".join(
        f"DATE '{date.fromisoformat(day)}'" for day in sorted(map(str, dates))
    )
    return f"`{column}` IN ({literals})" if literals else "false"
