"""Row predicates shared across jobs."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Computed doubles within this tolerance of a threshold count as equal to it, regardless of summation order.
TOLERANCE = 1e-9


def present(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def exceeds(value: Column, threshold: float) -> Column:
    """Return whether a computed value exceeds ``threshold`` by more than the floating-point tolerance."""
    return value > threshold + TOLERANCE
