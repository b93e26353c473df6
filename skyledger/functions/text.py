"""Normalize names and weather conditions, and format numeric labels."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_condition(column: str = "condition") -> Column:
    """Trim and lowercase a weather condition; null if the result is empty."""
    trimmed = F.trim(column)
    return F.when(trimmed != "", F.lower(trimmed))


def normalize_name(column: str) -> Column:
    """Trim a name, normalize it to Unicode NFC and lowercase it.

    Spark has no Unicode normalization, so this uses a pandas UDF: apply it to distinct names only.
    """

    @F.pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return normalize_udf(F.trim(column))


def format_number_label(column: str, decimals: int) -> Column:
    """Format a number for display, rounding half to even like Python's ``format``."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.call_function("format_number", F.col(column), F.lit(pattern))
