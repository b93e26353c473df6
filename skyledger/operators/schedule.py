"""Determine which extracts are due based on their configurations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.paths import parse_partition_date, landing_path
from skyledger.operators.date_ranges import DateRange
from skyledger.operators.merge import unmatched_rows


def get_due_extracts(configs_df: DataFrame, date_range: DateRange) -> DataFrame:
    """Return one row per configuration and scheduled ``target_date`` in ``date_range``, with its ``file_path``."""
    if date_range.end is None:
        raise ValueError(
            "the range needs an end: extracts that still run would be due forever"
        )
    first_date = F.greatest("start_date", F.lit(date_range.start))
    last_date = F.least("end_date", F.lit(date_range.end))
    return (
        configs_df.filter(first_date <= last_date)
        .withColumn("target_date", F.explode(F.sequence(first_date, last_date)))
        .select(
            "config_id",
            "target_date",
            "location",
            landing_path("prefix", "target_date").alias("file_path"),
        )
    )


def extracts_without_file(
    configs_df: DataFrame,
    date_range: DateRange,
    files_df: DataFrame,
    bronze_df: DataFrame,
) -> DataFrame:
    """Return the due extracts whose file is neither in the landing folder nor loaded into bronze.

    Paths outside the date range are filtered out first, so the shuffle scales with the range, not the full history.
    """
    paths_df = files_df.select("file_path").union(bronze_df.select("source_file"))
    in_range_df = paths_df.withColumn("date", parse_partition_date("file_path")).filter(
        date_range.contains()
    )
    return unmatched_rows(
        get_due_extracts(configs_df, date_range), in_range_df, ["file_path"]
    )
