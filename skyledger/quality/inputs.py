"""Checks for data quality issues in raw documents that do not cause a load to fail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json_text import FORECAST_DAYS_PATH
from skyledger.functions.paths import extract_partition_date
from skyledger.operators.documents import parse_documents, pushdown_barrier
from skyledger.operators.flatten import flatten, unreadable_values
from skyledger.schemas import LINEAGE


def summarize_unreadable_values(bronze: DataFrame) -> DataFrame:
    """Summarize cast failures by column and raw value, with row and file counts and the first and last load."""
    return (
        unreadable_values(flatten(bronze, keep=LINEAGE, with_unreadable=True))
        .groupBy("column_name", "raw_value")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct("source_file").alias("files"),
            F.min("source_file").alias("example_file"),
            F.min("load_ts").alias("first_load"),
            F.max("load_ts").alias("last_load"),
        )
    )


def find_misfiled_documents(files: DataFrame) -> DataFrame:
    """Return documents whose forecast dates do not include the date of their partition folder.

    Loads are unaffected because they use the dates in the payload. A scan pruned to one date's partition misses
    these documents, and a backfill treats the folder's date as already fetched.
    """
    forecast_days = F.try_variant_get(
        "payload", FORECAST_DAYS_PATH, "array<struct<date:string>>"
    )
    return (
        parse_documents(files.select("file_path", "body"))
        .withColumn("dates", pushdown_barrier(F.array_compact(forecast_days["date"])))
        .withColumn("folder_date", extract_partition_date("file_path"))
        .filter(
            (F.array_size("dates") > 0)
            & ~F.array_contains("dates", F.col("folder_date"))
        )
        .select(
            "file_path",
            "doc_index",
            "folder_date",
            F.array_min("dates").alias("first_date"),
            F.array_max("dates").alias("last_date"),
        )
    )
