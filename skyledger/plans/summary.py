"""A summary table by city and date, refreshed incrementally from silver."""

import posixpath

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.predicates import present
from skyledger.schemas import CITY, DATE, DOUBLE, LONG, TEXT, columns
from skyledger.sources.publishing import publishing
from skyledger.sources.table import Table
from skyledger.sources.warehouse import Warehouse

# Store the mean as a sum and a count so it can be updated incrementally without rereading old rows.
_SUMMARY = columns(
    country=TEXT,
    city=TEXT,
    date=DATE,
    row_count=LONG,
    new_rows=LONG,
    min_temp=DOUBLE,
    max_temp=DOUBLE,
    temp_sum=DOUBLE,
    temp_count=LONG,
)


def summary_table(warehouse: Warehouse) -> Table:
    """Return the daily summary table."""
    return warehouse.table("reports.daily_summary", _SUMMARY, partition_by=["date"])


def refresh_daily_summary(warehouse: Warehouse) -> None:
    """Incrementally refresh the summary from silver, overwriting only the date partitions that changed.

    Only silver files added since the last refresh are read and merged into the stored aggregates for their
    dates. Partitions that were rewritten in silver are recomputed in full.
    """
    summary = summary_table(warehouse)
    with publishing(summary) as batch:
        is_first_refresh = not batch.progress
        backlog = batch.catch_up(warehouse.silver, "summarized_files")
        if backlog.present == backlog.read:
            return
        files = backlog.unread_or_rewritten
        appended_partitions = (
            summary.partitions().intersection(map(posixpath.dirname, files))
            - backlog.rewritten
        )
        existing_df = summary.read(appended_partitions).withColumn("new_rows", F.lit(0))
        incremental_df = _summarize(
            backlog.rows(files), new_rows=F.lit(0) if is_first_refresh else F.count("*")
        )
        batch.replace_partitions(
            summary,
            _combine_summaries(existing_df.unionByName(incremental_df)),
            backlog.rewritten,
        )


def read_daily_summary(warehouse: Warehouse) -> DataFrame:
    """Read the stored summary. ``new_rows`` counts the rows added by each date's latest update."""
    avg_temp = F.try_divide("temp_sum", "temp_count").alias("avg_temp")
    return (
        summary_table(warehouse)
        .read()
        .select(
            *CITY, "date", "row_count", "new_rows", "min_temp", avg_temp, "max_temp"
        )
    )


def _summarize(silver: DataFrame, new_rows: Column) -> DataFrame:
    return (
        silver.filter(present("date"))
        .groupBy(*CITY, "date")
        .agg(
            F.count("*").alias("row_count"),
            new_rows.alias("new_rows"),
            F.min("hourly_temp").alias("min_temp"),
            F.max("hourly_temp").alias("max_temp"),
            F.sum("hourly_temp").alias("temp_sum"),
            F.count("hourly_temp").alias("temp_count"),
        )
    )


def _combine_summaries(partial_aggregates: DataFrame) -> DataFrame:
    return partial_aggregates.groupBy(*CITY, "date").agg(
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "new_rows", "temp_sum", "temp_count")
        ),
    )
