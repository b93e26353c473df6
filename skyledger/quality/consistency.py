"""Completeness and consistency checks for silver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    count_distinct_hours_of_day,
    to_epoch_hour,
    from_epoch_hour,
)
from skyledger.functions.predicates import exceeds, present
from skyledger.functions.text import normalize_name
from skyledger.operators.runs import find_consecutive_runs
from skyledger.schemas import CITY, LOCATION, LOCATION_DAY


def hour_gaps(silver: DataFrame) -> DataFrame:
    """Return the ranges of missing wall-clock hours between each location's first and last reading."""
    covered_ranges = find_consecutive_runs(
        silver.filter(present(*LOCATION, "hour")), LOCATION, to_epoch_hour("hour")
    )
    return (
        covered_ranges.withColumn(
            "first_missing",
            F.lag("last").over(Window.partitionBy(*LOCATION).orderBy("first")) + 1,
        )
        .filter(present("first_missing"))
        .select(
            *LOCATION,
            from_epoch_hour(F.col("first_missing")).alias("gap_start"),
            from_epoch_hour(F.col("first") - 1).alias("gap_end"),
            (F.col("first") - F.col("first_missing")).alias("missing_hours"),
        )
    )


def find_daily_hourly_mismatches(silver: DataFrame, tolerance: float = 1) -> DataFrame:
    """Return complete days whose reported mean temperature is over ``tolerance`` degrees from the hourly average."""
    return (
        silver.filter(present(*LOCATION_DAY, "hour", "avg_daily_temp", "hourly_temp"))
        .groupBy(*LOCATION_DAY)
        .agg(
            F.count("*").alias("row_count"),
            F.avg("avg_daily_temp").alias("reported_temp"),
            F.avg("hourly_temp").alias("measured_temp"),
            count_distinct_hours_of_day("hour").alias("hours_covered"),
        )
        .filter(
            (F.col("hours_covered") == 24)
            & exceeds(F.abs(F.col("reported_temp") - F.col("measured_temp")), tolerance)
        )
        .drop("hours_covered")
    )


def map_city_spellings(silver: DataFrame) -> DataFrame:
    """Map city names that differ only in case, surrounding spaces or Unicode form to the most frequent spelling."""
    spelling_window = (
        Window.partitionBy("country", "folded")
        .orderBy(F.desc("row_count"), "city")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        silver.filter(present("city"))
        .groupBy(*CITY)
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", normalize_name("city"))
        .select(
            *CITY,
            "row_count",
            F.first("city").over(spelling_window).alias("usual_city"),
            F.count("*").over(spelling_window).alias("spellings"),
        )
    )
