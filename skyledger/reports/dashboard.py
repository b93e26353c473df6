"""Dashboard datasets. The default date range includes every row with a non-null date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import format_number_label
from skyledger.operators.date_ranges import ALL_DATES, DateRange, join_ranges
from skyledger.operators.overview import (
    METRIC_COLUMNS,
    TIME_RANGE_COLUMNS,
    combine_totals,
    aggregate_by_condition,
    compute_overview_metrics,
)
from skyledger.schemas import CITY, LOCATION, SILVER

# Decimal places the dashboard displays for each mean.
_LABEL_DECIMALS = {"avg_temp": 1, "avg_humidity": 0, "avg_uv": 1}


def date_bounds(silver: DataFrame) -> DataFrame:
    """Return one row with the min and max date, used as the date picker's initial range."""
    return silver.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def extract(silver: DataFrame, dates: DateRange = ALL_DATES) -> DataFrame:
    """Return the detail rows in the date range, sorted by hour, without the city and country columns."""
    return _sort_by_hour(
        silver.filter(dates.contains()).select(
            [name for name in SILVER.names if name not in CITY]
        )
    )


def hourly_series(silver: DataFrame, dates: DateRange = ALL_DATES) -> DataFrame:
    """Return the temperature and humidity chart series, sorted by hour, without aggregation or gap filling."""
    return _sort_by_hour(
        silver.filter(dates.contains()).select("hour", "hourly_temp", "hourly_humidity")
    )


def sun_cycle(silver: DataFrame, dates: DateRange = ALL_DATES) -> DataFrame:
    """Return the distinct sunrise and sunset strings for each date, sorted by date."""
    return (
        silver.filter(dates.contains())
        .select("date", "sunrise", "sunset")
        .distinct()
        .orderBy("date")
    )


def map_points(silver: DataFrame, dates: DateRange = ALL_DATES) -> DataFrame:
    """Return the distinct coordinates in the date range."""
    return silver.filter(dates.contains()).select(*LOCATION).distinct()


def range_overview(silver: DataFrame, dates: DateRange = ALL_DATES) -> DataFrame:
    """Return one row with the date range, its overview metrics and its last update time."""
    return compute_overview_metrics(
        aggregate_by_condition(silver.filter(dates.contains()), []), []
    ).select(
        F.coalesce(F.lit(dates.start), "first_date").alias("start_date"),
        F.coalesce(F.lit(dates.end), "last_date").alias("end_date"),
        "row_count",
        *METRIC_COLUMNS,
        "last_updated",
    )


def with_labels(overview: DataFrame) -> DataFrame:
    """Add a ``<mean>_label`` column with the formatted display value of each mean."""
    return overview.withColumns(
        {
            f"{name}_label": format_number_label(name, decimals)
            for name, decimals in _LABEL_DECIMALS.items()
        }
    )


def headline(
    overview: DataFrame, sun_row_count: int, map_point_count: int
) -> DataFrame:
    """Add the sun cycle and map point row counts to the single row from :func:`range_overview`."""
    count_columns = (
        F.lit(sun_row_count).cast("long").alias("sun_rows"),
        F.lit(map_point_count).cast("long").alias("map_points"),
    )
    return overview.select(
        "start_date",
        "end_date",
        "row_count",
        *METRIC_COLUMNS,
        *count_columns,
        "last_updated",
    )


def daily_overview(silver: DataFrame) -> DataFrame:
    """Compute overview metrics per date. Rows with a null date form their own group."""
    return compute_overview_metrics(
        aggregate_by_condition(silver, ["date"]), ["date"]
    ).drop(*TIME_RANGE_COLUMNS)


def overview_by_range(silver: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute overview metrics for each ``filter_id``.

    Silver is pre-aggregated by date, so it is scanned once regardless of how many ranges overlap.
    """
    totals = combine_totals(
        join_ranges(aggregate_by_condition(silver, ["date"]), ranges), ["filter_id"]
    )
    metrics = compute_overview_metrics(totals, ["filter_id"]).drop(*TIME_RANGE_COLUMNS)
    return (
        ranges.select("filter_id")
        .join(metrics, "filter_id", "left")
        .fillna(0, ["row_count"])
    )


def freshness_by_range(silver: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the latest ``updated_at`` within the date range of each ``filter_id``."""
    daily = silver.groupBy("date").agg(F.max("updated_at").alias("updated_at"))
    latest_updates = (
        join_ranges(daily, ranges)
        .groupBy("filter_id")
        .agg(F.max("updated_at").alias("last_updated"))
    )
    return ranges.select("filter_id").join(latest_updates, "filter_id", "left")


def _sort_by_hour(df: DataFrame) -> DataFrame:
    # Breaking ties by input partition ID lets the sort spread a skewed hour, or the nulls, across many tasks.
    return df.orderBy(F.asc_nulls_last("hour"), F.spark_partition_id())
