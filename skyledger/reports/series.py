"""Time series reports per location.

Rows are aggregated to one per date before any window function, so window partition size is bounded by
the number of dates, regardless of how many rows a location has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import to_epoch_hour, from_epoch_hour, month_start
from skyledger.functions.predicates import present
from skyledger.functions.text import normalize_condition
from skyledger.operators.daily import day_temperatures
from skyledger.operators.runs import find_consecutive_runs
from skyledger.schemas import LOCATION, LOCATION_DAY


def condition_spells(silver: DataFrame) -> DataFrame:
    """Return runs of consecutive hours with the same condition per location. A missing hour ends a run."""
    labelled_df = silver.withColumn("label", normalize_condition()).filter(
        present(*LOCATION, "hour", "label")
    )
    return find_consecutive_runs(
        labelled_df, LOCATION, to_epoch_hour("hour"), label="label"
    ).select(
        *LOCATION,
        from_epoch_hour(F.col("first")).alias("start_hour"),
        from_epoch_hour(F.col("last")).alias("end_hour"),
        "label",
        (F.col("last") - F.col("first") + 1).alias("hours"),
    )


def rolling_temperature(
    silver: DataFrame, periods: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Return daily temperatures with the mean and observed-day count over each trailing calendar-day window."""
    location_window = Window.partitionBy(*LOCATION).orderBy("day_number")
    rolling_cols = {}
    for days in periods:
        rolling_window = location_window.rangeBetween(1 - days, Window.currentRow)
        rolling_cols[f"avg_{days}d"] = F.avg("day_temp").over(rolling_window)
        rolling_cols[f"days_{days}d"] = F.count("*").over(rolling_window)
    daily_df = day_temperatures(silver).withColumn("day_number", F.unix_date("date"))
    return daily_df.withColumns(rolling_cols).drop("day_number")


def fill_short_gaps(silver: DataFrame, max_missing_hours: int = 6) -> DataFrame:
    """Return one temperature per location and hour, filling short gaps by linear interpolation."""
    current = F.col("this")
    following = F.col("following")
    offset = F.col("offset")
    hours_to_next = following["clock_hour"] - current["clock_hour"]
    hours_to_fill = F.when(
        hours_to_next - 1 <= max_missing_hours, hours_to_next - 1
    ).otherwise(0)
    interpolated_temp = (
        current["temp"] + (following["temp"] - current["temp"]) * offset / hours_to_next
    )
    location_window = Window.partitionBy(*LOCATION).orderBy("midnight")
    return (
        _collect_hourly_means_by_day(silver)
        .withColumn("next_morning", F.lead(F.get("observed", 0)).over(location_window))
        .select("*", F.posexplode("observed").alias("place", "this"))
        .withColumn(
            "following",
            F.coalesce(F.get("observed", F.col("place") + 1), "next_morning"),
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), hours_to_fill)))
        .select(
            *LOCATION,
            from_epoch_hour(current["clock_hour"] + offset).alias("hour"),
            F.when(offset == 0, current["temp"])
            .otherwise(interpolated_temp)
            .alias("temp"),
            (offset > 0).alias("filled"),
        )
    )


def heat_waves(silver: DataFrame, hot_temp: float = 35, min_days: int = 3) -> DataFrame:
    """Return runs of at least ``min_days`` consecutive dates on which a location reached ``hot_temp``."""
    # Gaps and islands: date minus row number is constant across consecutive dates, so it identifies the run.
    run_id = F.unix_date("date") - F.row_number().over(
        Window.partitionBy(*LOCATION).orderBy("date")
    )
    return (
        silver.filter(present(*LOCATION_DAY) & (F.col("hourly_temp") >= hot_temp))
        .groupBy(*LOCATION_DAY)
        .agg(F.max("hourly_temp").alias("peak_temp"))
        .withColumn("run", run_id)
        .groupBy(*LOCATION, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("days"),
            F.max("peak_temp").alias("peak_temp"),
        )
        .filter(F.col("days") >= min_days)
        .drop("run")
    )


def year_over_year(silver: DataFrame) -> DataFrame:
    """Compare each location's monthly mean temperature with the prior year, using only days observed in both."""
    # With a yyyyMMdd integer key, the same day in the prior year is key - 10000. February 29 has no match.
    date_key = F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")
    prior_year_window = (
        Window.partitionBy(*LOCATION).orderBy(date_key).rangeBetween(-10000, -10000)
    )
    return (
        day_temperatures(silver)
        .withColumn("temp_year_before", F.max("day_temp").over(prior_year_window))
        .filter(present("temp_year_before"))
        .groupBy(*LOCATION, month_start("date").alias("month"))
        .agg(
            F.count("*").alias("paired_days"),
            F.avg("day_temp").alias("avg_temp"),
            F.avg("temp_year_before").alias("avg_temp_year_before"),
        )
    )


def _collect_hourly_means_by_day(silver: DataFrame) -> DataFrame:
    """Collect hourly mean temperatures into an ``observed`` array per location and day, omitting missing hours.

    Each day is shuffled as one row of 24 means instead of 24 rows.
    """
    hourly_exprs = (
        f"struct(midnight + {hour} AS clock_hour, avg(hourly_temp) FILTER (WHERE hour_of_day = {hour}) AS temp)"
        for hour in range(24)
    )
    return (
        silver.filter(present(*LOCATION, "hour", "hourly_temp"))
        .withColumns(
            {
                "hour_of_day": F.hour("hour"),
                "midnight": to_epoch_hour("hour") - F.hour("hour"),
            }
        )
        .groupBy(*LOCATION, "midnight")
        .agg(F.expr(f"array({', '.join(hourly_exprs)})").alias("observed"))
        .withColumn(
            "observed", F.filter("observed", lambda hour: hour["temp"].isNotNull())
        )
    )
