"""Location-level reports, grouped by latitude and longitude."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import minute_of_day, parse_minute_of_day
from skyledger.functions.predicates import present
from skyledger.operators.joins import lookup
from skyledger.operators.merge import max_per_key
from skyledger.schemas import LOCATION, LOCATION_DAY
from skyledger.sources.scratch import materialize

_CARD = (
    "city",
    "country",
    "sunrise",
    "sunset",
    "condition",
    "hourly_temp",
    "hourly_humidity",
)


def daily_extremes(silver: DataFrame) -> DataFrame:
    """Return each location's daily min and max temperature, with the earliest hour at which each occurred."""
    return (
        silver.filter(present(*LOCATION_DAY, "hour", "hourly_temp"))
        .groupBy(*LOCATION_DAY)
        .agg(
            F.min("hourly_temp").alias("min_temp"),
            F.min(F.struct("hourly_temp", "hour"))["hour"].alias("min_hour"),
            F.max("hourly_temp").alias("max_temp"),
            F.min(F.struct(-F.col("hourly_temp"), "hour"))["hour"].alias("max_hour"),
        )
        .withColumn("temp_range", F.col("max_temp") - F.col("min_temp"))
    )


def location_cards(silver: DataFrame) -> DataFrame:
    """Return one row per location with its latest reading, sunrise, sunset and historical statistics.

    Spark falls back to sort-based aggregation for the max of a struct containing strings. To avoid sorting
    every row, compute the numeric aggregates first, then deduplicate only each location's latest hour.
    """
    readings = silver.filter(present(*LOCATION, "hour"))
    history = materialize(_summarize_location_history(readings), "histories")
    last_hours = history.select(*LOCATION, F.col("last_hour").alias("hour"))
    latest_readings = lookup(
        readings,
        last_hours,
        last_hours.columns,
        "left_semi",
        sift_by=last_hours.columns,
    )
    return (
        max_per_key(latest_readings, LOCATION, ["updated_at", *_CARD])
        .join(history, list(LOCATION))
        .select(
            *LOCATION,
            "last_hour",
            *_CARD,
            "first_hour",
            "days",
            "min_temp",
            "avg_temp",
            "max_temp"
        )
    )


def daylight_summary(silver: DataFrame) -> DataFrame:
    """Compute day length and mean day and night temperatures per location, date, sunrise and sunset.

    All three metrics are null unless sunrise and sunset both parse as times and sunrise precedes sunset.
    """
    group_keys = [*LOCATION_DAY, "sunrise", "sunset"]
    sunrise = F.col("rise")
    sunset = F.col("fall")
    minute = minute_of_day("hour")
    is_daytime = F.when(sunrise < sunset, (minute >= sunrise) & (minute < sunset))
    return (
        silver.filter(present(*group_keys))
        .withColumns(
            {
                "rise": parse_minute_of_day("sunrise"),
                "fall": parse_minute_of_day("sunset"),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.max(F.when(sunrise < sunset, sunset - sunrise)).alias("daylight_minutes"),
            F.avg(F.when(is_daytime, F.col("hourly_temp"))).alias("day_temp"),
            F.avg(F.when(~is_daytime, F.col("hourly_temp"))).alias("night_temp"),
        )
    )


def _summarize_location_history(readings: DataFrame) -> DataFrame:
    daily = readings.groupBy(*LOCATION_DAY).agg(
        F.max("hour").alias("last_hour"),
        F.min("hour").alias("first_hour"),
        F.min("hourly_temp").alias("min_temp"),
        F.max("hourly_temp").alias("max_temp"),
        F.sum("hourly_temp").alias("temp_sum"),
        F.count("hourly_temp").alias("temps"),
    )
    return daily.groupBy(*LOCATION).agg(
        F.max("last_hour").alias("last_hour"),
        F.min("first_hour").alias("first_hour"),
        F.count("date").alias("days"),
        F.min("min_temp").alias("min_temp"),
        F.try_divide(F.sum("temp_sum"), F.sum("temps")).alias("avg_temp"),
        F.max("max_temp").alias("max_temp"),
    )
