"""Load delay and freshness of each location's data in the silver table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.predicates import present
from skyledger.schemas import LOCATION, LOCATION_DAY


def compute_load_delay(silver: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Summarize, per date, the calendar days until each location's first row loaded, and count late locations."""
    return (
        silver.filter(present(*LOCATION_DAY))
        .groupBy(*LOCATION_DAY)
        .agg(F.datediff(F.min("updated_at").cast("date"), "date").alias("delay"))
        .groupBy("date")
        .agg(
            F.count("*").alias("locations"),
            F.count_if(F.col("delay") > on_time_days).alias("late_locations"),
            F.avg("delay").alias("avg_delay_days"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def find_stale_locations(silver: DataFrame, max_days_behind: int = 1) -> DataFrame:
    """Return locations whose latest date lags behind the table's, which a table-level freshness metric would hide."""
    latest_by_location = (
        silver.filter(present(*LOCATION_DAY))
        .groupBy(*LOCATION)
        .agg(
            F.max("date").alias("last_date"), F.max("updated_at").alias("last_updated")
        )
    )
    # Referencing both columns makes the subquery's aggregate identical to the outer one, so silver is scanned once.
    max_date = latest_by_location.select(
        F.max(F.struct("last_date", "last_updated"))["last_date"]
    ).scalar()
    with_lag = latest_by_location.withColumn(
        "days_behind", F.datediff(max_date, "last_date")
    )
    return with_lag.filter(F.col("days_behind") > max_days_behind)
