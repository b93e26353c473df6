"""Daily aggregates per location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.predicates import present
from skyledger.schemas import LOCATION_DAY


def day_temperatures(silver: DataFrame) -> DataFrame:
    """Return the reported daily mean per location and date as ``day_temp``, taking the maximum if reports differ."""
    return (
        silver.filter(present(*LOCATION_DAY, "avg_daily_temp"))
        .groupBy(*LOCATION_DAY)
        .agg(F.max("avg_daily_temp").alias("day_temp"))
    )
