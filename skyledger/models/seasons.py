"""Fit an annual temperature curve for each location."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.models.harmonic import HarmonicRegression
from skyledger.operators.daily import day_temperatures
from skyledger.schemas import LOCATION

_DAYS_PER_YEAR = 365.25


def year_angle(date_col: str = "date") -> Column:
    """Convert a date to an angle in radians that starts at 0 on 1970-01-01 and increases by 2 * pi per year."""
    return F.unix_date(date_col) * (2 * math.pi) / _DAYS_PER_YEAR


def fit_seasonal_curves(silver_df: DataFrame, min_days: int = 90) -> DataFrame:
    """Fit an annual sine wave to the daily mean temperatures of each location with at least ``min_days`` of data."""
    model = HarmonicRegression("day_temp", "cos", "sin")
    location_window = Window.partitionBy(*LOCATION)
    # Compute RMSE from the residuals: deriving it from the moments causes catastrophic cancellation on a close fit.
    residual = F.expr("day_temp - mean_level - b * cos - c * sin")
    return (
        day_temperatures(silver_df)
        .withColumns({"cos": F.cos(year_angle()), "sin": F.sin(year_angle())})
        .withColumns(
            {
                name: moment.over(location_window)
                for name, moment in model.moments().items()
            }
        )
        .withColumns(
            {"mean_level": model.level, "b": model.cos_weight, "c": model.sin_weight}
        )
        .groupBy(*LOCATION)
        .agg(
            F.count("*").alias("days"),
            F.max("mean_level").alias("mean_level"),
            F.max(F.hypot("b", "c")).alias("amplitude"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
        .filter(F.col("days") >= min_days)
    )
