"""Query entry points that train each model on the snapshot in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import climates, conditions, forecast, seasons, unusual_days
from skyledger.sources.snapshot import Snapshot

_FIRST_TEST_DATE = date(2025, 12, 1)


def climate_groups(
    spark: SparkSession, data_dir: str, groups: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster locations by temperature and humidity, for colour-coding the map."""
    return climates.cluster_by_climate(Snapshot(spark, data_dir).silver, groups, seed)


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual temperature curve for each location."""
    return seasons.fit_seasonal_curves(Snapshot(spark, data_dir).silver)


def next_day_forecast(
    spark: SparkSession, data_dir: str, first_test_date: date = _FIRST_TEST_DATE
) -> DataFrame:
    """Forecast the next day's mean temperature on held-out dates."""
    return forecast.forecast_held_out(Snapshot(spark, data_dir).silver, first_test_date)


def condition_classifier(
    spark: SparkSession, data_dir: str, first_test_date: date = _FIRST_TEST_DATE
) -> DataFrame:
    """Predict the weather condition from measurements on held-out dates."""
    return conditions.classify_held_out(
        Snapshot(spark, data_dir).silver, first_test_date
    )


def unusual_day_detection(
    spark: SparkSession, data_dir: str, threshold: float = 5
) -> DataFrame:
    """Score each day's deviation from its location's baseline and report the reason."""
    return unusual_days.score_days(Snapshot(spark, data_dir).silver, threshold)
