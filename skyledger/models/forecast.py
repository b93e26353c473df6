"""Forecast the next day's mean temperature.

A single linear model for all locations predicts the day-over-day change. It captures momentum, mean reversion
and hemisphere-dependent seasonality. It has no per-location parameters, so it also applies to locations
not seen in training.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.predicates import present
from skyledger.models.seasons import year_angle
from skyledger.operators.daily import day_temperatures
from skyledger.schemas import LOCATION, LOCATION_DAY
from skyledger.sources.scratch import materialize

# Each feature is the mean over a (max lag, min lag) window in days, minus the previous day's value.
_LOOKBACKS = {
    "two_days_ago": (2, 2),
    "three_days_ago": (3, 3),
    "last_week": (7, 1),
    "last_weeks": (21, 1),
}
_FEATURES = (*_LOOKBACKS, "season_cos", "season_sin")

_RIDGE_PENALTY = 1.0


def forecast_held_out(
    silver_df: DataFrame, first_test_date: date, max_delta: float = 15.0
) -> DataFrame:
    """Train on dates before ``first_test_date`` and forecast each remaining day that has data for the previous day.

    Temperature differences between days are clipped to +/- ``max_delta`` degrees, so that an invalid reading
    cannot dominate the fit.
    """
    features_df = materialize(
        _with_features(day_temperatures(silver_df), max_delta), "forecast-features"
    )
    weights = _fit(features_df.filter(F.col("date") < first_test_date), max_delta)
    predicted_delta = sum(
        F.col(name) * weight for name, weight in zip(_FEATURES, weights)
    )
    return features_df.filter(F.col("date") >= first_test_date).select(
        *LOCATION_DAY,
        F.col("day_temp").alias("actual_temp"),
        "previous_temp",
        (F.col("previous_temp") + predicted_delta).alias("predicted_temp"),
    )


def _with_features(daily_df: DataFrame, max_delta: float) -> DataFrame:
    """Add the feature columns. Every window frame ends before the current day to prevent data leakage."""
    location_window = Window.partitionBy(*LOCATION).orderBy("day_number")

    def lagged_mean(max_lag: int, min_lag: int) -> Column:
        return F.avg("day_temp").over(location_window.rangeBetween(-max_lag, -min_lag))

    hemisphere = F.sin(F.radians("lat"))
    return (
        daily_df.withColumn("day_number", F.unix_date("date"))
        .withColumns(
            {
                "previous_temp": lagged_mean(1, 1),
                **{name: lagged_mean(*lags) for name, lags in _LOOKBACKS.items()},
            }
        )
        .filter(present("previous_temp"))
        .withColumns(
            {
                name: _clipped_temp_delta(F.coalesce(name, "previous_temp"), max_delta)
                for name in _LOOKBACKS
            }
        )
        .withColumns(
            {
                "season_cos": hemisphere * F.cos(year_angle()),
                "season_sin": hemisphere * F.sin(year_angle()),
            }
        )
        .drop("day_number")
    )


def _clipped_temp_delta(temp: Column, max_delta: float) -> Column:
    return F.least(
        F.greatest(temp - F.col("previous_temp"), F.lit(-max_delta)), F.lit(max_delta)
    )


def _fit(train_df: DataFrame, max_delta: float) -> list[float]:
    """Fit ridge regression from one row of aggregated sums. Empty input gives zero weights (a persistence forecast)."""
    sum_exprs = [
        f"coalesce(sum({a} * {b}), 0)"
        for a in _FEATURES
        for b in (*_FEATURES, "change")
    ]
    cross_products = (
        train_df.withColumn("change", _clipped_temp_delta(F.col("day_temp"), max_delta))
        .selectExpr(*sum_exprs)
        .first()
    )
    equations = np.array(cross_products).reshape(len(_FEATURES), -1)
    weights = np.linalg.solve(
        equations[:, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURES)), equations[:, -1]
    )
    # Round off floating-point noise that depends on task completion order.
    return weights.round(6).tolist()
