"""Anomaly scoring for days that deviate from their location's baseline, e.g. because of a stuck or spiking feed.

A single aggregation extracts a few features per day. A location's baseline is the median of each feature over
its days, and a day's score is its largest robust z-score against that baseline. Using medians keeps the
outliers themselves from skewing the baseline.

Incomplete days are scored on the available readings. Full-day features are down-weighted when hours are missing,
whereas jumps, flat runs and extreme values can be detected in any part of a day.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import count_distinct_hours_of_day
from skyledger.functions.predicates import present
from skyledger.functions.text import normalize_condition
from skyledger.schemas import HUMIDITY_RANGE, LOCATION, LOCATION_DAY
from skyledger.sources.scratch import materialize

# Reporting resolution of each measure.
_RESOLUTIONS = {"temp": 0.1, "humidity": 0.5}

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826


@dataclass(frozen=True)
class _FeatureSpec:
    """A feature's anomaly labels for high and low deviations (None: not an anomaly) and its minimum spread."""

    if_high: str | None
    if_low: str | None
    least_spread: float
    needs_whole_day: bool = False


_FEATURE_SPECS = {
    "temp_swing": _FeatureSpec(None, "temp_stuck", 0.25, needs_whole_day=True),
    "temp_flat_hours": _FeatureSpec("temp_stuck", None, 0.8),
    "temp_jump": _FeatureSpec("temp_spike", None, 1),
    "temp_low": _FeatureSpec(None, "temp_spike", 8),
    "temp_high": _FeatureSpec("temp_spike", None, 8),
    "temp_wave_cos": _FeatureSpec(
        "temp_course", "temp_course", 0.75, needs_whole_day=True
    ),
    "temp_wave_sin": _FeatureSpec(
        "temp_course", "temp_course", 0.75, needs_whole_day=True
    ),
    "humidity_swing": _FeatureSpec(None, "humidity_stuck", 0.4, needs_whole_day=True),
    "humidity_flat_hours": _FeatureSpec("humidity_stuck", None, 1),
    "humidity_jump": _FeatureSpec("humidity_spike", None, 5),
    "humidity_low": _FeatureSpec(None, "humidity_spike", 15),
    "humidity_high": _FeatureSpec("humidity_spike", None, 15),
    "humidity_wave_cos": _FeatureSpec(
        "humidity_course", "humidity_course", 3.5, needs_whole_day=True
    ),
    "humidity_wave_sin": _FeatureSpec(
        "humidity_course", "humidity_course", 3.5, needs_whole_day=True
    ),
    "condition_surprise": _FeatureSpec("rare_conditions", None, 0.5),
}


def score_days(
    silver: DataFrame, threshold: float = 5, prior_days: float = 3
) -> DataFrame:
    """Return per-measure and overall anomaly scores for each location and date, with a ``reason`` for unusual days.

    Each location's baseline is shrunk towards the global one: it is the average of the local baseline, weighted
    by ``days_learned``, and the global baseline, weighted by ``prior_days``.
    """
    daily_features = materialize(
        _compute_daily_features(silver).join(
            _compute_condition_surprisal(silver), list(LOCATION_DAY), "left"
        ),
        "day-traits",
    )
    feature_scores = {
        name: _score_feature(name, spec) for name, spec in _FEATURE_SPECS.items()
    }

    def get_top_anomaly(prefix: str = "") -> Column:
        return F.array_max(
            F.array(*(name for name in _FEATURE_SPECS if name.startswith(prefix)))
        )

    is_unusual = get_top_anomaly()["score"] > threshold
    return (
        _compute_deviations(daily_features, prior_days)
        .withColumns(feature_scores)
        .select(
            *LOCATION_DAY,
            "hours",
            "days_learned",
            *(
                get_top_anomaly(measure)["score"].alias(f"{measure}_score")
                for measure in ("temp", "humidity", "condition")
            ),
            get_top_anomaly()["score"].alias("score"),
            is_unusual.alias("is_unusual"),
            F.when(is_unusual, get_top_anomaly()["reason"]).alias("reason"),
        )
    )


def _compute_daily_features(silver: DataFrame) -> DataFrame:
    """Compute daily temperature and humidity features, reducing each day to 24 values per measure before the shuffle."""
    angle = F.hour("hour") * (2 * math.pi / 24)
    aggregates, features = {"hours": count_distinct_hours_of_day("hour")}, {}
    for measure, resolution in _RESOLUTIONS.items():
        value = F.col(f"hourly_{measure}").cast("double")
        by_hour = f"{measure}_by_hour"
        hourly_sql = ", ".join(
            f"max(if(hour_of_day = {hour}, hourly_{measure}, null))"
            for hour in range(24)
        )
        aggregates |= {
            by_hour: F.expr(f"array({hourly_sql})").cast("array<double>"),
            f"{measure}_swing": F.log(F.stddev_pop(value) + resolution),
            f"{measure}_low": F.min(value),
            f"{measure}_high": F.max(value),
            f"{measure}_wave_cos": 2 * F.covar_pop(value, F.cos(angle)),
            f"{measure}_wave_sin": 2 * F.covar_pop(value, F.sin(angle)),
        }
        values = F.array_compact(by_hour)
        features |= {
            f"{measure}_hours": F.size(values),
            f"{measure}_jump": _max_hourly_change(F.col(by_hour)),
            f"{measure}_flat_hours": _longest_flat_run(
                values, HUMIDITY_RANGE[1] if measure == "humidity" else None
            ),
        }
    return (
        silver.filter(present(*LOCATION_DAY, "hour"))
        .withColumn("hour_of_day", F.hour("hour"))
        .groupBy(*LOCATION_DAY)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumns(features)
        .drop(*(f"{measure}_by_hour" for measure in _RESOLUTIONS))
    )


def _max_hourly_change(by_hour: Column) -> Column:
    """Return the largest absolute change per hour between consecutive non-null readings."""
    indexed = F.transform(
        by_hour, lambda value, hour: F.struct(value.alias("value"), hour.alias("hour"))
    )
    readings = F.filter(indexed, lambda reading: reading["value"].isNotNull())

    def compute_change_rate(current: Column, following: Column) -> Column:
        return F.abs(following["value"] - current["value"]) / (
            following["hour"] - current["hour"]
        )

    return F.array_max(
        F.zip_with(readings, F.slice(readings, 2, 23), compute_change_rate)
    )


def _longest_flat_run(values: Column, saturation_value: float | None) -> Column:
    """Return the length of the longest run of equal readings, ignoring legitimate repeats of ``saturation_value``."""

    def make_state(last: Column, run_length: Column, longest: Column) -> Column:
        return F.struct(
            last.alias("last"), run_length.alias("run"), longest.alias("longest")
        )

    def update_state(acc: Column, value: Column) -> Column:
        run_length = F.when(
            (value == acc["last"]) & ~value.eqNullSafe(saturation_value), acc["run"] + 1
        ).otherwise(1)
        return make_state(value, run_length, F.greatest(acc["longest"], run_length))

    return F.aggregate(
        values,
        make_state(F.lit(None).cast("double"), F.lit(0), F.lit(None).cast("int")),
        update_state,
    )["longest"]


def _compute_condition_surprisal(silver: DataFrame) -> DataFrame:
    """Compute the mean surprisal (negative log frequency at the location) of each day's weather conditions."""
    row_count = F.sum("rows")
    frequency = row_count.over(Window.partitionBy(*LOCATION, "label")) / F.col(
        "location_rows"
    )
    return (
        silver.filter(present(*LOCATION_DAY, "hour"))
        .groupBy(*LOCATION_DAY, "condition")
        .agg(F.count("*").alias("rows"))
        .withColumn("label", normalize_condition())
        .filter(present("label"))
        .withColumn("location_rows", row_count.over(Window.partitionBy(*LOCATION)))
        .withColumn("surprise", -F.log(frequency))
        .groupBy(*LOCATION_DAY)
        .agg(
            (F.sum(F.col("surprise") * F.col("rows")) / row_count).alias(
                "condition_surprise"
            )
        )
    )


def _compute_deviations(daily_features: DataFrame, prior_days: float) -> DataFrame:
    """Replace each feature with its signed robust z-score against the location's baseline."""
    global_quartiles = daily_features.agg(
        *(
            F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name)
            for name in _FEATURE_SPECS
        )
    ).first()
    over_location = f"OVER (PARTITION BY {', '.join(LOCATION)})"

    def shrink_to_prior(name: str, local_stat: str, prior: float) -> str:
        local_days = f"count({name}) {over_location}"
        weighted_sum = f"{local_days} * {local_stat} {over_location} + double('{prior_days * prior:.2f}')"
        return f"try_divide({weighted_sum}, {local_days} + {prior_days}D)"

    centered = {"days_learned": F.expr(f"count(*) {over_location}")}
    scaled = {}
    for name, spec in _FEATURE_SPECS.items():
        q1, median, q3 = global_quartiles[name] or (0, 0, 0)
        spread = f"{_MAD_TO_STDDEV}D * {shrink_to_prior(name, f'median(abs({name}))', (q3 - q1) / 2)}"
        weight = (
            f"pow({name.partition('_')[0]}_hours / 24, 2)"
            if spec.needs_whole_day
            else "1"
        )
        centered[name] = F.expr(
            f"{name} - {shrink_to_prior(name, f'median({name})', median)}"
        )
        scaled[name] = F.expr(
            f"{weight} * {name} / greatest({spread}, {spec.least_spread}D)"
        )
    return daily_features.withColumns(centered).withColumns(scaled)


def _score_feature(name: str, spec: _FeatureSpec) -> Column:
    reason = F.when(F.col(name) > 0, F.lit(spec.if_high)).when(
        F.col(name) < 0, F.lit(spec.if_low)
    )
    return F.struct(
        F.when(reason.isNotNull(), F.abs(name)).otherwise(0.0).alias("score"),
        reason.alias("reason"),
    )
