"""Test results with no SQL equivalent against exact counts, held-out dates and injected faults."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.models.climates import cluster_by_climate
from skyledger.models.conditions import classify_held_out
from skyledger.models.forecast import forecast_held_out
from skyledger.models.unusual_days import score_days
from skyledger.reports.estimates import coverage_counts, temperature_quantiles
from skyledger.schemas import LOCATION_DAY
from skyledger.sources.snapshot import Snapshot
from tests.builders import DAY, reading, make_silver_df
from tests.comparing import collect_sorted_rows, collect_sorted_values

FIRST_TEST_DATE = date(2025, 12, 1)


@pytest.fixture
def silver(spark, snapshot_dir):
    return Snapshot(spark, str(snapshot_dir)).silver


@pytest.fixture
def odd_silver(spark, odd_snapshot_dir):
    return Snapshot(spark, str(odd_snapshot_dir)).silver


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(silver, odd_silver):
    readings_df = silver.union(odd_silver).dropna(subset=["date", "hourly_temp"])
    grouped_df = readings_df.groupBy("country", F.trunc("date", "month")).agg(
        F.collect_list("hourly_temp")
    )
    temps_by_group = {
        (country, month): np.array(values)
        for country, month, values in grouped_df.collect()
    }
    for country, month, n_readings, *estimates in temperature_quantiles(
        silver.union(odd_silver)
    ).collect():
        values = temps_by_group.pop((country, month))
        assert n_readings == len(values)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert estimate in values
            assert np.sum(values < estimate) <= (quantile + 0.01) * n_readings + 1
            assert np.sum(values <= estimate) >= (quantile - 0.01) * n_readings - 1
    assert not temps_by_group


def test_approx_counts_are_close_to_exact_counts(silver, odd_silver):
    readings_pdf = to_pandas(
        silver.union(odd_silver).select("lat", "lon", "hour").dropna()
    )
    periods = {
        "all": readings_pdf,
        **dict(
            list(readings_pdf.groupby(np.datetime_as_string(readings_pdf.hour, "M")))
        ),
    }
    for period, row_count, n_locations, n_readings in coverage_counts(
        silver.union(odd_silver)
    ).collect():
        period_pdf = periods.pop(period)
        assert row_count == len(period_pdf)
        assert n_locations == pytest.approx(
            len(period_pdf.drop_duplicates(["lat", "lon"])), rel=0.05, abs=2
        )
        assert n_readings == pytest.approx(
            len(period_pdf.drop_duplicates()), rel=0.05, abs=2
        )
    assert not periods


def test_climate_clusters_are_compact_and_deterministic(silver):
    clusters_pdf = to_pandas(cluster_by_climate(silver).orderBy("lat", "lon"))
    points = clusters_pdf[["avg_temp", "avg_humidity"]].to_numpy()
    assigned_centroids = clusters_pdf[["centre_temp", "centre_humidity"]].to_numpy()
    assert sorted(set(clusters_pdf.group_id)) == [0, 1, 2, 3, 4]
    assert assigned_centroids == pytest.approx(
        clusters_pdf.groupby("group_id")[["avg_temp", "avg_humidity"]]
        .transform("mean")
        .to_numpy()
    )

    def squared_distances(centroids):
        return (((points - centroids) / points.std(axis=0)) ** 2).sum(axis=1)

    min_distances = np.min(
        [
            squared_distances(centroid)
            for centroid in np.unique(assigned_centroids, axis=0)
        ],
        axis=0,
    )
    assert np.mean(squared_distances(assigned_centroids) <= min_distances) >= 0.98
    assert (
        squared_distances(assigned_centroids).sum()
        <= squared_distances(points.mean(axis=0)).sum() / 2
    )
    repartitioned_pdf = to_pandas(
        cluster_by_climate(silver.repartition(5)).orderBy("lat", "lon")
    )
    assert list(repartitioned_pdf.group_id) == list(clusters_pdf.group_id)


@pytest.mark.parametrize(
    ("temps", "groups"), [([], 0), ([4.0] * 3, 1), ([0, 0.01, 0.02, 0.03, 0.04, 50], 5)]
)
def test_climate_cluster_count_is_limited_by_distinct_means(spark, temps, groups):
    rows = [
        reading(lat=float(i), hourly_temp=temp) for i, temp in enumerate([*temps, None])
    ]
    assert {
        row.group_id
        for row in cluster_by_climate(make_silver_df(spark, rows)).collect()
    } == set(range(groups))


def test_forecast_beats_persistence_baseline(silver):
    forecast_pdf = to_pandas(forecast_held_out(silver, FIRST_TEST_DATE))
    assert len(forecast_pdf) >= 500
    mae, baseline_mae = (
        (forecast_pdf[column] - forecast_pdf.actual_temp).abs().mean()
        for column in ("predicted_temp", "previous_temp")
    )
    assert mae <= 0.98 * baseline_mae


def test_forecast_has_no_leakage_from_target_or_later_dates(silver):
    cutoff_date = date(2025, 12, 5)
    perturbed_temp = F.col("avg_daily_temp") + F.when(
        F.col("date") >= cutoff_date, 9
    ).otherwise(0)

    def collect_forecasts(df):
        forecast_df = forecast_held_out(df, FIRST_TEST_DATE).where(
            F.col("date") <= cutoff_date
        )
        return collect_sorted_rows(forecast_df.drop("actual_temp"))

    assert collect_forecasts(
        silver.withColumn("avg_daily_temp", perturbed_temp)
    ) == collect_forecasts(silver)


def test_forecast_falls_back_to_previous_day_without_training_data(spark):
    temps = {0: -99.9, 1: 5.0, 2: None, 3: 7.0}
    rows = [
        reading(day=DAY + timedelta(days=day_offset), avg_daily_temp=temp)
        for day_offset, temp in temps.items()
    ]
    assert collect_sorted_rows(
        forecast_held_out(make_silver_df(spark, rows), DAY),
        "actual_temp",
        "predicted_temp",
    ) == [(5.0, -99.9)]


def test_classifier_beats_majority_class_baseline(silver):
    train_df = silver.where(F.col("date") < FIRST_TEST_DATE)
    majority_label = train_df.select(F.mode(F.lower(F.trim("condition")))).first()[0]
    labelled_pdf = to_pandas(classify_held_out(silver, FIRST_TEST_DATE)).dropna(
        subset="label"
    )
    assert len(labelled_pdf) >= 5000
    assert (
        np.mean(labelled_pdf.predicted_label == labelled_pdf.label)
        >= np.mean(labelled_pdf.label == majority_label) + 0.05
    )


def test_classifier_labels_all_edge_case_rows_without_label_leakage(odd_silver):
    masked_df = odd_silver.withColumn(
        "condition", F.when(F.col("date") < FIRST_TEST_DATE, F.col("condition"))
    )
    predictions = collect_sorted_rows(
        classify_held_out(odd_silver, FIRST_TEST_DATE).drop("label")
    )
    assert predictions == collect_sorted_rows(
        classify_held_out(masked_df, FIRST_TEST_DATE).drop("label")
    )
    assert (
        len(predictions) == odd_silver.where(F.col("date") >= FIRST_TEST_DATE).count()
    )
    train_labels = {
        condition.strip(" ").lower()
        for condition in collect_sorted_values(masked_df, "condition")
        if condition
    }
    assert {prediction[-1] for prediction in predictions} <= train_labels - {""}


def test_classifier_predicts_null_without_training_data(spark):
    assert collect_sorted_values(
        classify_held_out(make_silver_df(spark, [reading()]), DAY), "predicted_label"
    ) == [None]


def test_flags_only_days_with_injected_faults(spark):
    # Each synthetic fault overwrites some hours of an otherwise normal day.
    faults = {
        5: ("temp_stuck", range(24), {"hourly_temp": 12.0}),
        9: ("temp_spike", [13], {"hourly_temp": -99.9}),
        14: ("humidity_stuck", range(24), {"hourly_humidity": 70}),
        20: ("humidity_spike", [3], {"hourly_humidity": 255}),
        25: ("rare_conditions", range(24), {"condition": "Ash fall"}),
    }
    rng = random.Random(4)
    rows = [reading(None), reading(lat=None), reading(lat=50.0, hourly_temp=None)]
    for day_offset in range(40):
        _, fault_hours, overrides = faults.get(day_offset, (None, [], {}))
        for hour in range(24):
            daily_cycle = math.sin((hour - 9) * math.pi / 12) + rng.gauss(0, 0.1)
            values = {
                "hourly_temp": day_offset / 4 + 5 * daily_cycle,
                "hourly_humidity": round(65 - 15 * daily_cycle),
            }
            rows.append(
                reading(
                    hour,
                    DAY + timedelta(days=day_offset),
                    **values | (overrides if hour in fault_hours else {}),
                )
            )

    scored_days = score_days(make_silver_df(spark, rows)).collect()
    assert len(scored_days) == 41
    anomalies = {
        (day.date - DAY).days: day.reason for day in scored_days if day.is_unusual
    }
    assert anomalies == {
        day_offset: reason for day_offset, (reason, *_) in faults.items()
    }


def test_detects_partial_day_faults_in_real_data_with_few_false_positives(silver):
    # Inject each synthetic fault into about 1/40 of the complete days.
    days_df = silver.groupBy(*LOCATION_DAY).agg(
        F.count_distinct(F.hour("hour"), "hourly_temp").alias("readings")
    )
    complete_days_df = days_df.where("readings = 24").dropna()
    faults_df = complete_days_df.withColumn(
        "fault", F.pmod(F.xxhash64(*LOCATION_DAY), F.lit(40))
    ).where("fault < 4")
    temp_expr = """CASE WHEN fault = 0 AND hour(hour) >= 14 THEN round(avg_daily_temp)
                   WHEN fault = 1 AND hour(hour) = 4 THEN -99.9
                   WHEN fault = 2 AND hour(hour) = 9 THEN hourly_temp + 15 ELSE hourly_temp END"""
    is_dropped = "fault IN (1, 3) AND hour(hour) >= 11"
    faulty_df = silver.join(faults_df, list(LOCATION_DAY), "left").withColumn(
        "hourly_temp", F.expr(temp_expr)
    )
    scored_df = score_days(faulty_df.where(f"({is_dropped}) IS NOT TRUE")).join(
        faults_df, list(LOCATION_DAY), "left"
    )

    flag_rates = dict(
        scored_df.groupBy("fault").agg(F.avg(F.col("is_unusual").cast("int"))).collect()
    )
    stuck_rate, truncated_invalid_rate, spike_rate, truncated_rate, clean_rate = (
        flag_rates[fault] for fault in (0, 1, 2, 3, None)
    )
    assert min(stuck_rate, truncated_invalid_rate, spike_rate) >= 0.95
    assert truncated_rate <= 0.05 and clean_rate <= 0.03


def test_scores_change_smoothly_as_location_history_grows(spark):
    def make_history(lat, n_days, amplitude):
        hours = (
            (hour, DAY + timedelta(days=day_offset))
            for day_offset in range(n_days)
            for hour in range(24)
        )
        return [
            reading(
                *time, lat=lat, hourly_temp=amplitude * math.sin(time[0] * math.pi / 12)
            )
            for time in hours
        ]

    rows = make_history(0.0, 200, 3) + [
        row for n_days in (5, 6, 7, 8) for row in make_history(float(n_days), n_days, 9)
    ]
    short_history_df = score_days(make_silver_df(spark, rows)).where(
        f"lat > 0 AND date = '{DAY}'"
    )
    days_learned, scores = zip(
        *collect_sorted_rows(short_history_df, "days_learned", "temp_score")
    )
    assert days_learned == (5, 6, 7, 8)
    assert all(
        0.8 * previous < current < previous
        for previous, current in zip(scores, scores[1:])
    )
