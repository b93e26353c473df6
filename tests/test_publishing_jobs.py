"""Test the downstream dashboard, daily summary and export jobs."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.operators.date_ranges import DateRange
from skyledger.operators.flatten import flatten
from skyledger.plans import exports, queries
from skyledger.plans.dashboard import read_dashboard, refresh_dashboard
from skyledger.plans.nightly import run_nightly_load
from skyledger.plans.summary import (
    read_daily_summary,
    refresh_daily_summary,
    summary_table,
)
from skyledger.reports import dashboard
from skyledger.schemas import READING_COLUMNS
from skyledger.sources.landing import LandingFolder
from skyledger.sources.snapshot import Snapshot
from tests.builders import (
    DAY,
    NEXT_DAY,
    RUN_TIME,
    at_hour,
    document,
    write_files,
    reading,
    make_silver_df,
)
from tests.comparing import collect_sorted_rows, collect_sorted_values
from tests.stopping import stopped_while_publishing


@pytest.fixture
def silver(spark):
    rain_fields = {
        "condition": "Rain",
        "avg_daily_temp": 20.0,
        "avg_daily_humidity": 64,
    }
    rows = [
        reading(0, NEXT_DAY, **rain_fields),
        reading(None),
        reading(3, condition="Rain"),
        reading(1),
        reading(2, None),
    ]
    return make_silver_df(spark, rows)


def test_dashboard_weights_by_hourly_rows_and_breaks_ties_alphabetically(
    silver, warehouse
):
    datasets = refresh_dashboard(silver, warehouse)
    assert collect_sorted_rows(datasets["headline"]) == [
        (DAY, NEXT_DAY, 4, 13.625, 61.75, 3.0, "Clear", 2, 1, RUN_TIME)
    ]
    labels = collect_sorted_rows(
        datasets["overview"], "avg_temp_label", "avg_humidity_label", "avg_uv_label"
    )
    assert labels == [("13.6", "62", "3.0")]
    assert (len(datasets["extract"].columns), datasets["hourly_series"].count()) == (
        13,
        4,
    )
    extract_table = pq.read_table(
        sorted(Path(warehouse.root).glob("*/extract/*.parquet"))
    )
    assert extract_table["hour"].to_pylist() == [
        at_hour(1),
        at_hour(3),
        at_hour(0, NEXT_DAY),
        None,
    ]


def test_empty_range_returns_nulls_and_interrupted_refresh_is_not_visible(
    silver, warehouse
):
    datasets = refresh_dashboard(silver, warehouse, DateRange(NEXT_DAY, DAY))
    with stopped_while_publishing(
        warehouse.table("dashboard.overview", datasets["overview"].schema)
    ):
        refresh_dashboard(silver, warehouse)
    headline_df = read_dashboard(warehouse)["headline"]
    assert collect_sorted_rows(headline_df) == [
        (NEXT_DAY, DAY, 0, None, None, None, None, 0, 0, None)
    ]


def test_date_ranges_are_inclusive_and_rows_are_sorted_by_time(silver):
    assert [
        row.hour for row in dashboard.extract(silver, DateRange(DAY, DAY)).collect()
    ] == [at_hour(1), at_hour(3), None]
    assert [row.hour for row in dashboard.hourly_series(silver).collect()] == [
        at_hour(1),
        at_hour(3),
        at_hour(0, NEXT_DAY),
        None,
    ]
    assert [row.date for row in dashboard.sun_cycle(silver).collect()] == [
        DAY,
        NEXT_DAY,
    ]


def test_date_range_bounds_are_validated_as_dates():
    assert DateRange("2025-03-01").start == date(2025, 3, 1)
    with pytest.raises(ValueError):
        DateRange("2025-03-01' OR '1' = '1")
    with pytest.raises(TypeError):
        DateRange(end=RUN_TIME)


def test_summary_rewrites_only_changed_partitions_without_double_counting(
    spark, warehouse, silver
):
    def refresh_and_collect():
        refresh_daily_summary(warehouse)
        return collect_sorted_rows(
            read_daily_summary(warehouse), "date", "row_count", "new_rows", "avg_temp"
        )

    warehouse.silver.append(silver)
    assert refresh_and_collect() == [(DAY, 3, 0, 10.0), (NEXT_DAY, 1, 0, 10.0)]
    next_day_files = summary_table(warehouse).read([f"date={NEXT_DAY}"]).inputFiles()

    warehouse.silver.append(make_silver_df(spark, [reading(9, hourly_temp=30.0)]))
    assert (
        refresh_and_collect()
        == refresh_and_collect()
        == [(DAY, 4, 1, 15.0), (NEXT_DAY, 1, 0, 10.0)]
    )
    warehouse.silver.truncate([f"date={DAY}"])
    warehouse.silver.append(make_silver_df(spark, [reading(9, hourly_temp=-2.0)]))
    assert refresh_and_collect() == [(DAY, 1, 1, -2.0), (NEXT_DAY, 1, 0, 10.0)]
    assert (
        summary_table(warehouse).read([f"date={NEXT_DAY}"]).inputFiles()
        == next_day_files
    )


def test_exported_documents_round_trip_through_flatten(spark, odd_snapshot_dir):
    documents_df = queries.silver_to_documents(spark, str(odd_snapshot_dir))
    expected_df = Snapshot(spark, str(odd_snapshot_dir)).silver.filter(
        "date IS NOT NULL"
    )
    assert collect_sorted_rows(
        flatten(documents_df.selectExpr("body AS payload"))
    ) == collect_sorted_rows(expected_df, *READING_COLUMNS)
    for body in collect_sorted_values(documents_df, "body"):
        times = [
            hour.get("time")
            for hour in json.loads(body)["forecast"]["forecastday"][0]["hour"]
        ]
        assert times == sorted(times, key=lambda time: (time is None, time))


def test_export_is_idempotent_and_can_restore_silver(spark, warehouse, silver):
    for date_range in (DateRange(), DateRange(), DateRange(DAY, DAY)):
        exports.export_documents(silver, warehouse, date_range)
    export_dir = exports.documents_table(warehouse).root
    assert collect_sorted_values(spark.read.text(export_dir), "date") == [DAY, NEXT_DAY]

    run_nightly_load(
        LandingFolder(spark, export_dir), warehouse, RUN_TIME, line_delimited=True
    )
    assert collect_sorted_rows(warehouse.silver.read()) == collect_sorted_rows(
        silver.filter("date IS NOT NULL")
    )


def test_bundling_writes_one_file_per_date_and_preserves_lineage(landing, warehouse):
    file_paths = [f"loc={location_id}/date={DAY}/w.json" for location_id in range(10)]
    write_files(
        landing,
        dict.fromkeys(file_paths, document()) | {"stray.json": [1, 2], "cut.json": "{"},
    )
    for _ in range(2):
        exports.bundle_files(landing.read(), warehouse, RUN_TIME)
    lineage = collect_sorted_rows(
        exports.read_bundles(warehouse), "source_file", "doc_index"
    )
    assert lineage == [
        *((path, 0) for path in file_paths),
        ("stray.json", 0),
        ("stray.json", 1),
    ]
    raw_df = warehouse.spark.read.text(
        exports.bundles_table(warehouse).root, recursiveFileLookup=True
    )
    assert raw_df.count() == len(lineage)
    partitions = sorted(Path(path).parent.name for path in raw_df.inputFiles())
    assert partitions == [f"date={DAY}", "date=unknown"]
    assert collect_sorted_rows(
        exports.unbundled_files_table(warehouse).read(), "file_path", "body"
    ) == [("cut.json", "{")]
