"""Test the jobs that modify existing silver rows."""

import pytest

from skyledger.operators.date_ranges import DateRange
from skyledger.plans.repairs import (
    add_fields,
    deduplicate,
    reprocess_dates,
    upsert_pending,
)
from skyledger.plans.silver import merge_pending, rebuild_silver
from skyledger.quality.rules import check_rules, violations_table
from tests.builders import (
    DAY,
    NEXT_DAY,
    NEXT_RUN_TIME,
    RUN_TIME,
    at_hour,
    make_bronze_df,
    document,
    reading,
    make_silver_df,
)
from tests.comparing import collect_sorted_rows
from tests.stopping import FAILURE_POINTS, stopped_while_publishing


def read_temperatures(warehouse):
    return collect_sorted_rows(warehouse.silver.read(), "hour", "hourly_temp")


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_interrupted_upsert_recovers_without_data_loss_or_duplicates(
    spark, warehouse, moment
):
    warehouse.silver.append(
        make_silver_df(
            spark, [reading(0), reading(0), reading(5), reading(9, NEXT_DAY)]
        )
    )
    warehouse.bronze.append(
        make_bronze_df(
            spark, document(hours=[0, 1], temp=30), document(NEXT_DAY, hours=[8])
        )
    )
    warehouse.bronze.append(
        make_bronze_df(
            spark, document(hours=[0, None], temp=None), load_ts=NEXT_RUN_TIME
        )
    )
    with stopped_while_publishing(warehouse.silver, moment):
        upsert_pending(warehouse, NEXT_RUN_TIME)
    if moment == "before_recording":
        assert read_temperatures(warehouse) == [
            (at_hour(0), 10.0),
            (at_hour(0), 10.0),
            (at_hour(5), 10.0),
            (at_hour(9, NEXT_DAY), 10.0),
        ]

    for _ in range(2):
        upsert_pending(warehouse, NEXT_RUN_TIME)
    next_day_rows = [(at_hour(8, NEXT_DAY), 10.0), (at_hour(9, NEXT_DAY), 10.0)]
    assert read_temperatures(warehouse) == [
        (at_hour(0), None),
        (at_hour(1), 30.0),
        (at_hour(5), 10.0),
        *next_day_rows,
    ]
    assert (
        spark.read.parquet(warehouse.silver.root).count()
        == spark.table(warehouse.silver.name).count()
        == 5
    )
    assert collect_sorted_rows(warehouse.keyless_rows.read(), "date", "hour") == [
        (DAY, None)
    ]


def test_upsert_reapplies_corrections_after_rebuild(spark, warehouse):
    warehouse.bronze.append(
        make_bronze_df(spark, document(hours=[0]), document(hours=[0], temp=30))
    )
    upsert_pending(warehouse, RUN_TIME)
    assert rebuild_silver(warehouse, RUN_TIME) == 2
    upsert_pending(warehouse, RUN_TIME)
    assert read_temperatures(warehouse) == [(at_hour(0), 30.0)]


def test_reprocessing_replaces_whole_days_and_leaves_other_partitions_unchanged(
    spark, warehouse
):
    warehouse.silver.append(
        make_silver_df(
            spark, [reading(0), reading(5), reading(6, lat=9.0), reading(0, NEXT_DAY)]
        )
    )
    warehouse.bronze.append(
        make_bronze_df(
            spark, document(hours=[0, 0], temp=30), document(NEXT_DAY, temp=30)
        )
    )
    next_day_files = warehouse.silver.read([f"date={NEXT_DAY}"]).inputFiles()
    for _ in range(2):
        reprocess_dates(warehouse, DateRange(DAY, DAY), NEXT_RUN_TIME)
        assert read_temperatures(warehouse) == [
            (at_hour(0), 30.0),
            (at_hour(6), 10.0),
            (at_hour(0, NEXT_DAY), 10.0),
        ]
    assert warehouse.silver.read([f"date={NEXT_DAY}"]).inputFiles() == next_day_files


def test_added_fields_are_populated_by_later_merges_and_preserved_by_repairs(
    spark, warehouse
):
    warehouse.silver.append(make_silver_df(spark, [reading(0), reading(0), reading(5)]))
    warehouse.bronze.append(make_bronze_df(spark, document(hours=[0, 1])))
    add_fields(warehouse, ["wind_kph"])
    merge_pending(warehouse, RUN_TIME)
    for _ in range(2):
        deduplicate(warehouse)
    actual = collect_sorted_rows(
        warehouse.silver.widened().read(), "hour", "wind_kph", "copies"
    )
    assert actual == [(at_hour(0), 7.5, 2), (at_hour(1), 7.5, 1), (at_hour(5), None, 1)]


def test_invalid_rows_are_quarantined_with_all_violated_rules(spark, warehouse):
    rows = [
        reading(0),
        reading(1),
        reading(1, hourly_temp=-99.9),
        reading(24.5),
        reading(None, lat=None),
    ]
    quarantine = violations_table(warehouse)
    check_rules(make_silver_df(spark, rows), quarantine)
    assert collect_sorted_rows(quarantine.read(), "hour", "rules") == [
        (None, ["null_key", "no_location"]),
        (at_hour(1), ["repeated_key"]),
        (at_hour(1), ["temp_range", "repeated_key"]),
        (at_hour(24.5), ["hour_off_date", "off_the_hour"]),
    ]
