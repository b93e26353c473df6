"""Tests for the nightly bronze load and silver merge. The malformed files are synthetic."""

import os
from datetime import timedelta
from pathlib import Path

import pytest

from skyledger.monitoring.tasks import find_outages, get_recent_runs
from skyledger.plans.bronze import (
    ACCEPTED_DOCUMENTS,
    REJECTED_DOCUMENTS,
    MalformedFilesError,
    load_new_files,
    validate_files,
)
from skyledger.plans.nightly import reset_and_reload, run_nightly_load
from skyledger.plans.run_log import Outcome, get_final_outcomes
from skyledger.plans.silver import (
    UnreadableValuesError,
    validate_load_types,
    merge_pending,
    rebuild_silver,
)
from skyledger.schemas import BRONZE_TASK, HOUR_KEY, READING_KEY, SILVER_TASK
from skyledger.sources.landing import LandingFolder
from skyledger.sources.table import Table
from tests.builders import (
    DAY,
    NEXT_DAY,
    NEXT_RUN_TIME,
    RUN_TIME,
    at_hour,
    make_bronze_df,
    document,
    write_files,
    reading,
    make_silver_df,
)
from tests.comparing import collect_sorted_rows, collect_sorted_values
from tests.stopping import FAILURE_POINTS, stopped_while_publishing

LANDING_FILES = {
    "_old/.a.json": document(hours=[0, None]),
    "deep/er/b.json": [document(NEXT_DAY, hours=[0], temp="n/a"), 7],
    "cut.json": '{"location": ',
    "empty.json": "",
    "latin1.json": b'"\xe9"',
}


def read_warehouse_state(warehouse):
    return {
        "bronze": collect_sorted_values(warehouse.bronze.read(), "source_file"),
        "silver": collect_sorted_rows(
            warehouse.silver.read(), "hour", "hourly_temp", "updated_at"
        ),
        "quarantined": collect_sorted_rows(
            warehouse.quarantined_files.read(), "file_path", "body"
        ),
        "unreadable": collect_sorted_rows(
            warehouse.unreadable_values.read(), "source_file", "raw_value"
        ),
    }


EXPECTED_WAREHOUSE_STATE = {
    "bronze": ["_old/.a.json", "deep/er/b.json", "deep/er/b.json"],
    "silver": [
        (None, 10.0, RUN_TIME),
        (at_hour(0), 10.0, RUN_TIME),
        (at_hour(0, NEXT_DAY), None, RUN_TIME),
    ],
    "quarantined": [
        ("cut.json", '{"location": '),
        ("empty.json", ""),
        ("latin1.json", '"�"'),
    ],
    "unreadable": [("deep/er/b.json", "n/a")],
}


def test_rerun_is_idempotent_and_skips_merge(landing, warehouse):
    write_files(landing, LANDING_FILES)
    run_nightly_load(landing, warehouse, RUN_TIME)
    tables = (warehouse.bronze, warehouse.silver, warehouse.quarantined_files)
    files_before = [table.files() for table in tables]

    run_nightly_load(landing, warehouse, RUN_TIME)
    outcomes = run_nightly_load(landing, warehouse, NEXT_RUN_TIME)
    assert outcomes == {
        BRONZE_TASK: Outcome("SUCCEEDED", 0, 0),
        SILVER_TASK: Outcome("SKIPPED", 0, 0),
    }
    assert [table.files() for table in tables] == files_before
    assert read_warehouse_state(warehouse) == EXPECTED_WAREHOUSE_STATE
    history = get_recent_runs(warehouse.run_history(), NEXT_RUN_TIME).collect()
    assert [run.run_state for run in history] == [
        "SKIPPED",
        "SUCCEEDED",
        "SUCCEEDED",
        "SUCCEEDED",
    ]


@pytest.mark.parametrize("table", ["bronze", "silver"])
@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_restart_after_failure_matches_uninterrupted_run(
    landing, warehouse, table, moment
):
    write_files(landing, LANDING_FILES)
    with stopped_while_publishing(getattr(warehouse, table), moment):
        run_nightly_load(landing, warehouse, RUN_TIME)
    assert table == "silver" or not warehouse.silver.files()

    run_nightly_load(landing, warehouse, RUN_TIME)
    assert read_warehouse_state(warehouse) == EXPECTED_WAREHOUSE_STATE
    assert collect_sorted_rows(get_final_outcomes(warehouse.run_history())) == [
        (RUN_TIME, SILVER_TASK, "SUCCEEDED", 3, 3),
        (RUN_TIME, BRONZE_TASK, "SUCCEEDED", 5, 3),
    ]


def test_running_step_is_logged_and_next_run_marks_killed_step_failed(
    spark, landing, warehouse
):
    def get_run_states():
        return [
            step.run_state
            for step in warehouse.run_history().orderBy("run_id").collect()
        ]

    def record_states_and_interrupt_silver(task_name):
        observed_states.append(get_run_states())
        if task_name == SILVER_TASK:
            raise KeyboardInterrupt

    observed_states = []
    write_files(landing, LANDING_FILES)
    with pytest.raises(KeyboardInterrupt):
        run_nightly_load(
            landing, warehouse, RUN_TIME, on_start=record_states_and_interrupt_silver
        )
    assert [*observed_states, get_run_states()] == [
        ["EXECUTING"],
        ["SUCCEEDED", "EXECUTING"],
        ["SUCCEEDED", "EXECUTING"],
    ]

    run_nightly_load(landing, warehouse, NEXT_RUN_TIME)
    assert get_run_states() == ["SUCCEEDED", "FAILED", "SUCCEEDED", "SUCCEEDED"]
    assert warehouse.run_history().filter("started_at <= ended_at").count() == 4
    assert spark.table(warehouse.silver.name).count() == 3


def test_load_detects_external_changes_to_bronze(spark, landing, warehouse):
    write_files(landing, {"0.json": document(), "other.json": {}, "cut.json": "{"})
    warehouse.bronze.append(make_bronze_df(spark, document()))
    assert load_new_files(landing, warehouse, RUN_TIME) == 1
    spark.sql(f"TRUNCATE TABLE {warehouse.bronze.name}")
    assert load_new_files(landing, warehouse, RUN_TIME) == 2
    assert warehouse.quarantined_files.read().count() == 1


def test_load_recovers_from_lost_shuffle_output_and_cached_blocks(
    spark, landing, warehouse, monkeypatch
):
    original_stage = Table.stage
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def stage_after_executor_loss(*args, **kwargs):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, False)
        write_files(landing, {"landed_meanwhile.json": document()})
        return original_stage(*args, **kwargs)

    write_files(landing, LANDING_FILES)
    monkeypatch.setattr(Table, "stage", stage_after_executor_loss)
    run_nightly_load(landing, warehouse, RUN_TIME)
    assert read_warehouse_state(warehouse) == EXPECTED_WAREHOUSE_STATE


def test_strict_load_raises_on_malformed_files_and_logs_failure(landing, warehouse):
    write_files(landing, LANDING_FILES)
    with pytest.raises(MalformedFilesError, match="cut.json"):
        run_nightly_load(landing, warehouse, RUN_TIME, strict=True)
    assert not warehouse.bronze.files()
    assert collect_sorted_rows(
        find_outages(warehouse.run_history()), "task_name", "recovered_at"
    ) == [(BRONZE_TASK, None)]


def test_failed_strict_merge_writes_nothing_and_leaves_batch_pending(spark, warehouse):
    warehouse.bronze.append(
        make_bronze_df(spark, document(), document(NEXT_DAY, temp="warm"))
    )
    with pytest.raises(UnreadableValuesError, match="1.json has 'warm' as hourly_temp"):
        merge_pending(warehouse, RUN_TIME, strict=True)
    assert merge_pending(warehouse, RUN_TIME) == 4


def overwrite_landing_file(landing, name, content):
    new_mtime = os.path.getmtime(f"{landing.root}/{name}") + 60
    write_files(landing, {name: content})
    os.utime(f"{landing.root}/{name}", (new_mtime, new_mtime))


def test_quarantined_file_is_loaded_after_repair(landing, warehouse):
    write_files(landing, {"a.json": "{"})
    load_new_files(landing, warehouse, RUN_TIME)
    overwrite_landing_file(landing, "a.json", "{}")
    assert [load_new_files(landing, warehouse, NEXT_RUN_TIME) for _ in range(2)] == [
        1,
        0,
    ]


def test_modified_file_is_reloaded_only_with_reload_changed(landing, warehouse):
    write_files(landing, {"a.json": {"edition": 1}})
    load_new_files(landing, warehouse, RUN_TIME)
    overwrite_landing_file(landing, "a.json", {"edition": 2})
    assert load_new_files(landing, warehouse, NEXT_RUN_TIME) == 0
    assert [
        load_new_files(landing, warehouse, NEXT_RUN_TIME, reload_changed=True)
        for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_rows(
        warehouse.bronze.read().selectExpr("payload:edition::int")
    ) == [(1,), (2,)]


def test_load_skips_history_for_dates_no_longer_in_landing(
    spark, landing, warehouse, tmp_path
):
    write_files(landing, {f"date={DAY}/w.json": {}})
    load_new_files(landing, warehouse, RUN_TIME)
    for path in Path(warehouse.root).rglob("*.parquet"):
        path.write_text("unreadable on purpose")

    new_landing = LandingFolder(spark, str(tmp_path / "later"))
    write_files(new_landing, {f"date={NEXT_DAY}/w.json": {}, "undated.json": {}})
    assert [
        load_new_files(new_landing, warehouse, NEXT_RUN_TIME) for _ in range(2)
    ] == [2, 0]


@pytest.mark.parametrize(
    ("keys", "other_location"), [(HOUR_KEY, []), (READING_KEY, [(at_hour(0), 5.0)])]
)
def test_merge_is_insert_only_and_null_keys_never_match(
    spark, warehouse, keys, other_location
):
    warehouse.silver.append(make_silver_df(spark, [reading(0), reading(None)]))
    files_before = warehouse.silver.files()
    corrected_document = document(hours=[0, 1, 1, None], temp=-1)
    warehouse.bronze.append(
        make_bronze_df(spark, corrected_document, document(hours=[0], lat=5.0))
    )
    merge_pending(warehouse, NEXT_RUN_TIME, keys)

    inserted = collect_sorted_rows(
        warehouse.silver.read(warehouse.silver.files() - files_before), "hour", "lat"
    )
    assert inserted == [
        (None, 1.0),
        *other_location,
        (at_hour(1), 1.0),
        (at_hour(1), 1.0),
    ]
    assert merge_pending(warehouse, NEXT_RUN_TIME, keys) == 0
    assert warehouse.silver.read().count() == 2 + len(inserted)


def test_reset_clears_rows_and_load_history(spark, landing, warehouse):
    write_files(landing, LANDING_FILES)
    run_nightly_load(landing, warehouse, RUN_TIME - timedelta(days=1))
    warehouse.bronze.append(make_bronze_df(spark, document(hours=[9])))
    reset_and_reload(landing, warehouse, RUN_TIME)
    assert read_warehouse_state(warehouse) == EXPECTED_WAREHOUSE_STATE


def test_rebuild_overwrites_silver_and_leaves_nothing_pending(spark, warehouse):
    warehouse.silver.append(make_silver_df(spark, [reading(9)]))
    warehouse.bronze.append(
        make_bronze_df(spark, document(hours=[0, None], temp="n/a"))
    )
    bronze_files = warehouse.bronze.files()
    rebuild_silver(warehouse, RUN_TIME)
    assert merge_pending(warehouse, NEXT_RUN_TIME) == 0
    assert collect_sorted_values(warehouse.silver.read(), "hour") == [None, at_hour(0)]
    assert collect_sorted_values(warehouse.unreadable_values.read(), "raw_value") == [
        "n/a"
    ]
    assert warehouse.bronze.files() == bronze_files


def test_single_unparseable_value_rejects_entire_load(spark, warehouse):
    invalid_df = make_bronze_df(
        spark, document(NEXT_DAY), document(NEXT_DAY, temp=""), load_ts=NEXT_RUN_TIME
    )
    validate_load_types(
        make_bronze_df(spark, document()).union(invalid_df),
        warehouse.silver,
        warehouse.unreadable_values,
        RUN_TIME,
    )
    assert collect_sorted_values(warehouse.silver.read(), "hour") == [
        at_hour(0),
        at_hour(1),
    ]
    assert collect_sorted_rows(
        warehouse.unreadable_values.read(), "source_file", "column_name"
    ) == [("1.json", "hourly_temp")]


def test_validation_routes_documents_to_accepted_or_rejected_table(landing, warehouse):
    write_files(
        landing, {"mixed.json": [document(), 7], "cut.json": "[1", "none.json": []}
    )
    accepted = warehouse.table("bronze.accepted_documents", ACCEPTED_DOCUMENTS)
    rejected = warehouse.table("quarantine.documents", REJECTED_DOCUMENTS)
    validate_files(landing.read(), accepted, rejected)
    assert collect_sorted_rows(accepted.read(), "file_path", "doc_index") == [
        ("mixed.json", 0)
    ]
    assert collect_sorted_rows(rejected.read()) == [
        ("cut.json", 0, "malformed", "[1"),
        ("mixed.json", 1, "not_object", "7"),
    ]
