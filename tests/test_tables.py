"""Test catalog tables, batch publishing and scratch storage."""

import dataclasses
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger.plans.nightly import run_nightly_load
from skyledger.plans.repairs import compact
from skyledger.plans.setup import create_warehouse
from skyledger.schemas import BRONZE, DOUBLE, SILVER
from skyledger.session import local_now, tuned
from skyledger.sources.publishing import ConcurrentWriteError, read_progress, publishing
from skyledger.sources.scratch import (
    LOCAL_SCRATCH_VARIABLE,
    materialize,
    scratch_root,
    scratch_scope,
)
from skyledger.sources.storage import Folder
from skyledger.sources.table import Table
from tests.builders import (
    DAY,
    NEXT_DAY,
    RUN_TIME,
    make_bronze_df,
    document,
    read_files_recursively,
    write_files,
    reading,
    make_silver_df,
)
from tests.comparing import collect_sorted_rows, collect_sorted_values
from tests.stopping import stopped_while_publishing


@pytest.fixture
def three_dates(spark):
    return make_silver_df(
        spark, [reading(day=None), reading(day=DAY), reading(day=NEXT_DAY)]
    )


def test_unwritten_table_is_empty(warehouse):
    assert warehouse.silver.read().dtypes == make_silver_df(warehouse.spark, []).dtypes
    assert warehouse.silver.read().isEmpty()


def test_columns_are_matched_by_name(warehouse, three_dates):
    warehouse.silver.append(three_dates.select(*reversed(SILVER.names)))
    assert collect_sorted_rows(warehouse.silver.read()) == collect_sorted_rows(
        three_dates
    )
    with pytest.raises(ValueError, match="city"):
        warehouse.silver.append(three_dates.drop("city"))


def test_tables_support_sql_insert_truncate_and_default_load_ts(
    spark, warehouse, three_dates
):
    warehouse.silver.widened(wind_kph=DOUBLE).append(three_dates)
    create_warehouse(warehouse)
    for table, schema in ((warehouse.bronze, BRONZE), (warehouse.silver, SILVER)):
        assert sorted(spark.table(table.name).dtypes) == sorted(
            (f.name, f.dataType.simpleString()) for f in schema
        )
        assert spark.table(table.name).isEmpty()

    spark.sql(
        f"INSERT INTO {warehouse.bronze.name} (payload, source_file) VALUES (parse_json('1'), 'typed.json')"
    )
    warehouse.bronze.append(make_bronze_df(spark, document()).drop("load_ts"))
    ages = [
        abs(load_ts - local_now(spark))
        for load_ts in collect_sorted_values(warehouse.bronze.read(), "load_ts")
    ]
    assert len(ages) == 2 and max(ages) < timedelta(minutes=5)
    spark.sql(
        f"INSERT INTO {warehouse.silver.name} (date, city) VALUES (DATE '{DAY}', 'Aldby')"
    )
    assert collect_sorted_rows(warehouse.silver.read(), "date", "city") == [
        (DAY, "Aldby")
    ]

    for table in (warehouse.bronze, warehouse.silver):
        spark.sql(f"TRUNCATE TABLE {table.name}")
        assert table.read().isEmpty()


def test_loads_are_visible_to_sql_without_table_refresh(spark, landing, warehouse):
    def get_row_counts():
        return [
            spark.sql(f"SELECT * FROM {table.name}").count()
            for table in (warehouse.bronze, warehouse.silver)
        ]

    create_warehouse(warehouse)
    assert get_row_counts() == [0, 0]
    for load_number, content in enumerate(
        [document(NEXT_DAY), document(DAY), document(DAY, hours=[7, 8])], start=1
    ):
        write_files(landing, {f"{load_number}.json": content})
        run_nightly_load(landing, warehouse, RUN_TIME)
        assert get_row_counts() == [load_number, 2 * load_number]


def replace_with_progress(table: Table, df, progress: int) -> None:
    with publishing(table) as batch:
        batch.replace(table, df)
        batch.progress["read"] = progress


def test_uncommitted_batch_has_no_effect_and_overwrite_removes_old_files(
    warehouse, three_dates
):
    silver = warehouse.silver
    replace_with_progress(silver, three_dates, 1)
    with stopped_while_publishing(silver):
        replace_with_progress(silver, three_dates.limit(0), 2)
    assert (silver.read().count(), read_progress(silver)) == (3, {"read": 1})

    replace_with_progress(silver, silver.read().filter(F.col("date") == DAY), 3)
    assert (
        sum(
            name.endswith(".parquet") for name in read_files_recursively(warehouse.root)
        )
        == 1
    )


def test_downstream_consumer_never_reads_partial_batch(warehouse, three_dates):
    with stopped_while_publishing(warehouse.silver, "after_one_move"):
        replace_with_progress(warehouse.silver, three_dates, 1)
    assert len(warehouse.silver.files()) == 1
    with publishing(warehouse.keyless_rows) as batch:
        assert len(batch.catch_up(warehouse.silver, "read").unread) == 3


def test_concurrent_write_rejects_later_commit(warehouse, three_dates):
    with pytest.raises(ConcurrentWriteError), publishing(
        warehouse.silver
    ) as stale_batch:
        stale_batch.append(warehouse.silver, three_dates)
        replace_with_progress(warehouse.silver, three_dates, 1)
    assert warehouse.silver.read().count() == 3


def test_compaction_preserves_rows_and_added_columns(warehouse, three_dates):
    warehouse.silver.append(three_dates)
    warehouse.silver.widened(wind_kph=DOUBLE).append(
        three_dates.withColumn("wind_kph", F.lit(7.5))
    )
    rows_before = collect_sorted_rows(warehouse.silver.widened().read())
    compact(warehouse)
    assert collect_sorted_rows(warehouse.silver.widened().read()) == rows_before
    assert (
        collect_sorted_values(warehouse.silver.widened().read(), "wind_kph")
        == [None] * 3 + [7.5] * 3
    )
    assert len(warehouse.silver.files()) == 3


def test_catalog_registration_discovers_existing_rows_and_added_columns(
    spark, warehouse, three_dates
):
    warehouse.silver.widened(wind_kph=DOUBLE).append(
        three_dates.withColumn("wind_kph", F.lit(7.5))
    )
    new_table = dataclasses.replace(
        warehouse, prefix=f"{warehouse.prefix}again_"
    ).silver
    new_table.register()
    assert collect_sorted_rows(spark.table(new_table.name), "date", "wind_kph") == [
        (None, 7.5),
        (DAY, 7.5),
        (NEXT_DAY, 7.5),
    ]


def test_create_warehouse_rejects_catalog_name_collision(
    warehouse, three_dates, tmp_path
):
    warehouse.silver.append(three_dates)
    with pytest.raises(ValueError, match="another prefix"):
        create_warehouse(dataclasses.replace(warehouse, root=str(tmp_path / "other")))
    assert warehouse.silver.read().count() == 3


def test_folder_supports_session_configured_file_systems(spark, tmp_path):
    with tuned(spark, {"fs.viewfs.mounttable.tables.link./mounted": tmp_path.as_uri()}):
        staging, target = (
            Folder(spark, f"viewfs://tables/mounted/{name}")
            for name in ("staged", "target")
        )
        for folder, name in [
            (staging, "day=1/new"),
            (staging, "day=2/new"),
            (target, "day=1/old"),
        ] * 2:
            folder.write_text(name, name)
        for _ in range(2):
            staging.move_into(target, depth=2)
        assert [target.read_text(name) for name in target.names(depth=2)] == [
            "day=1/new",
            "day=1/old",
            "day=2/new",
        ]


def test_scratch_root_ignores_local_directory_on_cluster(monkeypatch):
    monkeypatch.setenv(LOCAL_SCRATCH_VARIABLE, "/local")
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"}, sparkContext=context
    )
    assert scratch_root(session).startswith("hdfs:///warehouse/")


def test_config_override_persists_until_last_overlapping_context_exits(spark):
    first, second = (tuned(spark, {"spark.skyledger.example": 1}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.skyledger.example") == "1"
    assert spark.conf.get("spark.skyledger.example", None) is None


def test_scratch_scope_deletes_only_its_own_files(spark):
    def create_scratch_file():
        return Path(
            materialize(spark.range(1, numPartitions=1), "numbers")
            .inputFiles()[0]
            .removeprefix("file://")
        )

    outer_file = create_scratch_file()
    with scratch_scope():
        inner_file = create_scratch_file()
        assert (
            inner_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner_file.exists()
        )
    assert outer_file.exists() and not inner_file.exists()
