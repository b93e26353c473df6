"""Scalability tests for shuffle volume, write size and per-task memory. All locations and readings are synthetic."""

import gzip
import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger import session
from skyledger.operators.joins import BROADCAST_BYTES, lookup
from skyledger.operators.percentiles import exact_percentiles
from skyledger.plans import bronze, exports, repairs
from skyledger.plans.silver import merge_pending, rebuild_silver
from skyledger.quality import rules
from skyledger.registry import QUERIES
from skyledger.reports.locations import location_cards
from skyledger.schemas import READING_KEY, STAGE_FILES
from skyledger.session import tuned
from skyledger.sources import folders, landing_io
from skyledger.sources.copying import copy_rows
from skyledger.sources.landing import LandedRows
from skyledger.sources.snapshot import Snapshot
from tests.builders import (
    DAY,
    NEXT_RUN_TIME,
    at_hour,
    make_bronze_df,
    document,
    read_files_recursively,
    make_df,
    write_files,
    reading,
    make_silver_df,
)
from tests.comparing import collect_sorted_rows
from tests.measuring import recorded_tasks

NUM_LOCATIONS = 500
NUM_ROWS = 24 * NUM_LOCATIONS


def make_full_day_df(spark, num_locations=NUM_LOCATIONS):
    """Build one day of hourly readings per location, using latitudes 0, 1, 2 and so on."""
    day_df = make_silver_df(spark, map(reading, range(24)))
    locations_df = spark.range(num_locations).selectExpr("double(id) AS lat")
    return locations_df.crossJoin(day_df.drop("lat").hint("broadcast")).select(
        day_df.columns
    )


@pytest.fixture
def no_broadcasts(spark):
    """Disable size-based broadcasts so joins use the same strategy as on large inputs."""
    with tuned(
        spark, {BROADCAST_BYTES: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefiltering_preserves_lookup_results(spark, how, nulls_match):
    locations = [None, -0.0, *map(float, range(1, 300))]
    df = make_df(
        spark,
        "place float, at int",
        ({"place": location, "at": n} for location in locations for n in (0, 1, None)),
    )
    lookup_rows = [
        {"place": location, "at": 1, "value": 7}
        for location in (None, 0.0, *locations[2::4])
    ]
    lookup_df = make_df(spark, "place double, at bigint, value int", lookup_rows)
    join_keys = ["place", "at"]
    with tuned(spark, {BROADCAST_BYTES: 200}):
        prefiltered = collect_sorted_rows(
            lookup(df, lookup_df, join_keys, how, nulls_match, sift_by=["place"])
        )
    assert prefiltered == collect_sorted_rows(
        lookup(df, lookup_df, join_keys, how, nulls_match)
    )


def test_rule_checks_minimize_shuffle_of_days_without_duplicates(
    spark, warehouse, no_broadcasts
):
    silver_df = make_full_day_df(spark).union(
        make_silver_df(spark, [reading(3), reading(4, lat=-1.0, hourly_temp=99.0)])
    )
    with recorded_tasks(spark) as tasks:
        violations = collect_sorted_rows(
            rules.check_rules(silver_df, rules.violations_table(warehouse))
        )
    assert violations == [(DAY, "repeated_key", 2), (DAY, "temp_range", 1)]
    assert sum(task.rows_shuffled for task in tasks) < NUM_ROWS / 4


def test_add_fields_minimizes_shuffle_of_days_not_in_bronze(
    spark, warehouse, no_broadcasts
):
    warehouse.silver.append(make_full_day_df(spark))
    warehouse.bronze.append(make_bronze_df(spark, document()))
    with recorded_tasks(spark) as tasks:
        repairs.add_fields(warehouse)
    widened_df = warehouse.silver.widened().read()
    assert widened_df.count() == NUM_ROWS
    assert collect_sorted_rows(
        widened_df.filter("wind_kph IS NOT NULL"), "lat", "hour"
    ) == [(1.0, at_hour(0)), (1.0, at_hour(1))]
    assert sum(task.rows_shuffled for task in tasks) < NUM_ROWS / 4
    assert len(warehouse.silver.files()) <= 2


def test_upsert_minimizes_shuffle_of_unchanged_days(spark, warehouse, no_broadcasts):
    warehouse.silver.append(make_full_day_df(spark))
    warehouse.bronze.append(
        make_bronze_df(
            spark,
            document(temp=20.0),
            document(temp=21.0),
            document(temp=22.0, lat=2.0),
        )
    )
    with recorded_tasks(spark) as tasks:
        repairs.upsert_pending(warehouse, NEXT_RUN_TIME)
    assert collect_sorted_rows(
        warehouse.silver.read().groupBy("hourly_temp").count()
    ) == [(10.0, NUM_ROWS - 4), (21.0, 2), (22.0, 2)]
    assert sum(task.rows_shuffled for task in tasks) < NUM_ROWS / 4


def test_exported_documents_are_compressed(spark, warehouse):
    bodies = [
        row.body
        for row in exports.export_documents(
            make_full_day_df(spark), warehouse
        ).collect()
    ]
    table = exports.documents_table(warehouse)
    compressed = [
        content
        for name, content in read_files_recursively(table.root).items()
        if name in table.files()
    ]
    assert sum(map(len, compressed)) < sum(map(len, bodies)) / 10
    assert sorted(
        gzip.decompress(b"".join(compressed)).decode().splitlines()
    ) == sorted(bodies)


def test_load_decompresses_gzip_and_quarantines_corrupt_files(landing, warehouse):
    compressed = gzip.compress(json.dumps(document()).encode())
    # Truncate one file to simulate corruption.
    write_files(landing, {"whole.json.gz": compressed, "cut.json.gz": compressed[:-20]})
    assert bronze.load_new_files(landing, warehouse, NEXT_RUN_TIME) == 1
    assert collect_sorted_rows(
        warehouse.quarantined_files.read(), "file_path", "reason"
    ) == [("cut.json.gz", "malformed")]


SILVER_WRITERS = [
    "catalog_tables_current",
    "nightly_load",
    "truncate_and_reload",
    "nightly_load_run_log",
    "silver_deduplicate",
    "reprocess_date_range",
    "stream_dashboard_kpis",
    "daily_summary_refresh",
    "merge_by_location",
    "silver_rebuild",
]


@pytest.fixture(scope="module")
def crowded_date(spark, tmp_path_factory):
    """Write a snapshot with 60 MB for a single date in both bronze and silver, padded with random condition text."""
    snapshot_dir = tmp_path_factory.mktemp("crowded")
    rng = random.Random(4)
    documents = [document(hours=range(24), lat=float(lat)) for lat in range(125)]
    hours = [
        hour for doc in documents for hour in doc["forecast"]["forecastday"][0]["hour"]
    ]
    for hour in hours:
        hour["condition"]["text"] = rng.randbytes(10_000).hex()
    readings = [
        reading(lat=float(lat), condition=hour["condition"]["text"])
        for lat, hour in enumerate(hours)
    ]
    tables = {
        "weather_bronze": make_bronze_df(spark, *documents),
        "weather_silver": make_silver_df(spark, readings),
        "stage_files": make_df(
            spark,
            STAGE_FILES,
            [{"file_path": "new.json", "modified_at": at_hour(0), "body": "{}"}],
        ),
    }
    for name, df in tables.items():
        df.repartition(12).write.parquet(str(snapshot_dir / f"{name}.parquet"))
    return str(snapshot_dir)


@pytest.mark.parametrize("name", SILVER_WRITERS)
def test_skewed_date_is_written_by_multiple_tasks_on_large_cluster(
    spark, crowded_date, monkeypatch, name
):
    monkeypatch.setattr(folders, "task_slots", lambda spark: 200)
    with recorded_tasks(spark) as tasks:
        QUERIES[name](spark, crowded_date)
    write_task_bytes = [task.bytes_received for task in tasks if task.rows_written]
    assert max(write_task_bytes) < 45e6 < sum(write_task_bytes)


def test_deduplication_minimizes_shuffle_of_days_without_duplicates(
    spark, warehouse, no_broadcasts
):
    warehouse.silver.append(
        make_full_day_df(spark).union(make_silver_df(spark, [reading(3)]))
    )
    with recorded_tasks(spark) as tasks:
        repairs.deduplicate(warehouse)
    assert collect_sorted_rows(
        warehouse.silver.widened().read().groupBy("copies").count()
    ) == [(1, NUM_ROWS - 1), (2, 1)]
    assert sum(task.rows_shuffled for task in tasks) < NUM_ROWS / 4


def test_location_cards_do_not_buffer_history_in_memory(spark):
    with recorded_tasks(spark) as tasks:
        silver_df = (
            make_full_day_df(spark, 10)
            .coalesce(1)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(10_000))))
        )
        cards = collect_sorted_rows(
            location_cards(silver_df), "lat", "last_hour", "city", "days"
        )
    assert cards == [(lat, at_hour(23), "Aldby", 1) for lat in range(10)]
    assert max(task.peak_bytes for task in tasks) < 300e6


def test_merge_by_location_minimizes_shuffle_of_existing_rows(
    spark, warehouse, no_broadcasts
):
    warehouse.silver.append(make_full_day_df(spark))
    warehouse.bronze.append(make_bronze_df(spark, document(), document(lat=-1.0)))
    with recorded_tasks(spark) as tasks:
        assert merge_pending(warehouse, NEXT_RUN_TIME, READING_KEY) == 2
    assert sum(task.rows_shuffled for task in tasks) < NUM_ROWS / 4


def test_landing_write_uses_small_arrow_batches(spark, landing, monkeypatch):
    def measure_batch_sizes(root, batches):
        for batch in batches:
            yield batch.drop_columns(["content", "size"]).add_column(
                1, "size", pa.repeat(batch.nbytes, len(batch))
            )

    monkeypatch.setattr(landing_io, "write_contents", measure_batch_sizes)
    files_df = spark.range(2000, numPartitions=1).selectExpr(
        "string(id) file_path", "id size", "repeat('x', 5000) body"
    )
    count, max_batch_bytes = (
        landing.write(files_df).agg(F.count("*"), F.max("size")).first()
    )
    assert count == 2000
    assert max_batch_bytes < 2e6


def test_large_directory_is_listed_in_small_batches(tmp_path):
    for i in range(1000):
        (tmp_path / f"folder{i}").mkdir()
        (tmp_path / f"{i}.json").touch()
    batches = list(
        landing_io.list_below(
            f"file:{tmp_path}", iter([pa.record_batch({"stored_path": [""]})])
        )
    )
    listed_paths = pa.Table.from_batches(batches)["stored_path"].to_pylist()
    assert sorted(listed_paths) == sorted(path.name for path in tmp_path.iterdir())
    assert max(map(len, batches)) < 500


def test_percentiles_limit_rows_per_task_at_low_parallelism(spark, tmp_path):
    values_df = spark.range(1_200_001, numPartitions=8).selectExpr(
        "0 AS key", "exp(id / 1e5) AS x"
    )
    values_df.write.parquet(path := str(tmp_path / "values"))
    with tuned(spark, {"spark.sql.files.minPartitionNum": 1}), recorded_tasks(
        spark
    ) as tasks:
        actual = collect_sorted_rows(
            exact_percentiles(spark.read.parquet(path), ["key"], "x", {"median": 50})
        )
    assert actual == [(0, 1_200_001, pytest.approx(403.4287934927351))]
    assert max(task.rows_scanned for task in tasks) < 1_000_000


def test_append_writes_date_from_single_task_without_buffering(spark, warehouse):
    df = (
        make_full_day_df(spark, 10)
        .coalesce(1)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(4_000))))
    )
    with recorded_tasks(spark) as tasks:
        assert warehouse.silver.append(df) == 960_000
    assert max(task.peak_bytes for task in tasks) < 50e6


def test_task_writes_all_rows_when_partitions_exceed_open_file_limit(spark, warehouse):
    df = spark.range(200, numPartitions=1).withColumn(
        "part", F.col("id") % (folders.OPEN_FILES_PER_TASK + 4)
    )
    table = warehouse.table("test.many_parts", df.schema, partition_by=["part"])
    table.stage(df, table.folder, grouped=True)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_cluster_skips_document_shuffle_when_parallelism_is_sufficient(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "is_local", lambda spark: False)
    files_df = spark.range(60, numPartitions=12).selectExpr(
        "string(id) AS file_path", "'{}' AS body"
    )
    files_df.write.parquet(str(tmp_path / "stage_files.parquet"))
    with tuned(spark, {"spark.sql.shuffle.partitions": 20}), recorded_tasks(
        spark
    ) as tasks:
        landed_df = Snapshot(spark, str(tmp_path)).stage_files
        warehouse.bronze.append(
            landed_df.selectExpr("file_path AS source_file", "body AS payload")
        )
        assert collect_sorted_rows(
            warehouse.bronze.read(), "source_file"
        ) == collect_sorted_rows(files_df, "file_path")
    assert sum(task.rows_shuffled for task in tasks) == 0


def test_new_file_detection_does_not_buffer_file_bodies(
    spark, warehouse, no_broadcasts
):
    def make_landed_rows(num_files, padding):
        body_expr = f"concat(id, repeat(' ', {padding})) AS body"
        files_df = spark.range(num_files).selectExpr(
            "string(id) AS file_path",
            f"TIMESTAMP_NTZ '{DAY}' AS modified_at",
            body_expr,
        )
        return LandedRows(files_df)

    bronze.load_new_files(make_landed_rows(2_000, 0), warehouse, NEXT_RUN_TIME)
    with tuned(spark, {"spark.sql.shuffle.partitions": 2}), recorded_tasks(
        spark
    ) as tasks:
        assert (
            bronze.load_new_files(
                make_landed_rows(2_003, 200_000), warehouse, NEXT_RUN_TIME
            )
            == 3
        )
    assert max(task.peak_bytes for task in tasks) < 150e6


@pytest.fixture(scope="module")
def long_dates(spark, tmp_path_factory):
    """Write a snapshot with three silver files, one per date, each also containing late-arriving and null-date rows."""
    snapshot_dir = tmp_path_factory.mktemp("long")
    days_ago = (
        "CASE id % 1000 WHEN 0 THEN null WHEN 1 THEN 9 ELSE int(id div 50000) END"
    )
    locations_df = spark.range(150_000, numPartitions=3).selectExpr(
        "double(id) AS lat", f"DATE '{DAY}' - {days_ago} AS date"
    )
    tables = {
        "weather_silver": locations_df.crossJoin(
            make_silver_df(spark, [reading()]).drop("lat", "date").hint("broadcast")
        ),
        "weather_bronze": make_bronze_df(spark, document(lat=-1.0)),
    }
    for name, df in tables.items():
        df.write.parquet(str(snapshot_dir / f"{name}.parquet"))
    return str(snapshot_dir)


@pytest.mark.parametrize("mixed", [False, True])
def test_copy_writes_one_file_per_date_regardless_of_source_partitioning(
    spark, warehouse, long_dates, tmp_path, mixed
):
    source_df = Snapshot(spark, long_dates).silver
    if mixed:
        source_df.repartition(3).write.parquet(str(tmp_path / "mixed"))
        source_df = spark.read.parquet(str(tmp_path / "mixed"))
    assert copy_rows(warehouse.silver, source_df) == 150_000
    assert source_df.exceptAll(warehouse.silver.read()).isEmpty()
    assert len(warehouse.silver.files()) == 5


def test_copy_handles_empty_and_non_empty_tables(spark, warehouse):
    source = warehouse.silver
    target = warehouse.table(
        "test.copy", warehouse.silver.schema, partition_by=["date"]
    )
    assert copy_rows(target, source.read()) == 0
    source.append(make_silver_df(spark, [reading(), reading(), reading(date=None)]))
    assert copy_rows(target, source.read()) == 3
    assert collect_sorted_rows(target.read()) == collect_sorted_rows(source.read())


def test_streaming_dashboard_minimizes_shuffle_of_replayed_rows(spark, long_dates):
    with recorded_tasks(spark) as tasks:
        assert collect_sorted_rows(
            QUERIES["stream_dashboard_kpis"](spark, long_dates), "row_count"
        ) == [(149_850,)]
    assert sum(task.rows_shuffled for task in tasks) < 1_500


def test_daily_summary_refresh_minimizes_shuffle_of_existing_rows(spark, long_dates):
    with recorded_tasks(spark) as tasks:
        summary_df = QUERIES["daily_summary_refresh"](spark, long_dates)
    assert collect_sorted_rows(summary_df.groupBy().sum("row_count", "new_rows")) == [
        (149_852, 2)
    ]
    assert sum(task.rows_shuffled for task in tasks) < 1_500


def test_merge_scans_existing_keys_in_small_tasks(spark, warehouse, crowded_date):
    with tuned(spark, {"spark.sql.files.maxRecordsPerFile": 100}):
        warehouse.silver.append(Snapshot(spark, crowded_date).silver)
    warehouse.bronze.append(make_bronze_df(spark, document()))
    with recorded_tasks(spark) as tasks:
        assert merge_pending(warehouse, NEXT_RUN_TIME, READING_KEY) == 1
    assert max(task.rows_scanned for task in tasks) <= 300


def test_rebuild_distributes_rows_from_single_bronze_file_across_tasks(
    spark, warehouse
):
    large_document = document()
    large_document["forecast"]["forecastday"] = [
        {"date": str(DAY), "hour": [{}] * 24}
    ] * 50_000
    warehouse.bronze.append(make_bronze_df(spark, large_document))
    with recorded_tasks(spark) as tasks:
        assert rebuild_silver(warehouse, NEXT_RUN_TIME) == 1_200_000
    assert max(task.rows_scanned for task in tasks) < 700_000
