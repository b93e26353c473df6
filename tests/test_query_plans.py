"""Test the physical plan properties that the jobs rely on at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from skyledger.operators.date_ranges import DateRange
from skyledger.operators.flatten import flatten
from skyledger.operators.joins import BROADCAST_BYTES, lookup
from skyledger.registry import QUERIES
from skyledger.reports import dashboard
from skyledger.session import task_slots, tuned
from tests.builders import (
    DAY,
    NEXT_DAY,
    make_bronze_df,
    document,
    reading,
    make_silver_df,
)
from tests.comparing import collect_sorted_rows


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def test_flatten_parses_json_once_without_shuffle_or_python_udfs(spark, tmp_path):
    make_bronze_df(spark, document()).write.parquet(str(tmp_path / "bronze"))
    plan = get_query_plan(
        flatten(spark.read.parquet(str(tmp_path / "bronze"))).filter(
            "lat > 0 AND hour IS NOT NULL"
        )
    )
    assert plan.count("parseJson") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_date_range_query_prunes_silver_partitions_and_columns(spark, warehouse):
    warehouse.silver.append(
        make_silver_df(spark, [reading(day=DAY), reading(day=NEXT_DAY)])
    )
    plan = get_query_plan(
        dashboard.map_points(warehouse.silver.read(), DateRange(NEXT_DAY))
    )
    assert re.search(rf"PartitionFilters: .* >= {NEXT_DAY}", plan)
    assert "ReadSchema: struct<lat:double,lon:double>" in plan
    partition_df = warehouse.silver.read(warehouse.silver.partitions_of([DAY]))
    assert [path.split("/")[-2] for path in partition_df.inputFiles()] == [
        f"date={DAY}"
    ]


def test_date_filter_is_pushed_down_to_unpartitioned_scan(spark, odd_snapshot_dir):
    plan = get_query_plan(QUERIES["silver_extract"](spark, str(odd_snapshot_dir)))
    assert (
        "GreaterThanOrEqual(date,2025-11-01), LessThanOrEqual(date,2025-11-30)" in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "overview_kpis",
        "data_freshness",
        "city_kpis",
        "hourly_gap_fill",
        "nearest_locations",
        "task_outages",
    ],
)
def test_reports_avoid_nested_loop_joins_single_partitions_and_python_udfs(
    spark, odd_snapshot_dir, name
):
    plan = get_query_plan(QUERIES[name](spark, str(odd_snapshot_dir)))
    assert not re.search("NestedLoop|Cartesian|SinglePartition|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name", ["condition_spells", "hour_gaps", "hourly_gap_fill", "daily_trend"]
)
def test_timeline_reports_shuffle_twice(spark, odd_snapshot_dir, name):
    assert (
        get_query_plan(QUERIES[name](spark, str(odd_snapshot_dir))).count(") Exchange")
        == 2
    )


@pytest.mark.parametrize(
    ("text_bytes", "join"), [(10, "BroadcastHashJoin"), (10_000, "SortMergeJoin")]
)
def test_lookup_broadcasts_based_on_uncompressed_size(spark, text_bytes, join):
    lookup_df = spark.range(200).selectExpr("id", f"repeat('x', {text_bytes}) AS text")
    with tuned(spark, {BROADCAST_BYTES: 1_000_000}):
        assert join in get_query_plan(
            lookup(spark.range(10), lookup_df, ["id"], "left")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_strategies_match_native_join_for_mixed_key_types_and_null_keys(
    spark, how
):
    df = spark.range(10).selectExpr("int(nullif(id, 9)) AS key", "id AS own")
    lookup_df = spark.range(5, 20).selectExpr("id AS key", "-id AS other")
    for threshold in (-1, 2**20):
        with tuned(spark, {BROADCAST_BYTES: threshold}):
            assert collect_sorted_rows(
                lookup(df, lookup_df, ["key"], how)
            ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_large_lookup_uses_skew_join_for_hot_key(spark):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "hash(id) AS value"
    )
    low_threshold_conf = {
        BROADCAST_BYTES: -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": 40,
    }
    with tuned(spark, low_threshold_conf):
        sums_df = (
            lookup(df, df.groupBy("key").count(), ["key"], "left")
            .groupBy("key")
            .sum("value", "count")
        )
        assert len(sums_df.collect()) == 1000
    assert "SortMergeJoin(skew=true)" in get_query_plan(sums_df)


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, warehouse):
    row_count = 1_000_000 * task_slots(spark)
    df = spark.range(row_count, numPartitions=8).selectExpr(
        f"DATE '{DAY}' AS date", "'Clear' AS condition"
    )
    table = warehouse.table("test.hot_date", df.schema, partition_by=["date"])
    assert table.append(df) == row_count
    assert len(table.read().inputFiles()) > 1
