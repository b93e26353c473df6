"""Test the CLI end to end, from landing files to the dashboard."""

import pytest

from skyledger.cli import API_KEY_VARIABLE, main
from skyledger.plans.dashboard import read_dashboard
from skyledger.registry import QUERIES
from skyledger.streaming.live_tables import country_overview_table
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
from tests.comparing import collect_sorted_rows


def test_load_stream_and_dashboard_commands(landing, warehouse, capsys):
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    landing_args = ["--landing", landing.root]
    write_files(landing, {"a.json": document()})
    main(["setup", *warehouse_args])
    main(["load", *landing_args, *warehouse_args, "--run-time", RUN_TIME.isoformat()])
    assert "load_bronze_to_silver: SUCCEEDED, 2 in, 2 out" in capsys.readouterr().out

    write_files(landing, {"b.json": [document(lat=5.0), document(NEXT_DAY)]})
    main(["stream", *landing_args, *warehouse_args, "--by-location"])
    main(["dashboard", *warehouse_args, "--end", str(DAY)])
    headline_df = read_dashboard(warehouse)["headline"]
    assert collect_sorted_rows(headline_df, "row_count", "map_points") == [(4, 2)]


def test_live_table_does_not_double_count_after_source_compaction(spark, warehouse):
    for hour in (0, 1):
        warehouse.silver.append(make_silver_df(spark, [reading(hour)]))
    follow_command = ["follow", "--table", "country_overview"]
    for command in (follow_command, ["compact"], follow_command):
        main([*command, "--warehouse", warehouse.root, "--prefix", warehouse.prefix])
    assert len(warehouse.silver.files()) == 1
    assert collect_sorted_rows(
        country_overview_table(warehouse).read(), "country", "row_count"
    ) == [("Norland", 2)]


def test_query_command_writes_full_result(spark, odd_snapshot_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "--name",
            "map_locations",
            "--snapshot",
            str(odd_snapshot_dir),
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        QUERIES["map_locations"](spark, str(odd_snapshot_dir))
    )


def test_queries_run_on_warehouse_without_modifying_it(spark, warehouse):
    warehouse.silver.append(make_silver_df(spark, [reading(0)]))
    warehouse.bronze.append(make_bronze_df(spark, document(temp=30)))
    files_before = read_files_recursively(warehouse.root)
    audit_df = QUERIES["merge_discard_audit"](spark, warehouse.root)
    assert collect_sorted_rows(audit_df, "outcome", "row_count") == [
        ("correction", 1),
        ("inserted", 1),
    ]
    assert collect_sorted_rows(
        QUERIES["upsert_corrections"](spark, warehouse.root), "hourly_temp"
    ) == [(30.0,), (30.0,)]
    assert read_files_recursively(warehouse.root) == files_before


def test_lists_every_query_with_description(capsys):
    main(["queries"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert {name for name, description in lines if description.endswith(".")} == set(
        QUERIES
    )


def test_extract_requires_api_key(landing, warehouse, monkeypatch):
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=API_KEY_VARIABLE):
        main(
            [
                "extract",
                "--landing",
                landing.root,
                "--warehouse",
                warehouse.root,
                "--configs",
                "-",
                "--url",
                "-",
            ]
        )
