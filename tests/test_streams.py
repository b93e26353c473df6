"""Test stream restarts and the handling of late or duplicate input."""

import pytest

from skyledger.operators.date_ranges import DateRange
from skyledger.operators.overview import (
    aggregate_by_condition,
    compute_overview_metrics,
)
from skyledger.plans.repairs import reprocess_dates, upsert_pending
from skyledger.plans.silver import merge_pending, rebuild_silver
from skyledger.schemas import API_RESPONSES
from skyledger.streaming import live_tables, loads
from skyledger.streaming.runner import StreamSettings
from tests.builders import (
    DAY,
    NEXT_DAY,
    NEXT_RUN_TIME,
    RUN_TIME,
    at_hour,
    make_bronze_df,
    document,
    make_df,
    to_json_text,
    write_files,
    reading,
    make_silver_df,
)
from tests.comparing import collect_sorted_rows, collect_sorted_values


class FailBeforeCommit(StreamSettings):
    """Fail after a micro-batch is written but before it is committed, so it is replayed on restart."""

    def start(self, df, sink):
        def write_then_fail(batch):
            sink(batch)
            raise ConnectionError("the test pulled the plug")

        return super().start(df, write_then_fail)


@pytest.fixture
def run(tmp_path):
    """Return a function that runs a stream until idle. ``inject_failure`` sends the first batch to the sink twice."""
    checkpoint = str(tmp_path / "checkpoint")

    def run_stream(start_stream, inject_failure=False):
        if inject_failure:
            with pytest.raises(Exception, match="pulled the plug"):
                start_stream(FailBeforeCommit(checkpoint)).awaitTermination()
        start_stream(StreamSettings(checkpoint)).awaitTermination()

    return run_stream


def test_landing_files_are_loaded_exactly_once(landing, warehouse, run):
    def start_stream(settings):
        loads.announce_new_files(landing, warehouse)
        return loads.stream_files_to_bronze(landing, warehouse, settings)

    write_files(
        landing, {"date=1/a b%20.json": [1, 2], "cut.json": "{", "empty.json": ""}
    )
    run(start_stream, inject_failure=True)
    write_files(landing, {"_old/date=0/late.json": {}})
    loads.announce_new_files(landing, warehouse)
    run(start_stream)
    files = warehouse.bronze.files()
    run(start_stream)
    assert warehouse.bronze.files() == files
    assert (
        collect_sorted_values(warehouse.bronze.read(), "source_file")
        == ["_old/date=0/late.json"] + ["date=1/a b%20.json"] * 2
    )
    assert collect_sorted_values(warehouse.quarantined_files.read(), "file_path") == [
        "cut.json",
        "empty.json",
    ]


def test_merge_stream_is_idempotent_and_shares_progress_with_nightly_load(
    spark, warehouse, run
):
    def start_stream(settings):
        return loads.stream_bronze_to_silver(warehouse, settings)

    warehouse.bronze.append(make_bronze_df(spark, document(hours=[0, None])))
    warehouse.bronze.append(
        make_bronze_df(spark, document(hours=[0, 1], temp=20), load_ts=NEXT_RUN_TIME)
    )
    run(start_stream, inject_failure=True)
    warehouse.bronze.append(make_bronze_df(spark, document(hours=[None], temp=30)))
    assert merge_pending(warehouse, RUN_TIME) == 1
    run(start_stream)
    expected = [(None, 10.0), (None, 30.0), (at_hour(0), 10.0), (at_hour(1), 20.0)]
    assert (
        collect_sorted_rows(warehouse.silver.read(), "hour", "hourly_temp") == expected
    )


def test_streams_started_on_empty_warehouse_process_new_files(
    landing, warehouse, tmp_path
):
    def make_settings(name):
        return StreamSettings(str(tmp_path / name), interval="200 milliseconds")

    streams = [
        loads.stream_files_to_bronze(landing, warehouse, make_settings("to_bronze")),
        loads.stream_bronze_to_silver(warehouse, make_settings("to_silver")),
        live_tables.stream_country_overview(warehouse, make_settings("live")),
    ]
    try:
        files = [{"file_path": f"date={DAY}/w.json", "body": to_json_text(document())}]
        landing.write(make_df(landing.spark, "file_path string, body string", files))
        loads.announce_new_files(landing, warehouse)
        for stream in streams:
            stream.processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()
    assert collect_sorted_rows(
        live_tables.country_overview_table(warehouse).read(), "row_count", "max_date"
    ) == [(2, DAY)]


def test_running_load_streams_keep_discovering_new_files(
    landing, warehouse, monkeypatch
):
    original_announce = loads.announce_new_files
    days = [DAY, NEXT_DAY]

    def write_file_and_announce(*args):
        if not days:
            raise KeyboardInterrupt
        write_files(landing, {f"{len(days)}.json": document(days.pop())})
        original_announce(*args)

    monkeypatch.setattr(loads, "announce_new_files", write_file_and_announce)
    with pytest.raises(KeyboardInterrupt):
        loads.run_load_streams(landing, warehouse, interval="1 second")
    assert warehouse.bronze.read().count() == 2 and not warehouse.spark.streams.active


def test_country_overview_counts_each_silver_row_once(spark, warehouse, run):
    def start_stream(settings):
        return live_tables.stream_country_overview(warehouse, settings)

    warehouse.silver.append(
        make_silver_df(spark, [reading(0, NEXT_DAY), reading(0, None)])
    )
    run(start_stream)
    warehouse.silver.append(
        make_silver_df(spark, [reading(hour, condition="Rain") for hour in (0, 1)])
    )
    run(start_stream, inject_failure=True)
    overview_df = live_tables.country_overview_table(warehouse).read()
    assert collect_sorted_rows(
        overview_df, "row_count", "min_date", "max_date", "top_condition"
    ) == [(3, DAY, NEXT_DAY, "Rain")]


@pytest.mark.parametrize(
    "interval", ["200 milliseconds", None], ids=["running", "restarted"]
)
def test_country_overview_matches_batch_result_after_each_silver_update(
    spark, warehouse, tmp_path, interval
):
    settings = StreamSettings(str(tmp_path / "checkpoint"), interval)
    warehouse.silver.append(
        make_silver_df(
            spark, [reading(0, avg_daily_temp=30.0), reading(5), reading(0, NEXT_DAY)]
        )
    )
    warehouse.bronze.append(make_bronze_df(spark, document()))
    jobs = [
        lambda: merge_pending(warehouse, RUN_TIME),
        lambda: upsert_pending(warehouse, NEXT_RUN_TIME),
        lambda: reprocess_dates(warehouse, DateRange(DAY, DAY), NEXT_RUN_TIME),
        lambda: rebuild_silver(warehouse, RUN_TIME),
    ]
    stream = None
    try:
        for job in jobs:
            job()
            stream = (
                stream
                if stream and interval
                else live_tables.stream_country_overview(warehouse, settings)
            )
            stream.processAllAvailable() if interval else stream.awaitTermination()
            expected_df = compute_overview_metrics(
                aggregate_by_condition(warehouse.silver.read(), ["country"]),
                ["country"],
            )
            assert collect_sorted_rows(
                live_tables.country_overview_table(warehouse).read()
            ) == collect_sorted_rows(expected_df)
    finally:
        stream.stop()


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (live_tables.stream_latest_readings, live_tables.latest_readings_table),
        (live_tables.stream_day_temperatures, live_tables.day_temperatures_table),
        (live_tables.stream_error_rates, live_tables.error_rates_table),
    ],
)
def test_single_row_batch_rewrites_one_partition(spark, warehouse, run, stream, table):
    def append_and_process(hour, location_ids):
        responses = [
            {"response_id": 100 * hour + i, "fetched_at": at_hour(hour + 24 * i)}
            for i in location_ids
        ]
        warehouse.response_log.append(make_df(spark, API_RESPONSES, responses))
        warehouse.bronze.append(
            make_bronze_df(
                spark, *(document(hours=[hour], lat=float(i)) for i in location_ids)
            )
        )
        run(lambda settings: stream(warehouse, settings))
        return table(warehouse).files()

    files_before = append_and_process(1, range(12))
    files_after = append_and_process(2, [0])
    assert (
        len(files_before) > 1
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )


def test_day_temperatures_keep_earliest_write_when_it_arrives_late(
    spark, warehouse, run
):
    def start_stream(settings):
        return live_tables.stream_day_temperatures(warehouse, settings)

    warehouse.bronze.append(
        make_bronze_df(spark, document(), document(lat=5.0), load_ts=NEXT_RUN_TIME)
    )
    run(start_stream)
    warehouse.bronze.append(
        make_bronze_df(spark, document(hours=[1, 2], temp=40), load_ts=RUN_TIME)
    )
    run(start_stream, inject_failure=True)
    daily_df = live_tables.day_temperatures_table(warehouse).read()
    assert collect_sorted_rows(daily_df, "lat", "readings", "avg_temp") == [
        (1.0, 3, 30.0),
        (5.0, 2, 10.0),
    ]


def test_late_document_does_not_overwrite_newer_reading(spark, warehouse, run):
    def start_stream(settings):
        return live_tables.stream_latest_readings(warehouse, settings)

    warehouse.bronze.append(
        make_bronze_df(spark, document(NEXT_DAY), document(lat=5.0), document(lat=6.0))
    )
    run(start_stream)
    warehouse.bronze.append(
        make_bronze_df(
            spark, document(), document(NEXT_DAY, lat=5.0), load_ts=NEXT_RUN_TIME
        )
    )
    run(start_stream, inject_failure=True)
    latest = collect_sorted_rows(
        live_tables.latest_readings_table(warehouse).read(), "lat", "hour"
    )
    assert latest == [
        (1.0, at_hour(1, NEXT_DAY)),
        (5.0, at_hour(1, NEXT_DAY)),
        (6.0, at_hour(1)),
    ]


def test_error_rates_deduplicate_responses_across_batches(spark, warehouse, run):
    def start_stream(settings):
        return live_tables.stream_error_rates(warehouse, settings)

    throttled = {"response_id": 1, "fetched_at": at_hour(1), "http_status": 429}
    successful = {"response_id": 2, "fetched_at": at_hour(1.1), "http_status": 200}
    warehouse.response_log.append(make_df(spark, API_RESPONSES, [throttled, throttled]))
    run(start_stream)
    warehouse.response_log.append(
        make_df(spark, API_RESPONSES, [throttled, successful])
    )
    run(start_stream, inject_failure=True)
    rates = collect_sorted_rows(
        live_tables.error_rates_table(warehouse).read(),
        "window_start",
        "attempts",
        "failure_rate",
    )
    assert [rate[1:] for rate in rates] == [(1, 1.0), (2, 0.5), (2, 0.5), (1, 0.0)]
