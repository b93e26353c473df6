"""Tests for extraction from the API to the landing folder. The API is mocked; its key and responses are synthetic."""

import json
from io import BytesIO
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa
import pytest
from pyarrow import fs

from skyledger import cli
from skyledger.functions.paths import UNFINISHED_SUFFIX
from skyledger.operators.date_ranges import DateRange
from skyledger.plans.extract import fetch_due, land_responses, validate_responses
from skyledger.reports.raw import parse_landed_documents, read_documents_for_date
from skyledger.schemas import API_RESPONSES, EXTRACT_CONFIGS
from skyledger.sources import landing_io
from skyledger.sources.api import HistoryApi, Reply, http_get
from tests.builders import (
    DAY,
    NEXT_DAY,
    at_hour,
    document,
    read_files_recursively,
    make_df,
    write_files,
)
from tests.comparing import collect_sorted_rows, collect_sorted_values

FIRST_FILE = f"raw/date={DAY}/weather_{DAY}.json"
SECOND_FILE = f"raw/date={NEXT_DAY}/weather_{NEXT_DAY}.json"


@pytest.fixture
def configs(spark):
    return make_df(
        spark,
        EXTRACT_CONFIGS,
        [{"config_id": 1, "location": "Ald & by", "prefix": "raw", "start_date": DAY}],
    )


def responses(spark, *overrides):
    defaults = {
        "config_id": 1,
        "target_date": DAY,
        "fetched_at": at_hour(23),
        "http_status": 200,
        "body": "{}",
    }
    return make_df(
        spark,
        API_RESPONSES,
        (
            defaults | {"response_id": n} | override
            for n, override in enumerate(overrides)
        ),
    )


def make_mock_api(*statuses):
    """Build a mock API that echoes the request and returns ``statuses`` in order per URL. None simulates a timeout."""
    statuses_by_url = {}

    def get(url, timeout_seconds):
        status = next(statuses_by_url.setdefault(url, iter(statuses)))
        if status is None:
            raise TimeoutError
        return Reply(
            status,
            json.dumps({**parse_qs(urlsplit(url).query), "timeout": timeout_seconds}),
        )

    return HistoryApi(
        "https://weather.invalid/history",
        "made-up-key",
        backoff_seconds=0,
        connections=2,
        get=get,
    )


def test_lands_latest_valid_response_idempotently(spark, configs, landing):
    responses_df = responses(
        spark,
        {"body": '"first"'},
        {"body": '"tie, higher id"'},
        {"body": '"earlier"', "fetched_at": at_hour(22)},
        {"body": '{"cut', "fetched_at": at_hour(24)},
        {"http_status": 500, "fetched_at": at_hour(24)},
        {"config_id": 99},
        {"target_date": NEXT_DAY},
    )
    write_files(
        landing, {FIRST_FILE: "old", f"other/date={DAY}/weather_{DAY}.json": "kept"}
    )
    expected = read_files_recursively(landing.root) | {FIRST_FILE: b'"tie, higher id"'}
    for _ in range(2):
        land_responses(responses_df, configs, landing, target_dates=[DAY])
        assert read_files_recursively(landing.root) == expected


def test_invalid_responses_are_quarantined_with_body(spark, warehouse):
    valid_body = json.dumps(document(DAY))
    wrong_date_body = json.dumps(document(NEXT_DAY))
    responses_df = responses(
        spark,
        {"body": valid_body},
        {"body": wrong_date_body},
        {"body": "<html>", "http_status": 502},
    )
    validate_responses(
        responses_df.union(responses_df), warehouse.quarantined_responses
    )
    quarantined = collect_sorted_rows(
        warehouse.quarantined_responses.read(), "verdict", "body"
    )
    assert quarantined == [("retryable", "<html>"), ("wrong_date", wrong_date_body)]


@pytest.mark.parametrize(
    ("answers", "attempts"),
    [((None, 429, 200, 200), 3), ((404, 200), 1), ((503, 503, 503, 503, 200), 4)],
)
def test_retries_only_transient_errors_up_to_three_times(spark, answers, attempts):
    requests_df = make_df(
        spark,
        "config_id bigint, location string, target_date date",
        [{"location": "x", "target_date": DAY}],
    )
    actual = collect_sorted_rows(
        make_mock_api(*answers).fetch(requests_df), "attempt", "http_status"
    )
    assert actual == list(enumerate(answers[:attempts], start=1))


def test_http_error_is_returned_as_reply_with_retry_after(monkeypatch):
    def raise_rate_limit_error(url, timeout):
        raise HTTPError(
            url, 429, "Too Many Requests", {"Retry-After": "7"}, BytesIO(b"slow down")
        )

    monkeypatch.setattr("urllib.request.urlopen", raise_rate_limit_error)
    assert http_get("https://weather.invalid/history", 10) == Reply(429, "slow down", 7)


def test_backfill_requests_only_missing_dates(configs, landing, warehouse):
    write_files(landing, {FIRST_FILE: "{}"})
    api = make_mock_api(500, 200)
    dates = DateRange(end=NEXT_DAY)
    requests_df = fetch_due(api, configs, landing, warehouse, dates)
    assert collect_sorted_rows(requests_df) == [
        (1, NEXT_DAY, "Ald & by", SECOND_FILE, 2, 200, True)
    ]
    request_params = json.loads(read_files_recursively(landing.root)[SECOND_FILE])
    assert request_params == {
        "key": ["made-up-key"],
        "q": ["Ald & by"],
        "aqi": ["no"],
        "dt": [str(NEXT_DAY)],
        "timeout": 10,
    }

    assert fetch_due(api, configs, landing, warehouse, dates).isEmpty()
    assert collect_sorted_values(warehouse.response_log.read(), "http_status") == [
        200,
        500,
    ]
    assert (
        "made-up-key"
        not in repr(api)
        + warehouse.response_log.read().filter("http_status = 500").first().body
    )


def test_extract_command_fails_until_all_due_files_are_landed(
    configs, landing, warehouse, tmp_path, monkeypatch
):
    configs.write.parquet(str(tmp_path / "configs"))
    path_args = [
        "--landing",
        landing.root,
        "--warehouse",
        warehouse.root,
        "--configs",
        str(tmp_path / "configs"),
    ]
    command = [
        "extract",
        *path_args,
        "--url",
        "https://weather.invalid/history",
        "--end",
        str(NEXT_DAY),
    ]
    command += ["--prefix", warehouse.prefix]
    monkeypatch.setenv(cli.API_KEY_VARIABLE, "made-up-key")

    monkeypatch.setattr(cli, "HistoryApi", lambda *_, **__: make_mock_api(403))
    with pytest.raises(SystemExit, match="some calls failed"):
        cli.main(command)
    monkeypatch.setattr(cli, "HistoryApi", lambda *_, **__: make_mock_api(200))
    cli.main(command)
    assert list(read_files_recursively(landing.root)) == [SECOND_FILE]


def test_concurrent_remote_io_preserves_path_to_content_mapping(tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(landing_io, "resolve", lambda _: (remote_fs, "bucket"))
    files = [
        {"stored_path": f"loc={i}/w.json", "content": b"%d" % i} for i in range(600)
    ]
    list(landing_io.write_contents("remote:", [pa.RecordBatch.from_pylist(files)]))

    files.append({"stored_path": "gone.json", "content": None})
    batches = landing_io.read_contents(
        "remote:", [pa.RecordBatch.from_pylist(files).select(["stored_path"])]
    )
    assert pa.Table.from_batches(batches).to_pylist() == files


def test_landing_write_prevents_path_traversal(spark, landing, tmp_path):
    paths = ["../outside.json", "/absolute.json", "_hidden/a:b.json"]
    landing.write(
        make_df(
            spark,
            "file_path string, body string",
            ({"file_path": path, "body": "1"} for path in paths),
        )
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["landing"]
    assert collect_sorted_values(landing.read(), "file_path") == paths
    assert "_hidden/a:b.json" in read_files_recursively(landing.root)


def test_listing_skewed_tree_excludes_only_markers_and_temp_files(landing):
    assert landing.files().isEmpty()
    paths = [f"raw/loc={i}/date={DAY}/w.json" for i in range(100)] + [
        "top.json",
        "raw/loc=1/stray.json",
    ]
    paths += [f"raw/crowded/loc={i}/date={DAY}/w.json" for i in range(300)]
    paths += ["raw/.dotted.json", f"_old/date={DAY}/x.json", "_SUCCESS.json"]
    ignored_paths = [
        f"raw/.a{UNFINISHED_SUFFIX}",
        "raw/_SUCCESS",
        "raw/.w.json.crc",
        "_temporary/0/part",
        "b._COPYING_",
    ]
    write_files(landing, dict.fromkeys([*paths, *ignored_paths], ""))
    assert collect_sorted_values(landing.files(), "file_path") == sorted(paths)


def test_listing_filters_by_date_partition(landing):
    matching_paths = [f"raw/loc={i}/date={DAY}/w.json" for i in range(100)] + [
        f"date={DAY}/date=later/w.json"
    ]
    nested_path = f"raw/loc=1/date={NEXT_DAY}/date={DAY}/w.json"
    other_paths = [f"raw/loc={i}/date={NEXT_DAY}/w.json" for i in range(100)] + [
        f"raw/date={DAY}"
    ]
    write_files(
        landing, dict.fromkeys([*matching_paths, nested_path, *other_paths], "")
    )
    assert collect_sorted_values(landing.files(DAY), "file_path") == sorted(
        [*matching_paths, nested_path]
    )
    assert collect_sorted_values(
        landing.files(DAY, nested_dates=False), "file_path"
    ) == sorted(matching_paths)


def test_reads_single_file_or_date_directly_from_landing(landing):
    write_files(
        landing, {FIRST_FILE: [document(DAY), 3], SECOND_FILE: document(NEXT_DAY)}
    )
    single_file_df = parse_landed_documents(landing.read_one(FIRST_FILE))
    assert collect_sorted_rows(single_file_df, "doc_index", "city") == [
        (0, "Aldby"),
        (1, None),
    ]
    assert collect_sorted_rows(
        read_documents_for_date(landing, NEXT_DAY), "file_path", "first_date"
    ) == [(SECOND_FILE, str(NEXT_DAY))]
