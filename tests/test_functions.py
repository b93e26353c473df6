"""Tests for column functions. The malformed JSON and unparseable values are synthetic."""

import json
import random
from datetime import date, datetime

from pyspark.sql import functions as F

from skyledger.functions import casts, clock, json_text, paths, text
from tests.builders import make_df


def assert_expression_results(spark, expression, cases, input_type="string"):
    """Assert that ``expression``, evaluated on the ``given`` column, maps each key of ``cases`` to its value."""
    df = make_df(spark, f"given {input_type}", ({"given": value} for value in cases))
    assert dict(df.select("given", expression).collect()) == cases


def test_is_well_formed_requires_exactly_one_standard_json_value(spark):
    valid = ["{}", " [1, 2]\n", "null", "-0.5e3", '"text"', '{"a": {"a": 1}}']
    malformed = [
        None,
        "",
        " ",
        '{"a": 1',
        "{} {}",
        "{} x",
        "1, 2",
        "1], [2",
        "[1]]",
        "[1,]",
        "NaN",
        "01",
        "{'a': 1}",
    ]
    duplicate_key = ['{"a": 1, "a": 2}']
    cases = dict.fromkeys(valid, True) | dict.fromkeys(malformed + duplicate_key, False)
    assert_expression_results(spark, json_text.is_well_formed("given"), cases)


def test_is_well_formed_matches_stdlib_parser_on_fuzzed_json(spark):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")

    def is_valid_json(payload):
        try:
            json.loads(payload, object_pairs_hook=reject_duplicate_keys)
        except ValueError:
            return False
        return True

    rng, cases = random.Random(5), {}
    for _ in range(5000):
        payload = rng.choice(
            [
                '{"a": [1, -2.5e3, null], "b": {"a": "x\\u00e9\\n"}}',
                "[true, [], {}]",
                '"text"',
                "10",
            ]
        )
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(payload) + 1)
            mutation = rng.choice([*"{}[],:\"\\/'+-.0aeu \t\n\f\0\xa0\ufeff", ""])
            payload = (
                payload[:position] + mutation + payload[position + rng.randrange(2) :]
            )
        cases[payload] = is_valid_json(payload)
    assert_expression_results(spark, json_text.is_well_formed("given"), cases)


def test_text_at_unquotes_strings_and_returns_other_values_as_json(spark):
    cases = {
        '{"a": "x"}': "x",
        '{"a": 5}': "5",
        '{"a": [true]}': "[true]",
        '{"a": null}': None,
        '{"A": 1}': None,
    }
    assert_expression_results(
        spark, json_text.text_at(json_text.parse_strict("given"), "$.a"), cases
    )


def test_read_number_accepts_only_finite_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["", "n/a", "70%", "1d", " 5", "5\n", "NaN", "Infinity", "0x10", "1e999", None]
    )
    assert_expression_results(
        spark,
        casts.read_number(F.col("given")),
        {"12": 12.0, "-0.5": -0.5, "1.5E2": 150.0} | invalid_cases,
    )


def test_whole_numbers_round_half_away_from_zero(spark):
    cases = {
        "70.5": 71,
        "71.5": 72,
        "-0.5": -1,
        "70.49": 70,
        "0.49999999999999994": 0,
        "1e12": None,
        "x": None,
    }
    assert_expression_results(spark, casts.read_whole_number(F.col("given")), cases)


def test_read_date_requires_valid_full_iso_date(spark):
    invalid_cases = dict.fromkeys(
        ["2025-02-29", "2025-13-45", "2025", "2025-3-1", "2025-03-01 00:00", ""]
    )
    assert_expression_results(
        spark,
        casts.read_date(F.col("given")),
        {"2024-02-29": date(2024, 2, 29)} | invalid_cases,
    )


def test_read_time_parses_timestamps_without_time_zone(spark):
    cases = {
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:15.25": datetime(2025, 3, 9, 2, 30, 15, 250000),
        **dict.fromkeys(
            [
                "2025-03-09",
                "2025-03-09 24:00",
                "2025-03-09T02:30",
                "2025-03-09 02:30:00Z",
            ]
        ),
    }
    assert_expression_results(spark, casts.read_time(F.col("given")), cases)


def test_epoch_hour_round_trip_handles_dst_and_pre_epoch_timestamps(spark):
    times = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 59, 59),
        datetime(1969, 12, 31, 23, 10),
    ]
    cases = {time: time.replace(minute=0, second=0) for time in times}
    assert_expression_results(
        spark,
        clock.from_epoch_hour(clock.to_epoch_hour("given")),
        cases,
        "timestamp_ntz",
    )


def test_parse_minute_of_day_requires_12_hour_format(spark):
    cases = {"12:00 AM": 0, "06:05 AM": 365, "12:30 PM": 750, "11:59 PM": 1439}
    invalid_cases = dict.fromkeys(
        ["6:05 AM", "00:10 AM", "13:00 PM", "06:05 am", "06:05 AM\n", "No sunrise"]
    )
    assert_expression_results(
        spark, clock.parse_minute_of_day("given"), cases | invalid_cases
    )


def test_number_labels_round_like_python(spark):
    numbers = [0.35, 0.25, 0.5, 2.5, 61.5, -3.25, 1234.56]
    for decimals in (0, 1):
        cases = {number: f"{number:.{decimals}f}" for number in numbers}
        assert_expression_results(
            spark,
            text.format_number_label("given", decimals),
            cases | {None: None},
            "double",
        )


def test_partition_date_uses_last_date_directory(spark):
    cases = {
        "a/date=1/date=2/f": "2",
        "date=/f": "",
        "a/date=3": "unknown",
        "update=4/f": "unknown",
    }
    assert_expression_results(spark, paths.extract_partition_date("given"), cases)


def test_only_unsafe_paths_are_escaped_for_storage(spark):
    cases = {
        "raw/loc=a b/w.json": "raw/loc=a b/w.json",
        "../up": "~~../up",
        "/a:b/_x": "~~/a:b/_x",
    }
    assert_expression_results(spark, paths.to_stored_path(F.col("given")), cases)
    assert_expression_results(
        spark,
        paths.from_stored_path(F.col("given")),
        {stored: original for original, stored in cases.items()},
    )
