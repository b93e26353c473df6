"""Tests for parsing files into documents and flattening them to hourly rows. The malformed documents are synthetic."""

from skyledger.operators.documents import unpack_files
from skyledger.operators.flatten import flatten, unreadable_values
from skyledger.schemas import LINEAGE, READING_COLUMNS
from tests.builders import (
    DAY,
    make_bronze_df,
    document,
    make_df,
    reading,
    make_silver_df,
)
from tests.comparing import collect_sorted_rows, collect_sorted_values


def test_flatten_returns_one_typed_row_per_hour(spark):
    expected_df = make_silver_df(spark, [reading(0), reading(1)])
    flattened_df = flatten(make_bronze_df(spark, document()))
    assert flattened_df.dtypes == expected_df.select(*READING_COLUMNS).dtypes
    assert collect_sorted_rows(flattened_df) == collect_sorted_rows(
        expected_df, *READING_COLUMNS
    )


def test_missing_or_invalid_arrays_produce_no_rows(spark):
    invalid_arrays = [None, [], 3, "text", {"hour": [{}]}]
    payloads = [
        *({"forecast": {"forecastday": days}} for days in invalid_arrays),
        *({"forecast": {"forecastday": [{"hour": hours}]}} for hours in invalid_arrays),
        {"Forecast": document()["forecast"]},
        [document()],
        '{"forecast": {',
        None,
    ]
    assert flatten(make_bronze_df(spark, *payloads)).isEmpty()


def test_flatten_preserves_rows_for_null_and_scalar_elements(spark):
    payload = document()
    payload["forecast"]["forecastday"][0]["hour"] = [
        None,
        7,
        {"condition": "Clear", "temp_c": "3.5"},
    ]
    actual = collect_sorted_rows(
        flatten(make_bronze_df(spark, payload)),
        "date",
        "hour",
        "condition",
        "hourly_temp",
    )
    assert actual == [
        (DAY, None, None, None),
        (DAY, None, None, None),
        (DAY, None, None, 3.5),
    ]


def test_flatten_selects_individual_hourly_fields(spark):
    assert collect_sorted_values(
        flatten(make_bronze_df(spark, document()), ["wind_kph"]), "wind_kph"
    ) == [7.5, 7.5]


def test_distinguishes_unparseable_values_from_nulls(spark):
    bronze_df = make_bronze_df(spark, document(temp="n/a", lat=""), document(temp=None))
    report_df = unreadable_values(
        flatten(bronze_df, keep=LINEAGE, with_unreadable=True)
    ).drop("load_ts")
    assert collect_sorted_rows(report_df) == [
        ("0.json", "hourly_temp", "n/a", 2),
        ("0.json", "lat", "", 2),
    ]


def test_top_level_array_explodes_to_one_document_per_element(spark):
    bodies = {
        "array": "\n[{}, 3, null]",
        "cut": "[{}, ",
        "empty": "",
        "none": "[]",
        "object": '{\n"a": [1, 2]\n}',
    }
    files_df = make_df(
        spark,
        "file_path string, body string",
        ({"file_path": k, "body": v} for k, v in bodies.items()),
    )
    assert collect_sorted_rows(
        unpack_files(files_df).selectExpr(
            "file_path", "to_json(payload)", "reason", "body"
        )
    ) == [
        ("array", "3", None, None),
        ("array", "null", None, None),
        ("array", "{}", None, None),
        ("cut", None, "malformed", "[{}, "),
        ("empty", None, "malformed", ""),
        ("none", None, "empty_array", "[]"),
        ("object", '{"a":[1,2]}', None, None),
    ]
