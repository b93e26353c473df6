"""Test that every query with a SQL equivalent returns the same result as its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from skyledger.expected import load_expected_sql, has_expected_sql
from skyledger.operators.joins import BROADCAST_BYTES
from skyledger.registry import QUERIES
from skyledger.session import tuned
from tests.comparing import assert_tables_equal, run_sql

# The edge-case snapshot is small, so disable broadcasting to exercise the join strategies used on large inputs.
SETTINGS_BY_SNAPSHOT = {
    "snapshot_dir": {},
    "odd_snapshot_dir": {
        BROADCAST_BYTES: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    },
}

# Columns the reference SQL cannot reproduce. They must be populated; other tests check their values.
NONDETERMINISTIC_COLUMNS = {
    "silver_to_documents": ["body"],
    "interrupted_run_history": ["started_at", "ended_at"],
    "stream_stage_to_bronze": ["load_ts"],
    "stream_bronze_to_silver": ["updated_at"],
}

# An interrupted step has no end timestamp.
EXPECTED_NULL_COUNTS = {"ended_at": 1}

# These queries use the same two catalog names, so they cannot run concurrently.
PLAINLY_NAMED = ("warehouse_setup", "catalog_tables_current")


@pytest.fixture(scope="module", params=SETTINGS_BY_SNAPSHOT)
def results(request, spark) -> Iterator[dict[str, Future]]:
    """Yield (actual, expected) futures for the selected queries, run concurrently because planning time dominates."""
    folder = request.getfixturevalue(request.param)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        case["name"] for case in selected_cases if case["results"] == request.param
    ]
    catalog_lock = Lock()

    def compute_results(name):
        with catalog_lock if name in PLAINLY_NAMED else nullcontext():
            actual = QUERIES[name](spark, str(folder)).toArrow()
        return actual, run_sql(load_expected_sql(QUERIES[name]), folder)

    with tuned(spark, SETTINGS_BY_SNAPSHOT[request.param]):
        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(compute_results, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if has_expected_sql(query)]
)
def test_query_matches_reference_sql(results, name):
    (actual, expected), excluded_columns = results[
        name
    ].result(), NONDETERMINISTIC_COLUMNS.get(name, [])
    assert actual.num_rows > 0
    assert all(
        actual[column].null_count == EXPECTED_NULL_COUNTS.get(column, 0)
        for column in excluded_columns
    )
    assert_tables_equal(actual.drop_columns(excluded_columns), expected)
