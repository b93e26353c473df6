"""Materialization of intermediate results in multi-step jobs."""

from typing import Any

from pyspark.sql import Column, DataFrame

from skyledger.session import tuned
from skyledger.sources.scratch import materialize_and_measure

_SETTINGS = {
    # A materialized step's shuffle files are never reread, so clean them up immediately instead of waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: several copies of each text batch are held off-heap and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**22,
}


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` once to the shared checkpoint directory, so the result survives executor loss."""
    return stored_and_measured(rows, purpose)[0]


def stored_and_measured(
    rows: DataFrame, purpose: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stored`, but also count ``rows`` and compute the aggregates in ``measures`` in the same pass."""
    with tuned(rows.sparkSession, _SETTINGS):
        return materialize_and_measure(rows, purpose, **measures)
