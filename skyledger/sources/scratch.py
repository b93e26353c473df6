"""Scratch storage in the cluster's shared checkpoint directory."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from skyledger.session import is_local
from skyledger.sources.folders import write_folder
from skyledger.sources.storage import Folder

# Environment variable that sets the scratch directory for local sessions without a checkpoint directory.
LOCAL_SCRATCH_VARIABLE = "SKYLEDGER_LOCAL_SCRATCH"

_written_in_scope: ContextVar[list[Folder]] = ContextVar("written_in_scope")


def scratch_root(spark: SparkSession) -> str:
    """A folder that every executor can reach: ``spark.checkpoint.dir``, or else one in the SQL warehouse."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or (is_local(spark) and os.environ.get(LOCAL_SCRATCH_VARIABLE))
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/skyledger-scratch"
    ).rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under :func:`scratch_root`."""
    return f"{scratch_root(spark)}/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed once and survives executor loss."""
    return materialize_and_measure(rows, purpose)[0]


def materialize_and_measure(
    rows: DataFrame, purpose: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute the row count (``rows``) and ``measures`` in the same pass."""
    path = scratch_folder(rows.sparkSession, purpose)
    _written_in_scope.get([]).append(Folder(rows.sparkSession, path))
    metrics = write_folder(rows, path, **measures)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metrics


@contextmanager
def scratch_scope() -> Iterator[Callable]:
    """On exit, delete only the scratch data that was materialized inside the block.

    Yields a function that runs a call in the enclosing context, for results that must outlive the block:
    ``run_outside_scope(materialize, df, "result")``. Also works as a decorator for jobs that return no DataFrame.
    """
    scratch_folders: list[Folder] = []
    run_outside_scope = copy_context().run
    token = _written_in_scope.set(scratch_folders)
    try:
        yield run_outside_scope
    finally:
        _written_in_scope.reset(token)
        for folder in scratch_folders:
            folder.remove()
