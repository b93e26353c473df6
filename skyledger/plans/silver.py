"""Bronze-to-silver jobs: incremental merge, full rebuild and type validation."""

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import timestamp_ntz_literal
from skyledger.functions.date_sets import Dates, collect_dates
from skyledger.operators.flatten import (
    UNREADABLE,
    filter_known_fields,
    flatten,
    unreadable_values,
)
from skyledger.operators.joins import lookup
from skyledger.operators.merge import (
    matched_rows,
    get_earliest_load_rows,
    unmatched_rows,
)
from skyledger.plans.run_log import add_run_counts
from skyledger.schemas import HOUR_KEY, LINEAGE, LOCATION_DAY
from skyledger.session import run_concurrently, small_tasks, tuned
from skyledger.sources.publishing import read_progress, publishing
from skyledger.sources.scratch import (
    materialize,
    materialize_and_measure,
    scratch_scope,
)
from skyledger.sources.table import Table
from skyledger.sources.warehouse import Warehouse

# Keys in silver's checkpoint: the bronze files already merged, and those whose corrections were already upserted.
MERGED_FILES = "merged_files"
UPSERTED_FILES = "upserted_files"

# Spark cannot split a row group or a shuffle block, so cap the number of flattened rows per file.
_FILE_ROW_LIMIT_CONF = {"spark.sql.files.maxRecordsPerFile": 2**19}


class UnreadableValuesError(ValueError):
    """Raised when a strict merge finds values that cannot be cast to their column's type."""


def has_pending(warehouse: Warehouse) -> bool:
    """Return whether bronze has unmerged files, without triggering a Spark job."""
    return not warehouse.bronze.files().issubset(
        read_progress(warehouse.silver).get(MERGED_FILES, ())
    )


@scratch_scope()
def merge_pending(
    warehouse: Warehouse,
    run_time: datetime,
    keys: Sequence[str] = HOUR_KEY,
    *,
    strict: bool = False,
    load_by_load: bool = False,
    streamed: DataFrame | None = None,
) -> int:
    """Flatten unmerged bronze rows, insert those whose key is not in silver, and return the number inserted.

    The merge is insert-only. With the default key (date and hour), rows for one location block inserts for
    another, so warehouses with multiple locations should use ``READING_KEY``. Rows with a null key column are
    always inserted, so the key alone cannot make reruns idempotent. Idempotency comes from the checkpoint of
    merged bronze files, which is committed with the rows. No Spark job runs if no files are pending. If silver
    has a ``load_ts`` column, each row inherits the value from its source document.

    Values that fail to cast become null and are reported; ``strict`` rejects the whole batch instead. With
    ``load_by_load``, only the batch's earliest load of each key is inserted. Streaming callers pass their
    micro-batch as ``streamed``.
    """
    with small_tasks(warehouse.spark), publishing(warehouse.silver) as batch:
        backlog = batch.catch_up(warehouse.bronze, MERGED_FILES)
        if not backlog.unread:
            return 0
        silver = warehouse.silver.widened()
        flattened_df = _flatten_for_target(
            silver, backlog.rows(backlog.unread, streamed)
        )
        batch_df, metrics = _materialize_flattened(
            flattened_df, "batch", dates=collect_dates(), bad_rows=F.count(UNREADABLE)
        )
        if strict and metrics["bad_rows"]:
            example = unreadable_values(batch_df).first()
            raise UnreadableValuesError(
                f"nothing was merged: {example.source_file} has {example.raw_value!r} as {example.column_name}"
            )

        def insert_new_rows() -> int:
            inserts_df = _with_updated_at(
                _find_new_rows(batch_df, metrics["dates"], silver, keys), run_time
            )
            return batch.append(
                silver,
                (
                    get_earliest_load_rows(inserts_df, keys)
                    if load_by_load
                    else inserts_df
                ),
            )["rows"]

        inserted_count, _ = run_concurrently(
            warehouse.spark,
            insert_new_rows,
            lambda: metrics["bad_rows"]
            and batch.append(warehouse.unreadable_values, unreadable_values(batch_df)),
        )
        add_run_counts(batch.progress, run_time, metrics["rows"], inserted_count)
    return inserted_count


@scratch_scope()
def rebuild_silver(warehouse: Warehouse, run_time: datetime) -> int:
    """Rebuild silver and the cast failure report from the full bronze table, and return silver's row count."""
    with small_tasks(warehouse.spark), publishing(warehouse.silver) as batch:
        backlog = batch.catch_up(warehouse.bronze, MERGED_FILES)
        silver = warehouse.silver.widened()
        batch.progress.pop(UPSERTED_FILES, None)
        flattened_df, _ = _materialize_flattened(
            _flatten_for_target(silver, backlog.rows(backlog.present)), "rebuilt"
        )
        write_metrics, _ = run_concurrently(
            warehouse.spark,
            lambda: batch.replace(silver, _with_updated_at(flattened_df, run_time)),
            lambda: batch.replace(
                warehouse.unreadable_values, unreadable_values(flattened_df)
            ),
        )
    return write_metrics["rows"]


def validate_load_types(
    bronze: DataFrame, target: Table, report: Table, run_time: datetime
) -> DataFrame:
    """Validate types per load: a single cast failure rejects all rows with the same ``load_ts``.

    Overwrites ``target`` with the rows of accepted loads and ``report`` with the values that failed to cast.
    Returns one validation result per load.
    """
    flattened_df = materialize(_flatten_for_target(target, bronze), "loads")
    results, _ = run_concurrently(
        bronze.sparkSession,
        lambda: materialize(_compute_load_verdicts(bronze, flattened_df), "verdicts"),
        lambda: report.replace(unreadable_values(flattened_df)),
    )
    accepted_df = lookup(
        flattened_df,
        results.filter("accepted").select("load_ts"),
        ["load_ts"],
        "left_semi",
    )
    target.replace(_with_updated_at(accepted_df, run_time))
    return results


def _flatten_for_target(target: Table, documents: DataFrame) -> DataFrame:
    """Flatten documents into hourly rows with the fields in ``target``, plus lineage and cast failures."""
    return flatten(
        documents,
        filter_known_fields(target.schema.names),
        keep=LINEAGE,
        with_unreadable=True,
    )


def _materialize_flattened(
    flattened_df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    with tuned(flattened_df.sparkSession, _FILE_ROW_LIMIT_CONF):
        return materialize_and_measure(flattened_df, label, **metrics)


def _with_updated_at(df: DataFrame, run_time: datetime) -> DataFrame:
    return df.withColumn("updated_at", timestamp_ntz_literal(run_time))


def _find_new_rows(
    batch_df: DataFrame, batch_dates: Dates, silver: Table, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in silver.

    Where the key allows, silver is pruned to the batch's date partitions and then filtered to the batch's
    location-days, so the cost scales with the batch size rather than the table's history.
    """
    partitions = (
        silver.partitions_of(batch_dates) if "date" in keys else silver.partitions()
    )
    if not partitions:
        return batch_df
    existing_df = silver.read(partitions)
    if set(LOCATION_DAY) < set(keys):
        existing_df = matched_rows(existing_df, batch_df, LOCATION_DAY)
    return unmatched_rows(batch_df, existing_df, keys)


def _compute_load_verdicts(bronze: DataFrame, flattened_df: DataFrame) -> DataFrame:
    document_counts = bronze.groupBy(*LINEAGE).agg(F.count("*").alias("documents"))
    row_counts = flattened_df.groupBy(*LINEAGE).agg(
        F.count("*").alias("hour_rows"), F.count(UNREADABLE).alias("bad_rows")
    )
    return (
        document_counts.unionByName(row_counts, allowMissingColumns=True)
        .fillna(0)
        .groupBy("load_ts")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("documents", "hour_rows", "bad_rows")
            ),
            F.min(F.when(F.col("bad_rows") > 0, F.col("source_file"))).alias(
                "first_bad_file"
            ),
        )
        .withColumn("accepted", F.col("bad_rows") == 0)
    )
