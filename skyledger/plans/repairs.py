"""Maintenance jobs that modify existing silver rows, which the insert-only merge never does.

Each job fully stages the new data before removing the old, so an interruption loses no rows.
Columns added to silver by earlier jobs are preserved.
"""

import posixpath
from collections import Counter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.functions.clock import timestamp_ntz_literal
from skyledger.functions.date_sets import collect_dates
from skyledger.functions.predicates import present
from skyledger.operators.date_ranges import DateRange
from skyledger.operators.flatten import filter_known_fields, flatten
from skyledger.operators.joins import lookup
from skyledger.operators.merge import (
    max_per_key,
    matched_rows,
    get_latest_load_rows,
    unmatched_rows,
)
from skyledger.operators.repeats import deduplicate_readings, max_per_reading
from skyledger.plans.silver import UPSERTED_FILES
from skyledger.schemas import LINEAGE, LOCATION, LOCATION_DAY, LONG, READING_KEY
from skyledger.session import run_concurrently, small_tasks
from skyledger.sources.folders import rebalance_by_partition
from skyledger.sources.publishing import publishing
from skyledger.sources.scratch import (
    materialize,
    materialize_and_measure,
    scratch_scope,
)
from skyledger.sources.table import Table
from skyledger.sources.warehouse import Warehouse


@scratch_scope()
def upsert_pending(warehouse: Warehouse, run_time: datetime) -> None:
    """Upsert the readings added to bronze since the last upsert, giving precedence to the latest load.

    The latest reading replaces every silver row with the same location, date and hour. Rows with a null key
    column are quarantined instead, because they could never be corrected later.
    """
    with small_tasks(warehouse.spark), publishing(warehouse.silver) as batch:
        backlog = batch.catch_up(warehouse.bronze, UPSERTED_FILES)
        silver = warehouse.silver.widened()
        if not backlog.unread:
            return
        field_names = filter_known_fields(silver.schema.names)
        batch_df = materialize(
            flatten(backlog.rows(backlog.unread), field_names, keep=LINEAGE), "batch"
        )
        null_key_df = batch_df.filter(~present(*READING_KEY)).withColumn(
            "updated_at", timestamp_ntz_literal(run_time)
        )
        value_columns = [name for name in field_names if name not in READING_KEY]
        latest_df = max_per_reading(batch_df, ["load_ts", *value_columns])
        run_concurrently(
            warehouse.spark,
            lambda: batch.append(warehouse.keyless_rows, null_key_df),
            lambda: batch.replace_partitions(
                silver,
                _build_upserted_partitions(silver, latest_df, READING_KEY, run_time),
                grouped=True,
            ),
        )


@scratch_scope()
def reprocess_dates(warehouse: Warehouse, dates: DateRange, run_time: datetime) -> None:
    """Replace entire location-days within ``dates`` with their latest version in bronze.

    Hours missing from the latest version are deleted. Location-days absent from bronze are left unchanged.
    """
    with small_tasks(warehouse.spark), publishing(warehouse.silver) as batch:
        silver = warehouse.silver.widened()
        flattened_df = flatten(
            warehouse.bronze.read(),
            filter_known_fields(silver.schema.names),
            keep=["load_ts"],
        )
        batch_df = materialize(
            flattened_df.filter(dates.contains() & present(*LOCATION)), "batch"
        )
        latest_df = get_latest_load_rows(batch_df, LOCATION_DAY).distinct()
        batch.replace_partitions(
            silver,
            _build_upserted_partitions(silver, latest_df, LOCATION_DAY, run_time),
            grouped=True,
        )


@scratch_scope()
def deduplicate(warehouse: Warehouse) -> None:
    """Deduplicate silver, keeping each reading's earliest write and its cumulative row count in ``copies``."""
    with small_tasks(warehouse.spark), publishing(warehouse.silver) as batch:
        silver = warehouse.silver.widened(copies=LONG)
        batch.replace(
            silver,
            deduplicate_readings(silver.read(), silver.partition_by),
            grouped=True,
        )


def compact(warehouse: Warehouse) -> None:
    """Compact silver date partitions that have multiple files into as few files as their size allows."""
    with publishing(warehouse.silver) as batch:
        silver = warehouse.silver.widened()
        files_per_partition = Counter(map(posixpath.dirname, silver.files()))
        batch.replace_partitions(
            silver,
            silver.read(
                [
                    partition
                    for partition, count in files_per_partition.items()
                    if count > 1
                ]
            ),
        )


@scratch_scope()
def add_fields(
    warehouse: Warehouse, names: Sequence[str] = ("wind_kph", "precip_mm")
) -> None:
    """Add columns to silver and backfill them from bronze. Later merges also populate them.

    Each row takes all its new values from a single bronze reading with the same key: the most recently loaded,
    with ties broken by the greatest values. Readers that declare only the original columns are unaffected.
    """
    with small_tasks(warehouse.spark), publishing(warehouse.silver) as batch:
        readings = flatten(
            warehouse.bronze.read(), [*READING_KEY, *names], keep=["load_ts"]
        )
        silver = warehouse.silver.widened(
            **{name: readings.schema[name].dataType for name in names}
        )
        existing_df = silver.read().drop(*names)
        latest_df = max_per_key(
            matched_rows(readings, existing_df, LOCATION_DAY),
            READING_KEY,
            ["load_ts", *names],
        )
        backfilled_df = lookup(
            existing_df,
            latest_df.drop("load_ts"),
            READING_KEY,
            "left",
            sift_by=LOCATION_DAY,
            grouped_by=["date"],
        )
        batch.replace(silver, backfilled_df, grouped=True)


def _build_upserted_partitions(
    silver: Table, source_df: DataFrame, keys: Sequence[str], run_time: datetime
) -> DataFrame:
    """Return the contents of the affected date partitions after upserting ``source_df`` into silver on ``keys``.

    The output is grouped by date. Rows for location-days absent from the source are rewritten without a shuffle.
    """
    source_df, metrics = materialize_and_measure(
        source_df, "corrections", dates=collect_dates()
    )
    target_df = silver.read(silver.partitions_of(metrics["dates"]))
    # Most rows in a batch are for new location-days. The remaining keys are usually few enough to avoid shuffling silver.
    updates_df = (
        matched_rows(source_df, target_df, LOCATION_DAY)
        if "hour" in keys
        else source_df
    )
    upserts_df = rebalance_by_partition(
        source_df.withColumn("updated_at", timestamp_ntz_literal(run_time)),
        silver.partition_by,
    )
    return unmatched_rows(target_df, updates_df, keys, silver.partition_by).unionByName(
        upserts_df, allowMissingColumns=True
    )
