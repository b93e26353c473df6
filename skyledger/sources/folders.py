"""Helpers for reading and writing directory trees with Spark's built-in file sources."""

import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.session import SHUFFLE_BYTES_PER_TASK, small_tasks, task_slots, tuned

# Payloads are read in full, and reconstructing a shredded variant takes twice as long.
WRITE_OPTIONS = {"spark.sql.variant.inferShreddingSchema": "false"}

# With fewer shuffle partitions, the few dates in a load would often hash to the same partition.
_MIN_WRITE_PARTITIONS = 64

# Target bytes per write task scale with the slot count, so small clusters keep all cores busy. The target is
# capped at what a task can sort in memory.
_WRITE_BYTES_PER_SLOT = 2 * 2**20

# A task with fewer output partitions than this writes without sorting. Beyond the limit it sorts the
# remaining rows, since each open file writer uses a few MiB.
OPEN_FILES_PER_TASK = 16

_PADDING_COLUMN = "_ballast"


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily list files with one task per core, not per path. File streams keep listing until they stop."""
    return tuned(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": task_slots(spark)},
    )


def write_folder(df: DataFrame, folder: str, **metrics: Column) -> dict[str, Any]:
    """Write a DataFrame to a new folder as Parquet using :func:`write_balanced`."""
    return write_balanced(
        df,
        (),
        lambda writer: writer.options(**WRITE_OPTIONS).parquet(folder),
        **metrics,
    )


def write_balanced(
    df: DataFrame,
    partition_by: Sequence[str],
    write_fn: Callable[[DataFrameWriter], None],
    grouped: bool = False,
    **metrics: Column,
) -> dict[str, Any]:
    """Rebalance and write a DataFrame. Return the row count as ``rows``, plus the aggregates in ``metrics``.

    Set ``grouped`` to skip the rebalance when the data is already clustered by partition, because it comes from
    a table with the same partitioning or from :func:`rebalance_by_partition`.
    """
    spark = df.sparkSession
    observation = Observation()
    metrics["rows"] = F.count("*")
    df = df if grouped else rebalance_by_partition(df, partition_by)
    df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    if partition_by:
        with small_tasks(spark), tuned(spark, _partitioned_writing(spark)):
            write_fn(df.write)
    else:
        write_fn(df.write)
    return observation.get


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance a DataFrame by its partition columns, if any.

    Rebalancing produces a few large files per partition and splits partitions that are too large for one task.
    It uses compressed shuffle size, which greatly underestimates repetitive data, so a few bytes of
    incompressible padding are added to each row for the shuffle.
    """
    if not partition_by:
        return df
    return (
        df.withColumn(_PADDING_COLUMN, F.hash(F.monotonically_increasing_id()))
        .hint(
            "rebalance",
            max(task_slots(df.sparkSession), _MIN_WRITE_PARTITIONS),
            *partition_by,
        )
        # Observe the padding column so Catalyst does not prune it before the shuffle.
        .observe(f"ballast_{uuid.uuid4().hex}", F.max(_PADDING_COLUMN))
        .drop(_PADDING_COLUMN)
    )


def _partitioned_writing(spark: SparkSession) -> dict[str, object]:
    task_bytes = min(task_slots(spark) * _WRITE_BYTES_PER_SLOT, SHUFFLE_BYTES_PER_TASK)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        # File open overhead dominates small partitioned writes, so they should also use every core.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES_PER_TASK,
    }
