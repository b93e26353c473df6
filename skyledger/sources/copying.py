"""Copy rows from Parquet files into a partitioned table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup
from skyledger.session import small_tasks
from skyledger.sources.folders import OPEN_FILES_PER_TASK, rebalance_by_partition
from skyledger.sources.scratch import scratch_scope
from skyledger.sources.table import Table

# A chunk is one table partition's rows within a row range of one file. Unlike task splits, it is stable across scans.
_CHUNK_ROWS = 2**16

# Minimum row count that justifies a separate output file.
_MIN_FILE_ROWS = 2**15

# Reserve some of each task's file writers for chunks that span adjacent tasks.
_MAX_PARTITIONS_PER_TASK = OPEN_FILES_PER_TASK - 4


@scratch_scope()
def copy_rows(table: Table, scan: DataFrame) -> int:
    """Append an optionally filtered Parquet scan to a partitioned table and return the row count.

    Rows are several times larger in a shuffle than in Parquet, so a first pass over the partition columns profiles
    the data layout. Each task directly writes the partitions for which it has enough rows to fill a file, and only
    the remaining rows are rebalanced. Unclustered input is shuffled in full, as in :meth:`Table.append`.
    """
    if not scan.inputFiles():
        return table.append(scan)
    chunk_index = F.expr(f"_metadata.row_index div {_CHUNK_ROWS}")
    chunked_df = scan.withColumn(
        "_piece", F.xxhash64("_metadata.file_path", chunk_index, *table.partition_by)
    )
    with small_tasks(table.spark):
        unshuffled_chunks = _select_unshuffled_chunks(
            chunked_df, table.partition_by
        ).withColumn("_stays", F.lit(True))
        flagged_df = lookup(chunked_df, unshuffled_chunks, ["_piece"], "left")
    shuffled_df = rebalance_by_partition(
        flagged_df.filter(F.isnull("_stays")).select(scan.columns), table.partition_by
    )
    return table.append(
        flagged_df.filter("_stays").select(scan.columns).union(shuffled_df),
        grouped=True,
    )


def _select_unshuffled_chunks(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return the chunk IDs of each task's largest table partitions that have enough rows to fill a file."""
    task_partition_rows = F.sum("count").over(
        Window.partitionBy("_task", *partition_by)
    )
    size_rank = F.dense_rank().over(
        Window.partitionBy("_task").orderBy(F.desc("_share"), *partition_by)
    )
    return (
        df.groupBy(F.spark_partition_id().alias("_task"), "_piece", *partition_by)
        .count()
        .repartition("_task")
        .withColumn("_share", task_partition_rows)
        .filter(F.col("_share") >= _MIN_FILE_ROWS)
        .withColumn("_place", size_rank)
        .filter(F.col("_place") <= _MAX_PARTITIONS_PER_TASK)
        .select("_piece")
        .distinct()
    )
