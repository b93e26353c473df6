"""The landing zone: one raw JSON file per location and date.

The zone contains many small files. Spark's file sources keep the full listing on the driver, skip empty
files and cannot set output file names, so here the listing is a DataFrame and I/O runs in Spark tasks. A
load joins the listing against previously processed files and reads only the remaining ones.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from skyledger.functions.paths import from_stored_path, to_stored_path
from skyledger.schemas import columns
from skyledger.session import task_slots, tuned
from skyledger.sources import landing_io
from skyledger.sources.scratch import materialize, materialize_and_measure
from skyledger.sources.storage import Folder

# Python workers hold several copies of each batch of file contents and retain that memory across tasks.
_SMALL_BATCHES_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2**20}


class Landing(Protocol):
    """Interface used by load jobs to list and read landing files."""

    def files(self) -> DataFrame:
        """Return one row per file, with at least its relative ``file_path`` and ``modified_at``."""

    def with_bodies(self, files_df: DataFrame) -> DataFrame:
        """Return the given rows of :meth:`files` with each file's full content as ``body``."""


@dataclass(frozen=True)
class LandedRows:
    """Landing source backed by a DataFrame of ``file_path``, ``modified_at`` and ``body``."""

    rows: DataFrame

    def files(self) -> DataFrame:
        return self.rows

    def with_bodies(self, files_df: DataFrame) -> DataFrame:
        return files_df


class LandingFolder:
    """Landing source backed by a folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._uri = Folder(spark, root).uri

    def files(self, day: date | None = None, nested_dates: bool = True) -> DataFrame:
        """Recursively list the current files without reading them.

        Each pass redistributes the unvisited folders across all tasks to avoid skew from large subtrees. The
        result of each pass is materialized, so later task retries see the same listing.

        If ``day`` is set, only files under that date's folders are returned. Other dates' folders are also
        searched for nested matches, unless ``nested_dates`` is false, in which case they are pruned.
        """
        list_below = partial(
            landing_io.list_below,
            self._uri,
            date_folder=day and f"date={day}",
            nested=nested_dates,
        )
        folders_df = self.spark.range(1, numPartitions=1).select(
            F.lit("").alias("stored_path")
        )
        file_dfs = []
        while True:
            entries_df = folders_df.mapInArrow(list_below, landing_io.ENTRY_COLUMNS)
            entries_df, counts = materialize_and_measure(
                entries_df, "listing", files=F.count_if("is_file")
            )
            file_dfs.append(entries_df.filter("is_file"))
            if counts["files"] == counts["rows"]:
                break
            folders_df = entries_df.filter("NOT is_file").repartition(
                task_slots(self.spark), "stored_path"
            )
        return reduce(DataFrame.union, file_dfs).select(
            from_stored_path(F.col("stored_path")).alias("file_path"),
            F.expr("timestamp_millis(modified_ns div 1000000)")
            .cast("timestamp_ntz")
            .alias("modified_at"),
            "size",
            "stored_path",
        )

    def with_bodies(self, files_df: DataFrame) -> DataFrame:
        """Read the files listed in ``files_df``, skipping any that no longer exist."""
        files_df = _with_stored_path(files_df).repartition(
            task_slots(self.spark), "stored_path"
        )
        return (
            files_df.mapInArrow(
                partial(landing_io.read_contents, self._uri),
                columns(files_df.schema, content=BinaryType()),
            )
            .filter(F.col("content").isNotNull())
            .withColumn("body", F.col("content").cast("string"))
            .drop("content", "stored_path")
        )

    def read(self) -> DataFrame:
        """Return all files with their contents."""
        return self.with_bodies(self.files())

    def read_one(self, file_path: str) -> DataFrame:
        """Read a single file by its relative path, without listing the folder."""
        return self.with_bodies(
            self.spark.range(1).select(F.lit(file_path).alias("file_path"))
        )

    def write(self, files_df: DataFrame) -> DataFrame:
        """Write each ``body`` to its ``file_path``, overwriting any existing file.

        Paths must be unique. A retried task writes the same bytes to the same paths, so
        retries are idempotent. Returns the written rows without ``body``.
        """
        binary_df = (
            _with_stored_path(files_df)
            .withColumn("content", F.col("body").cast("binary"))
            .drop("body")
        )
        written_df = binary_df.mapInArrow(
            partial(landing_io.write_contents, self._uri),
            binary_df.drop("content").schema,
        )
        with tuned(self.spark, _SMALL_BATCHES_CONF):
            return materialize(written_df.drop("stored_path"), "landed")


@dataclass(frozen=True)
class ListedFiles:
    """Landing source backed by earlier listings of a folder, deduplicated by path."""

    listed: DataFrame
    folder: LandingFolder

    def files(self) -> DataFrame:
        return self.listed.groupBy("file_path", "stored_path").agg(
            F.max("modified_at").alias("modified_at")
        )

    def with_bodies(self, files_df: DataFrame) -> DataFrame:
        return self.folder.with_bodies(files_df)


def _with_stored_path(files_df: DataFrame) -> DataFrame:
    if "stored_path" in files_df.columns:
        return files_df
    return files_df.withColumn("stored_path", to_stored_path(F.col("file_path")))
