"""Sort-based exact deduplication, using only built-in Spark functions.

Rows are range-partitioned using sampled boundaries. Within each range, Spark's external sort makes identical
contents adjacent, and each row's full content is compared with the previous row's. Hashes are used only for
partitioning, never to decide equality.

To avoid skew, a range boundary may split a large group of duplicates. The first rows of the runs on either side
of such a boundary are compared again to merge the group.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.steps import stored

# Ranges are hash-partitioned across tasks, so each task needs several to balance the load.
_RANGES_PER_PARTITION = 8
_MAX_RANGES = 2**16
_SAMPLES_PER_RANGE = 16

# The sort key is a fixed-width hex string: content prefix, content hash, id hash.
_PREFIX_DIGITS = 32
_HASH_DIGITS = 16

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def fold_case_and_spaces(text: Column) -> Column:
    """Normalize text by lowercasing it, collapsing whitespace to single spaces and trimming."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Documents are duplicates if their texts are byte-identical after ``normalise``. Null is treated as empty, and
    empty texts are duplicates of each other. Exactly one row per group is ``kept``, even if entire rows repeat: the
    one with the smallest or largest id. A null id is kept only if all ids in the group are null. Other columns are
    ignored.
    """
    text = F.coalesce("text", F.lit(""))
    df = docs.select(
        "doc_id",
        (normalise(text) if normalise else text).cast("binary").alias("content"),
    )
    df = df.withColumn("key", _sort_key())
    runs = stored(
        _find_duplicate_runs(_assign_ranges(df, _sample_range_bounds(df)), keep),
        "sorted-runs",
    )

    # At most two runs per range touch a boundary, so the number of ranges bounds the size of this broadcast table.
    by_content = Window.partitionBy("content")
    merged_runs = runs.filter(F.col("content").isNotNull()).select(
        "range",
        "run",
        _KEEP_AGGREGATES[keep]("keep_id").over(by_content).alias("joint_id"),
        F.sum("group_size").over(by_content).alias("joint_size"),
        (
            F.row_number().over(
                by_content.orderBy(_keep_order("keep_id", keep), "range")
            )
            == 1
        ).alias("leads"),
    )
    return runs.join(F.broadcast(merged_runs), ["range", "run"], "left").select(
        "doc_id",
        F.coalesce("joint_id", "keep_id").alias("keep_id"),
        F.coalesce("joint_size", "group_size").alias("group_size"),
        (F.col("starts_run") & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def _keep_order(id_col: str, keep: str) -> Column:
    return F.asc_nulls_last(id_col) if keep == "smallest" else F.desc_nulls_last(id_col)


def _sort_key() -> Column:
    """Build a key that sorts by content prefix, then content hash (for shared prefixes), then id hash (duplicates)."""
    prefix = F.rpad(
        F.hex(F.substring("content", 1, _PREFIX_DIGITS // 2)), _PREFIX_DIGITS, "0"
    )
    return F.concat(
        prefix,
        *(
            F.lpad(F.hex(F.xxhash64(name)), _HASH_DIGITS, "0")
            for name in ("content", "doc_id")
        )
    )


def _sample_range_bounds(df: DataFrame) -> list[str]:
    """Return evenly spaced keys from a sample whose size depends on the partition count, not the data volume."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(n_partitions * _RANGES_PER_PARTITION, _MAX_RANGES) * _SAMPLES_PER_RANGE
    )
    sample = (
        df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)
        .select("key")
        .collect()
    )
    return sorted({row.key for row in sample})[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _assign_ranges(df: DataFrame, range_bounds: list[str]) -> DataFrame:
    """Add each key's ``range`` by binary search, and a ``cut`` flag for groups that a boundary may have split."""
    bounds = F.split(F.lit(",".join(range_bounds)), ",")
    strides = F.lit(
        [2**power for power in range(len(range_bounds).bit_length(), -1, -1)]
    )

    def binary_search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, index + stride - 1) <= F.col("key"), index + stride
        ).otherwise(index)

    content_key = F.substring("key", 1, _PREFIX_DIGITS + _HASH_DIGITS)
    lower_bound = F.get(bounds, F.col("range") - 1)
    upper_bound = F.get(bounds, F.col("range"))
    df = df.withColumn("range", F.aggregate(strides, F.lit(0), binary_search_step))
    return df.withColumn(
        "cut", lower_bound.startswith(content_key) | upper_bound.startswith(content_key)
    )


def _find_duplicate_runs(df: DataFrame, keep: str) -> DataFrame:
    """Sort each range and annotate its runs of duplicates. Only the first row of a ``cut`` run retains ``content``."""
    content_window = Window.partitionBy("range").orderBy(
        "content", _keep_order("doc_id", keep)
    )
    with_run_starts = df.withColumns(
        {
            "place": F.row_number().over(content_window),
            "starts_run": ~F.lag("content")
            .over(content_window)
            .eqNullSafe(F.col("content")),
        }
    ).select(
        "doc_id",
        "range",
        "place",
        "starts_run",
        F.when(F.col("starts_run"), F.sha2("content", 256)).alias("text_sha256"),
        F.when(F.col("starts_run") & F.col("cut"), F.col("content")).alias("content"),
    )
    run_number = F.count_if("starts_run").over(
        Window.partitionBy("range").orderBy("place")
    )
    run_window = Window.partitionBy("range", "run")
    return with_run_starts.withColumn("run", run_number).withColumns(
        {
            "keep_id": _KEEP_AGGREGATES[keep]("doc_id").over(run_window),
            "group_size": F.count("*").over(run_window),
            "text_sha256": F.max("text_sha256").over(run_window),
        }
    )
