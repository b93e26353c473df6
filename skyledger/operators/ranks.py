"""Select the rows at given ranks within a group without sorting the whole group.

Rows are counted into a bounded number of ordered buckets. Cumulative counts identify the few buckets that
contain the target ranks, and only those are sorted, each independently and after deduplication.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup
from skyledger.session import small_tasks
from skyledger.sources.scratch import materialize


def select_rows_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    rank_filter: Column,
) -> DataFrame:
    """Return the distinct rows at the target ranks of each group, ranked by ``order_col``.

    Adds ``copies`` (occurrence count), ``below`` (number of preceding rows) and ``total`` (group size).
    ``rank_filter`` is a predicate on these columns that tests whether ``[below, below + copies)`` contains
    a target rank. ``bucket`` must be monotonically non-decreasing in ``order_col``.

    Each task holds the distinct rows of its partition, so the result is materialized eagerly using small tasks.
    """
    bucketed_df = df.withColumn("bucket", bucket)
    bucket_keys = [*keys, "bucket"]
    target_buckets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.count("*").alias("copies"))
        .withColumn("total", F.sum("copies").over(Window.partitionBy(*keys)))
        .withColumn("below", _count_preceding_rows(keys, ["bucket"]))
        .filter(rank_filter)
        .drop("copies")
    )
    tiebreak_cols = [name for name in df.columns if name not in (*keys, order_col)]
    with small_tasks(df.sparkSession):
        selected_df = (
            lookup(
                bucketed_df,
                target_buckets_df,
                bucket_keys,
                "inner",
                nulls_match=True,
                sift_by=bucket_keys,
            )
            .groupBy(*bucketed_df.columns, "total", "below")
            .agg(F.count("*").alias("copies"))
            .withColumn(
                "below",
                F.col("below")
                + _count_preceding_rows(bucket_keys, [order_col, *tiebreak_cols]),
            )
            .filter(rank_filter)
            .drop("bucket")
        )
        return materialize(selected_df, "ranked")


def _count_preceding_rows(keys: Sequence[str], order_cols: Sequence[str]) -> Column:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("copies").over(cumulative_window) - F.col("copies")
