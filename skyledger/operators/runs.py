"""Find runs of consecutive positions, such as hours (the gaps-and-islands problem)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Positions per bitmask. The top two bits of the bigint are left unused so the arithmetic below cannot overflow.
_BLOCK_BITS = 62


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], position: Column, label: str | None = None
) -> DataFrame:
    """Return one row per key and maximal run of consecutive positions, from ``first`` to ``last``.

    With ``label``, a run also ends when the label changes. If a position has multiple labels, the
    smallest is used.

    Positions are packed into bitmasks before the shuffle, which reduces each block to a single integer and
    removes duplicates. The window functions then operate on blocks rather than individual rows.
    """
    series_keys = [*keys, label] if label else list(keys)
    blocks_df = (
        df.withColumn("position", position)
        .groupBy(
            *series_keys,
            F.expr(f"position - pmod(position, {_BLOCK_BITS})").alias("block"),
        )
        .agg(
            F.expr(f"bit_or(shiftleft(1L, int(pmod(position, {_BLOCK_BITS}))))").alias(
                "mask"
            )
        )
    )
    if label:
        # All windows share this shuffle. Partition on a hash, since windows cannot reuse a shuffle on floating-point keys.
        blocks_df = blocks_df.withColumn("key_hash", F.xxhash64(*keys)).repartition(
            "key_hash"
        )
        blocks_df = _keep_smallest_label(blocks_df, ["key_hash", *keys], label)
        series_keys = ["key_hash", *series_keys]
    return _merge_adjacent_runs(
        _find_runs_within_blocks(blocks_df, series_keys), series_keys
    ).drop("key_hash")


def _keep_smallest_label(
    blocks_df: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Clear each bit that is also set for a smaller label."""
    smaller_labels_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(label)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    smaller_labels_mask = F.coalesce(
        F.bit_or("mask").over(smaller_labels_window), F.lit(0)
    )
    return blocks_df.withColumn(
        "mask", F.col("mask").bitwiseAND(F.bitwise_not(smaller_labels_mask))
    )


def _find_runs_within_blocks(
    blocks_df: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Return the runs of consecutive set bits in each block. A run starts at a set bit whose previous bit is unset."""
    return (
        blocks_df.select(
            "*", F.expr(f"explode(sequence(0, {_BLOCK_BITS - 1}))").alias("bit")
        )
        .filter("getbit(mask & ~shiftleft(mask, 1), bit) = 1")
        .selectExpr(
            *series_keys, "block + bit AS first", "shiftright(mask, bit) AS rest"
        )
        .selectExpr(
            *series_keys, "first", "first + bit_count(rest & ~(rest + 1)) - 1 AS last"
        )
    )


def _merge_adjacent_runs(
    segments_df: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Merge run segments that are contiguous across block boundaries."""
    window = Window.partitionBy(*series_keys).orderBy("first")
    is_run_start = ~F.lag("last").over(window).eqNullSafe(F.col("first") - 1)
    is_run_end = ~F.lead("first").over(window).eqNullSafe(F.col("last") + 1)
    # Once interior segments are filtered out, a run's last segment directly follows its first.
    return (
        segments_df.withColumns({"opens": is_run_start, "closes": is_run_end})
        .filter("opens OR closes")
        .withColumn(
            "last",
            F.when(F.col("closes"), F.col("last")).otherwise(
                F.lead("last").over(window)
            ),
        )
        .filter("opens")
        .select(segments_df.columns)
    )
