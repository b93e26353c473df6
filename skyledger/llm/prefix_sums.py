"""Distributed running totals (prefix sums) over arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    *,
    within: str,
    block: str,
    order: Sequence[Column | str],
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in ``totals``.

    Rows are grouped by ``within`` and ordered by ``block``, then ``order``. To avoid sending a whole group to one
    task, one window accumulates block totals into offsets and another computes the running total within each block.

    If given, ``outline`` is used to compute the block totals. It must hold the same rows in a cheaper-to-scan form.
    """
    keys = [within, block]
    preceding_blocks = (
        Window.partitionBy(within)
        .orderBy(block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = (
        (df if outline is None else outline)
        .groupBy(*keys)
        .agg(*(F.sum(expr).alias(name) for name, expr in totals.items()))
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(preceding_blocks), F.lit(0))
                for name in totals
            }
        )
    )
    joined = lookup(df, offsets, keys, "inner", nulls_match=True)
    return joined.withColumns(
        {
            name: F.col(name) + F.sum(expr).over(block_window)
            for name, expr in totals.items()
        }
    )
