"""Exact percentiles that, unlike Spark's ``percentile``, never collect a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ranks import select_rows_at_ranks

# Log-scale buckets, each about 13 percent wider than the last. 12,000 buckets cover the full range of doubles.
_BUCKET = "floor(signum(value) * log1p(abs(double(value))) * 8)"


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    interpolate: bool = True,
) -> DataFrame:
    """Compute ``value_count`` and one column per entry in ``percentiles`` for each key. Nulls are ignored.

    With ``interpolate``, interpolate linearly between the two values around position p * (n - 1). Otherwise,
    use the nearest-rank method: the smallest value greater than or equal to at least p percent of all values.
    """
    values_df = df.filter(F.col(value_col).isNotNull()).select(
        *keys, F.col(value_col).alias("value")
    )
    ranks = {
        name: _ranks(percent, interpolate) for name, percent in percentiles.items()
    }
    rank_filter_sql = " OR ".join(
        _contains_rank_sql(rank)
        for lower, upper, _ in ranks.values()
        for rank in (lower, upper)
    )

    def build_percentile_expr(lower: str, upper: str, weight: str) -> Column:
        lower_value, upper_value = (
            F.expr(f"max(if({_contains_rank_sql(rank)}, value, null))")
            for rank in (lower, upper)
        )
        return (
            lower_value + (upper_value - lower_value) * F.expr(weight)
            if interpolate
            else lower_value
        )

    return (
        select_rows_at_ranks(
            values_df, keys, "value", F.expr(_BUCKET), F.expr(rank_filter_sql)
        )
        .groupBy(*keys, F.col("total").alias("value_count"))
        .agg(*(build_percentile_expr(*ranks[name]).alias(name) for name in percentiles))
    )


def _ranks(percent: int, interpolate: bool) -> tuple[str, str, str]:
    """Return SQL for a percentile's zero-based lower and upper ranks and the upper rank's interpolation weight.

    Whole percentages allow integer arithmetic, so rounding errors cannot shift a position to the wrong rank.
    """
    if not interpolate:
        rank = f"greatest((total * {percent} + 99) div 100 - 1, 0)"
        return rank, rank, "0"
    position = f"(total - 1) * {percent}"
    return (
        f"{position} div 100",
        f"({position} + 99) div 100",
        f"{position} % 100 / 100",
    )


def _contains_rank_sql(rank: str) -> str:
    return f"({rank} >= below AND {rank} < below + copies)"
