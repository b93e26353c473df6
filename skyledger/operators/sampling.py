"""Deterministic stratified sampling with an exact sample size per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ranks import select_rows_at_ranks

# With at least 2^4 buckets per sampled row, at most 1/16 of the distinct rows are shuffled.
_EXTRA_BUCKET_BITS = 4


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per group, with equal probability and without replacement.

    Smaller groups are returned in full. Uses systematic sampling: rows are ordered by a content hash and
    selected at equal intervals from a random offset. The sample is therefore independent of file layout and
    row order, and duplicate rows appear in proportion to their frequency in the group.
    """
    hash_inputs = (
        expr for name in df.columns for expr in (F.col(name), F.isnull(name))
    )
    hashed_df = df.withColumn("fingerprint", F.xxhash64(F.lit(seed), *hash_inputs))
    bucket = F.shiftright(
        "fingerprint", 64 - sample_size.bit_length() - _EXTRA_BUCKET_BITS
    )

    def count_samples_before(rank: Column) -> Column:
        offset = F.pmod(F.xxhash64(F.lit(seed), *keys), "total")
        return F.call_function(
            "div", rank * F.least("total", F.lit(sample_size)) + offset, F.col("total")
        )

    sample_count = count_samples_before(
        F.col("below") + F.col("copies")
    ) - count_samples_before(F.col("below"))
    return (
        select_rows_at_ranks(hashed_df, keys, "fingerprint", bucket, sample_count > 0)
        .withColumn(
            "draw", F.explode(F.array_repeat(F.lit(0), sample_count.cast("int")))
        )
        .select(df.columns)
    )
