"""A skew-tolerant lookup join that chooses its strategy from the measured table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from skyledger.functions.predicates import present
from skyledger.sources.folders import rebalance_by_partition
from skyledger.sources.scratch import materialize, materialize_and_measure

# Session config key for the maximum size, in bytes, of a broadcast table in executor memory.
BROADCAST_BYTES = "spark.skyledger.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Size of one 64-bit bitmap word when stored as a row of a broadcast table.
_WORD_BYTES = 64


def broadcast_limit(df: DataFrame) -> int:
    """Return the maximum broadcast table size, in bytes, for the DataFrame's session."""
    return int(df.sparkSession.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES)))


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
    *,
    sift_by: Sequence[str] = (),
    grouped_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` aggregated to one row per key. The table is evaluated eagerly.

    Spark estimates sizes from files, which for hourly rows are about 40x smaller than the data, and adaptive
    query execution (AQE) only sees the real size after shuffling both sides. The table is therefore materialized
    and measured first. If it fits the broadcast limit, ``df`` is not shuffled. Otherwise both sides feed directly
    into a sort-merge join, the plan shape in which AQE can split skewed partitions. Rows whose null keys cannot
    match bypass that join, as do nearly all rows whose ``sift_by`` values (a subset of the join keys) are not in
    the table. Input grouped by the partition columns in ``grouped_by`` stays grouped, ready to be written.
    """
    materialized, metrics = materialize_and_measure(
        table, "lookup", bytes=F.expr(f"sum({_row_bytes_sql(table.schema)})")
    )
    right_aliases = {key: f"_their_{key}" for key in keys}
    conditions = [
        f"{key} {'<=>' if nulls_match else '='} {alias}"
        for key, alias in right_aliases.items()
    ]

    def join_with_hint(left: DataFrame, strategy: str) -> DataFrame:
        right = materialized.withColumnsRenamed(right_aliases).hint(strategy)
        return left.join(right, F.expr(" AND ".join(conditions)), how).drop(
            *right_aliases.values()
        )

    if (metrics["bytes"] or 0) <= broadcast_limit(df):
        return join_with_hint(df, "broadcast")

    # A hash is a cheap sort key. It also stops downstream operators from reusing the join's partitioning, which
    # would prevent AQE from splitting skewed keys. Cast to a common type first, since hashes depend on the type.
    common_dtypes = df.select(*keys).union(materialized.select(*keys)).dtypes
    left_key_exprs = {
        key: f"CAST({key} AS {data_type})" for key, data_type in common_dtypes
    }
    right_keys_sql = ", ".join(
        f"CAST({right_aliases[key]} AS {data_type})" for key, data_type in common_dtypes
    )
    conditions.insert(
        0,
        f"xxhash64({', '.join(left_key_exprs.values())}) = xxhash64({right_keys_sql})",
    )

    flagged = df
    may_match = F.lit(True) if nulls_match else present(*keys)
    if sift_by:
        flagged = _add_candidate_flag(
            df,
            materialized,
            F.xxhash64(*(F.expr(left_key_exprs[key]) for key in sift_by)),
        )
        may_match &= F.col("_is_candidate")
    joined = rebalance_by_partition(
        join_with_hint(flagged.filter(may_match).drop("_is_candidate"), "merge"),
        grouped_by,
    )
    if how not in ("left", "left_anti"):
        return joined
    return joined.unionByName(
        flagged.filter(~may_match).drop("_is_candidate"), allowMissingColumns=True
    )


def _add_candidate_flag(df: DataFrame, table: DataFrame, key_hash: Column) -> DataFrame:
    """Add ``_is_candidate``, true for all rows whose ``key_hash`` occurs in ``table`` and a few false positives.

    The hashes populate a single-hash Bloom filter that fits the broadcast limit regardless of table size, so
    ``df`` is not shuffled. A fuller bitmap only passes more false positives on to the exact join.
    """
    word_index = F.pmod(
        F.shiftright(key_hash, 6), F.lit(max(broadcast_limit(df) // _WORD_BYTES, 1))
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = materialize(
        table.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits")),
        "bitmap",
    )
    return (
        df.join(bitmap.hint("broadcast"), word_index == F.col("_word"), "left")
        .withColumn(
            "_is_candidate", F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
        )
        .drop("_word", "_bits")
    )


def _row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    return " + ".join(
        [
            "32L",
            *(
                _value_bytes_sql(f"{prefix}`{field.name}`", field.dataType)
                for field in schema
            ),
        ]
    )


def _value_bytes_sql(name: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return _row_bytes_sql(data_type, f"{name}.")
    if isinstance(data_type, ArrayType):
        element_bytes = _value_bytes_sql("element", data_type.elementType)
        return f"coalesce(aggregate({name}, 24L, (total, element) -> total + {element_bytes}), 8)"
    return (
        f"16 + coalesce(octet_length({name}), 0)"
        if isinstance(data_type, (StringType, BinaryType))
        else "8"
    )
