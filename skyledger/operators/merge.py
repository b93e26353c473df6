"""Operators that select the rows a merge inserts, retains or replaces.

Key comparisons are not null-safe, so a row with a null key column never matches. The lookup side is
always reduced to one row per key before it is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.predicates import present
from skyledger.operators.joins import lookup
from skyledger.schemas import LOCATION_DAY


def matched_rows(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other_df`` (left semi join)."""
    return lookup(
        df,
        _distinct_keys(other_df, keys),
        keys,
        "left_semi",
        sift_by=_get_location_day_keys(keys),
    )


def unmatched_rows(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    grouped_by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows whose key is not in ``other_df``, i.e. those an insert-only merge would add.

    Rows that share a new key are not deduplicated, even if identical. ``grouped_by`` is passed to :func:`lookup`.
    """
    existing_keys_df = _distinct_keys(other_df, keys)
    return lookup(
        df,
        existing_keys_df,
        keys,
        "left_anti",
        sift_by=_get_location_day_keys(keys),
        grouped_by=grouped_by,
    )


def upsert_by_key(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``, replacing all target rows for each matching key."""
    return unmatched_rows(target_df, source_df, keys).unionByName(source_df)


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum tuple of ``order_cols`` for each key, with nulls sorting lowest.

    Uses an aggregate rather than a window, so each task emits one candidate per key. Supports streaming input.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_cols)).alias("greatest"))
        .select(*keys, "greatest.*")
    )


def get_earliest_load_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with the earliest ``load_ts`` for each key. Rows with a null key column are all kept.

    Merging the result in one pass is equivalent to merging the loads sequentially.
    """
    first_load_df = (
        df.filter(present(*keys))
        .groupBy(*keys)
        .agg(F.min("load_ts").alias("first_load"))
    )
    in_first_load = F.col("first_load").isNull() | (
        F.col("load_ts") == F.col("first_load")
    )
    return (
        lookup(df, first_load_df, keys, "left").filter(in_first_load).drop("first_load")
    )


def get_latest_load_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with the latest ``load_ts`` for each key. Rows with a null key column are dropped."""
    latest_load_df = df.groupBy(*keys).agg(F.max("load_ts").alias("load_ts"))
    return lookup(df, latest_load_df, [*keys, "load_ts"], "left_semi")


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(present(*keys)).select(*keys).distinct()


def _get_location_day_keys(keys: Sequence[str]) -> Sequence[str]:
    """Return the location and date columns if ``keys`` includes them.

    They make a selective prefilter, since a batch shares few location-days with the history.
    """
    return LOCATION_DAY if set(LOCATION_DAY) <= set(keys) else ()
