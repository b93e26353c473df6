"""Detect and remove duplicate readings in silver.

Nearly all readings are unique, so grouping by reading key would shuffle every row. A location-day can only
contain duplicates if it has more rows than distinct hours, which is checked with one bitmask per day. Only
the rows from those days are grouped by reading key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import count_distinct_hours_of_day
from skyledger.functions.predicates import present
from skyledger.operators.joins import lookup
from skyledger.operators.merge import max_per_key
from skyledger.schemas import LOCATION, LOCATION_DAY, READING_KEY
from skyledger.sources.folders import rebalance_by_partition


def find_duplicate_readings(silver_df: DataFrame) -> DataFrame:
    """Return each location, date and hour that has multiple rows, with the row count in ``copies``."""
    return (
        lookup(
            silver_df.filter(present("hour")),
            _find_days_with_duplicates(silver_df),
            LOCATION_DAY,
            "left_semi",
            sift_by=LOCATION_DAY,
        )
        .groupBy(*READING_KEY)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def deduplicate_readings(
    silver_df: DataFrame, grouped_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the earliest ``updated_at`` per reading, with the original row count in ``copies``.

    Ties are broken by the remaining columns, ascending with nulls last. Rows with a null key column are all kept,
    as one copy each. Existing ``copies`` counts from an earlier call carry over. If the input is already
    clustered by the partition columns in ``grouped_by``, the output is too.
    """
    copies = (
        F.coalesce("copies", F.lit(1)) if "copies" in silver_df.columns else F.lit(1)
    )
    silver_df = silver_df.withColumn("copies", copies.cast("long"))
    flagged_df = lookup(
        silver_df,
        _find_days_with_duplicates(silver_df),
        LOCATION_DAY,
        "left",
        sift_by=LOCATION_DAY,
        grouped_by=grouped_by,
    )
    may_be_duplicate = present("is_crowded", "hour")
    value_cols = [
        name
        for name in silver_df.columns
        if name not in (*READING_KEY, "updated_at", "copies")
    ]
    nulls_last_order = [
        expr
        for name in value_cols
        for expr in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]
    deduped_df = (
        flagged_df.filter(may_be_duplicate)
        .groupBy(*READING_KEY)
        .agg(
            F.min(F.struct("updated_at", *nulls_last_order)).alias("first"),
            F.sum("copies").alias("copies"),
        )
        .select(*READING_KEY, "first.*", "copies")
    )
    return rebalance_by_partition(
        deduped_df.select(silver_df.columns), grouped_by
    ).union(flagged_df.filter(~may_be_duplicate).select(silver_df.columns))


def max_per_reading(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the maximum tuple of ``order_cols`` for each reading. Rows with a null key column are dropped."""
    # Adding zero normalizes -0.0 to 0.0, as groupBy does.
    df = df.filter(present(*READING_KEY)).withColumns(
        {name: F.col(name) + 0.0 for name in LOCATION}
    )
    flagged_df = lookup(
        df, _find_days_with_duplicates(df), LOCATION_DAY, "left", sift_by=LOCATION_DAY
    )
    deduped_df = max_per_key(
        flagged_df.filter(present("is_crowded")), READING_KEY, order_cols
    )
    return deduped_df.union(
        flagged_df.filter(~present("is_crowded")).select(deduped_df.columns)
    )


def _find_days_with_duplicates(silver_df: DataFrame) -> DataFrame:
    return (
        silver_df.filter(present(*READING_KEY))
        .groupBy(*LOCATION_DAY)
        .agg((F.count("*") > count_distinct_hours_of_day("hour")).alias("is_crowded"))
        .filter("is_crowded")
    )
