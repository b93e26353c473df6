"""The dashboard's four overview metrics: three means and the most frequent condition.

Aggregation runs in two stages. The first computes partial sums and counts per condition, which can be
merged across dates or micro-batches. Unlike ``mode``, the second needs no per-group frequency map, so its
memory use does not depend on the cardinality of the condition column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each mean to its source column in silver.
MEANS = {
    "avg_temp": "avg_daily_temp",
    "avg_humidity": "avg_daily_humidity",
    "avg_uv": "daily_uv",
}
METRIC_COLUMNS = (*MEANS, "top_condition")

# The date range the metrics cover, and when their latest row was written.
TIME_RANGE_COLUMNS = ("first_date", "last_date", "last_updated")

_TOTALS = (
    "row_count",
    *(f"{mean}_{suffix}" for mean in MEANS for suffix in ("sum", "count")),
)


def aggregate_by_condition(silver_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts, sums and the time range per key and condition."""
    return silver_df.groupBy(*keys, "condition").agg(
        F.count("*").alias("row_count"),
        *(F.sum(source_col).alias(f"{mean}_sum") for mean, source_col in MEANS.items()),
        *(
            F.count(source_col).alias(f"{mean}_count")
            for mean, source_col in MEANS.items()
        ),
        *_time_range_aggregates("date", "date", "updated_at"),
    )


def combine_totals(
    totals_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll up partial aggregates by ``keys`` and condition, keeping the aggregate columns and adding ``extra_aggs``."""
    sums = (F.sum(name).alias(name) for name in _TOTALS)
    return totals_df.groupBy(*keys, "condition").agg(
        *sums, *_time_range_aggregates(*TIME_RANGE_COLUMNS), *extra_aggs
    )


def compute_overview_metrics(
    totals_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``row_count``, the time range and the four metrics per key.

    ``totals_df`` must have one row per key and condition. Means are taken over hourly rows, so days are
    weighted by row count. Nulls are ignored.
    """
    return totals_df.groupBy(*keys).agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *_time_range_aggregates(*TIME_RANGE_COLUMNS),
        *(
            F.try_divide(F.sum(f"{mean}_sum"), F.sum(f"{mean}_count")).alias(mean)
            for mean in MEANS
        ),
        most_frequent("condition", "row_count").alias("top_condition"),
        *extra_aggs,
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the most frequent non-null value, given distinct values and their counts. Ties go to the smallest."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]


def _time_range_aggregates(
    first_date_col: str, last_date_col: str, last_updated_col: str
) -> list[Column]:
    bounds = (F.min(first_date_col), F.max(last_date_col), F.max(last_updated_col))
    return [bound.alias(name) for bound, name in zip(bounds, TIME_RANGE_COLUMNS)]
