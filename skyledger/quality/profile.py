"""Column-level data profiling."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from skyledger.schemas import DATE, TIME

# Columns in the same type category are cast to a common type for comparison.
_CAST_TYPE_BY_CATEGORY = {"number": "double", "time": "timestamp_ntz", "text": "string"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, exact distinct count, min/max and maximum string length.

    Each column is read once and aggregated to value counts, from which all statistics are derived.
    Columns in the same type category share a scan.
    """
    value_counts = [
        _value_counts(df, column_names, category)
        for category in _CAST_TYPE_BY_CATEGORY
        if (
            column_names := [
                field.name
                for field in df.schema
                if _get_type_category(field.dataType) == category
            ]
        )
    ]
    # Placeholder rows keep every column in the result when the input is empty.
    null_exprs = (
        f"cast(null AS {type_name}) AS {category}"
        for category, type_name in _CAST_TYPE_BY_CATEGORY.items()
    )
    positions = df.sparkSession.range(len(df.columns), numPartitions=1)
    placeholders = positions.selectExpr(
        "int(id) AS position", "0L AS copies", *null_exprs
    )
    has_value = F.expr(
        " OR ".join(f"{category} IS NOT NULL" for category in _CAST_TYPE_BY_CATEGORY)
    )
    return (
        reduce(
            lambda acc, counts: acc.unionByName(counts, allowMissingColumns=True),
            value_counts,
            placeholders,
        )
        .groupBy(F.lit(df.columns)[F.col("position")].alias("column_name"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.when(~has_value, F.col("copies"))).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def _value_counts(df: DataFrame, column_names: list[str], category: str) -> DataFrame:
    stack_args = ", ".join(
        f"{df.columns.index(name)}, cast(`{name}` AS {_CAST_TYPE_BY_CATEGORY[category]})"
        for name in column_names
    )
    unpivoted = df.selectExpr(
        f"stack({len(column_names)}, {stack_args}) AS (position, {category})"
    )
    return unpivoted.groupBy("position", category).agg(F.count("*").alias("copies"))


def _get_type_category(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    return "time" if data_type in (DATE, TIME) else "text"
