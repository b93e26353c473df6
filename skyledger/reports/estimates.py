"""Fast approximate aggregates over the full history, using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import month_start
from skyledger.functions.predicates import present
from skyledger.schemas import LOCATION

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14


def temperature_quantiles(silver: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate temperature quantiles per country and month.

    Each estimate is an observed value with a relative rank error of at most ``rank_error``.
    """
    estimates = F.percentile_approx(
        "hourly_temp", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        silver.filter(present("date", "hourly_temp"))
        .groupBy("country", month_start("date").alias("month"))
        .agg(
            F.count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def coverage_counts(silver: DataFrame) -> DataFrame:
    """Estimate distinct location and reading counts per month and overall (period ``all``)."""
    hashed_keys = {
        "locations": F.xxhash64(*LOCATION),
        "readings": F.xxhash64(*LOCATION, "hour"),
    }
    monthly_sketches = (
        silver.filter(present(*LOCATION, "hour"))
        .groupBy(month_start("hour").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(key, _REGISTER_BITS).alias(name)
                for name, key in hashed_keys.items()
            ),
        )
    )
    periods = F.array(
        F.substring_index(F.col("month").cast("string"), "-", 2), F.lit("all")
    )
    # A placeholder row keeps the overall period in the result when silver is empty.
    placeholder_total = silver.sparkSession.range(1).selectExpr(
        "'all' AS period", "0L AS row_count"
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .unionByName(placeholder_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hashed_keys
            ),
        )
    )
