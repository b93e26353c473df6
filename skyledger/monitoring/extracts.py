"""Completeness and reliability reports for the daily extracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.json_text import is_well_formed
from skyledger.operators.date_ranges import DateRange
from skyledger.operators.percentiles import exact_percentiles
from skyledger.operators.responses import is_success
from skyledger.operators.schedule import extracts_without_file
from skyledger.sources.scratch import materialize


def find_missing_extracts(
    configs: DataFrame,
    files: DataFrame,
    bronze: DataFrame,
    responses: DataFrame,
    dates: DateRange,
) -> DataFrame:
    """Return extracts scheduled within ``dates`` that were never delivered. The scheduler does not backfill them.

    An extract counts as delivered if its file was landed or loaded, or if the API returned a successful
    response with well-formed JSON.
    """
    extract_key = ["config_id", "target_date"]
    missing = extracts_without_file(configs, dates, files, bronze)
    flagged_responses = responses.withColumn(
        "answered", is_success() & is_well_formed("body")
    )
    attempts = flagged_responses.groupBy(*extract_key).agg(
        F.count_distinct("response_id").alias("attempts"),
        F.bool_or("answered").alias("answered"),
    )
    return (
        missing.join(attempts, extract_key, "left")
        .filter("answered IS NOT TRUE")
        .select(
            *missing.columns, F.coalesce("attempts", F.lit(0)).alias("failed_attempts")
        )
    )


def find_shared_prefixes(configs: DataFrame) -> DataFrame:
    """Return prefixes that multiple configs use on overlapping dates, overwriting each other's files.

    A running sum of +1 at each schedule's start and -1 after its end finds overlaps without a self-join.
    """
    cumulative_window = Window.partitionBy("prefix").orderBy("day")
    return (
        configs.filter("start_date <= coalesce(end_date, start_date)")
        .selectExpr(
            "prefix",
            "stack(2, start_date, 1, date_add(end_date, 1), -1) AS (day, change)",
        )
        .filter(F.col("day").isNotNull())
        .groupBy("prefix", "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("running", F.sum("change").over(cumulative_window))
        .filter(F.col("running") > 1)
        .groupBy("prefix")
        .agg(
            F.min("day").alias("first_shared_date"),
            F.max("running").alias("most_configs"),
        )
    )


def compute_api_availability(responses: DataFrame) -> DataFrame:
    """Compute the API success rate, retry and timeout counts, and p95 latency per target date."""
    attempts = materialize(responses.drop("body").distinct(), "attempts")
    outcomes = (
        attempts.groupBy("target_date", "request_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.isnull("http_status")).alias("timeouts"),
            F.bool_or(is_success()).alias("succeeded"),
            F.bool_or(F.col("attempt") > 1).alias("retried"),
        )
        .groupBy("target_date")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("timeouts").alias("timeouts"),
            F.count("*").alias("requests"),
            F.count_if("succeeded").alias("succeeded"),
            F.count_if("retried").alias("retried"),
        )
        .withColumn("success_rate", F.col("succeeded") / F.col("requests"))
    )
    latency = exact_percentiles(
        attempts,
        ["target_date"],
        "elapsed_ms",
        {"p95_elapsed_ms": 95},
        interpolate=False,
    )
    return outcomes.join(latency.drop("value_count"), "target_date", "left")
