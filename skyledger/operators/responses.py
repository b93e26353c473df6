"""Validate API responses and select the ones to write to the landing folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json_text import is_well_formed, parse_strict
from skyledger.functions.paths import landing_path
from skyledger.operators.documents import pushdown_barrier
from skyledger.sources.api import RETRY_STATUSES

OK = "ok"

_MINIMAL_RESPONSE_SCHEMA = (
    "struct<location:struct<>,forecast:struct<forecastday:array<struct<date:string>>>>"
)


def is_success() -> Column:
    """Return whether the request received a response with an HTTP status below 400."""
    return F.coalesce(F.col("http_status") < 400, F.lit(False))


def with_verdict(responses_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first validation failure for each attempt, or ``ok``."""
    status = F.col("http_status")
    forecast_days = F.col("outline.document.forecast.forecastday")
    verdict = (
        F.when(status.isNull(), "no_answer")
        .when(status.isin(*RETRY_STATUSES), "retryable")
        .when(~is_success(), "http_error")
        .when(F.col("outline.document").isNull() & ~is_well_formed("body"), "malformed")
        .when(F.col("outline.document.location").isNull(), "no_location")
        .when(F.coalesce(F.array_size(forecast_days), F.lit(0)) == 0, "no_forecast")
        .when(
            F.array_contains(
                forecast_days["date"], F.col("target_date").cast("string")
            ),
            OK,
        )
        .otherwise("wrong_date")
    )
    parsed_body = F.struct(
        F.when(is_success(), parse_strict("body", _MINIMAL_RESPONSE_SCHEMA)).alias(
            "document"
        )
    )
    return (
        responses_df.withColumn("outline", pushdown_barrier(parsed_body))
        .withColumn("verdict", verdict)
        .drop("outline")
    )


def select_files_to_land(responses_df: DataFrame, configs_df: DataFrame) -> DataFrame:
    """Return the latest successful response with a well-formed JSON body for each landing path.

    No schema is enforced: the raw layer stores API responses as received, and downstream steps validate them.
    Responses without a matching configuration have no landing path and are dropped.
    """
    valid_df = responses_df.filter(is_success() & is_well_formed("body"))
    latest_response = F.max_by(
        F.struct("response_id", "location", "body"),
        F.struct("fetched_at", "response_id"),
    )
    return (
        valid_df.join(configs_df.select("config_id", "location", "prefix"), "config_id")
        .groupBy(
            landing_path("prefix", "target_date").alias("file_path"), "target_date"
        )
        .agg(latest_response.alias("latest"))
        .select("file_path", "target_date", "latest.*")
    )
