"""Extract data from the API into the landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.date_sets import Dates, collect_dates, date_in_sql
from skyledger.operators.date_ranges import DateRange
from skyledger.operators.responses import OK, select_files_to_land, with_verdict
from skyledger.operators.schedule import get_due_extracts, extracts_without_file
from skyledger.plans.bronze import get_loaded_files
from skyledger.session import ensure_parallelism
from skyledger.sources.api import HistoryApi, RecordedApi
from skyledger.sources.landing import LandingFolder
from skyledger.sources.publishing import publishing
from skyledger.sources.scratch import materialize
from skyledger.sources.table import Table
from skyledger.sources.warehouse import Warehouse


def land_responses(
    responses_df: DataFrame,
    configs_df: DataFrame,
    landing: LandingFolder,
    target_dates: Dates | None = None,
) -> DataFrame:
    """Validate responses and write one raw JSON file per prefix and date. Covers all dates by default.

    File names are derived from the prefix and date, so reruns are idempotent and overwrite the same files.
    Returns the ``file_path``, ``target_date``, ``response_id`` and ``location`` of each landed file.
    """
    if target_dates is not None:
        responses_df = responses_df.filter(date_in_sql("target_date", target_dates))
    return landing.write(
        select_files_to_land(ensure_parallelism(responses_df), configs_df)
    )


def land_and_report(
    responses_df: DataFrame, configs_df: DataFrame, landing: LandingFolder
) -> DataFrame:
    """Write responses to an existing landing folder and report whether each file was kept, replaced or added."""
    existing_df = landing.files().select("file_path", F.lit(True).alias("existed"))
    landed_df = land_responses(responses_df, configs_df, landing).select(
        "file_path", "response_id"
    )
    action = (
        F.when(F.col("response_id").isNull(), "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("added")
    )
    return existing_df.join(landed_df, "file_path", "full").select(
        "file_path", action.alias("action"), "response_id"
    )


def fetch_due(
    api: HistoryApi | RecordedApi,
    configs_df: DataFrame,
    landing: LandingFolder,
    warehouse: Warehouse,
    date_range: DateRange,
    *,
    refetch: bool = False,
) -> DataFrame:
    """Call the API for each extract that is due in ``date_range`` and has no file yet, and land the responses.

    Use a single date for the daily extract or a longer range for a backfill. Reruns request only missing
    files unless ``refetch`` is set. Every attempt is appended to the warehouse's response log.
    Returns one row per request, with its ``attempts``, its ``last_status`` and whether its file ``landed``.
    """
    requests_df = get_due_extracts(configs_df, date_range)
    if not refetch:
        loaded_files_df = get_loaded_files(
            warehouse, requests_df.agg(collect_dates("target_date")).first()[0]
        )
        requests_df = extracts_without_file(
            configs_df, date_range, landing.files(), loaded_files_df
        )
    with publishing(warehouse.response_log) as batch:
        append_result = batch.append(warehouse.response_log, api.fetch(requests_df))
    responses_df = warehouse.response_log.read(append_result["files"])

    landed_df = land_responses(responses_df, configs_df, landing).select(
        "file_path", F.lit(True).alias("landed")
    )
    request_keys = ["config_id", "target_date"]
    attempts_df = responses_df.groupBy(*request_keys).agg(
        F.count("*").alias("attempts"),
        F.max_by("http_status", "attempt").alias("last_status"),
    )
    report_df = (
        requests_df.join(attempts_df, request_keys)
        .join(landed_df, "file_path", "left")
        .fillna(False)
    )
    return report_df.select(*requests_df.columns, "attempts", "last_status", "landed")


def validate_responses(responses_df: DataFrame, quarantine_table: Table) -> DataFrame:
    """Validate each distinct response and write the failures to ``quarantine_table`` with their raw body.

    Valid bodies make up nearly all of the data volume, so they are dropped before the deduplication shuffle.
    """
    validated_df = materialize(
        with_verdict(ensure_parallelism(responses_df))
        .withColumn("body", F.when(F.col("verdict") != OK, F.col("body")))
        .distinct(),
        "verdicts",
    )
    quarantine_table.replace(validated_df.filter(F.col("verdict") != OK))
    return validated_df.select("response_id", "config_id", "target_date", "verdict")
