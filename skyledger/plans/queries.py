"""Batch job entry points. Each runs on a working copy of a snapshot and returns its stored output."""

from contextlib import suppress
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.casts import read_number
from skyledger.functions.clock import timestamp_ntz_literal
from skyledger.functions.json_text import FORECAST_DAYS_PATH, parse_strict, text_at
from skyledger.operators.date_ranges import ALL_DATES, DateRange
from skyledger.operators.documents import format_for_display
from skyledger.plans import (
    bronze,
    exports,
    extract,
    nightly,
    repairs,
    setup,
    silver,
    summary,
)
from skyledger.plans.dashboard import refresh_dashboard
from skyledger.plans.run_log import get_final_outcomes, get_latest_attempts
from skyledger.schemas import READING_KEY, SILVER_TASK, SUCCEEDED
from skyledger.sources.api import RecordedApi
from skyledger.sources.landing import LandedRows
from skyledger.sources.scratch import materialize
from skyledger.sources.snapshot import DEFAULT_RUN_TIME, Snapshot

_NIGHTS = tuple(datetime(2025, 12, day, 1) for day in range(21, 29))
_REPROCESSED_DATES = DateRange(date(2025, 12, 1), date(2025, 12, 14))
_BACKFILLED_DATES = DateRange(date(2025, 12, 15), date(2025, 12, 31))


class _SimulatedCrash(BaseException):
    """Simulates a killed process. No step catches it, so nothing further is logged."""


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the bronze and silver namespaces with their empty tables, and list the tables' columns."""
    snapshot = Snapshot(spark, data_dir)
    setup.check_silver_schema(snapshot.bronze)
    warehouse = snapshot.plainly_named_warehouse()
    setup.create_warehouse(warehouse)
    return materialize(setup.describe_catalog(warehouse), "columns")


def catalog_tables_current(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Import, load and merge into the catalog tables, and return the row counts visible to SQL after each phase."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.plainly_named_warehouse()
    setup.create_warehouse(warehouse)

    def count_rows(phase: str) -> DataFrame:
        return setup.count_catalog_rows(warehouse).select(
            F.lit(phase).alias("phase"), "*"
        )

    snapshot.copy_into(warehouse)
    imported_counts = count_rows("imported")
    bronze.load_new_files(LandedRows(snapshot.stage_files), warehouse, run_time)
    loaded_counts = count_rows("loaded")
    silver.merge_pending(warehouse, run_time)
    return imported_counts.union(loaded_counts).union(count_rows("merged"))


def api_backfill_fetch(
    spark: SparkSession, data_dir: str, dates: DateRange = _BACKFILLED_DATES
) -> DataFrame:
    """Backfill due extracts that have no landed file from recorded API responses, and report each call."""
    snapshot = Snapshot(spark, data_dir)
    landing, warehouse = snapshot.working_installation()
    return extract.fetch_due(
        RecordedApi(snapshot.api_replies),
        snapshot.extract_configs,
        landing,
        warehouse,
        dates,
    )


def validate_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for each API response, and quarantine the invalid ones."""
    snapshot = Snapshot(spark, data_dir)
    return extract.validate_responses(
        snapshot.api_responses, snapshot.working_warehouse().quarantined_responses
    )


def extract_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recorded responses to an empty landing folder, and return the files with their stored contents."""
    snapshot = Snapshot(spark, data_dir)
    landing = snapshot.working_landing()
    return landing.with_bodies(
        extract.land_responses(
            snapshot.api_responses, snapshot.extract_configs, landing
        )
    )


def landing_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land responses over existing files, and return each file's outcome and current first-day average temperature."""
    snapshot = Snapshot(spark, data_dir)
    landing = snapshot.working_landing(restore=True)
    report = extract.land_and_report(
        snapshot.api_responses, snapshot.extract_configs, landing
    )
    return (
        landing.with_bodies(report)
        .withColumn(
            "first_avg_temp",
            text_at(parse_strict("body"), f"{FORECAST_DAYS_PATH}[0].day.avgtemp_c"),
        )
        .withColumn("first_avg_temp", read_number(F.col("first_avg_temp")))
        .drop("body")
    )


def quarantine_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the landed files into accepted and rejected documents, and return the rejected ones."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_warehouse()
    accepted_table = warehouse.table(
        "bronze.accepted_documents", bronze.ACCEPTED_DOCUMENTS
    )
    rejected_table = warehouse.table("quarantine.documents", bronze.REJECTED_DOCUMENTS)
    bronze.validate_files(snapshot.stage_files, accepted_table, rejected_table)
    return rejected_table.read().drop("raw_text")


def stage_to_bronze(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load newly landed files into bronze, and return the full bronze table."""
    landing, warehouse = Snapshot(spark, data_dir).working_installation()
    bronze.load_new_files(landing, warehouse, run_time)
    return format_for_display(
        warehouse.bronze.read().select("source_file", "load_ts", "payload")
    )


def reload_changed_files(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load new files and files modified since their last load, and report what each file added."""
    snapshot = Snapshot(spark, data_dir)
    return bronze.reload_and_report(
        LandedRows(snapshot.stage_files),
        snapshot.working_warehouse(bronze=True),
        run_time,
    )


def bronze_to_silver(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Merge the pending documents into silver on date and hour, and return the full silver table."""
    warehouse = Snapshot(spark, data_dir).working_warehouse(bronze=True, silver=True)
    silver.merge_pending(warehouse, run_time)
    return warehouse.silver.read()


def merge_by_location(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Merge the pending documents on location, date and hour, and return the inserted rows."""
    warehouse = Snapshot(spark, data_dir).working_warehouse(bronze=True, silver=True)
    existing_files = warehouse.silver.files()
    silver.merge_pending(warehouse, run_time, READING_KEY)
    return warehouse.silver.read(warehouse.silver.files() - existing_files)


def strict_cast_gate(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Write the typed rows of loads with no cast failures, and return a validation result per load."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_warehouse()
    return silver.validate_load_types(
        snapshot.bronze, warehouse.silver, warehouse.unreadable_values, run_time
    )


def silver_rebuild(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Rebuild silver from the full bronze table, and return it."""
    warehouse = Snapshot(spark, data_dir).working_warehouse(bronze=True)
    silver.rebuild_silver(warehouse, run_time)
    return warehouse.silver.read()


def nightly_load(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run both steps of the nightly load once, and return the rows inserted into silver."""
    landing, warehouse = Snapshot(spark, data_dir).working_installation(silver=True)
    existing_files = warehouse.silver.files()
    nightly.run_nightly_load(landing, warehouse, run_time)
    return warehouse.silver.read(warehouse.silver.files() - existing_files)


def nightly_load_run_log(
    spark: SparkSession, data_dir: str, nights: tuple[datetime, ...] = _NIGHTS
) -> DataFrame:
    """Run the load for each run time in ``nights`` on the files landed by then, and return the run log."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_warehouse(silver=True)
    files = snapshot.stage_files
    for run_time in nights:
        landed_files = files.filter(
            F.col("modified_at") <= timestamp_ntz_literal(run_time)
        )
        nightly.run_nightly_load(LandedRows(landed_files), warehouse, run_time)
    return get_final_outcomes(warehouse.run_history())


def interrupted_run_history(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    restart_time: datetime = DEFAULT_RUN_TIME + timedelta(days=1),
) -> DataFrame:
    """Interrupt a nightly load as its merge starts, run the next load, and return the run history after each."""
    snapshot = Snapshot(spark, data_dir)
    landing = LandedRows(snapshot.stage_files)
    warehouse = snapshot.working_warehouse(bronze=True, silver=True)

    def crash_on_merge(task_name: str) -> None:
        if task_name == SILVER_TASK:
            raise _SimulatedCrash

    def read_history(phase: str) -> DataFrame:
        columns = (
            "run_time",
            "task_name",
            "run_state",
            "rows_out",
            "started_at",
            "ended_at",
        )
        attempts = get_latest_attempts(warehouse.run_history()).select(
            F.lit(phase).alias("moment"), *columns
        )
        return attempts.withColumn(
            "rows_out", F.when(F.col("run_state") == SUCCEEDED, F.col("rows_out"))
        )

    with suppress(_SimulatedCrash):
        nightly.run_nightly_load(landing, warehouse, run_time, on_start=crash_on_merge)
    history_after_crash = materialize(read_history("after_stop"), "history")
    nightly.run_nightly_load(landing, warehouse, restart_time)
    return history_after_crash.union(read_history("after_restart"))


def truncate_and_reload(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Truncate bronze and silver, reload every landed file, and return silver."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_warehouse(bronze=True, silver=True)
    nightly.reset_and_reload(LandedRows(snapshot.stage_files), warehouse, run_time)
    return warehouse.silver.read()


def api_to_dashboard(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Process the API responses end to end in an empty warehouse, and return the daily overview."""
    snapshot = Snapshot(spark, data_dir)
    landing = snapshot.working_landing()
    warehouse = snapshot.working_warehouse()
    return nightly.run_all_stages(
        snapshot.api_responses, snapshot.extract_configs, landing, warehouse, run_time
    )


def upsert_corrections(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Upsert the most recently loaded version of each bronze reading, and return the full silver table."""
    warehouse = Snapshot(spark, data_dir).working_warehouse(bronze=True, silver=True)
    repairs.upsert_pending(warehouse, run_time)
    return warehouse.silver.read()


def reprocess_date_range(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = _REPROCESSED_DATES,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Replace the location-days in ``dates`` with their latest bronze version, and return silver for that range."""
    warehouse = Snapshot(spark, data_dir).working_warehouse(bronze=True, silver=True)
    repairs.reprocess_dates(warehouse, dates, run_time)
    return warehouse.silver.read().filter(dates.contains())


def silver_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver, keeping the earliest write of each reading, and return the table."""
    warehouse = Snapshot(spark, data_dir).working_warehouse(silver=True)
    repairs.deduplicate(warehouse)
    return warehouse.silver.widened().read()


def silver_add_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add wind and precipitation columns to silver, backfill them from bronze, and return the table."""
    warehouse = Snapshot(spark, data_dir).working_warehouse(bronze=True, silver=True)
    repairs.add_fields(warehouse)
    return warehouse.silver.widened().read()


def daily_summary_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Summarize silver per city and date, merge bronze by location, refresh the summary and return it."""
    warehouse = Snapshot(spark, data_dir).working_warehouse(bronze=True, silver=True)
    summary.refresh_daily_summary(warehouse)
    silver.merge_pending(warehouse, run_time, READING_KEY)
    summary.refresh_daily_summary(warehouse)
    return summary.read_daily_summary(warehouse)


def stage_compaction(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compact the landed files into JSON Lines bundles by date, and return the documents read back from them."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_warehouse()
    exports.bundle_files(snapshot.stage_files, warehouse, run_time)
    return exports.read_bundles(warehouse)


def silver_to_documents(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Export silver as nested daily JSON documents, and return them."""
    snapshot = Snapshot(spark, data_dir)
    return exports.export_documents(
        snapshot.silver, snapshot.working_warehouse(), dates
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Publish all dashboard datasets for a date range, and return the headline metrics."""
    snapshot = Snapshot(spark, data_dir)
    return refresh_dashboard(snapshot.silver, snapshot.working_warehouse(), dates)[
        "headline"
    ]
