"""Entry points for the operational reports. Each reads the snapshot in ``data_dir``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.monitoring import arrivals, extracts, tasks
from skyledger.operators.date_ranges import DateRange
from skyledger.sources.snapshot import DEFAULT_RUN_TIME, Snapshot

_BACKFILL_DATES = DateRange(date(2025, 12, 15), date(2025, 12, 31))


def backfill_plan(
    spark: SparkSession, data_dir: str, dates: DateRange = _BACKFILL_DATES
) -> DataFrame:
    """Return the scheduled extracts that were never delivered."""
    snapshot = Snapshot(spark, data_dir)
    return extracts.find_missing_extracts(
        snapshot.extract_configs,
        snapshot.stage_files,
        snapshot.bronze,
        snapshot.api_responses,
        dates,
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing prefixes where multiple extracts overwrite each other's files."""
    return extracts.find_shared_prefixes(Snapshot(spark, data_dir).extract_configs)


def api_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success, retry, timeout and latency metrics for the extract API calls per date."""
    return extracts.compute_api_availability(Snapshot(spark, data_dir).api_responses)


def task_history_recent(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the load task runs from the last seven days, newest first."""
    return tasks.get_recent_runs(Snapshot(spark, data_dir).task_runs, now)


def task_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load task outcomes, durations and row counts per database and month."""
    return tasks.compute_monthly_stats(Snapshot(spark, data_dir).task_runs)


def task_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that violate the task order: the silver step must follow a successful bronze step."""
    return tasks.find_order_violations(Snapshot(spark, data_dir).task_runs)


def task_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of failed load runs and their recovery times."""
    return tasks.find_outages(Snapshot(spark, data_dir).task_runs)


def load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per date, how long each location's data took to reach silver."""
    return arrivals.compute_load_delay(Snapshot(spark, data_dir).silver)


def stale_locations(
    spark: SparkSession, data_dir: str, max_days_behind: int = 1
) -> DataFrame:
    """Return the locations whose data stopped arriving."""
    return arrivals.find_stale_locations(
        Snapshot(spark, data_dir).silver, max_days_behind
    )
