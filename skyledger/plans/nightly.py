"""The scheduled nightly load, plus the full-reload and end-to-end jobs built on it."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.plans.bronze import load_new_files
from skyledger.plans.extract import land_responses
from skyledger.plans.run_log import Outcome, RunLog, get_run_counts
from skyledger.plans.setup import truncate_warehouse
from skyledger.plans.silver import has_pending, merge_pending
from skyledger.reports.dashboard import daily_overview
from skyledger.schemas import BRONZE_TASK, HOUR_KEY, SILVER_TASK, SUCCEEDED
from skyledger.sources.landing import Landing, LandingFolder
from skyledger.sources.publishing import finish_publishing, read_progress
from skyledger.sources.table import Table
from skyledger.sources.warehouse import Warehouse


def run_nightly_load(
    landing: Landing,
    warehouse: Warehouse,
    run_time: datetime,
    keys: Sequence[str] = HOUR_KEY,
    *,
    reload_changed: bool = False,
    line_delimited: bool = False,
    strict: bool = False,
    on_start: Callable[[str], object] = lambda task_name: None,
) -> dict[str, Outcome]:
    """Load new files into bronze and, on success, merge the pending rows into silver.

    This is the scheduler entry point. It is safe to rerun after an interruption: each step resumes from its
    checkpoint, and killed steps are marked as failed. Outcomes cover all attempts with the same ``run_time``.
    ``on_start`` is called with each step's task name after its start is logged.
    """

    def read_run_counts(table: Table) -> list[int] | None:
        return get_run_counts(read_progress(table), run_time)

    def load_bronze() -> Outcome:
        on_start(BRONZE_TASK)
        load_new_files(
            landing,
            warehouse,
            run_time,
            reload_changed=reload_changed,
            line_delimited=line_delimited,
            strict=strict,
        )
        return Outcome(SUCCEEDED, *read_run_counts(warehouse.bronze) or (0, 0))

    def merge_silver() -> Outcome:
        on_start(SILVER_TASK)
        merge_pending(warehouse, run_time, keys, strict=strict)
        return Outcome(SUCCEEDED, *read_run_counts(warehouse.silver) or (0, 0))

    run_log = RunLog(warehouse, run_time)
    run_log.close_killed_steps()
    bronze_outcome = run_log.run(BRONZE_TASK, load_bronze)
    finish_publishing(warehouse.silver)
    should_merge = has_pending(warehouse) or read_run_counts(warehouse.silver)
    return {
        BRONZE_TASK: bronze_outcome,
        SILVER_TASK: (
            run_log.run(SILVER_TASK, merge_silver)
            if should_merge
            else run_log.skip(SILVER_TASK)
        ),
    }


def reset_and_reload(
    landing: Landing,
    warehouse: Warehouse,
    run_time: datetime,
    keys: Sequence[str] = HOUR_KEY,
) -> dict[str, Outcome]:
    """Truncate the warehouse, including its loaded-file checkpoints, and reload the entire landing zone."""
    truncate_warehouse(warehouse)
    return run_nightly_load(landing, warehouse, run_time, keys)


def run_all_stages(
    responses: DataFrame,
    configs: DataFrame,
    landing: LandingFolder,
    warehouse: Warehouse,
    run_time: datetime,
) -> DataFrame:
    """Land, load and merge API responses, then return the daily overview of the stored silver table."""
    land_responses(responses, configs, landing)
    run_nightly_load(landing, warehouse, run_time)
    return daily_overview(warehouse.silver.read())
