"""A run log that tracks each step of the load from the moment it starts.

The run log is a table of JSON files. Each step attempt writes one file when it starts and one when it ends, so a
killed step shows as executing until the next run marks it as failed. Writing a file does not trigger a Spark job.
"""

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schemas import EXECUTING, FAILED, SKIPPED
from skyledger.session import local_now
from skyledger.sources.warehouse import Warehouse

_START, _END = "-start.json", "-end.json"

# Number of runs whose row counts are retained in a job's checkpoint, in case one of them is retried.
_MAX_TRACKED_RUNS = 1000


@dataclass(frozen=True)
class Outcome:
    """The final state, row counts and error message of a step."""

    run_state: str
    rows_in: int | None = None
    rows_out: int | None = None
    error_message: str | None = None


def add_run_counts(
    progress: dict, run_time: datetime, rows_in: int, rows_out: int
) -> None:
    """Add a batch's counts to the run totals in ``progress``. They are committed with the rows, so survive a crash."""
    previous_counts = get_run_counts(progress, run_time) or (0, 0)
    runs = progress.get("runs", {}) | {
        run_time.isoformat(): [
            previous_counts[0] + rows_in,
            previous_counts[1] + rows_out,
        ]
    }
    progress["runs"] = dict(list(runs.items())[-_MAX_TRACKED_RUNS:])


def get_run_counts(progress: dict, run_time: datetime) -> list[int] | None:
    """Return a recent run's input and output row counts across all attempts, or None if it committed nothing."""
    return progress.get("runs", {}).get(run_time.isoformat())


def get_latest_attempts(history: DataFrame) -> DataFrame:
    """Return the latest attempt of each step in each run, with ``scheduled_time`` renamed to ``run_time``."""
    latest_run_id = F.max("run_id").over(
        Window.partitionBy("scheduled_time", "task_name")
    )
    attempts = history.withColumn("is_last", F.col("run_id") == latest_run_id).filter(
        "is_last"
    )
    return attempts.drop("is_last").withColumnRenamed("scheduled_time", "run_time")


def get_final_outcomes(history: DataFrame) -> DataFrame:
    """Return the state and row counts of each attempt from :func:`get_latest_attempts`."""
    return get_latest_attempts(history).select(
        "run_time", "task_name", "run_state", "rows_in", "rows_out"
    )


class RunLog:
    """Writes the attempts of one scheduled run to the warehouse's run log. Runs must not overlap."""

    def __init__(self, warehouse: Warehouse, run_time: datetime):
        self._table = warehouse.run_log
        self._table.register()
        run_name = f"{warehouse.name} {run_time.isoformat()}"
        self._run = {
            "graph_run_id": int.from_bytes(
                hashlib.sha256(run_name.encode()).digest()[:7]
            ),
            "database_name": warehouse.name,
            "scheduled_time": run_time.isoformat(),
        }

    def close_killed_steps(self) -> None:
        """Mark steps that started but never ended as failed."""
        file_names = self._table.files()
        for name in file_names:
            if name.endswith(_START) and name.replace(_START, _END) not in file_names:
                outcome = Outcome(
                    FAILED, error_message="The step was stopped before it ended."
                )
                self._end(json.loads(self._table.folder.read_text(name)), outcome)

    def run(self, task_name: str, step: Callable[[], Outcome]) -> Outcome:
        """Log a step's start, run it and log its outcome. Exceptions are logged and re-raised."""
        attempt = self._attempt(task_name) | {
            "run_state": EXECUTING,
            "started_at": self._now(),
        }
        self._write(attempt, _START)
        try:
            outcome = step()
        except Exception as error:
            self._end(
                attempt,
                Outcome(FAILED, error_message=f"{type(error).__name__}: {error}"),
            )
            raise
        self._end(attempt, outcome)
        return outcome

    def skip(self, task_name: str) -> Outcome:
        """Log a step as skipped because it had nothing to process."""
        outcome = Outcome(SKIPPED, 0, 0)
        self._write(self._attempt(task_name) | vars(outcome), _END)
        return outcome

    def _attempt(self, task_name: str) -> dict:
        existing_ids = (
            int(name.partition("-")[0])
            for name in self._table.files()
            if name.endswith((_START, _END))
        )
        return self._run | {
            "run_id": max(existing_ids, default=0) + 1,
            "task_name": task_name,
        }

    def _end(self, attempt: dict, outcome: Outcome) -> None:
        self._write(
            attempt
            | vars(outcome)
            | {"ended_at": max(self._now(), attempt["started_at"])},
            _END,
        )

    def _write(self, entry: dict, suffix: str) -> None:
        self._table.folder.write_text(
            f"{entry['run_id']:08d}{suffix}", json.dumps(entry)
        )
        self._table.spark.catalog.refreshTable(self._table.name)

    def _now(self) -> str:
        return local_now(self._table.spark).isoformat()
