"""Reports on runs of the load tasks. They read a scheduler's history and the warehouse's run log alike."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    month_start,
    seconds_between,
    timestamp_ntz_literal,
)
from skyledger.operators.percentiles import exact_percentiles
from skyledger.schemas import BRONZE_TASK, FAILED, SILVER_TASK, SKIPPED, SUCCEEDED

_TASK_KEY = ("database_name", "task_name")


def get_recent_runs(runs: DataFrame, now: datetime, days: int = 7) -> DataFrame:
    """The runs scheduled within the last ``days``, newest first."""
    recent = F.col("scheduled_time").between(
        timestamp_ntz_literal(now - timedelta(days=days)), timestamp_ntz_literal(now)
    )
    return runs.filter(recent).orderBy(F.desc("scheduled_time"), F.desc("run_id"))


def compute_monthly_stats(runs: DataFrame) -> DataFrame:
    """Outcomes, rows written and the durations of successful runs, per database, task and month."""
    keys = [*_TASK_KEY, "month"]
    seconds = seconds_between("started_at", "ended_at")
    runs = runs.withColumns(
        {
            "month": month_start("scheduled_time"),
            "seconds": F.when(_state_is(SUCCEEDED) & (seconds >= 0), seconds),
        }
    )
    totals = runs.groupBy(*keys).agg(
        F.count("*").alias("runs"),
        *(
            F.count_if(_state_is(state)).alias(state.lower())
            for state in (SUCCEEDED, FAILED, SKIPPED)
        ),
        F.coalesce(
            F.sum(F.when(_state_is(SUCCEEDED), F.col("rows_out"))), F.lit(0)
        ).alias("rows_written"),
        F.max("seconds").alias("max_seconds"),
    )
    medians = exact_percentiles(runs, keys, "seconds", {"median_seconds": 50})
    return totals.join(medians, keys, "left").select(
        *totals.columns[:-1], "median_seconds", "max_seconds"
    )


def find_order_violations(runs: DataFrame) -> DataFrame:
    """The runs in which the silver step did not simply follow a successful bronze step."""
    is_bronze = F.col("task_name") == BRONZE_TASK
    is_silver = F.col("task_name") == SILVER_TASK
    is_loaded = is_bronze & _state_is(SUCCEEDED)
    has_bronze, has_silver, has_loaded = (
        F.bool_or(flag) for flag in (is_bronze, is_silver, is_loaded)
    )
    bronze_ended = F.min(F.when(is_loaded, F.col("ended_at")))
    silver_started = F.min(F.when(is_silver, F.col("started_at")))
    problem = (
        F.when(has_silver & ~has_bronze, "no_bronze_step")
        .when(has_silver & ~has_loaded, "bronze_not_succeeded")
        .when(has_loaded & ~has_silver, "no_silver_step")
        .when(silver_started < bronze_ended, "started_early")
    )
    return (
        runs.groupBy("graph_run_id")
        .agg(
            problem.alias("problem"),
            bronze_ended.alias("bronze_ended"),
            silver_started.alias("silver_started"),
        )
        .filter(F.col("problem").isNotNull())
    )


def find_outages(runs: DataFrame) -> DataFrame:
    """Streaks of failed runs per database and task, with the success that ended each.

    A streak is the set of failures that share their next success. That is looked for within each day
    first and then from day to day, so no task ever sorts a database's whole history.
    """
    day = [*_TASK_KEY, "day"]
    run = F.struct("scheduled_time", "run_id")
    failure = F.when(
        _state_is(FAILED), F.struct("scheduled_time", "run_id", "error_message")
    )
    later_that_day = Window.partitionBy(*day).orderBy(
        F.desc("scheduled_time"), F.desc("run_id")
    )
    pieces = (
        runs.filter(F.col("run_state").isin(SUCCEEDED, FAILED))
        .withColumn("day", F.col("scheduled_time").cast("date"))
        .withColumn(
            "next_success",
            F.min(F.when(_state_is(SUCCEEDED), run)).over(later_that_day),
        )
        .filter(_state_is(FAILED))
        .groupBy(*day, "next_success")
        .agg(
            F.min(failure).alias("first"),
            F.max("scheduled_time").alias("last"),
            F.count("*").alias("failed_runs"),
        )
    )
    later_days = (
        Window.partitionBy(*_TASK_KEY)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_successes = (
        runs.groupBy(*_TASK_KEY, F.col("scheduled_time").cast("date").alias("day"))
        .agg(F.min(F.when(_state_is(SUCCEEDED), run)).alias("first_success"))
        .select(*day, F.min("first_success").over(later_days).alias("later_success"))
    )
    return (
        pieces.join(later_successes, day)
        .groupBy(
            *_TASK_KEY, F.coalesce("next_success", "later_success").alias("recovery")
        )
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("failed_runs").alias("failed_runs"),
        )
        .selectExpr(
            *_TASK_KEY,
            "first.run_id AS first_run_id",
            "first.error_message AS first_error",
            "first.scheduled_time AS first_failed",
            "last AS last_failed",
            "failed_runs",
            "recovery.scheduled_time AS recovered_at",
        )
    )


def _state_is(state: str) -> Column:
    return F.col("run_state") == state
