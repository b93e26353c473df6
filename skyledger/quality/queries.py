"""Data quality queries that run against the snapshot in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.quality import consistency, drift, inputs, loads, profile, rules
from skyledger.sources.snapshot import Snapshot


def merge_discard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the insert-only merge would insert or drop, by source file and reason."""
    snapshot = Snapshot(spark, data_dir)
    return loads.preview_merge_outcomes(snapshot.bronze, snapshot.silver)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each hourly reading across loads."""
    return loads.build_revision_history(Snapshot(spark, data_dir).bronze)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings missing from the next layer, per date."""
    snapshot = Snapshot(spark, data_dir)
    return loads.reconcile_layers(
        snapshot.stage_files, snapshot.bronze, snapshot.silver
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type in bronze, with the loads that contain it."""
    return drift.profile_json_paths(Snapshot(spark, data_dir).bronze)


def unreadable_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the unparseable bronze values that become null in silver, by column."""
    return inputs.summarize_unreadable_values(Snapshot(spark, data_dir).bronze)


def misfiled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that landed in the wrong date folder."""
    return inputs.find_misfiled_documents(Snapshot(spark, data_dir).stage_files)


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each silver column: null count, distinct count, min/max and maximum string length."""
    return profile.profile_columns(Snapshot(spark, data_dir).silver)


def silver_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine silver rows that fail validation, and count violations per date and rule."""
    snapshot = Snapshot(spark, data_dir)
    return rules.check_rules(
        snapshot.silver, rules.violations_table(snapshot.working_warehouse())
    )


def hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each location's hourly time series."""
    return consistency.hour_gaps(Snapshot(spark, data_dir).silver)


def daily_hourly_mismatch(
    spark: SparkSession, data_dir: str, limit: float = 1
) -> DataFrame:
    """Find complete days whose reported mean temperature is inconsistent with their hourly readings."""
    return consistency.find_daily_hourly_mismatches(
        Snapshot(spark, data_dir).silver, limit
    )


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a city name to its canonical spelling."""
    return consistency.map_city_spellings(Snapshot(spark, data_dir).silver)
