"""Entry points that replay the snapshot in ``data_dir`` through a streaming query and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.documents import format_for_display
from skyledger.schemas import INT, TIME
from skyledger.sources.copying import copy_rows
from skyledger.sources.scratch import scratch_folder
from skyledger.sources.snapshot import Snapshot
from skyledger.streaming import live_tables, loads
from skyledger.streaming.replay import replay
from skyledger.streaming.runner import StreamSettings


def stream_stage_to_bronze(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Load files into an empty bronze table as they land, and return the table."""
    snapshot = Snapshot(spark, data_dir)
    settings = _new_stream_settings(spark)
    landing = snapshot.working_landing()
    warehouse = snapshot.working_warehouse()
    bronze = warehouse.bronze.widened(doc_index=INT)

    def write_and_queue_files(files_df: DataFrame) -> None:
        landing.write(files_df)
        loads.announce_new_files(landing, warehouse)

    start_query = partial(loads.stream_files_to_bronze, landing, warehouse, settings)
    replay(
        snapshot.stage_files, "modified_at", write_and_queue_files, start_query, waves
    )
    return format_for_display(bronze.read()).select(
        "source_file", "doc_index", "payload", "city", "first_date", "load_ts"
    )


def stream_bronze_to_silver(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Merge bronze into silver in load order, and return the inserted rows with their load timestamp."""
    snapshot = Snapshot(spark, data_dir)
    settings = _new_stream_settings(spark)
    warehouse = snapshot.working_warehouse(silver=True)
    silver = warehouse.silver.widened(load_ts=TIME)
    start_query = partial(loads.stream_bronze_to_silver, warehouse, settings)
    existing_files = silver.files()
    replay(snapshot.bronze, "load_ts", warehouse.bronze.append, start_query, waves)
    return silver.read(silver.files() - existing_files)


def stream_dashboard_kpis(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Update the per-country overview metrics as rows are appended to silver."""
    snapshot = Snapshot(spark, data_dir)
    settings = _new_stream_settings(spark)
    warehouse = snapshot.working_warehouse()
    start_query = partial(live_tables.stream_country_overview, warehouse, settings)
    replay(
        snapshot.silver,
        "updated_at",
        partial(copy_rows, warehouse.silver),
        start_query,
        waves,
    )
    return live_tables.country_overview_table(warehouse).read()


def stream_daily_summary(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Update daily temperature statistics per location directly from incoming bronze documents."""
    snapshot = Snapshot(spark, data_dir)
    settings = _new_stream_settings(spark)
    warehouse = snapshot.working_warehouse()
    start_query = partial(live_tables.stream_day_temperatures, warehouse, settings)
    replay(snapshot.bronze, "load_ts", warehouse.bronze.append, start_query, waves)
    return live_tables.day_temperatures_table(warehouse).read().drop("bucket")


def stream_latest_conditions(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Update the latest reading per location as documents arrive."""
    snapshot = Snapshot(spark, data_dir)
    settings = _new_stream_settings(spark)
    warehouse = snapshot.working_warehouse()
    start_query = partial(live_tables.stream_latest_readings, warehouse, settings)
    replay(snapshot.bronze, "load_ts", warehouse.bronze.append, start_query, waves)
    return live_tables.latest_readings_table(warehouse).read().drop("bucket")


def stream_api_error_rates(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Update API failure rates over 15-minute sliding windows."""
    snapshot = Snapshot(spark, data_dir)
    settings = _new_stream_settings(spark)
    warehouse = snapshot.working_warehouse()
    start_query = partial(live_tables.stream_error_rates, warehouse, settings)
    replay(
        snapshot.api_responses,
        "fetched_at",
        warehouse.response_log.append,
        start_query,
        waves,
    )
    return live_tables.error_rates_table(warehouse).read().drop("day")


def _new_stream_settings(spark: SparkSession) -> StreamSettings:
    return StreamSettings(scratch_folder(spark, "stream"))
