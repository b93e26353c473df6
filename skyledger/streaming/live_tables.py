"""Small tables maintained incrementally by streaming queries.

No query uses a watermark: documents are re-sent and backfilled months later and must still be processed.
Results are therefore independent of arrival order and batching. State is stored in partitioned tables,
and each micro-batch reads and writes only the affected partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.predicates import present
from skyledger.operators.flatten import flatten
from skyledger.operators.merge import max_per_key, matched_rows, upsert_by_key
from skyledger.operators.overview import (
    combine_totals,
    aggregate_by_condition,
    compute_overview_metrics,
)
from skyledger.operators.responses import is_success
from skyledger.schemas import DATE, DOUBLE, INT, LOCATION, LONG, TEXT, TIME, columns
from skyledger.session import run_concurrently
from skyledger.sources.publishing import publishing
from skyledger.sources.scratch import materialize, materialize_and_measure
from skyledger.sources.table import Table
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import StreamSettings

# Number of location hash buckets: for the latest readings table, and within each day partition.
_LOCATION_BUCKETS = 32
_BUCKETS_PER_DAY = 4

_COUNTRY_OVERVIEW = columns(
    country=TEXT,
    row_count=LONG,
    min_date=DATE,
    max_date=DATE,
    last_updated=TIME,
    avg_temp=DOUBLE,
    avg_humidity=DOUBLE,
    avg_uv=DOUBLE,
    top_condition=TEXT,
)
_LATEST_READING = columns(
    lat=DOUBLE,
    lon=DOUBLE,
    hour=TIME,
    load_ts=TIME,
    hourly_temp=DOUBLE,
    hourly_humidity=INT,
    condition=TEXT,
    city=TEXT,
)
_FIRST_WRITE = columns(
    lat=DOUBLE,
    lon=DOUBLE,
    hour=TIME,
    load_ts=TIME,
    hourly_temp=DOUBLE,
    day=DATE,
    bucket=INT,
)
_DAY_TEMPERATURES = columns(
    lat=DOUBLE,
    lon=DOUBLE,
    day=DATE,
    readings=LONG,
    min_temp=DOUBLE,
    avg_temp=DOUBLE,
    max_temp=DOUBLE,
    bucket=INT,
)
_ERROR_RATE = columns(
    window_start=TIME,
    window_end=TIME,
    attempts=LONG,
    failures=LONG,
    throttled=LONG,
    failure_rate=DOUBLE,
)


def country_overview_table(warehouse: Warehouse) -> Table:
    """Return the table of dashboard overview metrics per country."""
    return warehouse.table("live.country_overview", _COUNTRY_OVERVIEW)


def latest_readings_table(warehouse: Warehouse) -> Table:
    """Return the table holding the latest reading per location."""
    return warehouse.table(
        "live.latest_readings",
        columns(_LATEST_READING, bucket=INT),
        partition_by=["bucket"],
    )


def day_temperatures_table(warehouse: Warehouse) -> Table:
    """Return the table of temperature statistics per location and day."""
    return warehouse.table(
        "live.day_temperatures", _DAY_TEMPERATURES, partition_by=["day", "bucket"]
    )


def error_rates_table(warehouse: Warehouse) -> Table:
    """Return the table of API failure rates per sliding window."""
    return warehouse.table(
        "live.api_error_rates", columns(_ERROR_RATE, day=DATE), partition_by=["day"]
    )


def stream_country_overview(
    warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Keep the per-country overview metrics in sync with silver across both merges and repairs.

    The state table holds one row of totals per date, country and condition. New files are added to their dates'
    totals incrementally, and rewritten date partitions are recomputed in full.
    """
    keys = ["date", "country"]
    overview_table = country_overview_table(warehouse)
    silver = warehouse.silver
    state_table = warehouse.table(
        "live.country_totals", aggregate_by_condition(silver.read([]), keys).schema
    )

    def process_batch(batch_df: DataFrame) -> None:
        with publishing(overview_table) as batch:
            backlog = batch.catch_up(silver, "counted_files")
            if backlog.present == backlog.read:
                return
            retained_df = state_table.read().filter(
                ~silver.partition_of_row().isin(backlog.rewritten)
            )
            delta_df = aggregate_by_condition(
                backlog.rows(backlog.unread_or_rewritten, batch_df).filter(
                    present("date")
                ),
                keys,
            )
            totals_df = materialize(
                combine_totals(retained_df.unionByName(delta_df), keys), "totals"
            )
            metrics_df = compute_overview_metrics(
                combine_totals(totals_df, ["country"]), ["country"]
            )
            batch.replace(state_table, totals_df)
            batch.replace(
                overview_table,
                metrics_df.withColumnsRenamed(
                    {"first_date": "min_date", "last_date": "max_date"}
                ),
            )

    return settings.start(silver.stream(), process_batch)


def stream_latest_readings(
    warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the latest reading per location from bronze. Late data never overwrites a newer reading."""
    latest_table = latest_readings_table(warehouse)
    order_by = [name for name in _LATEST_READING.names if name not in LOCATION]

    def process_batch(batch_df: DataFrame) -> None:
        readings_df = flatten(
            batch_df,
            [name for name in _LATEST_READING.names if name != "load_ts"],
            keep=["load_ts"],
        )
        updates_df = max_per_key(
            readings_df.filter(present(*LOCATION, "hour")), LOCATION, order_by
        )
        with publishing(latest_table) as batch:
            updates_df, affected_partitions = _materialize_and_find_partitions(
                latest_table,
                updates_df.withColumn("bucket", _location_bucket(_LOCATION_BUCKETS)),
            )
            combined_df = latest_table.read(affected_partitions).unionByName(updates_df)
            batch.replace_partitions(
                latest_table, max_per_key(combined_df, [*LOCATION, "bucket"], order_by)
            )

    return settings.start(warehouse.bronze.stream(), process_batch)


def stream_day_temperatures(
    warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Maintain temperature statistics per location and day, deduplicating re-sent hours by earliest load.

    A reading is stored only if it precedes every stored reading for its location and hour, so redelivered
    data changes no files. Only location-days with newly stored readings are recomputed.
    """
    daily_table = day_temperatures_table(warehouse)
    daily_keys = [*LOCATION, "day"]
    state_table = warehouse.table(
        "live.first_writes", _FIRST_WRITE, partition_by=daily_table.partition_by
    )

    def process_batch(batch_df: DataFrame) -> None:
        hourly_df = flatten(
            batch_df, [*LOCATION, "hour", "hourly_temp"], keep=["load_ts"]
        )
        derived_columns = {
            "day": F.col("hour").cast("date"),
            "bucket": _location_bucket(_BUCKETS_PER_DAY),
            "is_new": F.lit(True),
        }
        readings_df = hourly_df.filter(present(*hourly_df.columns)).withColumns(
            derived_columns
        )
        with publishing(daily_table) as batch:
            deduped_df, affected_partitions = _materialize_and_find_partitions(
                daily_table, _deduplicate_readings(readings_df)
            )
            if affected_partitions:
                existing_df = matched_rows(
                    state_table.read(affected_partitions), deduped_df, daily_keys
                ).withColumn("is_new", F.lit(False))
                deduped_df = materialize(
                    _deduplicate_readings(deduped_df.unionByName(existing_df)),
                    "first-writes",
                )
            updates_df, changed_partitions = _materialize_and_find_partitions(
                daily_table, _summarize_days(deduped_df).filter("is_new").drop("is_new")
            )
            stats_df = (
                upsert_by_key(
                    daily_table.read(changed_partitions), updates_df, daily_keys
                )
                if changed_partitions
                else updates_df
            )
            run_concurrently(
                warehouse.spark,
                lambda: batch.append(state_table, deduped_df.filter("is_new")),
                lambda: batch.replace_partitions(daily_table, stats_df),
            )

    return settings.start(warehouse.bronze.stream(), process_batch)


def stream_error_rates(
    warehouse: Warehouse,
    settings: StreamSettings,
    period: str = "15 minutes",
    slide: str = "5 minutes",
) -> StreamingQuery:
    """Maintain sliding-window failure rates from the response log, counting each response once.

    Processed response IDs are stored in a table partitioned by fetch date and committed together with the counts.
    """
    rates_table = error_rates_table(warehouse)
    count_columns = ("attempts", "failures", "throttled")
    state_table = warehouse.table(
        "live.counted_responses",
        columns(response_id=LONG, day=DATE),
        partition_by=["day"],
    )

    def process_batch(batch_df: DataFrame) -> None:
        attempts_df = batch_df.selectExpr(
            "response_id", "fetched_at", "http_status", "date(fetched_at) AS day"
        )
        with publishing(rates_table) as batch:
            attempts_df, state_partitions = _materialize_and_find_partitions(
                state_table, attempts_df.distinct()
            )
            new_attempts_df = attempts_df.join(
                state_table.read(state_partitions), "response_id", "left_anti"
            )
            delta_df, affected_partitions = _materialize_and_find_partitions(
                rates_table, _count_by_period(new_attempts_df, period, slide)
            )
            totals_df = (
                delta_df.unionByName(
                    rates_table.read(affected_partitions).drop("failure_rate")
                )
                .groupBy("window_start", "window_end", "day")
                .agg(*(F.sum(name).alias(name) for name in count_columns))
            )
            batch.append(state_table, new_attempts_df)
            batch.replace_partitions(
                rates_table,
                totals_df.withColumn(
                    "failure_rate", F.col("failures") / F.col("attempts")
                ),
            )

    return settings.start(warehouse.response_log.stream(), process_batch)


def _location_bucket(num_buckets: int) -> Column:
    return F.pmod(F.hash(*LOCATION), F.lit(num_buckets))


def _materialize_and_find_partitions(
    table: Table, df: DataFrame
) -> tuple[DataFrame, set[str]]:
    """Materialize ``df`` and return it with the existing partitions of ``table`` that its rows belong to."""
    df, metrics = materialize_and_measure(
        df, "updates", partitions=F.collect_set(table.partition_of_row())
    )
    return df, table.partitions().intersection(metrics["partitions"])


def _deduplicate_readings(readings_df: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("load_ts", "hourly_temp", "is_new"))
    keys = [*LOCATION, "hour", "day", "bucket"]
    return (
        readings_df.groupBy(*keys).agg(earliest.alias("first")).select(*keys, "first.*")
    )


def _summarize_days(deduped_df: DataFrame) -> DataFrame:
    return deduped_df.groupBy(*LOCATION, "day", "bucket").agg(
        F.count("*").alias("readings"),
        F.min("hourly_temp").alias("min_temp"),
        F.avg("hourly_temp").alias("avg_temp"),
        F.max("hourly_temp").alias("max_temp"),
        F.bool_or("is_new").alias("is_new"),
    )


def _count_by_period(attempts_df: DataFrame, period: str, slide: str) -> DataFrame:
    counts_df = attempts_df.groupBy(F.window("fetched_at", period, slide)).agg(
        F.count("*").alias("attempts"),
        F.count_if(~is_success()).alias("failures"),
        F.count_if(F.col("http_status") == 429).alias("throttled"),
    )
    window_exprs = (
        "window.start AS window_start",
        "window.end AS window_end",
        "date(window.start) AS day",
    )
    return counts_df.selectExpr(*window_exprs, "*").drop("window")
