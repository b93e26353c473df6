"""Warehouse table schemas and key columns shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

DATE = DateType()
TIME = TimestampNTZType()
TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
VARIANT = VariantType()


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of ``base`` if given."""
    base_fields = base.fields if base else []
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in types.items()),
        ]
    )


EXTRACT_CONFIGS = columns(
    config_id=LONG, location=TEXT, prefix=TEXT, start_date=DATE, end_date=DATE
)

API_RESPONSES = columns(
    response_id=LONG,
    request_id=LONG,
    config_id=LONG,
    target_date=DATE,
    attempt=INT,
    fetched_at=TIME,
    http_status=INT,
    elapsed_ms=INT,
    body=TEXT,
)

API_REPLIES = columns(
    reply_id=LONG,
    config_id=LONG,
    target_date=DATE,
    attempt=INT,
    http_status=INT,
    elapsed_ms=INT,
    body=TEXT,
)

STAGE_FILES = columns(file_path=TEXT, modified_at=TIME, body=TEXT)

BRONZE = columns(payload=VARIANT, source_file=TEXT, load_ts=TIME)

# Bronze as exported by other systems, with the payload as a JSON string.
BRONZE_TEXT = columns(payload=TEXT, source_file=TEXT, load_ts=TIME)

SILVER = columns(
    date=DATE,
    hour=TIME,
    city=TEXT,
    country=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    sunrise=TEXT,
    sunset=TEXT,
    avg_daily_temp=DOUBLE,
    avg_daily_humidity=INT,
    daily_uv=DOUBLE,
    condition=TEXT,
    hourly_temp=DOUBLE,
    hourly_humidity=INT,
    updated_at=TIME,
)

TASK_RUNS = columns(
    run_id=LONG,
    graph_run_id=LONG,
    database_name=TEXT,
    task_name=TEXT,
    run_state=TEXT,
    scheduled_time=TIME,
    started_at=TIME,
    ended_at=TIME,
    rows_out=LONG,
    error_message=TEXT,
)

DATE_FILTERS = columns(filter_id=LONG, start_date=DATE, end_date=DATE)

# The warehouse run log extends the TASK_RUNS schema, so monitoring reports can read either.
RUN_LOG = columns(TASK_RUNS, rows_in=LONG)
ARRIVALS = columns(file_path=TEXT, modified_at=TIME, stored_path=TEXT)
SEEN_FILES = columns(file_path=TEXT, seen_until=TIME, reason=TEXT, day=DATE)
QUARANTINED_FILES = columns(STAGE_FILES, reason=TEXT, load_ts=TIME)
QUARANTINED_RESPONSES = columns(API_RESPONSES, verdict=TEXT)
KEYLESS_ROWS = columns(SILVER, source_file=TEXT, load_ts=TIME)
UNREADABLE_VALUES = columns(
    source_file=TEXT, load_ts=TIME, column_name=TEXT, raw_value=TEXT, row_count=LONG
)

# Silver columns extracted from the payload.
READING_COLUMNS = tuple(name for name in SILVER.names if name != "updated_at")
LINEAGE = ("source_file", "load_ts")

LOCATION = ("lat", "lon")
CITY = ("country", "city")
LOCATION_DAY = ("lat", "lon", "date")
HOUR_KEY = ("date", "hour")
READING_KEY = ("lat", "lon", "date", "hour")

# Inclusive valid ranges for temperature (degrees Celsius) and humidity (percent).
TEMP_RANGE = (-90, 60)
HUMIDITY_RANGE = (0, 100)

# Nightly load task names and their possible states in the run log.
BRONZE_TASK = "load_stage_to_bronze"
SILVER_TASK = "load_bronze_to_silver"
EXECUTING = "EXECUTING"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
