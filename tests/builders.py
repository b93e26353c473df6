"""Builders for small test inputs. All locations and readings are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources.landing import LandingFolder

DAY = date(2025, 3, 1)
NEXT_DAY = date(2025, 3, 2)
RUN_TIME = datetime(2025, 3, 3, 1)
NEXT_RUN_TIME = datetime(2025, 3, 4, 1)


def at_hour(hour: float, day: date = DAY) -> datetime:
    return datetime(day.year, day.month, day.day) + timedelta(hours=hour)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def document(
    day: date = DAY,
    hours: Iterable[int | None] = (0, 1),
    temp: object = 10.0,
    lat: float = 1.0,
) -> dict:
    """Build a weather document for one day. An hour of None produces an entry with a null time."""
    hourly_entries = [
        {
            "time": None if hour is None else f"{day} {hour:02}:00",
            "temp_c": temp,
            "humidity": 60,
            "condition": {"text": "Clear"},
            "wind_kph": 7.5,
        }
        for hour in hours
    ]
    forecast_day = {
        "date": str(day),
        "astro": {"sunrise": "06:05 AM", "sunset": "06:10 PM"},
        "day": {"avgtemp_c": 11.5, "avghumidity": 61, "uv": 3.0},
        "hour": hourly_entries,
    }
    location = {"name": "Aldby", "country": "Norland", "lat": lat, "lon": 2.0}
    return {"location": location, "forecast": {"forecastday": [forecast_day]}}


def reading(hour: float | None = 0, day: date | None = DAY, **changes: object) -> dict:
    """Build the silver row that corresponds to one hour of :func:`document`."""
    return {
        "date": day,
        "hour": None if hour is None else at_hour(hour, day or DAY),
        "city": "Aldby",
        "country": "Norland",
        "lat": 1.0,
        "lon": 2.0,
        "sunrise": "06:05 AM",
        "sunset": "06:10 PM",
        "avg_daily_temp": 11.5,
        "avg_daily_humidity": 61,
        "daily_uv": 3.0,
        "condition": "Clear",
        "hourly_temp": 10.0,
        "hourly_humidity": 60,
        "updated_at": RUN_TIME,
    } | changes


def make_silver_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.SILVER, rows)


def make_bronze_df(
    spark: SparkSession, *payloads: object, load_ts: datetime = RUN_TIME
) -> DataFrame:
    """Build a bronze DataFrame for a single load, with one source file per payload."""
    rows = [
        {
            "payload": to_json_text(payload),
            "source_file": f"{i}.json",
            "load_ts": load_ts,
        }
        for i, payload in enumerate(payloads)
    ]
    return make_df(spark, schemas.BRONZE_TEXT, rows)


def to_json_text(content: object) -> str | None:
    """Serialize content to JSON, passing strings and None through unchanged."""
    return (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )


def write_files(landing: LandingFolder, contents: dict[str, object]) -> None:
    """Write files directly to the landing folder, simulating an external producer."""
    for name, content in contents.items():
        path = Path(landing.root) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            content if isinstance(content, bytes) else to_json_text(content).encode()
        )


def read_files_recursively(root: str) -> dict[str, bytes]:
    """Return the contents of every file under ``root``, keyed by relative path."""
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("*")
        if path.is_file()
    }
