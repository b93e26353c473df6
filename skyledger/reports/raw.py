"""Previews of raw documents in the landing folder and the bronze layer."""

from datetime import date

from pyspark.sql import DataFrame

from skyledger.functions.json_text import (
    FORECAST_DAYS_PATH,
    array_length,
    extract_city,
    json_at,
)
from skyledger.operators.documents import (
    parse_documents,
    format_for_display,
    parse_payload,
)
from skyledger.schemas import LINEAGE
from skyledger.sources.landing import LandingFolder


def parse_landed_documents(files: DataFrame) -> DataFrame:
    """Parse landed files and return each document as a JSON string with its source, city and first date."""
    return format_for_display(parse_documents(files.select("file_path", "body")))


def read_documents_for_date(
    landing: LandingFolder, day: date, nested_dates: bool = True
) -> DataFrame:
    """Read the documents in the date folders for ``day``, under any prefix. No other file is collected or opened."""
    return parse_landed_documents(landing.with_bodies(landing.files(day, nested_dates)))


def bronze_preview(bronze: DataFrame) -> DataFrame:
    """Return the full location and forecast JSON of each bronze row, with lineage columns."""
    return bronze.withColumn("document", parse_payload(bronze)).select(
        json_at("document", "$.location").alias("location_json"),
        json_at("document", "$.forecast").alias("forecast_json"),
        *LINEAGE,
        extract_city("document").alias("city"),
        array_length("document", FORECAST_DAYS_PATH).alias("day_count"),
    )
