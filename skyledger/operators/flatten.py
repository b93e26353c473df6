"""Flatten nested weather documents into typed hourly rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.casts import (
    read_date,
    read_number,
    read_time,
    read_whole_number,
)
from skyledger.operators.documents import pushdown_barrier, parse_payload
from skyledger.schemas import LINEAGE, READING_COLUMNS

UNREADABLE = "unreadable"

_LOCATION = "_location"
_DAY = "_day"
_HOUR = "_hour"


@dataclass(frozen=True)
class Field:
    """A column's source path within the location, forecast day or hour element, and its optional parser."""

    level: str
    path: str
    reader: Callable[[Column], Column] | None = None

    @cached_property
    def text(self) -> Column:
        """The raw string value of the leaf field."""
        return F.col(f"{self.level}.{self.path}")

    @cached_property
    def value(self) -> Column:
        """The typed value, or null if it is missing or cannot be parsed."""
        return self.reader(self.text) if self.reader else self.text


# Supported fields of the API document, keyed by output column name.
FIELDS = {
    "date": Field(_DAY, "date", read_date),
    "hour": Field(_HOUR, "time", read_time),
    "city": Field(_LOCATION, "name"),
    "country": Field(_LOCATION, "country"),
    "lat": Field(_LOCATION, "lat", read_number),
    "lon": Field(_LOCATION, "lon", read_number),
    "sunrise": Field(_DAY, "astro.sunrise"),
    "sunset": Field(_DAY, "astro.sunset"),
    "avg_daily_temp": Field(_DAY, "day.avgtemp_c", read_number),
    "avg_daily_humidity": Field(_DAY, "day.avghumidity", read_whole_number),
    "daily_uv": Field(_DAY, "day.uv", read_number),
    "condition": Field(_HOUR, "condition.text"),
    "hourly_temp": Field(_HOUR, "temp_c", read_number),
    "hourly_humidity": Field(_HOUR, "humidity", read_whole_number),
    "wind_kph": Field(_HOUR, "wind_kph", read_number),
    "precip_mm": Field(_HOUR, "precip_mm", read_number),
    "pressure_mb": Field(_HOUR, "pressure_mb", read_number),
    "cloud": Field(_HOUR, "cloud", read_whole_number),
    "moon_phase": Field(_DAY, "astro.moon_phase"),
}


def flatten(
    documents: DataFrame,
    columns: Sequence[str] = READING_COLUMNS,
    keep: Sequence[str] = (),
    with_unreadable: bool = False,
) -> DataFrame:
    """Explode each ``payload`` into one row per hour element of each forecast day, with the given ``columns``.

    Missing, null and unparseable values become null without dropping the row. Payloads and arrays with the wrong
    structure produce no rows. ``keep`` lists input columns to pass through. ``with_unreadable`` adds a struct of
    the raw strings that failed to parse, which is null for rows without parse failures.

    Each document is parsed once, into a struct of only the requested leaf fields as strings, and daily values
    are parsed once per day rather than per hour. There is no shuffle, so this also works on streaming DataFrames.
    """
    fields = {name: FIELDS[name] for name in columns}
    daily_cols = [
        field.value.alias(name)
        for name, field in fields.items()
        if field.level != _HOUR
    ]
    hourly_cols = [
        field.value.alias(name)
        for name, field in fields.items()
        if field.level == _HOUR
    ]
    unparsed_cols = (
        [_collect_unparsed_values(fields).alias(UNREADABLE)] if with_unreadable else []
    )
    return (
        documents.select(
            *keep,
            pushdown_barrier(
                parse_payload(documents, _build_document_schema(fields))
            ).alias("_document"),
        )
        .select(
            *keep,
            F.col("_document.location").alias(_LOCATION),
            F.explode("_document.forecast.forecastday").alias(_DAY),
        )
        .select("*", pushdown_barrier(F.struct(*daily_cols)).alias("_daily"))
        .select("*", F.explode(f"{_DAY}.hour").alias(_HOUR))
        .select("*", "_daily.*", *hourly_cols)
        .select(*columns, *keep, *unparsed_cols)
    )


def filter_known_fields(columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` that :func:`flatten` can populate."""
    return [name for name in columns if name in FIELDS]


def unreadable_values(flattened: DataFrame) -> DataFrame:
    """Count the hourly rows affected by parse failures, per file, load, column and raw value."""
    return (
        flattened.filter(F.col(UNREADABLE).isNotNull())
        .select(*LINEAGE, f"{UNREADABLE}.*")
        .unpivot(list(LINEAGE), None, "column_name", "raw_value")
        .filter(F.col("raw_value").isNotNull())
        .groupBy(*LINEAGE, "column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )


def _collect_unparsed_values(fields: dict[str, Field]) -> Column:
    parse_failures = {
        name: field.text.isNotNull() & F.col(name).isNull()
        for name, field in fields.items()
        if field.reader
    }
    raw_values = [
        F.when(has_failed, fields[name].text).alias(name)
        for name, has_failed in parse_failures.items()
    ]
    return F.when(reduce(or_, parse_failures.values()), F.struct(*raw_values))


def _build_document_schema(fields: dict[str, Field]) -> str:
    """Build the DDL schema of a document, pruned to the given fields."""

    def build_fields_ddl(level: str, *extra_fields: str) -> str:
        return ",".join(
            [
                *_build_struct_fields(
                    [field.path for field in fields.values() if field.level == level]
                ),
                *extra_fields,
            ]
        )

    day_ddl = build_fields_ddl(_DAY, f"hour:array<struct<{build_fields_ddl(_HOUR)}>>")
    return f"struct<location:struct<{build_fields_ddl(_LOCATION)}>,forecast:struct<forecastday:array<struct<{day_ddl}>>>>"


def _build_struct_fields(paths: list[str]) -> list[str]:
    """Build DDL struct fields from dotted paths, typing every leaf as a string."""
    child_paths: dict[str, list[str]] = {}
    for path in paths:
        head, *rest = path.split(".", 1)
        child_paths.setdefault(head, []).extend(rest)
    return [
        (
            f"{head}:struct<{','.join(_build_struct_fields(rest))}>"
            if rest
            else f"{head}:string"
        )
        for head, rest in child_paths.items()
    ]
