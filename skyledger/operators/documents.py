"""Parse raw file contents into JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json_text import (
    variant_to_text,
    extract_city,
    extract_first_date,
    has_forecast,
    is_object,
    parse_strict,
)
from skyledger.schemas import VARIANT

MALFORMED = "malformed"
EMPTY_ARRAY = "empty_array"


def unpack_files(files: DataFrame) -> DataFrame:
    """Parse each ``body`` into one row per document, with ``doc_index`` and ``payload`` columns.

    A top-level array yields one document per element; any other JSON value is a single document. A file without
    documents yields one row with a ``reason`` and its ``body``; both are null in all other rows.
    """
    passthrough_cols = [name for name in files.columns if name != "body"]
    is_array = F.col("body").rlike(r"\A[ \t\r\n]*\[")
    documents = F.when(is_array, parse_strict("text", "array<variant>")).otherwise(
        F.array(parse_strict("text"))
    )
    reason = F.when(F.array_size("documents") == 0, EMPTY_ARRAY).when(
        F.col("payload").isNull(), MALFORMED
    )
    return (
        files.withColumn("text", F.try_validate_utf8("body"))
        .select("*", pushdown_barrier(documents).alias("documents"))
        .select("*", F.posexplode_outer("documents").alias("doc_index", "payload"))
        .select(
            *passthrough_cols,
            "doc_index",
            "payload",
            reason.alias("reason"),
            F.when(F.col("payload").isNull(), F.make_valid_utf8("body")).alias("body"),
        )
    )


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse the documents in ``files``, skipping files that contain none."""
    return filter_documents(unpack_files(files))


def filter_documents(unpacked: DataFrame) -> DataFrame:
    """Filter the output of :func:`unpack_files` to successfully parsed documents."""
    return unpacked.filter(F.col("reason").isNull()).drop("reason", "body")


def filter_skipped_files(unpacked: DataFrame) -> DataFrame:
    """Filter the output of :func:`unpack_files` to files without documents."""
    return unpacked.filter(F.col("reason").isNotNull()).drop("doc_index", "payload")


def json_lines_to_array(files: DataFrame) -> DataFrame:
    """Rewrite line-delimited JSON bodies as top-level arrays, so that each line becomes a document."""
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"\S"))
    return files.withColumn(
        "body", F.concat(F.lit("["), F.array_join(lines, ",\n"), F.lit("]"))
    )


def document_validation_error(payload: Column | str = "payload") -> Column:
    """Return the reason a parsed value is not a valid weather document, or null if it is valid."""
    return (
        F.when(~is_object(payload), "not_object")
        .when(~is_object(payload, "$.location"), "no_location")
        .when(~has_forecast(payload), "no_forecast")
    )


def parse_payload(df: DataFrame, schema: str = "variant") -> Column:
    """Parse the ``payload`` column (variant or JSON string) as ``schema``. Values that do not match become null."""
    if df.schema["payload"].dataType != VARIANT:
        return parse_strict("payload", schema)
    return (
        F.col("payload")
        if schema == "variant"
        else F.try_variant_get("payload", "$", schema)
    )


def format_for_display(df: DataFrame) -> DataFrame:
    """Render ``payload`` as a JSON string and extract its ``city`` and ``first_date``."""
    payload_json = (
        variant_to_text("payload")
        if df.schema["payload"].dataType == VARIANT
        else F.col("payload")
    )
    return (
        df.withColumn("document", parse_payload(df))
        .withColumns(
            {
                "payload": payload_json,
                "city": extract_city("document"),
                "first_date": extract_first_date("document"),
            }
        )
        .drop("document")
    )


def pushdown_barrier(expr: Column) -> Column:
    """Prevent Catalyst from duplicating an expensive expression during predicate pushdown.

    Filters on a generator's output cannot be pushed below it, so a single-element explode acts as a barrier.
    """
    return F.explode(F.array(expr))
