"""Strict JSON parsing, plus accessors and predicates for parsed documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FORECAST_DAYS_PATH = "$.forecast.forecastday"


def parse_strict_sql(column: str, schema: str = "variant") -> str:
    """Build the SQL expression for :func:`parse_strict`."""
    return _if_well_formed_sql(column, f"try_variant_get(pair, '$[0]', '{schema}')")


def parse_strict(column: str, schema: str = "variant") -> Column:
    """Parse a string column into ``schema``; null unless it contains exactly one well-formed JSON value."""
    return F.expr(parse_strict_sql(column, schema))


def to_variant_sql(column: str) -> str:
    """Build SQL to parse a string losslessly: malformed input is kept as binary, a type JSON never produces."""
    return f"coalesce({parse_strict_sql(column)}, cast(cast(`{column}` AS binary) AS variant))"


def variant_to_text(column: str) -> Column:
    """Serialize a variant to a string; the inverse of :func:`to_variant_sql`, up to formatting and key order."""
    is_raw = ~is_object(column) & (F.schema_of_variant(column) == "BINARY")
    return F.when(
        is_raw, F.try_variant_get(column, "$", "binary").cast("string")
    ).otherwise(F.to_json(column))


def is_well_formed(column: str) -> Column:
    """Return whether a string column contains exactly one standard JSON value with no duplicate object keys."""
    return F.expr(_if_well_formed_sql(column, "true")).isNotNull()


def _if_well_formed_sql(column: str, result_sql: str) -> str:
    """Build SQL that evaluates ``result_sql`` over ``pair``, a variant array whose first element is the parsed text.

    Spark's parser stops after the first value and ignores the rest, so it accepts a file with
    trailing garbage. The text is therefore parsed as ``[<text>, <hash of text>]``: the sentinel hash is
    the second element only if the text is exactly one value. The lambda ensures Spark parses only once.
    """
    sentinel = f"cast(xxhash64(`{column}`) AS string)"
    pair = f"try_parse_json(concat('[', `{column}`, ',', {sentinel}, ']'))"
    sentinel_matches = f"try_variant_get(pair, '$[1]', 'string') = {sentinel}"
    return f"transform(array({pair}), pair -> if({sentinel_matches}, {result_sql}, null))[0]"


def text_at(document: Column | str, path: str) -> Column:
    """Extract the value at ``path``: strings unquoted, other values as JSON text, null if missing or JSON null."""
    return F.try_variant_get(document, path, "string")


def json_at(document: Column | str, path: str) -> Column:
    """Extract the value at ``path`` as JSON text; null if missing or JSON null."""
    return F.nullif(
        F.to_json(F.try_variant_get(document, path, "variant")), F.lit("null")
    )


def is_object(document: Column | str, path: str = "$") -> Column:
    """Return whether the value at ``path`` is a JSON object."""
    return F.try_variant_get(document, path, "struct<>").isNotNull()


def array_length(document: Column | str, path: str = "$") -> Column:
    """Return the length of the array at ``path`` without copying its elements; null for non-array values."""
    return F.array_size(F.try_variant_get(document, path, "array<struct<>>"))


def has_forecast(document: Column | str) -> Column:
    """Return whether the document has a non-empty array of forecast days."""
    return F.coalesce(array_length(document, FORECAST_DAYS_PATH), F.lit(0)) > 0


def extract_city(document: Column | str) -> Column:
    """Extract the document's location name."""
    return text_at(document, "$.location.name")


def extract_first_date(document: Column | str) -> Column:
    """Extract the raw date string of the document's first forecast day."""
    return text_at(document, f"{FORECAST_DAYS_PATH}[0].date")
