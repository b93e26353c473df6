"""Profile the JSON paths in bronze to detect schema drift: added fields, removed fields and type changes."""

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json_text import variant_to_text
from skyledger.schemas import VARIANT

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

_PATH_COUNT_COLUMNS = "path string, json_type string, load_ts timestamp_ntz, occurrences bigint, documents bigint"


def profile_json_paths(bronze: DataFrame) -> DataFrame:
    """Return the occurrence count, document count, and first and last load for each path and JSON type.

    Paths look like ``$.forecast.forecastday[].date``. Spark has no built-in function to traverse arbitrarily
    nested JSON, so tasks do it in Python and emit counts per batch instead of one row per value.
    """
    payload_text = (
        variant_to_text("payload")
        if bronze.schema["payload"].dataType == VARIANT
        else F.col("payload")
    )
    return (
        bronze.select(payload_text.alias("payload"), "load_ts")
        .mapInArrow(_count_paths, _PATH_COUNT_COLUMNS)
        .groupBy("path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("documents").alias("documents"),
            F.min("load_ts").alias("first_load"),
            F.max("load_ts").alias("last_load"),
        )
    )


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        occurrence_counts, document_counts = Counter(), Counter()
        for row in batch.drop_null().to_pylist():
            for (path, value_type), count in Counter(
                _iter_json_paths(row["payload"])
            ).items():
                occurrence_counts[path, value_type, row["load_ts"]] += count
                document_counts[path, value_type, row["load_ts"]] += 1
        records = [
            {
                "path": path.encode(errors="replace").decode(),
                "json_type": _JSON_TYPES[value_type],
                "load_ts": load_ts,
                "occurrences": count,
                "documents": document_counts[path, value_type, load_ts],
            }
            for (path, value_type, load_ts), count in occurrence_counts.items()
        ]
        if records:
            yield pa.RecordBatch.from_pylist(records)


def _build_json_object(members: list[tuple]) -> dict:
    if len(json_object := dict(members)) < len(members):
        raise ValueError("a key occurs twice")
    return json_object


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON")


def _iter_json_paths(text: str) -> Iterator[tuple[str, type]]:
    """Yield the path and type of every value, including containers and the root. Malformed JSON yields nothing."""
    try:
        stack = [
            (
                "$",
                json.loads(
                    text,
                    parse_int=float,
                    parse_constant=_reject_json_constant,
                    object_pairs_hook=_build_json_object,
                ),
            )
        ]
    except (ValueError, RecursionError):
        return
    while stack:
        path, value = stack.pop()
        yield path, type(value)
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
