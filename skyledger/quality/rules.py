"""Key and value validation rules for silver rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.functions.predicates import present
from skyledger.operators.joins import lookup
from skyledger.operators.repeats import find_duplicate_readings
from skyledger.schemas import (
    HOUR_KEY,
    HUMIDITY_RANGE,
    LOCATION,
    LOCATION_DAY,
    READING_KEY,
    SILVER,
    TEMP_RANGE,
    TEXT,
    columns,
)
from skyledger.sources.table import Table
from skyledger.sources.warehouse import Warehouse


def violations_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table for rows that fail validation."""
    return warehouse.table(
        "quarantine.rule_violations", columns(SILVER, rules=ArrayType(TEXT))
    )


def find_violating_rows(silver: DataFrame) -> DataFrame:
    """Return rows that violate at least one rule, with the violated rule names in ``rules``."""
    violated_rules = F.concat_ws(
        ",",
        *(
            F.when(is_violated, name)
            for name, is_violated in _build_violation_conditions().items()
        )
    )
    return (
        lookup(
            silver,
            find_duplicate_readings(silver),
            READING_KEY,
            "left",
            sift_by=LOCATION_DAY,
        )
        .filter(violated_rules != "")
        .select(*silver.columns, F.split(violated_rules, ",").alias("rules"))
    )


def check_rules(silver: DataFrame, quarantine: Table) -> DataFrame:
    """Overwrite ``quarantine`` with the violating rows, and count violations per date and rule."""
    quarantine.replace(find_violating_rows(silver))
    violations = quarantine.read().select("date", F.explode("rules").alias("rule"))
    return violations.groupBy("date", "rule").agg(F.count("*").alias("violations"))


def _build_violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition.

    Comparisons with null are never true, so null values violate only ``null_key`` and ``no_location``.
    """
    return {
        "null_key": ~present(*HOUR_KEY),
        "no_location": ~present(*LOCATION),
        "hour_off_date": F.col("hour").cast("date") != F.col("date"),
        "off_the_hour": (F.minute("hour") != 0)
        | (F.extract(F.lit("second"), "hour") != 0),
        "temp_range": ~F.col("hourly_temp").between(*TEMP_RANGE),
        "humidity_range": ~F.col("hourly_humidity").between(*HUMIDITY_RANGE),
        "repeated_key": present("copies"),
    }
