"""Audit readings as they move through the stage, bronze and silver layers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.date_sets import collect_dates, date_in_sql
from skyledger.functions.predicates import present
from skyledger.operators.documents import parse_documents
from skyledger.operators.flatten import flatten
from skyledger.operators.joins import lookup
from skyledger.operators.merge import matched_rows
from skyledger.schemas import HOUR_KEY, LOCATION, LOCATION_DAY, READING_KEY
from skyledger.sources.scratch import materialize, materialize_and_measure

_MEASUREMENT_COLUMNS = ("hourly_temp", "hourly_humidity", "condition")


def preview_merge_outcomes(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the hourly rows that a merge on date and hour would insert or drop, by source file and outcome.

    Dropped rows are classified as ``other_location`` (another location has the same merge key), ``repeat``
    (duplicate of a silver row) or ``correction`` (same reading key, different values).
    """
    compare_columns = [*READING_KEY, *_MEASUREMENT_COLUMNS]
    incoming, silver_on_dates = _materialize_raw_and_filter_silver(
        flatten(bronze, compare_columns, keep=["source_file"]), silver
    )
    matched_silver = materialize(
        matched_rows(silver_on_dates, incoming, LOCATION_DAY).select(*compare_columns),
        "same-days",
    )
    lookups_by_flag = {
        "same_hour": silver_on_dates.select(*HOUR_KEY),
        "same_place": matched_silver.select(*READING_KEY),
        "same_values": matched_silver,
    }
    for flag, existing in lookups_by_flag.items():
        incoming = lookup(
            incoming,
            existing.distinct().withColumn(flag, F.lit(True)),
            existing.columns,
            "left",
            nulls_match=True,
        )
    outcome = (
        F.when(F.col("same_values"), "repeat")
        .when(F.col("same_place"), "correction")
        .when(F.col("same_hour"), "other_location")
        .otherwise("inserted")
    )
    return incoming.groupBy("source_file", outcome.alias("outcome")).agg(
        F.count("*").alias("row_count")
    )


def build_revision_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each hourly reading across loads, with a validity interval per version."""
    key_columns = [*LOCATION, "hour"]
    value_columns = ["hourly_temp", "hourly_humidity"]
    load_window = Window.partitionBy(*key_columns).orderBy("load_ts")
    value_struct = F.struct(*value_columns)
    return (
        flatten(bronze, [*key_columns, *value_columns], keep=["load_ts"])
        .filter(present(*key_columns))
        .groupBy(*key_columns, "load_ts")
        .agg(*(F.max(name).alias(name) for name in value_columns))
        .withColumn(
            "unchanged", F.lag(value_struct).over(load_window).eqNullSafe(value_struct)
        )
        .filter(~F.col("unchanged"))
        .select(
            *key_columns,
            F.row_number().over(load_window).alias("version"),
            *value_columns,
            F.col("load_ts").alias("valid_from"),
            F.lead("load_ts").over(load_window).alias("valid_to"),
        )
    )


def reconcile_layers(
    files: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Count the rows in each layer and the readings missing from the next layer, per date.

    Only stage and bronze are grouped by reading key. Silver is by far the largest layer, so it is counted
    per date and joined only for the location-days present in stage or bronze.
    """
    staged = flatten(parse_documents(files.select("body")), READING_KEY).withColumn(
        "is_loaded", F.lit(False)
    )
    loaded = flatten(bronze, READING_KEY).withColumn("is_loaded", F.lit(True))
    raw, silver_on_dates = _materialize_raw_and_filter_silver(
        staged.union(loaded)
        .filter(present("date"))
        .groupBy(*READING_KEY)
        .agg(
            F.count_if(~F.col("is_loaded")).alias("stage_rows"),
            F.count_if("is_loaded").alias("bronze_rows"),
        ),
        silver,
    )
    merged_keys = matched_rows(silver_on_dates, raw, LOCATION_DAY).select(
        *READING_KEY, F.lit(True).alias("is_merged")
    )
    has_reading_key = present(*READING_KEY)
    in_bronze = F.col("bronze_rows") > 0
    raw_counts = lookup(
        raw, merged_keys.distinct(), READING_KEY, "left", sift_by=LOCATION_DAY
    ).withColumns(
        {
            "stage_not_in_bronze": (has_reading_key & ~in_bronze).cast("long"),
            "bronze_not_in_silver": (
                has_reading_key & in_bronze & F.isnull("is_merged")
            ).cast("long"),
        }
    )
    silver_counts = (
        silver.filter(present("date"))
        .groupBy("date")
        .agg(F.count("*").alias("silver_rows"))
    )
    count_columns = (
        "stage_rows",
        "bronze_rows",
        "silver_rows",
        "stage_not_in_bronze",
        "bronze_not_in_silver",
    )
    return (
        raw_counts.unionByName(silver_counts, allowMissingColumns=True)
        .groupBy("date")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns))
    )


def _materialize_raw_and_filter_silver(
    raw: DataFrame, silver: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``raw`` to avoid reparsing it, and filter silver to rows on the same dates with a non-null hour."""
    materialized, metrics = materialize_and_measure(
        raw, "raw-readings", dates=collect_dates()
    )
    return materialized, silver.filter(date_in_sql("date", metrics["dates"])).filter(
        present("hour")
    )
