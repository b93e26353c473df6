"""Predict the weather condition from measurements, to impute hours where it is missing.

The model is a lookup table of the most frequent training label for each combination of binned humidity,
temperature and daylight. Combinations with too few examples fall back to a coarser one.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import minute_of_day, parse_minute_of_day
from skyledger.functions.predicates import present
from skyledger.functions.text import normalize_condition
from skyledger.operators.overview import most_frequent
from skyledger.schemas import READING_KEY
from skyledger.sources.scratch import materialize

# Features, most predictive first. Each fallback level uses a shorter prefix of these columns.
_BIN_COLUMNS = ("humidity_bin", "daylight_bin", "temp_bin", "day_humidity_bin")
_UNKNOWN_BIN = -1


def classify_held_out(
    silver_df: DataFrame, first_test_date: date, min_examples: int = 30
) -> DataFrame:
    """Train on dates before ``first_test_date`` and predict a label for every row on or after it."""
    model_df = train(silver_df.filter(F.col("date") < first_test_date), min_examples)
    predictions_df = predict(
        model_df, silver_df.filter(F.col("date") >= first_test_date)
    )
    return predictions_df.select(
        *READING_KEY, normalize_condition().alias("label"), "predicted_label"
    )


def train(silver_df: DataFrame, min_examples: int) -> DataFrame:
    """Return the most frequent label for each bin combination and each of its prefixes (remaining bins are null).

    Combinations with fewer than ``min_examples`` rows are dropped and fall back to their prefix. The fixed bins
    keep the model under 20,000 rows regardless of input size.
    """
    counts_df = (
        silver_df.withColumns(_bin_features())
        .groupBy(*_BIN_COLUMNS, "condition")
        .agg(F.count("*").alias("examples"))
        .withColumn("label", normalize_condition())
        .filter(present("label"))
        .groupingSets(
            [
                ["label", *_BIN_COLUMNS[:length]]
                for length in range(len(_BIN_COLUMNS) + 1)
            ],
            "label",
            *_BIN_COLUMNS,
        )
        .agg(F.sum("examples").alias("examples"))
    )
    model_df = (
        counts_df.groupBy(*_BIN_COLUMNS)
        .agg(
            most_frequent("label", "examples").alias("guess"),
            F.sum("examples").alias("seen"),
        )
        .filter((F.col("seen") >= min_examples) | F.isnull(_BIN_COLUMNS[0]))
    )
    return materialize(model_df.drop("seen"), "condition-model")


def predict(model_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Add ``predicted_label`` from the most specific matching bin combination, without reading ``condition``.

    The model is broadcast, since the fixed bins bound its size.
    """
    fallback = model_df.filter(F.isnull(_BIN_COLUMNS[0])).select("guess").scalar()
    df = silver_df.withColumns(_bin_features())
    prediction_cols = []
    for length in range(len(_BIN_COLUMNS), 0, -1):
        join_keys = list(_BIN_COLUMNS[:length])
        unused_cols = _BIN_COLUMNS[length:]
        level_df = (
            model_df.filter(F.isnull(unused_cols[0])) if unused_cols else model_df
        )
        prediction_cols.append(f"guess_{length}")
        df = df.join(
            F.broadcast(
                level_df.select(*join_keys, F.col("guess").alias(prediction_cols[-1]))
            ),
            join_keys,
            "left",
        )
    return df.select(
        *silver_df.columns,
        F.coalesce(*prediction_cols, fallback).alias("predicted_label"),
    )


def _bin_features() -> dict[str, Column]:
    minute = minute_of_day("hour")
    sunrise = F.coalesce(parse_minute_of_day("sunrise"), F.lit(6 * 60))
    sunset = F.coalesce(parse_minute_of_day("sunset"), F.lit(18 * 60))
    bins = {
        "humidity_bin": F.expr("width_bucket(hourly_humidity, 0, 100, 25)"),
        "daylight_bin": ((minute >= sunrise) & (minute < sunset)).cast("long"),
        "temp_bin": F.expr("width_bucket(hourly_temp, -10, 40, 10)"),
        "day_humidity_bin": F.expr("width_bucket(avg_daily_humidity, 0, 100, 12)"),
    }
    return {name: F.coalesce(bins[name], F.lit(_UNKNOWN_BIN)) for name in _BIN_COLUMNS}
