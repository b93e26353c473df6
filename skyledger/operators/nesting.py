"""Rebuild nested weather documents from hourly rows (the inverse of flattening)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.predicates import present

# Silver columns shared by all hourly rows of a document.
DOCUMENT_COLUMNS = (
    "date",
    "city",
    "country",
    "lat",
    "lon",
    "sunrise",
    "sunset",
    "avg_daily_temp",
    "avg_daily_humidity",
    "daily_uv",
)


def nest_days(silver_df: DataFrame) -> DataFrame:
    """Return one JSON ``body`` per daily report, with its shared columns, hour count and hour range.

    Flattening the bodies reproduces the rows, including duplicates. Each group is one location's report for one
    date, so it is no larger than the resulting document.
    """
    hourly_struct = F.struct(
        F.isnull("hour").alias("no_hour"),
        "hour",
        "hourly_temp",
        "hourly_humidity",
        "condition",
    )
    return (
        silver_df.filter(present("date"))
        .groupBy(*DOCUMENT_COLUMNS)
        .agg(
            F.count("*").alias("hour_count"),
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.sort_array(F.collect_list(hourly_struct)).alias("hours"),
        )
        .withColumn(
            "body",
            F.to_json(_build_document(F.transform("hours", _build_hour_element))),
        )
        .drop("hours")
    )


def _build_document(hours: Column) -> Column:
    forecast_day = _named_struct(
        date=F.col("date").cast("string"),
        day=_named_struct(
            avgtemp_c=F.col("avg_daily_temp"),
            avghumidity=F.col("avg_daily_humidity"),
            uv=F.col("daily_uv"),
        ),
        astro=F.struct("sunrise", "sunset"),
        hour=hours,
    )
    return _named_struct(
        location=F.struct(F.col("city").alias("name"), "country", "lat", "lon"),
        forecast=_named_struct(forecastday=F.array(forecast_day)),
    )


def _build_hour_element(row: Column) -> Column:
    # The API omits the seconds from a timestamp when they are zero.
    time = F.regexp_replace(row["hour"].cast("string"), r":00\z", "")
    return _named_struct(
        time=time,
        temp_c=row["hourly_temp"],
        condition=_named_struct(text=row["condition"]),
        humidity=row["hourly_humidity"],
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
