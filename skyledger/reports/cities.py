"""City-level reports, grouped by exact match on country and city name.

The data can be heavily skewed towards one city. Every report therefore starts with an aggregate that
supports map-side partial aggregation, and window functions only run over a city's dates or labels.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import to_epoch_hour, from_epoch_hour, month_start
from skyledger.functions.predicates import exceeds, present
from skyledger.functions.text import normalize_condition
from skyledger.operators.joins import lookup
from skyledger.operators.overview import (
    METRIC_COLUMNS,
    MEANS,
    TIME_RANGE_COLUMNS,
    combine_totals,
    aggregate_by_condition,
    most_frequent,
    compute_overview_metrics,
)
from skyledger.operators.percentiles import exact_percentiles
from skyledger.schemas import CITY, LOCATION


def daily_trend(silver: DataFrame) -> DataFrame:
    """Compute daily means and the most frequent condition per city and date.

    Unlike on the dashboard, each daily report is counted once, however many hourly rows repeat it.
    """
    day_keys = [*CITY, "date"]
    report_columns = [*LOCATION, *MEANS.values()]
    return (
        silver.filter(present("date"))
        .groupingSets(
            [[*day_keys, *report_columns], [*day_keys, "condition"]],
            *day_keys,
            *report_columns,
            "condition",
        )
        .agg(
            F.count("*").alias("row_count"), F.grouping("condition").alias("is_report")
        )
        .groupBy(*day_keys)
        .agg(
            F.sum("is_report").alias("reports"),
            *(
                F.avg(source_column).alias(mean_column)
                for mean_column, source_column in MEANS.items()
            ),
            most_frequent("condition", "row_count").alias("top_condition"),
        )
    )


def city_overview(silver: DataFrame) -> DataFrame:
    """Compute the dashboard's overview metrics per city, with location count, date range and freshness."""
    is_first_location_row = (
        F.row_number().over(Window.partitionBy(*CITY, *LOCATION).orderBy("condition"))
        == 1
    )
    location_totals = aggregate_by_condition(
        silver.filter(present("date")), [*CITY, *LOCATION]
    ).withColumn("locations", (is_first_location_row & present(*LOCATION)).cast("long"))
    location_count = F.sum("locations").alias("locations")
    metrics = compute_overview_metrics(
        combine_totals(location_totals, CITY, location_count), CITY, location_count
    )
    return metrics.select(
        *CITY, "row_count", "locations", *TIME_RANGE_COLUMNS, *METRIC_COLUMNS
    )


def intraday_profile(silver: DataFrame) -> DataFrame:
    """Aggregate temperature and humidity by city and hour of day."""
    return (
        silver.filter(present("hour"))
        .groupBy(*CITY, F.hour("hour").alias("hour_of_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg("hourly_temp").alias("avg_temp"),
            F.min("hourly_temp").alias("min_temp"),
            F.max("hourly_temp").alias("max_temp"),
            F.avg("hourly_humidity").alias("avg_humidity"),
        )
    )


def condition_mix(silver: DataFrame) -> DataFrame:
    """Compute the share of each condition per city and month, ignoring case and leading or trailing spaces."""
    return (
        silver.filter(present("date"))
        .groupBy(
            *CITY,
            month_start("date").alias("month"),
            normalize_condition().alias("label"),
        )
        .agg(F.count("*").alias("row_count"))
        .filter(present("label"))
        .withColumn(
            "share",
            F.col("row_count")
            / F.sum("row_count").over(Window.partitionBy(*CITY, "month")),
        )
    )


def downsample_for_chart(silver: DataFrame, num_buckets: int = 300) -> DataFrame:
    """Downsample each city's series into ``num_buckets`` equal intervals, keeping min and max to preserve peaks."""
    readings = silver.filter(present("hour"))
    time_bounds = (
        readings.groupBy(*CITY)
        .agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        .withColumns({"first": to_epoch_hour("first"), "last": to_epoch_hour("last")})
    )
    first_hour = F.col("first")
    last_hour = F.col("last")
    bucket = F.call_function(
        "div",
        (F.col("clock_hour") - first_hour) * num_buckets,
        last_hour - first_hour + 1,
    )
    return (
        lookup(
            readings.withColumn("clock_hour", to_epoch_hour("hour")),
            time_bounds,
            CITY,
            "inner",
            nulls_match=True,
        )
        .groupBy(*CITY, bucket.cast("int").alias("bucket"))
        .agg(
            from_epoch_hour(F.min("clock_hour")).alias("first_hour"),
            from_epoch_hour(F.max("clock_hour")).alias("last_hour"),
            F.min("hourly_temp").alias("min_temp"),
            F.max("hourly_temp").alias("max_temp"),
            F.min("hourly_humidity").alias("min_humidity"),
            F.max("hourly_humidity").alias("max_humidity"),
        )
    )


def temp_humidity_correlation(silver: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and the regression slope of humidity on temperature, per city."""
    temp, humidity = "hourly_temp", "hourly_humidity"
    # Floating-point error can give a constant column a tiny variance, so compare min and max instead.
    temp_varies, humidity_varies = (
        F.min(name) < F.max(name) for name in (temp, humidity)
    )
    covariance = F.covar_pop(temp, humidity)
    correlation = F.try_divide(
        covariance, F.sqrt(F.var_pop(temp) * F.var_pop(humidity))
    )
    return (
        silver.filter(present(temp, humidity))
        .groupBy(*CITY)
        .agg(
            F.count("*").alias("pairs"),
            F.when(temp_varies & humidity_varies, correlation).alias("correlation"),
            F.when(temp_varies, F.try_divide(covariance, F.var_pop(temp))).alias(
                "slope"
            ),
        )
    )


def temperature_anomalies(
    silver: DataFrame, max_z_score: float = 3, min_samples: int = 20
) -> DataFrame:
    """Find temperature outliers by z-score within each city, month of year and hour of day."""
    group_keys = [*CITY, "month_of_year", "hour_of_day"]
    readings = silver.filter(present("city", "hour", "hourly_temp")).withColumns(
        {
            "month_of_year": F.month(F.col("hour").cast("date")),
            "hour_of_day": F.hour("hour"),
        }
    )
    # Groups whose min and max are within the threshold have no outliers, so filter them out before the join.
    max_abs_deviation = F.greatest(
        F.col("highest") - F.col("usual_temp"), F.col("usual_temp") - F.col("lowest")
    )
    baselines = (
        readings.groupBy(*group_keys)
        .agg(
            F.count("*").alias("peers"),
            F.avg("hourly_temp").alias("usual_temp"),
            F.stddev_samp("hourly_temp").alias("deviation"),
            F.min("hourly_temp").alias("lowest"),
            F.max("hourly_temp").alias("highest"),
        )
        .filter((F.col("peers") >= min_samples) & (F.col("lowest") < F.col("highest")))
        .filter(exceeds(F.try_divide(max_abs_deviation, "deviation"), max_z_score))
        .select(*group_keys, "usual_temp", "deviation")
    )
    z_score = F.try_divide(F.col("hourly_temp") - F.col("usual_temp"), "deviation")
    return (
        lookup(readings, baselines, group_keys, "inner", nulls_match=True)
        .select(
            *CITY,
            *LOCATION,
            "hour",
            "hourly_temp",
            "usual_temp",
            z_score.alias("z_score"),
        )
        .filter(exceeds(F.abs("z_score"), max_z_score))
    )


def historical_rollup(silver: DataFrame) -> DataFrame:
    """Roll up readings by city and month, with city and country subtotals and a grand total."""
    # Encode each month's dates as a bitmask, so that distinct days can be re-aggregated with a bitwise OR.
    rollup_aggs = [
        F.bit_or("day_bits").alias("day_bits"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "temp_sum", "temps", "humidity_sum", "humidities")
        ),
    ]
    monthly = silver.groupBy(*CITY, month_start("date").alias("month")).agg(
        F.expr("bit_or(shiftleft(1L, day(date)))").alias("day_bits"),
        F.min("hourly_temp").alias("min_temp"),
        F.max("hourly_temp").alias("max_temp"),
        F.count("*").alias("row_count"),
        F.sum("hourly_temp").alias("temp_sum"),
        F.count("hourly_temp").alias("temps"),
        F.sum("hourly_humidity").alias("humidity_sum"),
        F.count("hourly_humidity").alias("humidities"),
    )
    level = F.col("level")
    # A placeholder row keeps the grand total in the result when silver is empty.
    placeholder_total = silver.sparkSession.range(1).selectExpr(
        "'all' AS level", "0L AS row_count"
    )
    months_by_level = (
        monthly.withColumn(
            "level", F.explode(F.lit(["month", "city", "country", "all"]))
        )
        .unionByName(placeholder_total, allowMissingColumns=True)
        .groupBy(
            "level",
            F.when(level != "all", F.col("country")).alias("country"),
            F.when(level.isin("month", "city"), F.col("city")).alias("city"),
            "month",
        )
        .agg(*rollup_aggs)
    )
    return months_by_level.groupBy(
        "level", *CITY, F.when(level == "month", F.col("month")).alias("month")
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.coalesce(F.sum(F.bit_count("day_bits")), F.lit(0)).alias("days"),
        F.min("min_temp").alias("min_temp"),
        F.try_divide(F.sum("temp_sum"), F.sum("temps")).alias("avg_temp"),
        F.max("max_temp").alias("max_temp"),
        F.try_divide(F.sum("humidity_sum"), F.sum("humidities")).alias("avg_humidity"),
    )


def temperature_bands(silver: DataFrame) -> DataFrame:
    """Compute the exact 5th, 50th and 95th temperature percentiles per city and month of year."""
    readings = silver.filter(present("date")).withColumn(
        "month_of_year", F.month("date")
    )
    percentiles = exact_percentiles(
        readings,
        [*CITY, "month_of_year"],
        "hourly_temp",
        {"p05": 5, "p50": 50, "p95": 95},
    )
    return percentiles.withColumnRenamed("value_count", "readings")


def hottest_days(silver: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` hottest dates per city, breaking ties by earliest date."""
    rank_window = Window.partitionBy(*CITY).orderBy(F.desc("max_temp"), "date")
    return (
        silver.filter(present("city", "date", "hourly_temp"))
        .groupBy(*CITY, "date")
        .agg(F.max("hourly_temp").alias("max_temp"))
        .select(
            *CITY,
            F.row_number().over(rank_window).alias("day_rank"),
            "date",
            "max_temp",
        )
        .filter(F.col("day_rank") <= top_n)
    )
