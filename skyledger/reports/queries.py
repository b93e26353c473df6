"""Report queries that run against the snapshot in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.date_ranges import ALL_DATES, DateRange
from skyledger.operators.sampling import sample_per_group
from skyledger.reports import cities, dashboard, estimates, locations, maps, raw, series
from skyledger.sources.snapshot import Snapshot

_EXTRACTED_DATES = DateRange(date(2025, 11, 1), date(2025, 11, 30))


def stage_date_scan(
    spark: SparkSession, data_dir: str, day: date = date(2025, 12, 22)
) -> DataFrame:
    """Read the documents for one date directly from the landing folder."""
    return raw.read_documents_for_date(
        Snapshot(spark, data_dir).working_landing(restore=True), day
    )


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and forecast JSON of every bronze row, with lineage columns."""
    return raw.bronze_preview(Snapshot(spark, data_dir).bronze)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max date in silver."""
    return dashboard.date_bounds(Snapshot(spark, data_dir).silver)


def silver_extract(
    spark: SparkSession, data_dir: str, dates: DateRange = _EXTRACTED_DATES
) -> DataFrame:
    """Return the dashboard's detail rows for a date range, sorted by hour."""
    return dashboard.extract(Snapshot(spark, data_dir).silver, dates)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four overview metrics for each date filter."""
    snapshot = Snapshot(spark, data_dir)
    return dashboard.overview_by_range(snapshot.silver, snapshot.date_filters)


def hourly_trends(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Return the time series for the hourly temperature and humidity charts."""
    return dashboard.hourly_series(Snapshot(spark, data_dir).silver, dates)


def sun_cycle(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Return the distinct sunrise and sunset times by date."""
    return dashboard.sun_cycle(Snapshot(spark, data_dir).silver, dates)


def map_locations(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Return the distinct coordinates for the dashboard's map."""
    return dashboard.map_points(Snapshot(spark, data_dir).silver, dates)


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last update time of the rows matching each date filter."""
    snapshot = Snapshot(spark, data_dir)
    return dashboard.freshness_by_range(snapshot.silver, snapshot.date_filters)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means and the most frequent condition per city."""
    return cities.daily_trend(Snapshot(spark, data_dir).silver)


def city_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overview metrics per city."""
    return cities.city_overview(Snapshot(spark, data_dir).silver)


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature and humidity by city and hour of day."""
    return cities.intraday_profile(Snapshot(spark, data_dir).silver)


def condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each condition per city and month."""
    return cities.condition_mix(Snapshot(spark, data_dir).silver)


def chart_downsample(spark: SparkSession, data_dir: str, width: int = 300) -> DataFrame:
    """Downsample each city's hourly series to the chart width, preserving peaks."""
    return cities.downsample_for_chart(Snapshot(spark, data_dir).silver, width)


def temp_humidity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between temperature and humidity per city."""
    return cities.temp_humidity_correlation(Snapshot(spark, data_dir).silver)


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers by z-score within each city, month of year and hour of day."""
    return cities.temperature_anomalies(Snapshot(spark, data_dir).silver)


def historical_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings by city and month, with subtotals and a grand total."""
    return cities.historical_rollup(Snapshot(spark, data_dir).silver)


def temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact temperature percentiles per city and month of year."""
    return cities.temperature_bands(Snapshot(spark, data_dir).silver)


def hottest_days(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the hottest days on record in each city."""
    return cities.hottest_days(Snapshot(spark, data_dir).silver, top)


def condition_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive runs of the same weather condition at each location."""
    return series.condition_spells(Snapshot(spark, data_dir).silver)


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day and 30-day rolling averages of each location's daily temperature."""
    return series.rolling_temperature(Snapshot(spark, data_dir).silver)


def hourly_gap_fill(
    spark: SparkSession, data_dir: str, max_missing_hours: int = 6
) -> DataFrame:
    """Return a regular hourly temperature series per location, with short gaps filled."""
    return series.fill_short_gaps(Snapshot(spark, data_dir).silver, max_missing_hours)


def heat_waves(
    spark: SparkSession, data_dir: str, hot_temp: float = 35, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive hot days at each location, using ``hot_temp`` as the threshold."""
    return series.heat_waves(Snapshot(spark, data_dir).silver, hot_temp, min_days)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's monthly temperature with the same days of the previous year."""
    return series.year_over_year(Snapshot(spark, data_dir).silver)


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's daily min and max temperature, and when they occurred."""
    return locations.daily_extremes(Snapshot(spark, data_dir).silver)


def location_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per location with its latest reading and historical statistics."""
    return locations.location_cards(Snapshot(spark, data_dir).silver)


def daylight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day length and mean day and night temperatures."""
    return locations.daylight_summary(Snapshot(spark, data_dir).silver)


def map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate locations by grid cell and month."""
    return maps.map_grid(Snapshot(spark, data_dir).silver)


def nearest_locations(
    spark: SparkSession, data_dir: str, count: int = 3, max_km: float = 200
) -> DataFrame:
    """Find each location's nearest neighbours."""
    return maps.nearest_locations(Snapshot(spark, data_dir).silver, count, max_km)


def location_clusters(
    spark: SparkSession, data_dir: str, radius_km: float = 3
) -> DataFrame:
    """Cluster nearby coordinates into map sites."""
    return maps.map_sites(Snapshot(spark, data_dir).silver, radius_km)


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature quantiles per country and month."""
    return estimates.temperature_quantiles(Snapshot(spark, data_dir).silver)


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct location and reading counts per month and overall."""
    return estimates.coverage_counts(Snapshot(spark, data_dir).silver)


def silver_preview_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample, stratified by country, for the dashboard's raw data view."""
    return sample_per_group(Snapshot(spark, data_dir).silver, ["country"], size, seed)
