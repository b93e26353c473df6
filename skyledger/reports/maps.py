"""Geospatial reports for the map. Rows with invalid coordinates are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import month_start
from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.predicates import present
from skyledger.operators.clusters import cluster_by_distance
from skyledger.operators.joins import lookup
from skyledger.operators.neighbours import find_nearest_neighbours
from skyledger.schemas import LOCATION
from skyledger.sources.scratch import materialize


def map_grid(silver: DataFrame) -> DataFrame:
    """Aggregate by one-degree grid cell and month, weighting locations equally in the mean temperature."""
    return (
        silver.filter(present("date") & has_valid_coordinates())
        .groupBy(*LOCATION, month_start("date").alias("month"))
        .agg(F.count("*").alias("row_count"), F.avg("hourly_temp").alias("avg_temp"))
        .groupBy(
            *(F.floor(name).cast("int").alias(f"cell_{name}") for name in LOCATION),
            "month",
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("locations"),
            F.avg("avg_temp").alias("avg_temp"),
        )
    )


def nearest_locations(silver: DataFrame, k: int = 3, max_km: float = 200) -> DataFrame:
    """Find each location's ``k`` nearest neighbours within ``max_km``, by great-circle distance."""
    return find_nearest_neighbours(_materialize_locations(silver), k, max_km)


def map_sites(silver: DataFrame, radius_km: float = 3) -> DataFrame:
    """Cluster locations into sites: connected components that link locations within ``radius_km``.

    This groups, for example, drifting coordinates or a dense city. Each site is identified by the
    coordinates of its member with the smallest latitude, then longitude.
    """
    clustered = cluster_by_distance(_materialize_locations(silver), radius_km)
    sites = clustered.groupBy("cluster").agg(
        F.min(F.struct(*LOCATION)).alias("site"), F.count("*").alias("site_size")
    )
    return lookup(clustered, sites, ["cluster"], "inner").select(
        *LOCATION,
        F.col("site.lat").alias("site_lat"),
        F.col("site.lon").alias("site_lon"),
        "site_size",
    )


def _materialize_locations(silver: DataFrame) -> DataFrame:
    """Materialize the distinct valid locations, so that multiple passes over them scan silver only once."""
    return materialize(
        silver.filter(has_valid_coordinates()).select(*LOCATION).distinct(), "locations"
    )
