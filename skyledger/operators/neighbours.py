"""Exact k-nearest-neighbour search on the sphere, with a cost independent of local point density."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    AXES,
    bounding_box,
    great_circle_km,
    cartesian_coordinates,
    vector_length,
)
from skyledger.operators.joins import lookup
from skyledger.sources.scratch import materialize_and_measure

# Each level halves the cell size; starting from 200 km, the finest cells are about 0.1 mm wide.
_LEVELS = 32
_CELL = ("level", *(f"cell_{axis}" for axis in AXES))

# Distances are rounded to this many decimals for ranking, so the search radius needs a small tolerance.
_TIE_DECIMALS = 9
_TOLERANCE_KM = 1e-8


def find_nearest_neighbours(points_df: DataFrame, k: int, max_km: float) -> DataFrame:
    """Return the ``k`` nearest neighbours within ``max_km`` of each distinct ``lat``, ``lon``, ranked by distance.

    A single grid of ``max_km`` cells would effectively cross join all points in a city. Instead, each point is
    indexed in a multi-resolution grid. Any of its cells that contains enough other points bounds its search
    radius, so only a few cells at the level matching that radius need to be searched.
    """
    points_df = points_df.select("lat", "lon").withColumns(cartesian_coordinates())
    probes_df, metrics = materialize_and_measure(
        _with_search_radius(points_df, k, max_km),
        "reach",
        levels=F.collect_set("level"),
    )
    candidates_df = _assign_grid_cells(
        _drop_polar_duplicates(points_df, k), max_km, metrics["levels"]
    ).withColumnsRenamed({name: f"neighbour_{name}" for name in points_df.columns})
    distance_window = Window.partitionBy("lat", "lon").orderBy(
        F.round("distance_km", _TIE_DECIMALS), "neighbour_lat", "neighbour_lon"
    )
    return (
        _explode_search_cells(probes_df, max_km)
        .join(candidates_df, list(_CELL))
        .filter("lat != neighbour_lat OR lon != neighbour_lon")
        .filter(vector_length("{0} - neighbour_{0}") <= F.col("reach"))
        .withColumn(
            "distance_km",
            great_circle_km("lat", "lon", "neighbour_lat", "neighbour_lon"),
        )
        .filter(F.col("distance_km") <= max_km)
        .withColumn("neighbour_rank", F.row_number().over(distance_window))
        .filter(F.col("neighbour_rank") <= k)
        .select(
            "lat",
            "lon",
            "neighbour_rank",
            "neighbour_lat",
            "neighbour_lon",
            "distance_km",
        )
    )


def _assign_grid_cells(
    points_df: DataFrame, max_km: float, levels: Iterable[int]
) -> DataFrame:
    """Return one row per point and grid level, with the point's cell coordinates at that level.

    Spark's size estimate ignores the explode, so the merge hint prevents a broadcast based on an underestimate.
    """
    cell_size_km = max_km / F.pow(2, F.col("level"))
    return (
        points_df.withColumn(
            "level", F.explode(F.lit(sorted(levels)).cast("array<int>"))
        )
        .withColumns(
            {f"cell_{axis}": F.floor(F.col(axis) / cell_size_km) for axis in AXES}
        )
        .hint("merge")
    )


def _with_search_radius(points_df: DataFrame, k: int, max_km: float) -> DataFrame:
    """Add a search radius (``reach``) guaranteed to contain each point's neighbours, and the ``level`` to search.

    If a cell contains ``k`` other points, none is further away than the farthest corner of their bounding box.
    The chosen level is the finest one whose cell size is at least the search radius.
    """
    point_cells_df = _assign_grid_cells(points_df, max_km, range(_LEVELS))
    dense_cells_df = (
        point_cells_df.groupBy(*_CELL)
        .agg(F.count("*").alias("size"), *bounding_box())
        .filter(F.col("size") > k)
    )
    farthest_corner_km = vector_length("greatest({0} - low_{0}, high_{0} - {0})")
    level = F.greatest(
        F.least(F.floor(F.log2(max_km / F.col("reach"))), F.lit(_LEVELS - 1)), F.lit(0)
    )
    return (
        lookup(point_cells_df, dense_cells_df, _CELL, "left")
        .groupBy(*points_df.columns)
        .agg(
            (F.least(F.min(farthest_corner_km), F.lit(max_km)) + _TOLERANCE_KM).alias(
                "reach"
            )
        )
        .withColumn("level", level.cast("int"))
    )


def _explode_search_cells(probes_df: DataFrame, max_km: float) -> DataFrame:
    """Explode each point into the cells at its level that cover its search radius."""
    cell_size_km = max_km / F.pow(2, F.col("level"))
    for axis in AXES:
        min_cell, max_cell = (
            F.floor((F.col(axis) + sign * F.col("reach")) / cell_size_km)
            for sign in (-1, 1)
        )
        probes_df = probes_df.withColumn(
            f"cell_{axis}", F.explode(F.sequence(min_cell, max_cell))
        )
    return probes_df


def _drop_polar_duplicates(points_df: DataFrame, k: int) -> DataFrame:
    """Keep only the ``k + 1`` smallest longitudes at each pole.

    All longitudes coincide at a pole, so no grid can separate them, and only the smallest can win the tie-break.
    """
    at_pole = F.abs("lat") == 90
    lon_rank = F.row_number().over(Window.partitionBy("lat").orderBy("lon"))
    polar_df = (
        points_df.filter(at_pole)
        .withColumn("place", lon_rank)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )
    return points_df.filter(~at_pole).union(polar_df)
