"""Spherical geometry helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Return whether ``lat`` and ``lon`` are non-null and within their valid ranges."""
    return F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)


def cartesian_coordinates() -> dict[str, Column]:
    """Convert ``lat`` and ``lon`` to Cartesian coordinates, in km from a corner of the Earth's bounding cube.

    A grid over these coordinates needs no special cases for the poles or the antimeridian.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return {
        axis: (value + 1) * EARTH_RADIUS_KM for axis, value in zip(AXES, unit_vector)
    }


def great_circle_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Compute the great-circle distance in km using the haversine formula."""

    def haversine(start: str, end: str) -> Column:
        return F.sin(F.radians(F.col(end) - F.col(start)) / 2) ** 2

    hav = haversine(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(
        F.radians(other_lat)
    ) * haversine(lon, other_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(hav, F.lit(1.0))))


def chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance in km."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(surface_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def vector_length(component_template: str) -> Column:
    """Compute a vector's Euclidean norm from a SQL template for its components, with ``{0}`` in place of the axis."""
    squares = (
        f"({component_template}) * ({component_template})".format(axis) for axis in AXES
    )
    return F.expr(f"sqrt({' + '.join(squares)})")


def bounding_box() -> list[Column]:
    """Return the ``low_<axis>`` and ``high_<axis>`` aggregates that define a group's bounding box."""
    return [F.min(axis).alias(f"low_{axis}") for axis in AXES] + [
        F.max(axis).alias(f"high_{axis}") for axis in AXES
    ]
