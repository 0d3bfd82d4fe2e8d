"""Distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Return the haversine distance between two points. The arguments name coordinate columns in degrees."""
    sin_half_dlat = sin(radians(col(latitude_b) - col(latitude_a)) / 2)
    sin_half_dlon = sin(radians(col(longitude_b) - col(longitude_a)) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(latitude_a)) * cos(radians(latitude_b)) * sin_half_dlon**2
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(latitude: str, longitude: str) -> dict[str, Column]:
    """Return Earth-centred x, y and z coordinates, which need no special handling at the poles or the antimeridian."""
    axis_distance = EARTH_RADIUS_KM * cos(radians(latitude))
    return {
        "x": axis_distance * cos(radians(longitude)),
        "y": axis_distance * sin(radians(longitude)),
        "z": EARTH_RADIUS_KM * sin(radians(latitude)),
    }


def chord_km(arc_km: float) -> float:
    """Return the straight-line distance between two points that are ``arc_km`` apart along the surface."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
