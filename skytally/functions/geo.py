"""Geospatial coordinate and distance functions.

Spatial searches use 3D Cartesian coordinates, which need no special handling at the antimeridian or the poles.
The chord distance between two points increases monotonically with their great-circle distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, struct, when

EARTH_RADIUS_KM = 6371.0


def is_position(lat: str = "lat", lon: str = "lon") -> Column:
    return col(lat).between(-90, 90) & col(lon).between(-180, 180)


def to_cartesian(lat: str = "lat", lon: str = "lon") -> Column:
    """Convert latitude and longitude to ``(x, y, z)`` in kilometres. Equivalent coordinates map to the same point."""
    normalised_lon = (
        when(F.abs(lat) == 90, 0.0).when(col(lon) == 180, -180.0).otherwise(col(lon))
    )
    lat_rad = radians(lat)
    lon_rad = radians(normalised_lon)
    return struct(
        (EARTH_RADIUS_KM * cos(lat_rad) * cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_KM * cos(lat_rad) * sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * sin(lat_rad)).alias("z"),
    )


def chord_km(arc_km: float) -> float:
    """Convert the great-circle distance ``arc_km`` to a straight-line chord distance."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def great_circle_km(chord: Column) -> Column:
    return 2 * EARTH_RADIUS_KM * asin(least(chord / (2 * EARTH_RADIUS_KM), lit(1.0)))
