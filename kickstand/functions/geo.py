"""Geospatial helpers for a spherical Earth. A point is a struct of `lat` and `lon` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_METRES = 6_371_000


def place(lat_col: str = "lat", lon_col: str = "lon") -> Column:
    """Build a point from two coordinate columns; null if either is null or out of range."""
    is_valid = col(lat_col).between(-90, 90) & col(lon_col).between(-180, 180)
    return when(is_valid, struct(col(lat_col).alias("lat"), col(lon_col).alias("lon")))


def distance_metres(origin: Column, destination: Column) -> Column:
    """Return the haversine distance to the nearest metre; null if either point is null."""
    sin_half_dlat = sin(radians(destination["lat"] - origin["lat"]) / 2)
    sin_half_dlon = sin(radians(destination["lon"] - origin["lon"]) / 2)
    cos_lat_product = cos(radians(origin["lat"])) * cos(radians(destination["lat"]))
    haversine = least(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2), lit(1.0)
    )
    metres = 2 * EARTH_RADIUS_METRES * asin(sqrt(haversine))
    return when(origin.isNotNull() & destination.isNotNull(), floor(metres + 0.5))


def position(point: Column) -> Column:
    """Convert a point to Earth-centred Cartesian coordinates `x`, `y`, `z` in metres.

    A grid over these axes has no discontinuity at the antimeridian and no singularity at the
    poles, and the Euclidean distance between two points never exceeds their great-circle distance.
    """
    lat = radians(point["lat"])
    lon = radians(point["lon"])
    return struct(
        (EARTH_RADIUS_METRES * cos(lat) * cos(lon)).alias("x"),
        (EARTH_RADIUS_METRES * cos(lat) * sin(lon)).alias("y"),
        (EARTH_RADIUS_METRES * sin(lat)).alias("z"),
    )
