"""Point and great-circle distance expressions.

Points are ``struct<lon:double, lat:double>`` in WGS84 degrees. Distances
are great-circle distances on a sphere of radius :data:`EARTH_RADIUS_M`
metres, by the haversine formula.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6371008.8

POINT_TYPE = "struct<lon:double,lat:double>"


def make_point(lon: Column | str, lat: Column | str) -> Column:
    """A point from longitude and latitude; NULL when either is NULL.

    A latitude outside -90..90 fails the job.
    """
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = lon.cast("double")
    lat = lat.cast("double")
    return (
        F.when(lon.isNull() | lat.isNull(), F.lit(None).cast(POINT_TYPE))
        .when(
            (lat < -90) | (lat > 90),
            F.raise_error(F.concat(F.lit("latitude out of range: "), lat.cast("string"))).cast(
                POINT_TYPE
            ),
        )
        .otherwise(F.struct(lon.alias("lon"), lat.alias("lat")))
    )


def unit_vector(point: Column) -> list[Column]:
    """The point as a unit vector ``(x, y, z)`` from the centre of the sphere."""
    lat = F.radians(point["lat"])
    lon = F.radians(point["lon"])
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def haversine_m(a: Column, b: Column) -> Column:
    """Great-circle distance in metres between two points; NULL if either is NULL."""
    lat1, lat2 = F.radians(a["lat"]), F.radians(b["lat"])
    dlat = lat2 - lat1
    dlon = F.radians(b["lon"]) - F.radians(a["lon"])
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlon / 2), 2)
    # Rounding can push h a hair above 1; clamp without turning NULL into 1.
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(h))


def chord_for_distance(radius_m: float) -> float:
    """Straight-line distance between two unit vectors ``radius_m`` apart on the sphere."""
    if not (0 < radius_m <= math.pi * EARTH_RADIUS_M):
        raise ValueError("radius must lie in (0, pi * R]")
    return 2.0 * math.sin(radius_m / (2.0 * EARTH_RADIUS_M))
