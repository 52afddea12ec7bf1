"""Great-circle geometry as Column expressions.

Distances are on a sphere of radius 6,371,008.8 m (the mean Earth radius).
For the radius join, positions are also mapped to 3-D Cartesian metres: the
straight chord between two points is never longer than their arc, so two
points within ``r`` along the surface always fall in neighbouring cubes of
side ``r`` -- at the poles and across the date line alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two positions in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def cartesian(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """3-D position in metres of a point on the sphere."""
    phi, lmb = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi)


def cube_cell(lat: Column, lon: Column, side_m: float) -> Column:
    """Struct ``(cx, cy, cz)`` of the cube of side ``side_m`` holding the point."""
    x, y, z = cartesian(lat, lon)
    s = F.lit(float(side_m))
    return F.struct(
        F.floor(x / s).alias("cx"),
        F.floor(y / s).alias("cy"),
        F.floor(z / s).alias("cz"),
    )


def neighbour_offsets() -> list[tuple[int, int, int]]:
    """The 27 cube offsets around (and including) a cell."""
    return [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def degrees_per_metre() -> float:
    return 360.0 / (2 * math.pi * EARTH_RADIUS_M)
