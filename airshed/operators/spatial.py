"""Radius join: pairs of points within a great-circle distance.

A join on a distance condition alone would be a nested loop.  Instead both
sides are mapped to cubes of side ``radius`` in 3-D Cartesian space; the
query side is expanded to its 27 neighbouring cubes and equi-joined on the
cube, so Spark can hash or broadcast the join.  The exact haversine distance
then filters the candidates.  The chord between two points never exceeds
their arc, so no pair within the radius is missed, including pairs across
the date line or near a pole.  Candidates are limited to neighbouring cubes,
so their number stays within a small factor of the true pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions import geo


def radius_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    radius_m: float,
    limit: int | None = None,
    left_pos: tuple[str, str] = ("latitude", "longitude"),
    right_pos: tuple[str, str] = ("latitude", "longitude"),
) -> DataFrame:
    """Pairs ``(left_key, right_key, distance_m)`` with distance <= ``radius_m``.

    With ``limit``, each left key keeps its ``limit`` nearest partners by
    (distance, right key) and gets a 1-based ``rank``.  Rows with a null
    coordinate never pair.  Key columns of the two sides must differ in name.
    """
    llat, llon = left_pos
    rlat, rlon = right_pos
    lq = left.select(
        F.col(left_key), F.col(llat).alias("_llat"), F.col(llon).alias("_llon")
    ).filter(F.col("_llat").isNotNull() & F.col("_llon").isNotNull())
    rq = right.select(
        F.col(right_key), F.col(rlat).alias("_rlat"), F.col(rlon).alias("_rlon")
    ).filter(F.col("_rlat").isNotNull() & F.col("_rlon").isNotNull())

    offsets = F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz")) for dx, dy, dz in geo.neighbour_offsets()]
    )
    lc = lq.withColumn("_cell", geo.cube_cell(F.col("_llat"), F.col("_llon"), radius_m))
    expanded = lc.select(
        "*", F.explode(offsets).alias("_o")
    ).select(
        F.col(left_key),
        "_llat",
        "_llon",
        (F.col("_cell.cx") + F.col("_o.dx")).alias("_cx"),
        (F.col("_cell.cy") + F.col("_o.dy")).alias("_cy"),
        (F.col("_cell.cz") + F.col("_o.dz")).alias("_cz"),
    )
    rc = rq.withColumn("_cell", geo.cube_cell(F.col("_rlat"), F.col("_rlon"), radius_m)).select(
        F.col(right_key), "_rlat", "_rlon",
        F.col("_cell.cx").alias("_cx"), F.col("_cell.cy").alias("_cy"), F.col("_cell.cz").alias("_cz"),
    )
    pairs = expanded.join(rc, ["_cx", "_cy", "_cz"], "inner").select(
        F.col(left_key),
        F.col(right_key),
        geo.haversine_m(F.col("_llat"), F.col("_llon"), F.col("_rlat"), F.col("_rlon")).alias("distance_m"),
    )
    pairs = pairs.filter(F.col("distance_m") <= F.lit(float(radius_m)))
    if limit is None:
        return pairs
    w = Window.partitionBy(left_key).orderBy(F.col("distance_m").asc(), F.col(right_key).asc())
    return pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)


def nearest(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    radius_m: float,
    left_pos: tuple[str, str] = ("latitude", "longitude"),
    right_pos: tuple[str, str] = ("latitude", "longitude"),
) -> DataFrame:
    """The nearest right point within ``radius_m`` of each left point (ties to the
    smaller right key); one row per left key that has one."""
    pairs = radius_join(left, right, left_key, right_key, radius_m, None, left_pos, right_pos)
    best = pairs.groupBy(left_key).agg(F.min(F.struct("distance_m", right_key)).alias("_b"))
    return best.select(left_key, F.col(f"_b.{right_key}").alias(right_key), F.col("_b.distance_m").alias("distance_m"))
