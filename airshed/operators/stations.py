"""Weather stations and air monitors: positions, details, pairing and registry.

A station's position is taken from its first weather row that has both
coordinates; candidate monitors are fixed, reference-grade and placed.  The
bridge pairs each station with its nearest monitors within a radius and
carries the monitor details the merged table needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed import schemas
from airshed.operators import spatial

# Radius and per-station cap of the station-monitor bridge used by the pipeline.
BRIDGE_RADIUS_M = 8050.0
BRIDGE_LIMIT = 10


def station_positions(weather: DataFrame) -> DataFrame:
    """``station_id, latitude, longitude``: the first row by date with both
    coordinates (ties: smaller latitude, then longitude)."""
    placed = weather.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    first = placed.groupBy("station_id").agg(F.min(F.struct("date", "latitude", "longitude")).alias("_f"))
    return first.select("station_id", F.col("_f.latitude").alias("latitude"), F.col("_f.longitude").alias("longitude"))


def candidate_monitors(monitors: DataFrame) -> DataFrame:
    """Fixed, reference-grade monitors with a position."""
    return monitors.filter(
        (~F.col("is_mobile")) & F.col("is_monitor") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )


def monitor_details(monitors: DataFrame) -> DataFrame:
    """The seven monitor columns of the bridge, one row per monitor.

    ``monitor_parameters`` joins the parameter names of the sensor payload in
    payload order with ``", "``; a null, unreadable or empty payload gives ``""``.
    """
    payload = F.from_json(F.col("sensors_json"), schemas.SENSOR_PAYLOAD)
    names = F.transform(payload["results"], lambda r: r["parameter"]["name"])
    return monitors.select(
        "location_id",
        F.coalesce(F.col("name"), F.lit("")).alias("monitor_name"),
        F.coalesce(F.col("locality"), F.lit("")).alias("monitor_city"),
        F.coalesce(F.col("country"), F.lit("")).alias("monitor_country"),
        F.col("latitude").alias("monitor_latitude"),
        F.col("longitude").alias("monitor_longitude"),
        F.coalesce(F.array_join(names, ", "), F.lit("")).alias("monitor_parameters"),
    )


def sensor_rows(monitors: DataFrame) -> DataFrame:
    """One row per sensor listed in each monitor's payload; unreadable payloads give none."""
    payload = F.from_json(F.col("sensors_json"), schemas.SENSOR_PAYLOAD)
    return monitors.select("location_id", F.explode(payload["results"]).alias("s")).select(
        "location_id",
        F.col("s.id").alias("sensor_id"),
        F.col("s.name").alias("sensor_name"),
        F.col("s.parameter.name").alias("parameter"),
        F.col("s.parameter.units").alias("units"),
    )


def unreadable_payloads(monitors: DataFrame) -> DataFrame:
    """Count of monitors whose sensor payload is null, unreadable or lists no sensors."""
    payload = F.from_json(F.col("sensors_json"), schemas.SENSOR_PAYLOAD)
    bad = payload.isNull() | payload["results"].isNull() | (F.size(payload["results"]) <= 0)
    return monitors.agg(F.count_if(bad).alias("unreadable"), F.count(F.lit(1)).alias("monitors"))


def pair_stations(stations: DataFrame, monitors: DataFrame, radius_m: float, limit: int) -> DataFrame:
    """``station_id, location_id, distance_m, rank`` for the nearest candidate monitors."""
    cands = candidate_monitors(monitors).select("location_id", "latitude", "longitude")
    return spatial.radius_join(stations, cands, "station_id", "location_id", radius_m, limit)


def bridge(weather: DataFrame, monitors: DataFrame, radius_m: float = BRIDGE_RADIUS_M, limit: int = BRIDGE_LIMIT) -> DataFrame:
    """Station-monitor bridge with the monitor details, one row per kept pair."""
    pairs = pair_stations(station_positions(weather), monitors, radius_m, limit)
    details = monitor_details(monitors)
    return pairs.join(details, "location_id", "inner").select(
        "station_id", "location_id", "monitor_name", "monitor_city", "monitor_country",
        "monitor_latitude", "monitor_longitude", "monitor_parameters", "distance_m",
    )


def first_station_rows(weather: DataFrame) -> DataFrame:
    """Each station's earliest weather row (ties: fewest nulls among the registry
    columns, then smaller latitude) as a registry row."""
    cols = ["station_id", "date", "latitude", "longitude", "elevation", "name"]
    nulls = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    order = F.struct(F.col("date"), nulls.alias("n"), F.col("latitude"), F.col("longitude"), F.col("elevation"), F.col("name"))
    first = weather.groupBy("station_id").agg(F.min_by(F.struct(*cols[1:]), order).alias("_r"))
    return first.select("station_id", *[F.col(f"_r.{c}").alias(c) for c in cols[1:]])


def upsert_registry(registry: DataFrame, weather: DataFrame) -> DataFrame:
    """Registry rows unchanged plus the first row of every station not yet listed."""
    new = first_station_rows(weather.join(registry.select("station_id"), "station_id", "left_anti"))
    return registry.unionByName(new)
