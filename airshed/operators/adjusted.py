"""Change of air quality between two years once weather and season are taken out."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING = [9999.9, 999.9]  # codes for an absent measurement
LEAST_DAYS = 5
SOLSTICE, YEAR_DAYS = 172, 365


def nearest_station(bridge: DataFrame) -> DataFrame:
    """``location_id, station_id`` of the nearest paired station (ties: smaller id)."""
    return bridge.groupBy("location_id").agg(F.min(F.struct("distance_m", "station_id")).alias("s")).select("location_id", "s.station_id")


def weather_days(weather: DataFrame) -> DataFrame:
    """One row a station and day with usable temperature and wind."""
    usable = [F.col(c).isNotNull() & ~F.isnan(c) & ~F.col(c).isin(MISSING) for c in ("temp", "wdsp")]
    return weather.select("station_id", "date", "temp", "wdsp").dropDuplicates(["station_id", "date"]).where(usable[0] & usable[1])


def fitted_change(days: pd.DataFrame) -> float | None:
    """Least-squares effect of the later year beside temperature, wind and season; ``None`` if it isn't unique."""
    season = np.sin(2 * np.pi * (days["day"] - SOLSTICE) / YEAR_DAYS)
    terms = np.column_stack([np.ones(len(days)), days["temp"], days["wdsp"], season, days["later"]]).astype(float)
    terms[:, 1:4] -= terms[:, 1:4].mean(axis=0)  # the later year's effect stays the same
    scale = np.linalg.norm(terms, axis=0)
    terms[:, scale < 1e-9] = 0
    scale[scale < 1e-9] = 1
    effect, _, rank, _ = np.linalg.lstsq(terms / scale, days["value"].to_numpy(float), rcond=1e-10)
    if rank < terms.shape[1]:  # unique all the same if no mix of the other terms gives the year
        others = np.linalg.matrix_rank((terms / scale)[:, :4], tol=1e-10 * np.sqrt(len(days)))
        if others == rank:
            return None
    return float(effect[4] / scale[4])


def adjusted_change(scored: DataFrame, weather: DataFrame, bridge: DataFrame, indices: list[str], years: tuple[int, int]) -> DataFrame:
    """Per monitor and index, the raw and the weather-adjusted change from the first to the second of ``years``.

    A group has at most one row for each day of two years, whatever the size of
    the readings. Indices with under ``LEAST_DAYS`` days in either year are left out.
    """
    days = scored.where(F.year("date").isin(*years)).join(nearest_station(bridge), "location_id").join(weather_days(weather), ["station_id", "date"])
    cells = F.array(*[F.struct(F.lit(c).alias("index_name"), F.col(c).cast("double").alias("value")) for c in indices])
    later = (F.year("date") == years[1]).cast("int").alias("later")
    long = days.select("location_id", "temp", "wdsp", F.dayofyear("date").alias("day"), later, F.inline(cells)).where("value IS NOT NULL")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [rows.loc[rows["later"] == y, "value"] for y in (0, 1)]
        kept = min(map(len, parts)) >= LEAST_DAYS
        row = [rows["location_id"].iloc[0], rows["index_name"].iloc[0], *map(len, parts), parts[1].mean() - parts[0].mean(), fitted_change(rows) if kept else None]
        return pd.DataFrame([row] if kept else [], columns=["location_id", "index_name", *(f"n_{y}" for y in years), "raw_change", "adjusted_change"])

    schema = f"location_id long, index_name string, n_{years[0]} long, n_{years[1]} long, raw_change double, adjusted_change double"
    return long.groupBy("location_id", "index_name").applyInPandas(fit, schema)
