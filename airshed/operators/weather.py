"""Daily surface weather: cleaning, profiling, resampling and rolling means.

Weather files mark a missing value with a code rather than an empty field:
9999.9 for temperatures and pressures, 999.9 for visibility, wind and snow
depth, 99.99 for precipitation.  The stored table keeps the codes; use
:func:`codes_to_null` where they must not count as numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed import schemas

# Missing-value code of each weather column.
MISSING_CODES = {
    "temp": 9999.9, "dewp": 9999.9, "slp": 9999.9, "stp": 9999.9, "temp_max": 9999.9, "temp_min": 9999.9,
    "visib": 999.9, "wdsp": 999.9, "mxspd": 999.9, "gust": 999.9, "sndp": 999.9,
    "prcp": 99.99,
}


def codes_to_null(weather: DataFrame, codes: dict[str, float] | None = None) -> DataFrame:
    """Replace each column's missing-value code by null; other values unchanged."""
    codes = MISSING_CODES if codes is None else codes
    return weather.withColumns({c: F.when(F.col(c) != F.lit(code), F.col(c)) for c, code in codes.items()})


def clean(weather: DataFrame) -> DataFrame:
    """Codes turned into nulls and exact repeated rows removed."""
    return codes_to_null(weather).select(*schemas.WEATHER_COLUMNS).distinct()


def filter_range(weather: DataFrame, stations: DataFrame | None, start: str | None, end: str | None) -> DataFrame:
    """Rows of the listed stations (a one-column DataFrame of ``station_id``) with
    ``start <= date <= end``; an absent bound or list keeps everything."""
    out = weather
    if start is not None:
        out = out.filter(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        out = out.filter(F.col("date") <= F.to_date(F.lit(end)))
    if stations is not None:
        out = out.join(stations.select("station_id").distinct(), "station_id", "left_semi")
    return out


def value_counts_by_station(weather: DataFrame) -> DataFrame:
    """``station_id, column_name, n_values, dropped``: non-null counts (NaN as null) of
    the 18 non-key columns per station; ``dropped`` when a column has none."""
    cols = [c for c in schemas.WEATHER_COLUMNS if c != "station_id"]
    dtypes = dict(weather.dtypes)
    aggs = []
    for c in cols:
        present = F.col(c).isNotNull()
        if dtypes[c] == "double":
            present = present & ~F.isnan(F.col(c))
        aggs.append(F.count_if(present).alias(c))
    per = weather.groupBy("station_id").agg(*aggs)
    long = per.unpivot("station_id", cols, "column_name", "n_values")
    return long.withColumn("dropped", F.col("n_values") == 0)


def null_profile(weather: DataFrame) -> DataFrame:
    """``column_name, n_null, pct_null`` for the columns that have nulls (NaN counts)."""
    dtypes = dict(weather.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in schemas.WEATHER_COLUMNS:
        isnull = F.col(c).isNull()
        if dtypes[c] == "double":
            isnull = isnull | F.isnan(F.col(c))
        aggs.append(F.count_if(isnull).alias(c))
    counts = weather.agg(*aggs)
    long = counts.unpivot("_rows", schemas.WEATHER_COLUMNS, "column_name", "n_null")
    return long.filter(F.col("n_null") > 0).select(
        "column_name", "n_null", (F.lit(100.0) * F.col("n_null") / F.col("_rows")).alias("pct_null")
    )


def rolling_means(weather: DataFrame, cols=("temp", "wdsp"), rows: int = 7) -> DataFrame:
    """Trailing ``rows``-row means per station by date (nulls skipped; codes count)."""
    w = Window.partitionBy("station_id").orderBy("date").rowsBetween(1 - rows, 0)
    return weather.withColumns({f"{c}_mean_{rows}d": F.avg(c).over(w) for c in cols})


def resample_weekly(weather: DataFrame, aggs: dict[str, str] | None = None) -> DataFrame:
    """Weekly (Monday-start) aggregates per station, one aggregate per column.

    ``aggs`` maps a column to ``mean``, ``max``, ``min`` or ``sum``.  Every week
    between a station's first and last week appears; an empty week has
    ``n_rows`` 0, sums 0 and other aggregates null.
    """
    aggs = aggs or {"temp": "mean", "temp_max": "max", "temp_min": "min", "prcp": "sum"}
    fns = {"mean": F.avg, "max": F.max, "min": F.min, "sum": F.sum}
    wk = weather.withColumn("week_start", F.to_date(F.date_trunc("week", F.col("date"))))
    got = wk.groupBy("station_id", "week_start").agg(
        F.count(F.lit(1)).alias("n_rows"), *[fns[a](F.col(c)).alias(c) for c, a in aggs.items()]
    )
    span = got.groupBy("station_id").agg(F.min("week_start").alias("_a"), F.max("week_start").alias("_b"))
    weeks = span.select(
        "station_id", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    out = weeks.join(got, ["station_id", "week_start"], "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
    for c, a in aggs.items():
        if a == "sum":
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    return out.select("station_id", "week_start", "n_rows", *aggs.keys())


def heuristic_aqi(temp: Column, wdsp: Column, date: Column, noise: Column | None = None) -> Column:
    """Rule-of-thumb AQI: warm, still days in midsummer score higher.

    ``75 + (t - 20) - w / 2 + 15 sin(2 pi (doy - 172) / 365)``, with t = 25 and
    w = 5 when absent, clamped to 0..500.  ``noise`` (e.g. ``10 * randn(seed)``)
    is off by default so results are reproducible.
    """
    t = F.coalesce(temp, F.lit(25.0))
    w = F.coalesce(wdsp, F.lit(5.0))
    season = F.lit(15.0) * F.sin(F.lit(2 * math.pi) * (F.dayofyear(date) - F.lit(172)) / F.lit(365.0))
    value = F.lit(75.0) + (t - F.lit(20.0)) - w / F.lit(2.0) + season
    if noise is not None:
        value = value + noise
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(500.0))
