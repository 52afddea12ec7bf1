"""Daily pollutant features: the day's highest trailing mean per pollutant.

A "24-hour" feature is not the daily mean: it is the largest trailing 24-row
mean of the day that has at least 12 values, computed on the filled hourly
grid and restarting at midnight.  Because the grid has a row for every hour,
a window can peak on an empty hour (the mean of the previous values).

Feature definitions: (output column, parameter, rows in the window, values needed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed import schemas
from airshed.operators import hourly

# Daily feature: (column, parameter matched ignoring case, window rows, values needed)
FEATURE_WINDOWS = [
    ("pm25_24h", "pm25", 24, 12),
    ("pm10_24h", "pm10", 24, 12),
    ("so2_24h", "so2", 24, 12),
    ("o3_8h", "o3", 8, 4),
    ("co_8h", "co", 8, 4),
    ("o3_1h", "o3", 1, 1),
    ("so2_1h", "so2", 1, 1),
    ("no2_1h", "no2", 1, 1),
]


def grid_for_features(readings: DataFrame) -> DataFrame:
    """Parsed, co-partitioned and gap-filled grid with negatives masked."""
    return hourly.fill_missing_hours(hourly.parsed_for_grid(readings), keep_negative=False)


def daily_features_from_grid(grid: DataFrame, min_values: dict | None = None, windows: list[tuple] = FEATURE_WINDOWS) -> DataFrame:
    """Aggregate a filled grid into one row per (location_id, date), with a column per window."""
    min_values = min_values or {}
    param = F.lower(F.col("parameter"))
    # A group holds one parameter, so features sharing a frame share one window column.
    frames = {c: (n, min_values.get(c, m)) for c, _p, n, m in windows}
    means = hourly.add_trailing_means(
        grid, "value", hourly.feature_order(), {"_m_{}_{}".format(n, m): (n, m) for n, m in set(frames.values())}
    )
    aggs = [
        F.max(F.when(param == F.lit(p), F.col("_m_{}_{}".format(*frames[c])))).alias(c)
        for c, p, _n, _m in windows
    ]
    return means.groupBy("location_id", "date").agg(*aggs, F.count(F.lit(1)).alias("_rows"))


def daily_features(readings: DataFrame, with_row_count: bool = False, added: list[tuple] = ()) -> DataFrame:
    """Raw readings to the daily feature table (location_id, date, eight features).

    ``with_row_count`` keeps ``_rows``, the day's grid row count. ``added`` has
    more features, in the form of ``FEATURE_WINDOWS``.
    """
    extra = [w[0] for w in added] + (["_rows"] if with_row_count else [])
    daily = daily_features_from_grid(grid_for_features(readings), windows=[*FEATURE_WINDOWS, *added])
    return daily.select("location_id", "date", *schemas.DAILY_FEATURES, *extra)
