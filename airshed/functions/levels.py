"""Health levels and labels for AQI values.

Two scales are kept, because they disagree on fractions, negatives and values
over 500:

- :func:`health_level` uses upper bounds only (``aqi <= 50`` is Good, so a
  negative value is Good and 50.5 is Moderate) and returns null for null.
- :func:`category_label` uses six closed integer bands; any other value,
  including 50.5, -1 and 600, is out of range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English health levels by inclusive upper bound, with colour (RGB) and alert severity.
HEALTH_LEVELS = [
    (50, "Good", "0,153,102", "success"),
    (100, "Moderate", "255,222,51", "info"),
    (150, "Unhealthy for Sensitive Groups", "255,153,51", "warning"),
    (200, "Unhealthy", "204,0,51", "error"),
    (300, "Very Unhealthy", "102,0,153", "error"),
    (None, "Hazardous", "126,0,35", "error"),
]

# Chinese category labels by closed AQI band; other values are out of range.
CATEGORY_BANDS = [
    (0, 50, "优"),
    (51, 100, "良"),
    (101, 150, "轻度污染"),
    (151, 200, "中度污染"),
    (201, 300, "重度污染"),
    (301, 500, "危险"),
]
CATEGORY_OUT_OF_RANGE = "超标"
CATEGORY_UNKNOWN = "未知"


def _missing(aqi: Column) -> Column:
    return aqi.isNull() | F.isnan(aqi.cast("double"))


def _by_upper_bound(aqi: Column, pick: int) -> Column:
    expr = F.when(_missing(aqi), F.lit(None).cast("string"))
    for bound, *rest in HEALTH_LEVELS:
        value = F.lit(rest[pick])
        expr = expr.when(aqi <= F.lit(bound), value) if bound is not None else expr.otherwise(value)
    return expr


def health_level(aqi: Column) -> Column:
    """English level of an AQI value; null for null or NaN."""
    return _by_upper_bound(aqi, 0)


def level_rgb(aqi: Column) -> Column:
    return _by_upper_bound(aqi, 1)


def level_alert(aqi: Column) -> Column:
    return _by_upper_bound(aqi, 2)


def level_number(aqi: Column) -> Column:
    """1-6 by the upper-bound scale; null for null."""
    expr = F.when(_missing(aqi), F.lit(None).cast("int"))
    for i, (bound, *_rest) in enumerate(HEALTH_LEVELS, start=1):
        expr = expr.when(aqi <= F.lit(bound), F.lit(i)) if bound is not None else expr.otherwise(F.lit(i))
    return expr


def category_label(aqi: Column, null_label: str | None = None) -> Column:
    """Chinese category of an AQI value by closed bands; out-of-range label otherwise.

    Null input gives ``null_label`` (null by default, as the pipeline keeps it).
    """
    expr = F.when(_missing(aqi), F.lit(null_label).cast("string"))
    for lo, hi, label in CATEGORY_BANDS:
        expr = expr.when((aqi >= F.lit(lo)) & (aqi <= F.lit(hi)), F.lit(label))
    return expr.otherwise(F.lit(CATEGORY_OUT_OF_RANGE))


def category_number(aqi: Column) -> Column:
    expr = F.when(_missing(aqi), F.lit(None).cast("int"))
    for i, (lo, hi, _label) in enumerate(CATEGORY_BANDS, start=1):
        expr = expr.when((aqi >= F.lit(lo)) & (aqi <= F.lit(hi)), F.lit(i))
    return expr
