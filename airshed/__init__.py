"""airshed: air-quality analytics and forecasting as Spark DataFrame jobs.

The package reads hourly pollutant readings and daily surface weather, pairs
weather stations with nearby monitors, fills hourly gaps, derives rolling
features, scores the US EPA Air Quality Index and NowCast, trains and serves
next-day forecasts, and turns AQI values into health advisories and poster
prompts.  Every step is a function from DataFrame to DataFrame built from
native Spark expressions, so Catalyst can prune, push down and fuse them.

Layout:

- ``functions``: Column-level building blocks (time parsing, exact rounding,
  AQI bands, health levels, great-circle geometry).
- ``operators``: table-level transforms (gap filling, rolling windows, daily
  features, radius join, series preparation, forecasting).
- ``sources``: readers and writers for tables, CSV archives and JSON payloads.
- ``plans``: the named jobs, each taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs for landing reading files.
"""

__version__ = "0.1.0"
