"""Approximate and sampling jobs stay within their stated bounds."""

from __future__ import annotations

import math

import numpy as np

from airshed.plans import air_quality_sql, readings, sites
from compare import duck

PM25_VALUES = "WITH " + air_quality_sql.PARSED_READINGS_CTE + """
SELECT location_id, CAST(year(utc_time) AS INTEGER) AS year, CAST(month(utc_time) AS INTEGER) AS month, value
FROM parsed WHERE lower(parameter) = 'pm25' AND value IS NOT NULL AND NOT isnan(value) AND value >= 0"""

DAILY_DISTINCT = "WITH " + air_quality_sql.PARSED_READINGS_CTE + """
SELECT date, count(*) AS n_rows, count(DISTINCT location_id) AS monitors, count(DISTINCT sensors_id) AS sensors
FROM parsed WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY date"""


def test_percentiles_are_close_in_rank(spark, sf001):
    got = {(r.location_id, r.year, r.month): r for r in readings.approx_pm25_percentiles(spark, sf001).collect()}
    values = duck(sf001, PM25_VALUES)
    groups = values.groupby(["location_id", "year", "month"])["value"]
    assert len(got) == groups.ngroups
    for key, series in groups:
        vals = np.sort(series.to_numpy())
        n = len(vals)
        row = got[tuple(int(k) for k in key)]
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.98, row.p98)):
            target = math.ceil(q * n)
            lo = np.searchsorted(vals, est, side="left") + 1
            hi = np.searchsorted(vals, est, side="right")
            assert est in vals
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_daily_monitor_counts_within_five_percent(spark, sf001):
    got = {r.date: r for r in readings.approx_daily_monitor_count(spark, sf001).collect()}
    exact = duck(sf001, DAILY_DISTINCT)
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        row = got[rec.date.date()]
        assert row.n_rows == rec.n_rows
        assert abs(row.monitors - rec.monitors) <= 0.05 * rec.monitors
        assert abs(row.sensors - rec.sensors) <= 0.05 * rec.sensors


def test_station_sample_is_exact_and_repeatable(spark, sf001):
    n = duck(sf001, "SELECT count(DISTINCT station_id) AS n FROM weather_days")["n"][0]
    first = sorted(r.station_id for r in sites.station_sample(spark, sf001).collect())
    again = sorted(r.station_id for r in sites.station_sample(spark, sf001).collect())
    assert len(first) == max(1, int(n * 0.001)) == len(set(first))
    assert first == again
    bigger = sites.station_sample(spark, sf001, rate=0.5)
    assert bigger.count() == max(1, int(n * 0.5))
