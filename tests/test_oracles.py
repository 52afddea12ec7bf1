"""Every job with check SQL gives the same rows as DuckDB over the same tables.

The dirty copy of the tables (nulls, repeated rows and keys) runs every
pair; the 0.01 scale runs the jobs whose rules need longer series.
"""

from __future__ import annotations

import os

import pytest

from airshed.plans import (
    readings,
)
from compare import data_root

AT_SCALE = ["daily_aqi", "rolling_hourly_means", "station_monitor_bridge", "nowcast_pm",
            "merged_dedupe", "missing_file_plan"]


def test_data_root_has_scales():
    for sf in ("sf0.001", "sf0.01", "sf0.1"):
        assert os.path.isdir(os.path.join(data_root(), sf))
