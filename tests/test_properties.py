"""Properties of the scoring rules over many generated inputs."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from airshed import schemas
from airshed.functions import aqi as aqi_fn
from airshed.operators.components import components

FEATURE_SCHEMA = "location_id bigint, date date, " + ", ".join(f"{c} double" for c in schemas.DAILY_FEATURES)
TOPS = {"pm25_24h": 520.0, "pm10_24h": 620.0, "so2_24h": 1020.0, "o3_8h": 0.21, "co_8h": 52.0,
        "o3_1h": 0.62, "so2_1h": 1020.0, "no2_1h": 2100.0}

feature_rows = st.lists(
    st.tuples(*[st.one_of(st.none(), st.floats(min_value=0.0, max_value=TOPS[c], allow_nan=False)) for c in schemas.DAILY_FEATURES]),
    min_size=5, max_size=40,
)


def frame(spark, rows):
    data = [(i, dt.date(2024, 1, 1)) + r for i, r in enumerate(rows)]
    return spark.createDataFrame(data, FEATURE_SCHEMA)


@settings(max_examples=5, deadline=None)
@given(feature_rows)
def test_overall_is_largest_sub_index(spark, rows):
    for r in aqi_fn.score_features(frame(spark, rows)).collect():
        subs = [r[c] for c in schemas.SUB_INDEX_COLUMNS if r[c] is not None]
        assert r.aqi == (max(subs) if subs else None)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=0.0, max_value=500.4, allow_nan=False), min_size=5, max_size=60))
def test_pm25_index_never_falls_as_concentration_rises(spark, values):
    rows = [(v,) + (None,) * 7 for v in sorted(values)]
    got = [r.pm25_aqi for r in aqi_fn.score_features(frame(spark, rows)).orderBy("location_id").collect()]
    assert all(a <= b for a, b in zip(got, got[1:]))
    assert all(x is not None for x in got)


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    from airshed.plans import air_quality

    base = sorted(map(tuple, air_quality.daily_aqi(spark, sf0001).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(map(tuple, air_quality.daily_aqi(spark, sf0001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_pm10_cut_is_toward_zero(spark):
    r = aqi_fn.score_features(frame(spark, [(None, 54.999) + (None,) * 6])).first()
    assert r.pm10_aqi == 50


def test_components_equal_a_plain_search(spark):
    """A long chain in shuffled order, a ring, a star and random links between made-up numbers."""
    rng = random.Random(4)
    order = rng.sample(range(300), 300)
    pairs = list(zip(order, order[1:])) + [(1000 + i, 1000 + (i + 1) % 9) for i in range(9)] + [(2000, 2001 + i) for i in range(50)]
    pairs += [(rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)] + [(5000, 5000)]
    least = {n: n for pair in pairs for n in pair}
    while any(least[a] != least[b] for a, b in pairs):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {n: c for n, c in least.items() if any(n in p and p[0] != p[1] for p in pairs)}
