"""Table operations on raw readings: filtering, conforming, de-duplication,
attributes, latest values, resampling and NowCast.

Per-sensor "latest" values use ``min_by``/``max_by`` aggregates, which Spark
combines map-side, so a busy sensor never has its rows gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions import timeparse

REQUIRED_COLUMNS = ["location_id", "datetime", "parameter", "value"]
OPTIONAL_COLUMNS = {"location": "string", "lat": "double", "lon": "double", "timezone": "string"}


class MissingColumnsError(ValueError):
    """Raised when required reading columns are absent."""


def filter_by_spec(df: DataFrame, spec: dict) -> DataFrame:
    """AND of column conditions: a list means any-of, a scalar means equals.

    Conditions on columns the table lacks are ignored; null never matches.
    """
    out = df
    for column, wanted in spec.items():
        if column not in df.columns:
            continue
        if isinstance(wanted, (list, tuple, set)):
            out = out.filter(F.col(column).isin(list(wanted)))
        else:
            out = out.filter(F.col(column) == F.lit(wanted))
    return out


def conform(df: DataFrame, required=REQUIRED_COLUMNS, optional=OPTIONAL_COLUMNS) -> DataFrame:
    """Check required columns (raising with their names), add absent optional ones as nulls."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    cols = [F.col(c) for c in required]
    for c, t in optional.items():
        cols.append(F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c))
    return df.select(*cols)


def dedupe_landings(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct ``columns`` with the first ``landed_at`` and the copy count."""
    return df.groupBy(*columns).agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("copies"))


def first_attributes(parsed: DataFrame, key: str, attrs: list[str], order: Column) -> DataFrame:
    """Per key: the first non-null value of each attribute by ``order``, independently."""
    aggs = [F.min_by(F.col(a), F.when(F.col(a).isNotNull(), order)).alias(a) for a in attrs]
    return parsed.groupBy(key).agg(*aggs, F.count(F.lit(1)).alias("n_rows"))


def latest_per_sensor(parsed: DataFrame, keys=("location_id", "sensors_id")) -> DataFrame:
    """Per sensor the reading with the latest UTC time; ties: larger value (null
    lowest), then smaller parameter text."""
    rank = F.struct(
        (-F.unix_micros(F.col("utc_time"))).alias("t"),
        F.col("value").isNull().cast("int").alias("vn"),
        (-F.col("value")).alias("v"),
        F.col("parameter").alias("p"),
    )
    best = parsed.groupBy(*keys).agg(F.min_by(F.struct("parameter", "utc_time", "value"), rank).alias("_r"))
    return best.select(*keys, "_r.parameter", "_r.utc_time", "_r.value")


def hourly_buckets(parsed: DataFrame, keys=("location_id", "parameter")) -> DataFrame:
    """Hourly count, sum and mean of values per key, with every hour between a
    key's first and last bucket present (empty ones: n 0, sum 0, mean null)."""
    v = timeparse.clean_value("value")
    b = parsed.withColumn("bucket_start", F.date_trunc("hour", F.col("utc_time"))).withColumn("_v", v)
    got = b.groupBy(*keys, "bucket_start").agg(
        F.count("_v").alias("n"), F.sum("_v").alias("value_sum"), F.avg("_v").alias("value_mean")
    )
    out = with_empty_hours(got, "bucket_start", list(keys), ["n", "value_sum", "value_mean"])
    return out.select(
        *keys,
        "bucket_start",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("value_sum", F.lit(0.0)).alias("value_sum"),
        "value_mean",
    )


def with_empty_hours(hours: DataFrame, time: str, keys: list[str], values: list[str]) -> DataFrame:
    """``hours``, one row per key and hour, with a row of null ``values`` for each hour missing between two rows of a key.

    Each row brings the empty hours up to the key's next row, so the input is read once. Other columns are carried along.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    following = F.lead(time).over(Window.partitionBy(*keys).orderBy(time))
    spread = hours.withColumn("_to", F.coalesce(following - hour, F.col(time))).withColumn("_at", F.explode(F.sequence(time, "_to", hour)))
    own = F.col("_at") == F.col(time)
    return spread.withColumns({v: F.when(own, F.col(v)) for v in values}).withColumn(time, F.col("_at")).drop("_to", "_at")


def continuous_hours(parsed: DataFrame, parameters: list[str]) -> DataFrame:
    """Per (location_id, lower-case parameter) a row for every UTC hour from the
    first to the last hour with a reading; ``value`` is the mean of that hour's
    non-null, non-negative readings, else null.  ``slot`` counts hours from
    the start of the series."""
    v = timeparse.clean_value("value")
    p = parsed.withColumn("parameter", F.lower("parameter")).filter(F.col("parameter").isin(parameters))
    p = p.withColumn("hour_start", F.date_trunc("hour", "utc_time")).withColumn("_v", F.when(v >= 0, v))
    per_hour = p.groupBy("location_id", "parameter", "hour_start").agg(F.avg("_v").alias("value"))
    first = F.min("hour_start").over(Window.partitionBy("location_id", "parameter").orderBy("hour_start"))
    out = with_empty_hours(per_hour.withColumn("_a", first), "hour_start", ["location_id", "parameter"], ["value"])
    slot = ((F.unix_seconds("hour_start") - F.unix_seconds("_a")) / 3600).cast("long")
    return out.withColumn("slot", slot).drop("_a")


def nowcast_pm(hours: DataFrame, weighting: str = "oldest", **more: str) -> DataFrame:
    """NowCast of PM over the last 12 hourly slots.

    With max and min over the slots that have a value, ``w = max(0.5, 1 - (max
    - min) / max)`` (1 when ``max <= 0``), and slot ``i`` weighs ``w ** i``.
    By default ``i = 0`` is the **oldest** slot, which gives the oldest hour
    the most weight; this is not the EPA NowCast, which favours the newest
    hour -- pass ``weighting="newest"`` for that.  Each further keyword adds a column of
    that name with its own weighting, such as ``nowcast_epa="newest"``.  Null before 12 slots exist
    or when fewer than 2 of the last 3 slots have a value.

    The grid is continuous, so slot ``h - j`` is ``lag(value, j)``; the twelve
    lags and the weighted sums are plain column arithmetic.
    """
    w = Window.partitionBy("location_id", "parameter").orderBy("slot")
    # c[i] is slot i of the 12, i = 0 the oldest (11 hours back).
    c = [F.lag("value", 11 - i).over(w) if i < 11 else F.col("value") for i in range(12)]
    d = hours.select("location_id", "parameter", "hour_start", "slot", *[x.alias(f"_c{i}") for i, x in enumerate(c)])
    cs = [F.col(f"_c{i}") for i in range(12)]
    cmax, cmin = F.greatest(*cs), F.least(*cs)
    d = d.withColumn("_w", F.when(cmax <= 0, F.lit(1.0)).otherwise(F.greatest(F.lit(0.5), F.lit(1.0) - (cmax - cmin) / cmax)))

    def weighted(favoured: str) -> Column:
        num, den = F.lit(0.0), F.lit(0.0)
        for i, ci in enumerate(cs):
            k = i if favoured == "oldest" else 11 - i
            weight = F.pow(F.col("_w"), F.lit(float(k)))
            num = num + F.when(ci.isNotNull(), weight * ci).otherwise(F.lit(0.0))
            den = den + F.when(ci.isNotNull(), weight).otherwise(F.lit(0.0))
        return num / den

    recent = sum((ci.isNotNull().cast("int") for ci in cs[9:]), F.lit(0))
    ok = (F.col("slot") >= 11) & (recent >= 2)
    columns = [F.when(ok, weighted(w)).alias(name) for name, w in {"nowcast": weighting, **more}.items()]
    return d.select("location_id", "parameter", "hour_start", *columns)


def nowcast_ozone(hours: DataFrame) -> DataFrame:
    """Ozone NowCast: the largest complete 8-hour mean among the 17 windows
    ending in the last 17 hours; null before 24 slots exist or when none is complete."""
    w = Window.partitionBy("location_id", "parameter").orderBy("slot")
    eight = w.rowsBetween(-7, 0)
    m8 = F.when(F.count("value").over(eight) == 8, F.avg("value").over(eight))
    d = hours.withColumn("_m8", m8)
    best = F.max("_m8").over(w.rowsBetween(-16, 0))
    return d.withColumn("nowcast", F.when(F.col("slot") >= 23, best)).select("location_id", "hour_start", "nowcast")
