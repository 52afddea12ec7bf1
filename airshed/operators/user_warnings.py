"""Daily warnings for users about the cities that they followed at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import stored

UNHEALTHY_ABOVE = 100


def names(value: Column) -> Column:
    """Distinct strings of a JSON list, or a JSON string alone; other items are left out and unreadable text has none."""
    parsed = F.try_parse_json(value)
    listed = F.filter(F.try_variant_get(parsed, "$", "array<variant>"), lambda x: F.schema_of_variant(x) == "STRING")
    texts = F.transform(listed, lambda x: F.try_variant_get(x, "$", "string"))
    alone = F.when(F.schema_of_variant(parsed) == "STRING", F.array(F.try_variant_get(parsed, "$", "string")))
    return F.array_distinct(F.coalesce(alone, texts))


def followed(updates: DataFrame, last_date: Column) -> DataFrame:
    """``user_id, city, first, until``: the dates on which a user followed a city; a change counts from the next day on."""
    lists = updates.where("city IS NULL AND pref_key = 'cities'").withColumn("first", F.date_add(F.to_date("updated_at"), 1))
    kept = lists.groupBy("user_id", "first").agg(F.max_by("pref_value", F.struct("updated_at", "update_id")).alias("value"))
    following = F.lead("first").over(Window.partitionBy("user_id").orderBy("first"))
    spans = kept.withColumn("until", F.coalesce(F.date_sub(following, 1), last_date))
    return spans.select("user_id", F.explode(names(F.col("value"))).alias("city"), "first", "until")


def user_warnings(updates: DataFrame, cities: DataFrame, daily: DataFrame, above: int = UNHEALTHY_ABOVE) -> DataFrame:
    """``user_id, date, warnings``: the followed cities with an AQI above ``above`` that day, worst first, then by name.

    ``daily`` has ``location_id, date, aqi, level``. Users and days meet by city
    and month, so a long history of changes isn't compared with every day.
    """
    named = cities.select(F.col("name").alias("city"), F.col("location_id").alias("monitor")).where("monitor IS NOT NULL")
    bad = daily.where(F.col("aqi") > above).withColumn("monitor", F.col("location_id").cast("string"))
    bad = named.join(bad, "monitor").groupBy("city", "date").agg(F.max(F.struct("aqi", "level")).alias("r"))
    # stored, as it is read twice and takes the scoring of all readings to find
    bad = stored(bad.select("city", "date", "r.aqi", "r.level", F.trunc("date", "month").alias("month")))
    span = bad.agg(F.min("date").alias("_from"), F.max("date").alias("_to"))
    wanted = followed(updates, F.lit("9999-12-31").cast("date")).crossJoin(F.broadcast(span)).where("first <= _to AND until >= _from AND first <= until")
    months = F.sequence(F.trunc(F.greatest("first", "_from"), "month"), F.trunc(F.least("until", "_to"), "month"), F.expr("INTERVAL 1 MONTH"))
    wanted = wanted.select("user_id", "city", "first", "until", F.explode(months).alias("month"))
    hits = bad.join(wanted, ["city", "month"]).where("date BETWEEN first AND until")
    order = F.struct((-F.col("aqi")).alias("rank"), "city", "aqi", "level")
    listed = hits.groupBy("user_id", "date").agg(F.sort_array(F.collect_list(order)).alias("w"))
    return listed.select("user_id", "date", F.transform("w", lambda x: F.struct(x["city"].alias("city"), x["aqi"].alias("aqi"), x["level"].alias("level"))).alias("warnings"))
