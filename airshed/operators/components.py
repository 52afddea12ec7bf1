"""Connected components of links that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.session import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for each node of the links ``a``, ``b``.

    Every node points to the smallest neighbour it knows. In each turn the nodes
    that a link joins pass on the smaller of what they point to, and pointers to
    pointers are shortened, so a chain takes about the logarithm of its length.
    """
    links = stored(links.where("a != b").select("a", "b").union(links.where("a != b").select("b", "a")).distinct())
    found = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node"))
    while True:
        near = links.join(found, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = found.join(near, F.col("node") == F.col("a")).select("node", "component", F.least("component", "near").alias("low"))
        # what a node pointed to learns of the smaller one too
        told = lower.groupBy("component").agg(F.min("low").alias("told")).withColumnRenamed("component", "root")
        lower = stored(lower.join(told, F.col("component") == F.col("root")).select("node", "component", F.least("low", "told").alias("low")))
        ends = lower.select(F.col("node").alias("end"), F.col("low").alias("further"))
        after = stored(lower.join(ends, F.col("low") == F.col("end")).select("node", F.least("low", "further").alias("component"), F.col("component").alias("before")))
        if after.where("component != before").isEmpty():
            return after.select("node", "component")
        found = after.drop("before")
