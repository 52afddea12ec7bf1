"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source has the same expected number of copies, its
source's target over its size. The whole part is given to all. The fractional
part is rounded with dependence: two documents with fractional probabilities
trade expected words until one of them gets a whole copy or none, and the other
goes on with the rest. All expectations stay as they were, and so does the sum
of expected words, except for the last document left, which is rounded alone.

The trades run as a tree: first within hashed groups of each source, whose one
unsettled document then meets those of other groups. So a source of any size is
spread over many tasks. All draws are hashes of ``doc_id``, so a rerun agrees.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.text import word_count
from airshed.session import cut_lineage

FAN_IN = 4096
MOST_SOURCES = 100_000


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> dict[str | None, float]:
    """Words that the mix should take from each source.

    Sources in order of code points, null last, weigh ``weights`` in turn and
    share the words of all. A target stops at ``most`` times its source's size;
    the excess is shared anew by weight until no target is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(names, cycle(weights)))
    total, fixed = sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        by = sum(weight[s] for s in open_)
        target = {s: left * weight[s] / by for s in open_}
        above = [s for s in open_ if target[s] > most * sizes[s]]
        if not above:
            return {s: float(fixed.get(s, target.get(s, 0))) for s in names}
        fixed |= {s: most * sizes[s] for s in above}


def luck_of(draw: pd.Series) -> np.ndarray:
    """Hashes as numbers in [0, 1)."""
    return (draw.to_numpy(np.int64).view(np.uint64) >> np.uint64(11)) / 2.0**53


def traded(rows: pd.DataFrame) -> pd.DataFrame:
    """Settle all but at most one of the units of one group.

    Columns: ``size``, ``chance`` (probability of one more copy) and ``draw``
    (a hash). Settled units have chance 0 or 1. A unit without words has
    nothing to trade and is rounded alone.
    """
    rows = rows.sort_values("draw", kind="stable").reset_index(drop=True)
    luck = luck_of(rows["draw"])
    empty = (rows["size"] == 0).to_numpy()
    chance = np.where(empty, luck < rows["chance"], rows["chance"]).tolist()
    size, luck = rows["size"].to_list(), luck.tolist()
    held = None
    for i, p in enumerate(chance):
        if p in (0.0, 1.0):
            continue
        if held is None:
            held = i
            continue
        # one unit gains words as the other loses them, either way until one is settled
        up = min((1 - chance[held]) * size[held], p * size[i])
        down = min(chance[held] * size[held], (1 - p) * size[i])
        words = up if luck[i] * (up + down) < down else -down
        left = None
        for k, change in ((held, words), (i, -words)):
            chance[k] += change / size[k]
            if min(chance[k], 1 - chance[k]) < 1e-12:
                chance[k] = float(round(chance[k]))
            else:
                left = k
        held = left
    return rows.assign(chance=chance)


def settled(units: DataFrame, most: int) -> DataFrame:
    """Round every ``chance`` to 0 or 1, in levels of groups of about ``FAN_IN`` units of a source.

    ``n`` is the number of the source's units and ``most`` the largest ``n``.
    """
    schema, done = units.schema, None
    while True:
        last = most <= FAN_IN

        def level(rows: pd.DataFrame) -> pd.DataFrame:
            rows = traded(rows)
            if last:  # the one left over is rounded alone
                rows["chance"] = np.where(rows["chance"].isin((0.0, 1.0)), rows["chance"], luck_of(rows["draw"]) < rows["chance"])
            return rows[schema.names]

        groups = F.ceil(F.col("n") / FAN_IN)
        units = units.groupBy("source", F.pmod(F.xxhash64("draw"), groups).alias("group")).applyInPandas(level, schema)
        if last:
            return units if done is None else done.union(units)
        units = cut_lineage(units.withColumn("n", groups.cast("long")))
        whole = units.where("chance IN (0, 1)")
        done = whole if done is None else done.union(whole)
        units, most = units.where("chance NOT IN (0, 1)"), -(-most // FAN_IN)


def mix_units(docs: DataFrame, size: Column | None = None, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """What the mix takes: ``doc_id``, ``source``, ``content`` (hash of the text), ``rows``, ``size``, ``source_size``, ``target``, ``copies``.

    ``size`` counts a row's words by default. Rows that agree in id, source and
    text are one unit, so they all get the same copies. Null ids and sources
    are values like others. One row a source goes to the driver, as the weights
    are set there; more than ``MOST_SOURCES`` sources are an error.
    """
    words = word_count(F.col("text")) if size is None else size
    units = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64("text").alias("content"), words.alias("words"))
    units = cut_lineage(units.groupBy("doc_id", "source", "content").agg(F.count(F.lit(1)).alias("rows"), F.sum("words").alias("size")))
    found = units.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).limit(MOST_SOURCES + 1).collect()
    if len(found) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources")
    target = source_targets({r["source"]: r["size"] for r in found}, weights, most)
    facts = docs.sparkSession.createDataFrame([(r["source"], r["size"], target[r["source"]], r["n"]) for r in found], "of string, source_size long, target double, n long")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    units = units.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    units = units.withColumns({"whole": F.floor(copies), "chance": copies - F.floor(copies), "draw": F.xxhash64(F.lit("mix"), "doc_id", "source", "content")})
    units = settled(units, max((r["n"] for r in found), default=0))
    return units.select("doc_id", "source", "content", "rows", (F.col("size") / F.col("rows")).cast("long").alias("size"), "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def per_document(units: DataFrame) -> DataFrame:
    """One row a document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``."""
    return units.select("doc_id", "source", "size", "source_size", "target", "copies", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("nth")).drop("nth")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it has copies, with the same columns."""
    taken = mix_units(docs, None, weights, most).where("copies > 0")
    rows = docs.select(F.struct(*docs.columns).alias("doc"))  # so that no column name can clash
    same = (
        F.col("doc.doc_id").cast("long").eqNullSafe(taken["doc_id"])
        & F.col("doc.source").cast("string").eqNullSafe(taken["source"])
        & (F.xxhash64("doc.text") == taken["content"])
    )
    return rows.join(taken, same).select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
