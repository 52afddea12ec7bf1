"""Line deduplication by a fixed-depth tree of log templates.

A line goes down the tree by its number of words and then by its first
``DEPTH`` words; words with a digit are variable fields. Lines that reach one
leaf and agree in ``SIMILARITY`` of their words share a template, in which the
words that differ are variable too. Where a template recurs in several
documents, its lines stay in the document with the smallest id and are dropped
from the others.

Rows of numbers are data, not boilerplate. A line with more variable fields than other
words is therefore compared by its own text. So are lines of one or two words. Such
lines turn up in a few documents by chance, so they must recur in ``PLAIN_DOCUMENTS``.

Equal lines are counted together before they meet, so a very common line is one
row. A leaf with many lines is first matched in groups, and only the
groups' templates meet in one task. Words are compared as 16-bit hashes.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.text import partitions, raw_texts, stored

DEPTH = 4
SIMILARITY = 0.8
SHORT = 3  # words; shorter lines are plain
PLAIN_DOCUMENTS = 5
LEAF = 500  # lines of a leaf that are matched together
VARIABLE = 0  # the hash that stands for a variable field


class WordHashes(dict):
    """16-bit hash of each word; words with a digit are variable fields."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = found = VARIABLE if re.search(rb"[0-9]", word) else xxhash.xxh64_intdigest(word) % 65535 + 1
        return found


def template_lines(docs: DataFrame) -> DataFrame:
    """Every distinct line of every row that has a word: ``leaf``, ``line`` (a hash), ``words`` (hashes as bytes), ``doc_id``, ``row`` and its ``places``.

    A plain line has a leaf of its own and no ``words``: its hash is that of its text. In
    one of two words, a variable field beside a word counts as any other.
    """
    names = ["leaf", "line", "words", "doc_id", "row", "places"]
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
    digest = xxhash.xxh64_intdigest

    def placed(found: list[bytes], hashes: WordHashes) -> tuple[int, int, bytes]:
        words = array("H", map(hashes.__getitem__, found))
        fields = words.count(VARIABLE)
        if len(found) < SHORT or 2 * fields > len(found):
            said = [b"0" if w == VARIABLE else x for w, x in zip(words, found)] if len(found) < SHORT and fields < len(found) else found
            own = digest(b" ".join(said), len(found)) - (1 << 63)
            return own, own, b""
        data = words.tobytes()
        return digest(data[: 2 * DEPTH], len(found)) - (1 << 63), digest(data) - (1 << 63), data

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            rows = []
            for doc_id, row, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), raw_texts(b.column(2))):
                own: dict[tuple, list[int]] = {}
                for no, line in enumerate(text.lower().split(b"\n")):
                    if found := line.split():
                        own.setdefault(placed(found, hashes), []).append(no)
                rows += [(*line, doc_id, row, places) for line, places in own.items()]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    return keyed(docs).select("doc_id", "row", "text").mapInArrow(parsed, "leaf long, line long, words binary, doc_id long, row long, places array<int>")


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``row``, a hash of both that tells rows of one id apart."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return rows.withColumn("row", F.xxhash64("doc_id", "text"))


def matched(lines: list[bytes]) -> list[tuple[int, bytes]]:
    """For each line of one leaf: the index of the first line of its template, and the template's words."""
    rows = np.frombuffer(b"".join(lines), np.uint16).reshape(len(lines), -1)
    known, first, of = np.empty_like(rows), [], []
    for i, line in enumerate(rows):
        if first:
            alike = (known[: len(first)] == line).mean(axis=1)
            best = int(alike.argmax())
            if alike[best] >= SIMILARITY:
                known[best][known[best] != line] = VARIABLE
                of.append(best)
                continue
        known[len(first)] = line
        of.append(len(first))
        first.append(i)
    return [(first[k], known[k].tobytes()) for k in of]


MATCHED = "leaf long, line long, template long, words binary, first long, last long, unnamed boolean, keeper long"


def templates(lines: DataFrame, groups: Column | int) -> DataFrame:
    """The template of each of the distinct ``lines``, matched in so many ``groups`` of its leaf.

    Where a leaf is one group, only lines of recurring templates come back, with the ``keeper``, the
    smallest id that has the template. Elsewhere all do: ``template`` is the first
    line's hash, and that line carries what its template has, for matching the groups' templates.
    """
    rows = lines.withColumn("groups", F.lit(groups) if isinstance(groups, int) else groups)
    rows = rows.select("leaf", F.pmod("line", "groups").cast("int").alias("salt"), "line", "words", "first", "last", "unnamed", (F.col("groups") == 1).alias("whole"))
    dealt = rows.repartition(partitions(lines.sparkSession), "leaf", "salt").sortWithinPartitions("leaf", "salt", "line")
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_(), pa.int64())

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        found = []
        for (leaf, _), group in groupby(rows, key=lambda r: r[:2]):
            group = list(group)
            of = matched([r[3] for r in group]) if len(group) > 1 else [(0, group[0][3])]
            ids: dict[int, tuple] = {}
            for (k, _), (_, _, _, _, first, last, unnamed, _) in zip(of, group):
                a, b, c = ids.get(k, (None, None, False))
                named = [x for x in (a, b, first, last) if x is not None]
                ids[k] = min(named, default=None), max(named, default=None), c or unnamed
            for i, ((k, words), row) in enumerate(zip(of, group)):
                first, last, unnamed = ids[k]
                if not row[7]:
                    found.append((leaf, row[2], group[k][2], *((words, first, last, unnamed) if i == k else (None,) * 4), None))
                elif first is not None and (first < last or unnamed):
                    found.append((leaf, row[2], group[k][2], None, None, None, None, first))
            if len(found) >= 20_000:
                yield made(found)
                found = []
        if found:
            yield made(found)

    def made(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], [c.split()[0] for c in MATCHED.split(", ")])

    return dealt.mapInArrow(grouped, MATCHED)


def recurring_lines(lines: DataFrame) -> DataFrame:
    """``line`` and ``keeper``, the smallest id that has its template, of all lines to be dropped elsewhere."""
    distinct = stored(lines.groupBy("leaf", "line", "words").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n"), (F.count(F.lit(1)) > F.count("doc_id")).alias("unnamed"),
    ))
    plain = distinct.where(f"words = X'' AND n >= {PLAIN_DOCUMENTS} AND (first < last OR unnamed)").select("line", F.col("first").alias("keeper")).where("keeper IS NOT NULL")
    other = distinct.where("words != X''")
    large = stored(other.groupBy("leaf").agg(F.count(F.lit(1)).alias("size")).where(f"size > {LEAF}"))
    sized = other.join(large, "leaf", "left")
    near = stored(templates(sized, F.coalesce(F.ceil(F.col("size") / LEAF), F.lit(1))))
    tops = templates(near.where("words IS NOT NULL"), 1).select(F.col("line").alias("template"), "keeper")
    joined = near.where("keeper IS NULL").select("line", "template").join(tops, "template").select("line", "keeper")
    return plain.union(near.where("keeper IS NOT NULL").select("line", "keeper")).union(joined)


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without recurring lines, ``n_lines`` and ``n_dropped`` of every document.

    Null texts stay null and have no lines. Lines repeated inside one document
    only are kept. Rows that share an id keep a line together or drop it together, each by its own
    text. A document without an id drops a line that one with an id has; lines that only
    documents without an id have are kept.
    """
    lines = stored(template_lines(docs))
    found = lines.select("line", "doc_id", "row", "places").join(recurring_lines(lines), "line").where("doc_id IS NULL OR doc_id != keeper")
    gone = found.groupBy("row").agg(F.flatten(F.collect_set("places")).alias("gone"))
    marked = keyed(docs).join(gone, "row", "left")
    parts = F.split("text", "\n", -1)
    kept = F.filter(parts, lambda x, i: ~F.array_contains(F.coalesce("gone", F.array().cast("array<int>")), i))
    return marked.select(
        "doc_id", F.array_join(kept, "\n").alias("text"), F.coalesce(F.size(parts), F.lit(0)).cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped")
    )
