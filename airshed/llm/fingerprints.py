"""Fingerprints of documents as sums of vectors hashed from their paragraphs.

A paragraph is a line. Its vector has ``EXACT`` numbers hashed from the whole
line, and counters that say, for each of 64 hashed signs, how many phrases (runs
of up to three words, from the line's start on) have the sign. A document's
fingerprint is the sum of its paragraphs' vectors, number by number modulo a
power of two. So the order of paragraphs doesn't matter, and a paragraph is put
in or taken out by adding or subtracting its vector. The first numbers tell
whether two documents have the same paragraphs, the counters how alike they are.

All of it is made of built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.text import partitions, range_edges, range_of

EXACT = 4
MODULUS = 1 << 62
PACKS = 32  # numbers of two counters each, wide enough for the phrases of any text
COUNTERS = 1 | 1 << 32
PHRASE = r"[^ \n]+(?: [^ \n]+){0,2}"


def added(a: Column, b: Column) -> Column:
    return (a + b).bitwiseAND(F.lit(MODULUS - 1))


def text_vector(text: Column) -> Column:
    """The fingerprint of a text as an array of longs; null counts as empty.

    First ``EXACT`` sums over paragraphs, then ``PACKS`` numbers of packed
    counters, last the number of phrases.
    """
    text, zero = F.coalesce(text, F.lit("")), F.lit(0).cast("long")
    lines = F.transform(F.split(text, "\n", -1), lambda x: F.array(*[F.xxhash64(F.lit(i), x).bitwiseAND(F.lit(MODULUS - 1)) for i in range(EXACT)]))
    exact = F.aggregate(lines, F.array_repeat(zero, EXACT), lambda a, x: F.zip_with(a, x, lambda p, q: added(p, q)))
    signs = F.transform(F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0)), lambda x: F.xxhash64(x))
    names = [f"c{i}" for i in range(PACKS)]
    counters = F.aggregate(
        signs,
        F.struct(*[zero.alias(c) for c in names], zero.alias("n")),
        lambda a, h: F.struct(
            *[added(a[c], F.shiftrightunsigned(h, i).bitwiseAND(F.lit(COUNTERS))).alias(c) for i, c in enumerate(names)], (a["n"] + 1).alias("n")
        ),
        lambda a: F.array(*[a[c] for c in names], a["n"]),
    )
    return F.concat(exact, counters)


def merged_vector(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint with the paragraphs of ``b`` put into ``a``, or taken out of it (``sign`` -1)."""
    return F.zip_with(a, b, lambda x, y: added(x, sign * y))


def written(vector: Column) -> Column:
    """The fingerprint as text."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: cosine of the counters, taken as sums of signs; 1 for equal fingerprints."""

    def product(a: Column, b: Column) -> Column:
        n, m = F.element_at(a, -1), F.element_at(b, -1)

        def two(p: Column, q: Column) -> Column:
            digit = lambda x, i: 2 * F.shiftright(x, 32 * i).bitwiseAND(F.lit((1 << 32) - 1))
            return sum(((digit(p, i) - n) * (digit(q, i) - m)).cast("double") for i in range(2))

        return F.aggregate(F.zip_with(F.slice(a, EXACT + 1, PACKS), F.slice(b, EXACT + 1, PACKS), two), F.lit(0.0), lambda s, x: s + x)

    length = F.sqrt(product(a, a) * product(b, b))
    cosine = F.when(length > 0, product(a, b) / length).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def with_next(docs: DataFrame, partition_count: int) -> DataFrame:
    """``doc_id``, ``text``, ``vector`` and those of the next document by ``doc_id`` (after the last: the first).

    The documents are dealt by ranges of ``doc_id``; each range also gets a
    copy of the first document behind it, marked in ``copy``. So the order is
    followed without one task that sees all rows. Rows without an id come
    first; rows that share one follow each other by text.
    """
    first = F.lit(-(1 << 63))
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), first).alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    edges = range_edges(rows, "key", partition_count)
    own = range_of(F.col("key"), edges)
    before = F.when(own == 0, max(0, len(edges) - 1)).otherwise(own - 1)
    place = lambda at, copy: F.struct(at.alias("range"), F.lit(copy).alias("copy"))
    places = F.when(F.col("key").isin(edges), F.array(place(own, False), place(before, True))).otherwise(F.array(place(own, False)))
    dealt = rows.withColumn("vector", text_vector(F.col("text"))).select("*", F.explode(places).alias("at")).select("doc_id", "key", "text", "vector", "at.*")
    order = Window.partitionBy("range").orderBy("copy", "key", "text")
    following = dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in ("text", "vector")])
    return following.where("NOT copy").select("doc_id", "text", "vector", "next_text", "next_vector")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, to see how they tell edits apart.

    The edited text has its last half (rounded down) replaced by as many first
    characters of the next document, or all it has. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.
    """
    rows = with_next(docs, partitions(docs.sparkSession)).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", "n_chars", "vector", "next_vector", edited.alias("edited"))
    rows = rows.select("*", F.sha2("edited", 256).alias("edited_sha256"), text_vector(F.col("edited")).alias("edited_vector"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", written(F.col("vector")).alias("fingerprint"), written(F.col("edited_vector")).alias("edited_fingerprint"),
        likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"), likeness(F.col("vector"), F.col("next_vector")).alias("near_next"),
    )
