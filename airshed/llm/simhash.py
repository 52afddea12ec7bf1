"""Near duplicates by SimHash and a self-join of the binary trie of fingerprints.

A document's fingerprint has a bit set where more than half of its hashed word
shingles have it. Two distinct fingerprints are linked if they differ in at
most ``max_bits`` bits. The bits are cut into ``max_bits + 2`` blocks: linked
fingerprints agree in two blocks at least, so one trie for each pair of blocks
(those blocks first) finds every link below the nodes that share them. Each
such subtrie is joined with itself by walking pairs of nodes together and
leaving a pair once its prefixes differ in too many bits.

Exact copies share one fingerprint and are one leaf. Of a dense group only a
spanning forest is passed on, never all pairs; node pairs whose leaves are
already connected are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.text import partitions, raw_texts
from airshed.session import cut_lineage

BITS = 64


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of one text; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of each document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([fingerprint(x, shingle) for x in raw_texts(b.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(hashed, "doc_id long, fingerprint long")


def layouts(max_bits: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each pair of blocks: their joint width, and (first bit, width) of all blocks with that pair first."""
    n = max_bits + 2
    cuts = [BITS * i // n for i in range(n + 1)]
    blocks = [(cuts[i], cuts[i + 1] - cuts[i]) for i in range(n)]
    return [(blocks[i][1] + blocks[j][1], [blocks[i], blocks[j], *(b for k, b in enumerate(blocks) if k not in (i, j))]) for i, j in combinations(range(n), 2)]


def arranged(prints: np.ndarray, blocks: list[tuple[int, int]]) -> np.ndarray:
    """The fingerprints with their blocks of bits in this order, the first on top."""
    out = np.zeros_like(prints)
    for first, width in blocks:
        out = (out << np.uint64(width)) | ((prints >> np.uint64(first)) & np.uint64((1 << width) - 1))
    return out


def connected(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Labels (smallest index of the component) after the links a-b are added to ``label``."""
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(jumped := new[new], new):
            new = jumped
        new = new[label]
        if np.array_equal(new, label):
            return label
        label = new


def join_trie(keys: np.ndarray, shared: int, max_bits: int) -> np.ndarray:
    """Component label of each of the sorted distinct ``keys``, linked at ``max_bits`` differing bits below equal ``shared`` first bits.

    Nodes are ranges of ``keys``. The budget grows from one bit to
    ``max_bits``: close leaves are connected first, and node pairs within one
    component are then skipped, which keeps dense groups cheap.
    """
    n = len(keys)
    label = np.arange(n)
    heads = np.flatnonzero(np.r_[True, keys[1:] >> np.uint64(BITS - shared) != keys[:-1] >> np.uint64(BITS - shared)])
    tails = np.r_[heads[1:], n]
    crowded = tails - heads > 1
    heads, tails = heads[crowded], tails[crowded]
    for budget in range(1, max_bits + 1):
        todo = [(shared, np.stack([heads, tails, heads, tails, np.zeros_like(heads)]))]
        while todo:
            depth, pairs = todo.pop()
            if pairs.shape[1] > 1 << 18:  # depth first, in pieces, so that few pairs are held at a time
                todo += [(depth, part) for part in np.array_split(pairs, 2, axis=1)]
                continue
            a0, a1, b0, b1, used = pairs
            if not len(a0):
                continue
            single = (a1 - a0 == 1) & (b1 - b0 == 1)
            if single.any():
                x, y = a0[single], b0[single]
                near = np.bitwise_count(keys[x] ^ keys[y]) <= budget
                label = connected(n, x[near], y[near], label)
                a0, a1, b0, b1, used = pairs[:, ~single]
                if not len(a0):
                    continue
            if budget > 1:
                # the label at a range's ends and no change inside: all its leaves are connected
                steps = np.r_[0, np.cumsum(label[1:] != label[:-1])]
                joined = (steps[a1 - 1] == steps[a0]) & (steps[b1 - 1] == steps[b0]) & (label[a0] == label[b0])
                a0, a1, b0, b1, used = (x[~joined] for x in (a0, a1, b0, b1, used))
            bit = np.uint64(1 << (BITS - 1 - depth))
            above = ~np.uint64((1 << (BITS - depth)) - 1)
            am = np.clip(np.searchsorted(keys, (keys[a0] & above) | bit), a0, a1)
            bm = np.clip(np.searchsorted(keys, (keys[b0] & above) | bit), b0, b1)
            same = (a0 == b0) & (a1 == b1)
            new = [(a0, am, b0, bm, used), (am, a1, bm, b1, used), (a0, am, bm, b1, used + 1)]
            new = [np.stack(x) for x in new] + [np.stack([am, a1, b0, bm, used + 1])[:, ~same]]
            new = np.concatenate(new, axis=1)
            a0, a1, b0, b1, used = new
            keep = (a1 > a0) & (b1 > b0) & (used <= budget) & ~((a0 == b0) & (a1 - a0 == 1))
            todo.append((depth + 1, new[:, keep]))
    return label


def links(leaves: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` (node ids) that connect all fingerprints within ``max_bits`` bits.

    ``leaves`` has one row per distinct ``fingerprint`` with its ``node`` id.
    The links are a spanning forest of each subtrie, not all pairs.
    """
    tries = layouts(max_bits)
    parts = partitions(leaves.sparkSession)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = b.column(0).to_numpy().view(np.uint64)
            for t, (shared, blocks) in enumerate(tries):
                top = arranged(prints, blocks[:2]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(top), t, np.int32)), pa.array(top), b.column(0), b.column(1)], ["trie", "top", "fingerprint", "node"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[c.to_numpy() for c in b.columns] for b in batches if b.num_rows]
        if not held:
            return
        trie, prints, nodes = (np.concatenate(x) for x in zip(*held))
        for t, (shared, blocks) in enumerate(tries):
            mine = trie == t
            keys = arranged(prints[mine].view(np.uint64), blocks)
            order = np.argsort(keys)
            node, label = nodes[mine][order], join_trie(keys[order], shared, max_bits)
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], ["a", "b"])

    return (
        leaves.select("fingerprint", "node")
        .mapInArrow(spread, "trie int, top long, fingerprint long, node long")
        .repartition(parts, "trie", "top")
        .drop("top")
        .mapInArrow(joined, "a long, b long")
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that has a link.

    Alternates two steps until nothing changes: larger neighbours of a node
    move to its smallest neighbour, then a node's smaller neighbours do. The
    links stay distributed and each turn is written to the checkpoint folder.
    """

    def moved(out: DataFrame, larger: bool) -> DataFrame:
        least = out.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        with_least = out.join(least, "u")
        if larger:
            return with_least.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        own = least.select("u", F.col("m").alias("v"))
        return with_least.select(F.col("v").alias("u"), F.col("m").alias("v")).union(own)

    def digest(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()

    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    state = digest(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = moved(both, True)
        edges = moved(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")), False).where("u != v").distinct()
        edges = cut_lineage(edges)
        now = digest(edges)
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def groups(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """For each distinct ``fingerprint``: its ``component`` (a fingerprint) and ``component_id`` (smallest ``doc_id`` there)."""
    leaves = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    found = components(links(leaves.withColumn("node", F.col("fingerprint")), max_bits)).withColumnRenamed("node", "fingerprint")
    placed = leaves.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return placed.join(least, "component").select("fingerprint", "component", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included. Null and empty texts have fingerprint 0 and are
    linked like any other. Repeated rows stay repeated. Documents without an id
    link others too, but a null is a component's id only if all ids there are.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    return prints.join(groups(prints, max_bits), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def nameless(docs: DataFrame, shingle: int) -> DataFrame:
    """The rows without an id, each whole in ``row``, with their ``fingerprint``."""
    rows = docs.where("doc_id IS NULL").select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([fingerprint(x, shingle) for x in raw_texts(b.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view(np.int64))], ["row", "fingerprint"])

    return rows.mapInArrow(hashed, f"row {rows.schema['row'].dataType.simpleString()}, fingerprint long")


def keep_first(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    A group whose documents all lack an id keeps any one of them. Rows repeated
    under one id are kept once.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    placed = cut_lineage(groups(prints, max_bits))
    first = placed.select(F.col("component_id").alias("doc_id")).where("doc_id IS NOT NULL").distinct()
    known = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    unknown = nameless(docs, shingle).join(placed.where("component_id IS NULL"), "fingerprint").dropDuplicates(["component"])
    return known.union(unknown.select("row.*"))
