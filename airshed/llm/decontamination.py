"""Benchmark passages in documents, found by the q-gram lemma and banded alignment.

A stretch of text within ``k`` edits of a benchmark item of ``m`` characters
shares at least ``(m - q + 1) - k q`` q-grams with it, all within ``k``
diagonals of each other. So three filters, each of which only drops what cannot
match, come before the alignment:

1. a text needs that many positions with any benchmark q-gram within the length
   of such a stretch;
2. an item needs that many shared q-grams in one of its diagonal bands, which
   overlap so that each group of neighbouring diagonals lies whole in one;
3. a banded alignment along that band then finds the least number of edits.

Short items must occur word for word, from one word boundary to another, and
those without a single q-gram must be the whole text.

Texts are compared in lower case with white space of any length as one blank.
The benchmark is cut into blocks of a fixed size, each small enough to be sent
to all tasks, and every document meets every block. Documents never meet each
other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12
EDITS = 0.06  # of an item's characters
SHORTEST = 50  # characters from which on edits are allowed
MOST_HITS = 1_000_000  # shared q-grams looked at together
BLOCK_CHARS = 4_000_000
TABLE_BITS = 22


def codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the normalised texts, one after another, and where each begins (and the end)."""
    clean = [" ".join(x.lower().split()) for x in texts]
    ends = np.cumsum([0, *map(len, clean)])
    return np.frombuffer("".join(clean).encode("utf-32-le", "surrogatepass"), "<u4"), ends


def qgrams(chars: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``Q`` = 4 + 8 characters from each position on."""
    if len(chars) < Q:
        return np.zeros(0, np.uint32)
    out, base = chars, 0x9E3779B1
    for width in (1, 2, 4):
        out = out[:-width] * np.uint32(base) + out[width:]
        base = base * base & 0xFFFFFFFF
        if width == 2:
            four = out
    return four[:-8] * np.uint32(base) + out[4:]


class Benchmark:
    """Benchmark items of ``Q`` characters or more with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]], edits: float = EDITS):
        self.ids = [i for i, _ in items]
        self.chars, self.ends = codes([x for _, x in items])
        self.sizes = np.diff(self.ends)
        # shorter items get fewer edits, so that a quarter of their q-grams must be there
        self.edits = np.where(self.sizes < SHORTEST, 0, np.minimum(edits * self.sizes, (0.75 * self.sizes - Q) / Q)).astype(int)
        self.least = self.sizes - Q + 1 - self.edits * Q
        grams = qgrams(self.chars)
        owner = np.repeat(np.arange(len(items)), self.sizes)[: len(grams)]
        at = np.arange(len(grams)) - self.ends[owner]
        inside = at + Q <= self.sizes[owner]
        self.keys = grams[inside].astype(np.uint64) << np.uint64(32) | owner[inside].astype(np.uint64)
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.at = self.keys[order], at[inside][order]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[grams[inside] >> np.uint32(32 - TABLE_BITS)] = True
        # a match cut into windows of this width has so many hits in one of them
        reach = self.sizes + self.edits
        self.window = int(reach.min(initial=1 << 30))
        self.fewest = int((-(-self.least // -(-reach // self.window))).min(initial=1 << 30))

    def candidates(self, chars: np.ndarray, ends: np.ndarray) -> list[int]:
        """Texts that may hold an item, by the number of their q-grams in any window."""
        grams = qgrams(chars)
        if not len(grams) or not self.ids:
            return []
        hits = np.cumsum(self.table[grams >> np.uint32(32 - TABLE_BITS)], dtype=np.int32)
        step = min(self.window, len(hits))
        many = np.flatnonzero(np.r_[hits[:step], hits[step:] - hits[:-step]] >= self.fewest)
        # a window may reach back into the text before; the next filter is exact
        found = np.unique(np.searchsorted(ends, many, "right") - 1)
        return [i for i in found.tolist() if ends[i + 1] - ends[i] >= Q]

    def hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Item and diagonal of each q-gram that the text shares with items, a few items at a time.

        Many items may share a phrase that a text repeats, so items are halved
        until their hits are at most ``MOST_HITS``.
        """
        grams = qgrams(text)
        place = np.flatnonzero(self.table[grams >> np.uint32(32 - TABLE_BITS)])
        keys = grams[place].astype(np.uint64) << np.uint64(32)
        todo = [(0, len(self.ids))]
        while todo:
            first, end = todo.pop()
            low, high = (np.searchsorted(self.keys, keys | np.uint64(x)) for x in (first, end))
            n = high - low
            if n.sum() > MOST_HITS and end - first > 1:
                todo += [((first + end) // 2, end), (first, (first + end) // 2)]
            elif n.any():
                entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                item = (self.keys[entry] & np.uint64(0xFFFFFFFF)).astype(np.int64)
                yield item, np.repeat(place, n) - self.at[entry] + self.sizes[item]  # never negative

    def matches(self, text: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``(item, start, end, edits)`` of the best place of each item that the text holds."""
        best: dict[int, tuple[int, int, int, int]] = {}
        for item, diagonal in self.hits(text):
            width = 2 * self.edits[item] + 1
            for shift in (0, 1):  # bands of twice the width, moved by half
                band = (diagonal + shift * width) // (2 * width)
                key, index, count = np.unique(item * (1 << 40) + band, return_inverse=True, return_counts=True)
                order, ends = np.argsort(index, kind="stable"), np.cumsum(count)
                for k in np.flatnonzero(count >= self.least[key >> 40]).tolist():
                    i = int(key[k] >> 40)
                    if i in best and not best[i][3]:
                        continue
                    usual = int(np.bincount(diagonal[order[ends[k] - count[k] : ends[k]]]).argmax()) - int(self.sizes[i])
                    found = self.verified(i, text, usual, (int(key[k] & ((1 << 40) - 1)), shift))
                    if found and (i not in best or found[2] < best[i][3]):
                        best[i] = (self.ids[i], *found)
        return list(best.values())

    def verified(self, i: int, text: np.ndarray, usual: int, band: tuple[int, int]) -> tuple[int, int, int] | None:
        """Start, end and edits of item ``i`` on diagonal ``usual`` if it stands there unchanged, else within the band."""
        size, edits = int(self.sizes[i]), int(self.edits[i])
        own, end = self.chars[self.ends[i] : self.ends[i] + size], usual + size
        if usual >= 0 and np.array_equal(text[usual:end], own):
            around = [chr(text[x]) for x in (usual - 1, end) if 0 <= x < len(text)]
            return None if size < SHORTEST and any(map(str.isalnum, around)) else (usual, end, 0)
        width = 2 * edits + 1
        return align(own, text, (2 * band[0] - band[1]) * width - size, 2 * width, edits) if edits else None


class Search:
    """All items of a block: long, short, and those that only a whole text can match."""

    def __init__(self, items: list[tuple[int, str]], edits: float = EDITS):
        sizes = [len(" ".join(x.lower().split())) for _, x in items]
        classes = [(SHORTEST, 1 << 62), (Q, SHORTEST)]  # apart, as short items make the first filter coarse
        parts = [[x for x, n in zip(items, sizes) if low <= n < high] for low, high in classes]
        self.parts = [Benchmark(x, edits) for x in parts if x]
        self.whole: dict[bytes, list[int]] = {}
        for (i, x), n in zip(items, sizes):
            if 0 < n < Q:
                self.whole.setdefault(codes([x])[0].tobytes(), []).append(i)

    def found(self, texts: list[str | None]) -> Iterator[tuple[int, list[tuple[int, int, int, int]]]]:
        """Position of each text that holds items, with its matches."""
        for at in range(0, len(texts), 512):
            chars, ends = codes([x or "" for x in texts[at : at + 512]])
            held: dict[int, list] = {}
            for part in self.parts:
                for i in part.candidates(chars, ends):
                    held.setdefault(i, []).extend(part.matches(chars[ends[i] : ends[i + 1]]))
            for i in np.flatnonzero(np.diff(ends) < Q).tolist() if self.whole else ():
                text = chars[ends[i] : ends[i + 1]]
                held.setdefault(i, []).extend((x, 0, len(text), 0) for x in self.whole.get(text.tobytes(), ()))
            yield from ((at + i, x) for i, x in held.items() if x)


def align(item: np.ndarray, text: np.ndarray, first: int, width: int, most: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the stretch of ``text`` closest to ``item``, on ``width`` diagonals from ``first`` on.

    ``None`` if it takes more than ``most`` edits. The stretch may start and end
    anywhere on the band; a path may leave the band by up to ``most`` diagonals.
    """
    first, width = first - most, width + 2 * most
    far = len(item) + len(text) + 1
    padded = np.full(len(item) + width + 1, 0xFFFFFFFF, np.uint32)
    lo, hi = max(0, first), min(len(text), first + len(padded))
    if hi > lo:
        padded[lo - first : hi - first] = text[lo:hi]
    diagonals = np.arange(width)
    inside = (first + diagonals >= 0) & (first + diagonals <= len(text))
    cost = np.where(inside, 0, far)
    start = first + diagonals
    for row, char in enumerate(item):
        swap = cost + (padded[row : row + width] != char)
        skip = np.r_[cost[1:] + 1, far]  # leave out a character of the item
        take = skip < swap
        cost, start = np.where(take, skip, swap), np.where(take, np.r_[start[1:], 0], start)
        # add characters of the text: the least of what stands to the left, plus the distance
        reach = np.minimum.accumulate(cost - diagonals)
        source = np.maximum.accumulate(np.where(cost - diagonals == reach, diagonals, 0))
        cost, start = reach + diagonals, start[source]
        end = first + row + 1 + diagonals
        cost = np.where((end < 0) | (end > len(text)), far, cost)
    best = int(np.argmin(cost))
    if cost[best] > most:
        return None
    return int(start[best]), int(first + len(item) + best), int(cost[best])


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``BLOCK_CHARS`` characters, read one partition at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").toLocalIterator():
        block.append(tuple(row))
        size += len(row[1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """Benchmark items in documents: ``doc_id``, ``item_id``, ``start``, ``end`` and ``edits``.

    One row for each item that a document holds, at its best place, in
    characters of the normalised text. Null texts and empty items match
    nothing. Rows that share an id are searched one by one.
    """
    found = None
    for items in benchmark_blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            block = Search(items, edits)
            for b in batches:
                rows = [(b.column(0)[i].as_py(), *m) for i, found in block.found(b.column(1).to_pylist()) for m in found]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "item_id", "start", "end", "edits"])

        part = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, "doc_id long, item_id long, start long, end long, edits long")
        found = part if found is None else found.union(part)
    return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start long, end long, edits long") if found is None else found


def without_matches(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns.

    One pass over the documents for each block of the benchmark.
    """
    at = docs.columns.index("text")
    for items in benchmark_blocks(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            block = Search(items, edits)
            for b in batches:
                keep = np.ones(b.num_rows, bool)
                keep[[i for i, _ in block.found(b.column(at).to_pylist())]] = False
                yield b.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
