"""Packing of documents into token sequences of one length, by non-negative least squares.

Documents longer than a sequence fill whole ones, which leaves a last piece.
The histogram of piece lengths is all that the plan needs, and it never has
more entries than a sequence has tokens. Every pair and triple of lengths that
fills a sequence exactly is a pattern. Non-negative least squares finds how
often to repeat each, so that together they use up the histogram. After
rounding, the pieces left over are laid end to end and cut where a sequence is
full.

Each piece finds its place by its length and its number among the pieces of
that length, so documents never meet in one task.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.byte_bpe import encoder
from airshed.llm.text import raw_texts, stored

PIECES = "part int, size int, number long, doc_id long, start long, doc_tokens long, ids binary"
PACKED = "doc_id long, start long, length int, doc_tokens long, sequence_id long, offset int, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """The ids of every text and ``end_id``, in pieces of ``window`` ids and a shorter last one.

    ``number`` counts the pieces of one ``size`` within a ``part`` of the table.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, numbers = encoder(tokenizer).encode_to_numpy, TaskContext.get().partitionId(), Counter()
        for b in batches:
            rows, held = [], 0
            for doc_id, text in zip(b.column(0).to_pylist(), raw_texts(b.column(1))):
                ids = np.append(encode(text.decode("utf-8", "replace"), allowed_special="all"), end_id).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((part, len(piece), numbers[len(piece)], doc_id, start, len(ids), piece.tobytes()))
                    numbers[len(piece)] += 1
                held += len(ids)
                if held > 1 << 20:
                    yield batch(rows, PIECE_TYPES)
                    rows, held = [], 0
            yield batch(rows, PIECE_TYPES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


PIECE_TYPES = pa.schema([("part", pa.int32()), ("size", pa.int32()), *((x, pa.int64()) for x in ("number", "doc_id", "start", "doc_tokens")), ("ids", pa.binary())])
PACKED_TYPES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int32()), ("ids", pa.binary())])


def batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def patterns(sizes: np.ndarray, window: int) -> np.ndarray:
    """All pairs and triples of ``sizes``, each in ascending order, that add up to ``window``; pairs have a 0 in front."""
    has = np.zeros(window + 1, bool)
    has[sizes] = True
    has[0] = True  # no third piece
    a, b = (x.ravel() for x in np.meshgrid(np.flatnonzero(has), np.flatnonzero(has), indexing="ij"))
    c = window - a - b
    fits = (0 < b) & (a <= b) & (b <= c)
    fits[fits] = has[c[fits]]
    return np.stack([a, b, c], 1)[fits]


def repeats(found: np.ndarray, histogram: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Non-negative repeats of each pattern whose pieces come nearest to ``histogram`` in the least-squares sense.

    An active-set method: patterns that would lower the error most join the set,
    several a round as long as they share no length; then the set's best repeats are
    solved for, and patterns that fall to zero on the way there leave it. It ends
    early if no pattern helps. Any non-negative answer can be packed, so the number of rounds
    affects only how many pieces are left over.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0
    x = np.zeros(len(found))
    active = np.zeros(len(found), bool)
    least = 1e-9 * max(1.0, wanted.max())

    def used(which: np.ndarray) -> np.ndarray:
        table = np.zeros((len(wanted), len(which)))
        for column in found[which].T:
            np.add.at(table, (column, np.arange(len(which))), 1.0)
        table[0] = 0
        return table

    for _ in range(rounds):
        left = wanted - np.bincount(found.ravel(), np.repeat(x, 3), len(wanted))
        left[0] = 0
        gain = np.where(active, 0, left[found].sum(1))
        taken, joined = set(), 0
        for p in np.argsort(-gain, kind="stable")[: 8 * len(wanted)]:
            if gain[p] <= least:
                break
            mine = set(found[p].tolist()) - {0}
            if not mine & taken:
                taken |= mine
                active[p] = True
                joined += 1
        if not joined:
            break
        while active.any():
            which = np.flatnonzero(active)
            table = used(which)
            best = np.linalg.solve(table.T @ table + 1e-9 * np.eye(len(which)), table.T @ wanted)
            if best.min() > 0:
                x[which] = best
                break
            low = best <= 0
            now = x[which]
            step = (now[low] / np.maximum(now[low] - best[low], 1e-300)).min()
            x[which] = now + step * (best - now)
            gone = which[low & (x[which] <= least)]
            x[gone] = 0
            active[gone] = False
    return x


class Plan(NamedTuple):
    """Where the pieces of each length go.

    ``runs`` has, by length, ascending ``(first number, first sequence, offset)``:
    from that number on, each piece goes into the next sequence at that offset. From
    ``(first number, position)`` of ``rest`` on, pieces lie end to end in a stream
    of ``tokens`` ids, whose sequences start at ``first``.
    """

    window: int
    runs: dict[int, list[tuple[int, int, int]]]
    rest: dict[int, tuple[int, int]]
    first: int
    tokens: int

    def places(self, size: int, number: int) -> list[tuple[int, int, int, int]]:
        """``(from, to, sequence, offset)`` of each part that a piece is cut into."""
        since, position = self.rest[size]
        if number < since:
            runs = self.runs[size]
            start, sequence, offset = runs[bisect_right(runs, number, key=lambda r: r[0]) - 1]
            return [(0, size, sequence + number - start, offset)]
        out, at, done = [], position + (number - since) * size, 0
        while done < size:
            sequence, begin, end = self.sequence_at(at + done)
            stop = min(size, end - at)
            out.append((done, stop, sequence, at + done - begin))
            done = stop
        return out

    def sequence_at(self, position: int) -> tuple[int, int, int]:
        """Sequence, start and end of the one that holds a position of the stream.

        What is left after the last full sequence is cut into powers of two, which need no padding.
        """
        full = self.tokens // self.window
        if position < full * self.window:
            k = position // self.window
            return self.first + k, k * self.window, (k + 1) * self.window
        sequence, begin, left = self.first + full, full * self.window, self.tokens % self.window
        while True:
            size = 1 << left.bit_length() - 1
            if position < begin + size:
                return sequence, begin, begin + size
            sequence, begin, left = sequence + 1, begin + size, left - size


def plan(histogram: dict[int, int], window: int) -> Plan:
    """The plan for so many pieces of each length from 1 to ``window``."""
    left = np.zeros(window + 1, np.int64)
    for size, n in histogram.items():
        left[size] = n
    runs = {size: [] for size in histogram}
    since, sequences = np.zeros(window + 1, np.int64), 0

    def take(sizes: list[int], n: int) -> None:
        nonlocal sequences
        offset = 0
        for size in sizes:
            runs[size].append((int(since[size]), sequences, offset))
            since[size] += n
            left[size] -= n
            offset += size
        sequences += n

    if left[window]:
        take([window], int(left[window]))
    found = patterns(np.flatnonzero(left), window)
    if len(found):
        times = repeats(found, left)
        order = np.argsort(-times, kind="stable")
        for most in (np.maximum(np.rint(times), times > 0), np.full(len(times), np.inf)):  # the rounded solution, then whatever still fits
            for p in order[(left[found[order]] > 0).sum(1) == (found[order] > 0).sum(1)].tolist():
                sizes = [s for s in found[p].tolist() if s]
                n = int(min(most[p], *(int(left[s]) // k for s, k in Counter(sizes).items())))
                if n:
                    take(sizes, n)
    rest, position = {}, 0
    for size in sorted(histogram, reverse=True):
        rest[size] = (int(since[size]), position)
        position += int(left[size]) * size
    return Plan(window, runs, rest, sequences, position)


def packed(docs: DataFrame, tokenizer: str, end_id: int, window: int = 1024) -> DataFrame:
    """Every token of every text, each text followed by ``end_id``, in sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document before
    it), ``length``, ``doc_tokens``, ``sequence_id`` (from 0 without gaps),
    ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit
    integers. All sequences are full, except that the last few may be shorter powers of
    two. ``tokenizer`` is the content of a byte-level BPE file. A null text counts as
    empty; rows with equal or null ids are packed one by one.
    """
    if window & window - 1:
        raise ValueError("the sequence length must be a power of two")
    pieces = stored(token_pieces(docs, tokenizer, end_id, window))
    counts = stored(pieces.groupBy("part", "size").agg(F.count(F.lit(1)).alias("n")))
    made = plan({r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}, window)
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "size", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    numbered = pieces.join(offsets, ["part", "size"]).select("size", (F.col("number") + F.col("before")).alias("number"), "doc_id", "start", "doc_tokens", "ids")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for size, number, doc_id, start, doc_tokens, ids in zip(*(c.to_pylist() for c in b.columns)):
                for i, j, sequence, offset in made.places(size, number):
                    rows.append((doc_id, start + i, j - i, doc_tokens, sequence, offset, ids[4 * i : 4 * j]))
            yield batch(rows, PACKED_TYPES)

    return numbered.mapInArrow(placed, PACKED)
