"""Alignment of two tokenizers' tokens over the same bytes, and how common each link between two ids is.

Places where both tokenizers end a token cut a text into groups; tokens whose
bytes overlap are linked. Texts longer than a chunk are aligned in pieces, by
different tasks. A piece is a :class:`Fragment`: tokens before the first common
end, closed groups, and tokens after the last common end. Fragments can be joined
in any grouping, so a tree of small joins puts a text together.

Link counts come from dictionaries. Each part of the corpus numbers its distinct
links and says in how many documents they are; the sums go back to the part, and
its documents look up their links by number.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from airshed.llm.byte_bpe import encoder
from airshed.llm.text import partitions, raw_texts, stored

CHUNK = 1 << 16  # bytes of a text that one task aligns in one go
FAN = 8  # fragments joined at a time
ROWS_AT_ONCE = 500
SLICE = 1 << 19  # bytes of texts aligned together
MOST_LINKS = 1 << 19  # distinct links of one dictionary


class Tokens(NamedTuple):
    """Ids of adjoining tokens and the byte offsets where they end."""

    ids: np.ndarray
    ends: np.ndarray

    def __getitem__(self, part: slice) -> Tokens:
        return Tokens(self.ids[part], self.ends[part])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.ids, other.ids]), np.concatenate([self.ends, other.ends]))


NONE = Tokens(np.empty(0, np.int64), np.empty(0, np.int64))


def links(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of overlapping tokens as ``a id << 32 | b id``, and where its common bytes end; both cover the same bytes."""
    ends = np.union1d(a.ends, b.ends)
    return a.ids[np.searchsorted(a.ends, ends)] << 32 | b.ids[np.searchsorted(b.ends, ends)], ends


@lru_cache(1)
def written(most: int) -> list[bytes]:
    """Ids below ``most`` in decimal, with the mark that may follow: ``,`` then ``|`` then ``;``."""
    return [b"%d%s" % (i, mark) for mark in (b",", b"|", b";") for i in range(most)]


def groups_text(a: Tokens, b: Tokens, common: np.ndarray, most: int) -> tuple[list[bytes], np.ndarray]:
    """The parts of ``a1,a2|b1;a3|b2;`` in order, and the index behind the last part of each group."""
    last_a, last_b = np.searchsorted(a.ends, common), np.searchsorted(b.ends, common)
    mark_a, mark_b = a.ids.copy(), b.ids.copy()
    mark_a[last_a] += most
    mark_b[last_b] += 2 * most
    group_a, group_b = np.searchsorted(common, a.ends), np.searchsorted(common, b.ends)
    before_b, before_a = last_a + 1, np.concatenate([[0], last_b + 1])
    parts = np.empty(len(a.ids) + len(b.ids), np.int64)
    parts[np.arange(len(a.ids)) + before_a[group_a]] = mark_a
    parts[np.arange(len(b.ids)) + before_b[group_b]] = mark_b
    return list(map(written(most).__getitem__, parts.tolist())), last_a + last_b + 2


class Fragment(NamedTuple):
    """What is known of a stretch of text: ``head`` is open to the left, ``tail`` to the right.

    Without a common end inside (``closed`` false) all tokens are in ``head``.
    ``text`` has the closed groups, ``codes`` and ``times`` their distinct links.
    """

    most: int
    head: tuple[Tokens, Tokens] = (NONE, NONE)
    closed: bool = False
    text: bytes = b""
    counts: tuple[int, int, int] = (0, 0, 0)  # tokens of both kinds and groups
    codes: np.ndarray = NONE.ids
    times: np.ndarray = NONE.ids
    tail: tuple[Tokens, Tokens] = (NONE, NONE)
    valid: bool = True

    @classmethod
    def of(cls, a: Tokens, b: Tokens, most: int, valid: bool = True, at_start: bool = False) -> Fragment:
        """The fragment of two token streams; ``at_start`` says that the first tokens of both start together."""
        common = np.intersect1d(a.ends, b.ends, assume_unique=True)
        if not len(common):
            return cls(most, tail=(a, b), closed=True, valid=valid) if at_start else cls(most, (a, b), valid=valid)
        cut_a, cut_b = np.searchsorted(a.ends, common) + 1, np.searchsorted(b.ends, common) + 1
        i, j = (0, 0) if at_start else (cut_a[0], cut_b[0])
        head, tail = (a[:i], b[:j]), (a[cut_a[-1] :], b[cut_b[-1] :])
        a, b, common = a[i : cut_a[-1]], b[j : cut_b[-1]], common if at_start else common[1:]
        if not len(common):
            return cls(most, head, True, tail=tail, valid=valid)
        codes, times = np.unique(links(a, b)[0], return_counts=True)
        text = b"".join(groups_text(a, b, common, most)[0])
        return cls(most, head, True, text, (len(a.ids), len(b.ids), len(common)), codes, times, tail, valid)

    def __add__(self, right: Fragment) -> Fragment:
        """This fragment followed by ``right``; associative, and an empty fragment changes nothing."""
        open_a, open_b = self.tail if self.closed else self.head
        middle = Fragment.of(open_a + right.head[0], open_b + right.head[1], self.most, at_start=self.closed)
        valid = self.valid and right.valid
        if not (self.closed or right.closed):
            return middle._replace(valid=valid)
        codes, at = np.unique(np.concatenate([self.codes, middle.codes, right.codes]), return_inverse=True)
        times = np.bincount(at, np.concatenate([self.times, middle.times, right.times]), len(codes)).astype(np.int64)
        counts = tuple(map(sum, zip(self.counts, middle.counts, right.counts)))
        head = self.head if self.closed else middle.head
        tail = right.tail if right.closed else middle.tail
        return Fragment(self.most, head, True, self.text + middle.text + right.text, counts, codes, times, tail, valid)

    def whole(self) -> Fragment:
        """The fragment of a whole text, whose start is a common one; without tokens if the tokenizers disagree about its bytes."""
        done = Fragment(self.most, closed=True) + self
        return done if done.valid and not len(done.tail[0].ids) and not len(done.tail[1].ids) else Fragment(self.most)


class Tokenizers:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, bpe: str, pieces: bytes):
        self.a, self.b = encoder(bpe), SentencePieceProcessor(model_proto=pieces)
        size = self.b.vocab_size()
        text = [self.b.id_to_piece(i) for i in range(size)]
        self.b_bytes = [bytes([int(t[3:5], 16)]) if self.b.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(text)]
        self.most = max(self.a.n_vocab, size)
        self.a_length = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)])
        self.b_length = np.array(list(map(len, self.b_bytes)))
        self.blank = self.b.piece_to_id("▁")

    def encode_b(self, text: str) -> list[int]:
        """Pieces of a stretch that starts with a blank, which the tokenizer adds by itself, or with a line end, which no piece has inside."""
        if text[:1] != " ":
            return self.b.encode(text)[1:]
        return self.b.encode(text[1:]) if len(text) > 1 else [self.blank]

    def streams(self, a_texts: list[bytes], b_texts: list[bytes]) -> tuple[Tokens, Tokens, list[int], list[int], list[bool]]:
        """Tokens of both kinds over all texts, laid end to end from byte 0, their numbers by text, and whether they give the texts' bytes."""
        a = [self.a.encode_to_numpy(t.decode("utf-8", "replace"), disallowed_special=()) for t in a_texts]
        b = [self.encode_b(t.decode("utf-8", "replace")) for t in b_texts]
        valid = [b"".join(map(self.b_bytes.__getitem__, ids)) == t and self.a_length[mine].sum() == len(u) for ids, t, mine, u in zip(b, b_texts, a, a_texts)]
        a_ids = np.concatenate([NONE.ids, *a]).astype(np.int64)
        b_ids = np.fromiter(chain.from_iterable(b), np.int64)
        return Tokens(a_ids, np.cumsum(self.a_length[a_ids])), Tokens(b_ids, np.cumsum(self.b_length[b_ids])), [len(x) for x in a], [len(x) for x in b], valid


@lru_cache(1)
def tokenizers(bpe: str, pieces: bytes) -> Tokenizers:
    """One pair a Python worker, which keeps it between tasks."""
    return Tokenizers(bpe, pieces)


ROWS = (
    "part long, codes array<long>, documents array<long>, "
    "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>, times array<int>"
)
NAMES = [field.split()[0] for field in ROWS.split(", ")]
KINDS = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.int64()] * 4, pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())]


class Dictionary:
    """Numbers the links of one part of the corpus and counts the documents that have them."""

    def __init__(self, branch: int):
        self.part = (branch << 32 | TaskContext.get().partitionId()) << 20
        self.numbers: dict[int, int] = {}
        self.documents = np.zeros(1 << 16, np.int64)

    def documents_batch(self, facts: list[tuple], sizes: np.ndarray, codes: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        """Rows of documents with ``facts``, each with the next ``sizes`` distinct links of ``codes``."""
        distinct, at = np.unique(codes, return_inverse=True)
        number = np.array([self.numbers.setdefault(c, len(self.numbers)) for c in distinct.tolist()], np.int64)
        while len(self.numbers) > len(self.documents):
            self.documents = np.concatenate([self.documents, np.zeros_like(self.documents)])
        self.documents[number] += np.bincount(at, minlength=len(number))
        starts = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(starts, pa.array(x.astype(np.int32))) for x in (number[at] if len(at) else at, times)]
        columns = [pa.array(c, k) for c, k in zip(zip(*facts), KINDS[3:8])]
        return pa.RecordBatch.from_arrays([pa.array([self.part] * len(facts)), pa.nulls(len(facts), KINDS[1]), pa.nulls(len(facts), KINDS[2]), *columns, *lists], NAMES)

    def closing(self) -> Iterator[pa.RecordBatch]:
        """The dictionary itself, after which the next part starts."""
        codes = list(self.numbers)
        if codes:
            row = [self.part], [codes], [self.documents[: len(codes)]]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(row, KINDS)] + [pa.nulls(1, k) for k in KINDS[3:]], NAMES)
        self.part, self.numbers = self.part + 1, {}
        self.documents[:] = 0


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for start in range(0, b.num_rows, ROWS_AT_ONCE):
            yield b.slice(start, ROWS_AT_ONCE)


def slices(rows: Iterator[tuple[int | None, bytes]]) -> Iterator[list[tuple[int | None, bytes]]]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[1])
        if size > SLICE:
            yield held
            held, size = [], 0
    if held:
        yield held


def short_texts(docs: DataFrame, bpe: str, pieces: bytes) -> DataFrame:
    """Rows of documents that one task aligns whole, many at a time, and of their dictionaries."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, known = tokenizers(bpe, pieces), Dictionary(0)
        rows = (row for b in sliced(batches) for row in zip(b.column(0).to_pylist(), raw_texts(b.column(1))))
        for held in slices(rows):
            texts = [b" " + t if t else b"" for _, t in held]
            *_, valid = found = both.streams(texts, texts)
            if not all(valid):
                texts = [t if ok else b"" for t, ok in zip(texts, valid)]
                found = both.streams(texts, texts)
            a, b, n_a, n_b, _ = found
            until = np.cumsum(list(map(len, texts)))  # of each document, in bytes
            common = np.intersect1d(a.ends, b.ends, assume_unique=True)
            parts, stops = groups_text(a, b, common, both.most)
            groups = np.searchsorted(common, until, "right")
            stop = np.concatenate([[0], stops])[groups].tolist()
            shas = [hashlib.sha256(b"".join(parts[i:j])[:-1]).hexdigest() if j > i else "" for i, j in zip([0, *stop], stop)]
            codes, ends = links(a, b)
            order = np.lexsort((codes, owner := np.searchsorted(until, ends)))
            codes, owner = codes[order], owner[order]
            new = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])])) if len(codes) else NONE.ids
            times = np.diff(np.append(new, len(codes)))
            facts = list(zip((d for d, _ in held), n_a, n_b, np.diff(groups, prepend=0).tolist(), shas))
            yield known.documents_batch(facts, np.bincount(owner[new], minlength=len(held)), codes[new], times)
            if len(known.numbers) > MOST_LINKS:
                yield from known.closing()
        yield from known.closing()

    return docs.select("doc_id", "text").mapInArrow(aligned, ROWS)


def long_texts(docs: DataFrame, bpe: str, pieces: bytes, chunk: int) -> DataFrame:
    """Rows of documents that are aligned in chunks by several tasks, and of their dictionaries."""
    ends_a, ends_b = re.compile(r"(?<=\S)(?=\s)"), re.compile(r"(?<=\S)(?=[ \n])")  # where each tokenizer surely ends a token

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for key, doc_id, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), raw_texts(b.column(2))):
                said = " " + text.decode("utf-8", "replace")
                places = range(chunk, len(said), chunk)
                cuts = [[0, *(m.start() if (m := ends.search(said, p)) else len(said) for p in places), len(said)] for ends in (ends_a, ends_b)]
                at, done = [0, 0], 0
                for no, (a0, a1, b0, b1) in enumerate(zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])):
                    row = said[a0:a1].encode(), said[b0:b1].encode()
                    yield pa.RecordBatch.from_pylist([{"key": key, "doc_id": doc_id, "no": no, "a": row[0], "a_from": at[0], "b": row[1], "b_from": at[1]}], CHUNKS)
                    at = [n + len(x) for n, x in zip(at, row)]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(bpe, pieces)
        for b in batches:
            for r in b.to_pylist():
                x, y, _, _, valid = both.streams([r["a"]], [r["b"]])
                found = Fragment.of(Tokens(x.ids, x.ends + r["a_from"]), Tokens(y.ids, y.ends + r["b_from"]), both.most, valid[0])
                yield pa.RecordBatch.from_pylist([{"key": r["key"], "doc_id": r["doc_id"], "no": r["no"], "fragment": pickle.dumps(found)}], FRAGMENTS)

    def join(rows: pa.Table) -> pa.Table:
        found = sorted(rows.to_pylist(), key=lambda r: r["no"])
        first, *others = (pickle.loads(r["fragment"]) for r in found)
        for f in others:
            first = first + f
        return pa.Table.from_pylist([found[0] | {"no": found[0]["no"] // FAN, "fragment": pickle.dumps(first)}], FRAGMENTS)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Dictionary(1)
        for b in batches:
            for doc_id, fragment in zip(b["doc_id"].to_pylist(), b["fragment"].to_pylist()):
                f = pickle.loads(fragment).whole()
                sha = hashlib.sha256(f.text[:-1]).hexdigest() if f.text else ""
                yield known.documents_batch([(doc_id, *f.counts, sha)], np.array([len(f.codes)]), f.codes, f.times)
                if len(known.numbers) > MOST_LINKS:
                    yield from known.closing()
        yield from known.closing()

    keyed = stored(docs.select(F.monotonically_increasing_id().alias("key"), "doc_id", "text"))
    longest = keyed.agg(F.max(F.length("text"))).first()[0] or 0
    spread = keyed.mapInArrow(cut, "key long, doc_id long, no int, a binary, a_from long, b binary, b_from long").repartition(partitions(docs.sparkSession), "key", "no")
    fragments, shape = spread.mapInArrow(align, FRAGMENT_ROWS), -(-(longest + 1) // chunk)
    while shape > 1:
        fragments = fragments.groupBy("key", F.floor(F.col("no") / FAN)).applyInArrow(join, FRAGMENT_ROWS)
        shape = -(-shape // FAN)
    return fragments.mapInArrow(finish, ROWS)


CHUNKS = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("no", pa.int32()), ("a", pa.binary()), ("a_from", pa.int64()), ("b", pa.binary()), ("b_from", pa.int64())])
FRAGMENTS = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("no", pa.int32()), ("fragment", pa.binary())])
FRAGMENT_ROWS = "key long, doc_id long, no int, fragment binary"


def alignments(docs: DataFrame, bpe: str, pieces: bytes, chunk: int = CHUNK) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and of a sentencepiece model (B) line up in every text.

    Returns per row ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links that are in as many documents as any link of their A id),
    ``count_sum`` (over links, the number of documents that have the link) and
    ``groups_sha256`` of the groups as ``a1,a2|b1;a3|b2``, ids in decimal. Texts that
    are null, empty or not given back by both tokenizers have no tokens: zeros and ''.
    Rows with equal or null ids count as documents of their own.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    short = F.coalesce(F.octet_length("text"), F.lit(0)) <= chunk
    made = stored(short_texts(rows.where(short), bpe, pieces).union(long_texts(rows.where(~short), bpe, pieces, chunk)))
    entries = made.where("codes IS NOT NULL").select("part", F.posexplode(F.arrays_zip("codes", "documents")).alias("number", "entry")).select("part", "number", "entry.*")
    sums = stored(entries.groupBy("codes").agg(F.sum("documents").alias("documents")))
    a_id = F.shiftright("codes", 32).alias("a")
    highest = sums.groupBy(a_id).agg(F.max("documents").alias("highest"))  # one row per id of the vocabulary
    told = sums.withColumn("a", a_id).join(F.broadcast(highest), "a").select("codes", F.col("documents").alias("n"), (F.col("documents") == F.col("highest")).alias("best"))
    answers = entries.select("part", "number", "codes").join(told, "codes").select("part", "number", "n", "best")
    facts = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links", "times"]
    texts = made.where("codes IS NULL").select("part", F.lit(None).cast("int").alias("number"), F.lit(None).cast("long").alias("n"), F.lit(None).cast("boolean").alias("best"), *facts)
    asked = answers.select("*", *(F.lit(None).cast(made.schema[c].dataType).alias(c) for c in facts)).unionByName(texts)
    dealt = asked.repartition(partitions(docs.sparkSession), "part").sortWithinPartitions("part", F.asc_nulls_last("number"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n, best = None, [], []
        for b in batches:
            parts = b["part"].to_numpy()
            for i, j in zip(edges := [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist()], [*edges[1:], len(parts)]):
                rows = b.slice(i, j - i)
                if parts[i] != part:
                    part, n, best = parts[i], [], []
                split = rows.num_rows - rows["number"].null_count
                n.append(rows["n"].slice(0, split).to_numpy(zero_copy_only=False).astype(np.int64))
                best.append(rows["best"].slice(0, split).to_numpy(zero_copy_only=False).astype(np.int64))
                if split == rows.num_rows:
                    continue
                n, best = [np.concatenate(n)], [np.concatenate(best)]
                for texts in sliced([rows.slice(split)]):
                    link, times = texts["links"].flatten().to_numpy(), texts["times"].flatten().to_numpy()
                    owner = np.repeat(np.arange(texts.num_rows), texts["links"].value_lengths().to_numpy())
                    totals = np.zeros((3, texts.num_rows), np.int64)
                    for total, worth in zip(totals, (times, times * best[0][link], times * n[0][link])):
                        np.add.at(total, owner, worth)
                    yield pa.RecordBatch.from_arrays([*(texts[c] for c in facts[:4]), *map(pa.array, totals), texts["groups_sha256"]], RESULT)

    return dealt.mapInArrow(summed, ", ".join(f"{c} {'string' if c == RESULT[-1] else 'long'}" for c in RESULT))


RESULT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
