"""Token ids of a corpus in compressed files that are decoded in parallel.

Texts are dealt by ranges of ``doc_id``, tokenized, and written in ascending
order as a Parquet folder with one row for each block of whole documents. A row
has all that its decoding needs: the ids and lengths of its documents, the
coded words of :mod:`airshed.llm.rans` with checkpoints and a checksum, and the
frequency table. Up to ``SHARING`` blocks share one table, which Parquet's
dictionary encoding stores once. Spark commits the files, so a lost executor
leaves no half-written block, and any store that Spark writes to will do.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from airshed.llm import rans
from airshed.llm.text import partitions, raw_texts

BLOCK = 1 << 20  # tokens after which a block ends
SHARING = 8

BLOCKS = (
    "part int, before long, doc_ids array<long>, lengths array<long>, n_tokens long, "
    "table_ids binary, table_shares binary, words binary, states binary, marks binary, crc32 long"
)


class WordIds(dict):
    """Little-endian 32-bit ids of each white-space-bounded word, as one tokenizer gives them.

    For tokenizers that drop white space and never join words over it: a text's
    ids are then those of its words in turn. A plain Latin word, apart from
    punctuation behind it, goes to the vocabulary model directly, without the
    tokenizer's normalising and splitting, which would leave it whole.
    """

    PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
    PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

    def __init__(self, tokenizer: str, most: int = 400_000):
        super().__init__()
        self.most = most
        self.stems: dict[bytes, bytes] = {}
        self.full = Tokenizer.from_str(tokenizer)
        self.bare = Tokenizer(self.full.model)
        self.bare.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    @staticmethod
    def packed(encoding) -> bytes:
        return np.array(encoding.ids, "<u4").tobytes()

    def part(self, word: bytes) -> bytes:
        found = self.stems.get(word)
        if found is None:
            if len(self.stems) >= self.most:
                self.stems.clear()
            text = word.decode("utf-8", "replace")
            plain = self.PLAIN.fullmatch(text)
            found = self.packed(self.bare.encode(text.lower()) if plain else self.full.encode(text, add_special_tokens=False))
            self.stems[word] = found
        return found

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.most:
            self.clear()
        stem = word.rstrip(self.PUNCTUATION)
        plain = stem and len(stem) < len(word) and self.PLAIN.fullmatch(stem.decode("utf-8", "replace"))
        found = self.part(stem.lower()) + self.part(word[len(stem) :]) if plain else self.part(word.lower() if word.isalpha() else word)
        if len(word) < 64:
            self[word] = found
        return found


@lru_cache(1)
def word_ids(tokenizer: str) -> WordIds:
    """One memory of words a Python worker, which keeps it between tasks."""
    return WordIds(tokenizer)


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending ``doc_id`` order to the new folder ``path``.

    ``tokenizer`` is the content of a tokenizer file of the kind that
    :class:`WordIds` describes. A null text counts as empty. Rows without an id
    come first; rows that share an id are all written, in the order of their texts.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        before, held, block, size = 0, [], [], 0

        def shared(blocks: list[list[tuple[int, bytes]]]) -> Iterator[pa.RecordBatch]:
            nonlocal before
            ids = [np.frombuffer(b"".join(x for _, x in block), "<u4") for block in blocks]
            most = max(int(x.max()) for x in ids) + 1
            table, share = rans.frequency_table(sum(np.bincount(x, minlength=most) for x in ids))
            place = np.zeros(most, np.int32)
            place[table] = np.arange(len(table))
            for block, own in zip(blocks, ids):
                coded, states, marks = rans.encode(place[own], share)
                row = {
                    "part": part, "before": before, "doc_ids": [d for d, _ in block], "lengths": [len(x) // 4 for _, x in block], "n_tokens": len(own),
                    "table_ids": table.astype("<u4").tobytes(), "table_shares": share.astype("<u4").tobytes(),
                    "words": coded.tobytes(), "states": states.tobytes(), "marks": marks.tobytes(), "crc32": zlib.crc32(own),
                }
                before += len(own)
                yield pa.RecordBatch.from_pylist([row], schema=ROW)

        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), raw_texts(b.column(1))):
                ids = b"".join(map(words.__getitem__, text.split())) + end
                block.append((doc_id, ids))
                size += len(ids) // 4
                if size >= BLOCK:
                    held.append(block)
                    block, size = [], 0
                    if len(held) == SHARING:
                        yield from shared(held)
                        held = []
        if block:
            held.append(block)
        if held:
            yield from shared(held)

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange(partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encoded, BLOCKS).write.option("compression", "none").parquet(path)


ROW = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()),
    *((x, pa.binary()) for x in ("table_ids", "table_shares", "words", "states", "marks")), ("crc32", pa.int64()),
])


def block_ids(row: dict) -> np.ndarray:
    """The token ids of one block; raises if they don't match its checksum."""
    share = np.frombuffer(row["table_shares"], "<u4").astype(np.int64)
    states = np.frombuffer(row["states"], "<u8").reshape(-1, rans.LANES)
    symbols = rans.decode(np.frombuffer(row["words"], "<u4"), states, np.frombuffer(row["marks"], "<i8"), share, row["n_tokens"])
    ids = np.frombuffer(row["table_ids"], "<u4")[symbols]
    if zlib.crc32(ids) != row["crc32"]:
        raise ValueError(f"damaged block at token {row['before']} of part {row['part']}")
    return ids


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the folder ``path``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is over the document's ids as little-endian unsigned 32-bit
    integers. Blocks are decoded in parallel; the driver only adds up one
    number for each part.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = sorted(tuple(r) for r in blocks.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = dict(zip((p for p, _ in sizes), np.cumsum([0] + [n for _, n in sizes]).tolist()))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                row = b.slice(i, 1).to_pylist()[0]
                data = memoryview(block_ids(row)).cast("B")
                n = np.array(row["lengths"], np.int64)
                ends = np.cumsum(n)
                sums = [zlib.crc32(data[4 * (e - k) : 4 * e]) for k, e in zip(n.tolist(), ends.tolist())]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(before[row["part"]] + row["before"] + ends - n), pa.array(n), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids_crc32 long")
