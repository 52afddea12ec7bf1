"""Toxicity by compression distance under two trained zstandard dictionaries.

One dictionary is trained on toxic and one on ordinary text. A window of text
that the toxic dictionary shortens more than the ordinary one reads like toxic
text. A document's score comes from how many of its windows pass each of a few
thresholds, calibrated on labelled documents.

Common words make up most of either kind of text. The ordinary dictionary holds
them, and stands behind the toxic one as well, so that common words cost the
same under both. What the toxic dictionary adds is trained on those words of
toxic documents that turn up there far more often than in ordinary ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.text import raw_texts

SAMPLE = 6000  # labelled documents that the model is fitted on, at most
THRESHOLDS = (1, 2, 3, 4, 5, 6)  # bytes that the toxic dictionary saves on a window
ORDINARY_BYTES = 2000
TOXIC_BYTES = 2000
DEVIATIONS = (5.0, 6.0)  # how much more often a word must be toxic, in standard deviations
ORDERS = 4  # of the training samples; which words a dictionary holds depends on it
TAIL = 40  # bytes of common text behind each window, as zstandard finds no match in a block's last bytes


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, the words in a window, and the weights of the features."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]
    width: int = 1


class Windows(dict):
    """Bytes that the toxic dictionary saves on each window, remembered up to ``most`` windows."""

    def __init__(self, toxic: bytes, ordinary: bytes, width: int, most: int = 1_000_000):
        super().__init__()
        self.width, self.most = width, most
        self.tail = b" " + ordinary[-TAIL:]
        fast = zstandard.ZstdCompressionParameters(
            window_log=14, chain_log=12, hash_log=12, search_log=5, min_match=4, target_length=16, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        lengths = lambda d: zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=fast).compress
        self.toxic, self.ordinary = lengths(toxic + ordinary), lengths(ordinary)

    def __missing__(self, window: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        padded = b" " + window + self.tail
        saved = len(self.ordinary(padded)) - len(self.toxic(padded))
        if len(window) < 64:
            self[window] = saved
        return saved

    def features(self, text: bytes) -> list[float]:
        """Number and share of windows at each threshold, as logarithms; all 0 for a text without words."""
        words = text.lower().split()
        if self.width > 1:
            words = [b" ".join(words[i : i + self.width]) for i in range(0, len(words), self.width)]
        saved = Counter(map(self.__getitem__, words))
        passed = [sum(n for s, n in saved.items() if s >= t) for t in THRESHOLDS]
        return [math.log1p(n) for n in passed] + [math.log1p(1000 * n / max(1, len(words))) for n in passed]


def deviations(texts: list[bytes], toxic: np.ndarray) -> dict[bytes, float]:
    """For each word, by how many standard deviations more toxic documents have it than chance would give."""
    found = [Counter(), Counter()]
    for text, label in zip(texts, toxic):
        found[label].update(set(text.lower().split()))
    share = toxic.mean()
    out = {}
    for word in found[1]:
        n = found[0][word] + found[1][word]
        out[word] = (found[1][word] - n * share) / math.sqrt(n * share * (1 - share) * (1 - n / (len(texts) + 1)) + 1)
    return out


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression, the constant first."""
    x = np.c_[np.ones(len(x)), x]
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + w)
    return w


def fit(texts: list[bytes], labels: list[int], width: int = 1) -> ToxicityModel | None:
    """The best of several pairs of dictionaries, by log loss on a quarter of the documents that none of them saw.

    ``None`` if the labels are all alike or there is too little text to train
    dictionaries; scores are then the share of toxic labels.
    """
    y = np.array(labels, np.int64)
    held = np.arange(len(y)) % 4 == 3
    if len(set(y[~held])) < 2 or not held.any():
        return None
    seen = [(t, l) for t, l, h in zip(texts, y, held) if not h]
    odd = deviations([t for t, _ in seen], y[~held])
    rest: list[bytes] = []
    for text in (t for t, l in seen if not l):
        if len(rest) > 40_000:
            break
        words = text.lower().split()
        rest += [b" ".join(words[i : i + 8]) for i in range(0, len(words), 8)]
    best = (math.inf, None)
    for least, order in product(DEVIATIONS, range(ORDERS)):
        toxic = [b" " + w + b" " for t, l in seen if l for w in t.lower().split() if odd[w] >= least]
        Random(order).shuffle(toxic)  # training takes one segment from each stretch of samples
        try:
            pair = zstandard.train_dictionary(TOXIC_BYTES, toxic, k=16, d=6).as_bytes(), zstandard.train_dictionary(ORDINARY_BYTES, rest, k=32, d=8).as_bytes()
        except zstandard.ZstdError:  # too little text
            continue
        windows = Windows(*pair, width)
        x = np.array([windows.features(t) for t in texts])
        w = logistic(x[~held], y[~held])
        p = 1 / (1 + np.exp(-np.clip(np.c_[np.ones(len(x)), x][held] @ w, -30, 30)))
        loss = -np.log(np.where(y[held] == 1, p, 1 - p)).mean()
        if loss < best[0]:
            best = (loss, ToxicityModel(*pair, tuple(logistic(x, y).tolist()), width))
    return best[1]


@lru_cache(1)
def windows_of(model: ToxicityModel) -> Windows:
    """One memory of windows a Python worker, which keeps it between tasks."""
    return Windows(model.toxic, model.ordinary, model.width)


def learn(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample: int = SAMPLE) -> tuple[ToxicityModel | None, float]:
    """A model, and the share of toxic labels, from at most ``sample`` labelled documents where ``usable`` holds.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out).
    The documents are drawn by a hash of ``doc_id``.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").where(F.lit(True) if usable is None else usable)
    drawn = known.select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "toxic").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").collect()
    rows.sort(key=lambda r: (hash((r["doc_id"], 7)), r["toxic"], r["text"] or ""))
    share = sum(r["toxic"] for r in rows) / len(rows) if rows else 0.0
    return fit([(r["text"] or "").encode("utf-8", "surrogatepass") for r in rows], [r["toxic"] for r in rows]), share


def scores_of(texts: list[bytes], model: ToxicityModel | None, share: float) -> np.ndarray:
    if model is None:
        return np.full(len(texts), share)
    windows = windows_of(model)
    x = np.array([[1.0, *windows.features(t)] for t in texts]).reshape(len(texts), len(model.weights))
    return 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))


def toxicity_scores(docs: DataFrame, model: ToxicityModel | None, share: float = 0.0) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text.

    Null and empty texts get the score of a text without toxic windows. Rows
    that share an id are scored one by one. Without a model all get ``share``.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(scores_of(raw_texts(b.column(1)), model, share))], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel | None, share: float = 0.0, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores under ``most``, with all their columns."""
    at = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(scores_of(raw_texts(b.column(at)), model, share) < most))

    return docs.mapInArrow(kept, docs.schema)
