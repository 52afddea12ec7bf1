"""Language-model scores of documents by a weighted backoff automaton.

The model is a smoothed n-gram model over lower-cased words and one end token
a document. With ``m`` as ``prior`` and ``c`` for counts in the training texts::

    P(w)     = c(w) / (N + s + 1)             for known words
    P(other) = (s + 1) / (N + s + 1)          all unknown words as one token
    P(w | h) = (c(h w) + m P(w | h')) / (c(h) + m)

``N`` is the number of training tokens, ``s`` the number of words seen once and
``h'`` is ``h`` without its first word. As an automaton: each known context is a
state, each n-gram seen an arc with its log-probability, and every state has a
failure arc of weight ``log(m / (c(h) + m))`` to its shorter context. One pass
over a text carries the state and adds up weights.

The counts grow with the corpus, so no task and no driver holds the model.
Documents are dealt into chunks. Each chunk sends its distinct n-grams, as
64-bit hashes with its own counts, to buckets by hash; a bucket adds them up
and answers each chunk with the counts of just what it asked for. From the
answers a chunk builds the part of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from airshed.llm.text import partitions, raw_texts

END = b" "  # no word holds a blank
PRIOR = 20.0


class Grams:
    """The tokens of a chunk of texts and their distinct n-grams, by order.

    ``keys[k]`` are the ascending hashes of the n-grams of ``k + 1`` words and
    ``at[k]`` holds, for each token, the index of the n-gram ending there (-1
    where the text has fewer words before it). Both depend on the texts alone.
    """

    def __init__(self, texts: list[bytes], order: int):
        ids: dict[bytes, int] = defaultdict(count().__next__)
        self.lengths = np.zeros(len(texts), np.int64)

        def tokens():
            for i, text in enumerate(texts):
                words = text.lower().split()
                words.append(END)
                self.lengths[i] = len(words)
                yield words

        found = np.fromiter(map(ids.__getitem__, chain.from_iterable(tokens())), np.int64)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, ids), np.uint64, len(ids))
        self.starts = np.cumsum(self.lengths) - self.lengths
        rank = np.argsort(hashes)
        place = np.empty_like(rank)
        place[rank] = np.arange(len(rank))
        self.keys, self.at = [hashes[rank]], [place[found]]
        if order > 1:
            word = hashes[found]
            rolling, into = word, np.arange(len(found)) - np.repeat(self.starts, self.lengths)
        for k in range(1, order):
            longer = np.zeros_like(rolling)
            longer[1:] = (rolling[:-1] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)) ^ (word[1:] >> np.uint64(29)) ^ word[1:]
            longer *= np.uint64(0xD6E8FEB86659FD93)
            rolling = longer ^ (longer >> np.uint64(32))
            whole = into >= k
            keys, index = np.unique(rolling[whole], return_inverse=True)
            at = np.full(len(found), -1)
            at[whole] = index
            self.keys.append(keys)
            self.at.append(at)


def bucket_cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of the ascending ``keys`` begins, and the end."""
    edges = np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)
    return np.r_[np.searchsorted(keys, edges), len(keys)]


def packed(keys: np.ndarray) -> bytes:
    """Ascending keys as differences, byte plane by byte plane, which the shuffle's compression shrinks."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel(), dtype=np.uint64)


def automaton(grams: Grams, counts: list[np.ndarray], total: int, known: int, once: int, prior: float):
    """Arcs ``(state, word) -> (log10 weight, next state)``, and each state's failure arc.

    State 0 is the empty context; it has an arc for every word of the texts.
    ``known`` is not needed by this smoothing but is part of the statistics.
    """
    words = len(grams.keys[0])
    held = total + once + 1
    share = [np.where(counts[0] > 0, counts[0], once + 1) / held]
    base = np.cumsum([1, *map(len, grams.keys)])  # of the states of each order
    order = len(grams.keys)
    seen = counts[0] > 0
    to = np.where(seen & (order > 1), np.arange(words) + base[0], 0)
    arcs = dict(zip(range(words), zip(np.log10(share[0]).tolist(), to.tolist())))
    weight, lower = [0.0], [0]
    for k in range(1, order):
        fail = np.log10(prior / (counts[k - 1] + prior))
        at, before = grams.at[k], grams.at[k - 1]
        first = np.full(len(grams.keys[k]), -1)
        where = np.flatnonzero(at >= 0)
        first[at[where[::-1]]] = where[::-1]  # a token that each n-gram ends at
        context, word, suffix = before[first - 1], grams.at[0][first], before[first]
        share.append((counts[k] + prior * share[k - 1][suffix]) / (counts[k - 1][context] + prior))
        mine = np.flatnonzero(counts[k] > 0)
        to = mine + base[k] if k < order - 1 else suffix[mine] + base[k - 1]
        arcs.update(zip(((context[mine] + base[k - 1]) * words + word[mine]).tolist(), zip(np.log10(share[k][mine]).tolist(), to.tolist())))
        weight += fail.tolist()
        if k == 1:
            lower += [0] * words
        if k < order - 1:
            lower += (suffix + base[k - 1]).tolist()
    return arcs, weight, lower


def walk(tokens: list[int], words: int, arcs: dict, weight: list[float], lower: list[int]) -> float:
    """log10 probability of a text: one pass from left to right through the automaton."""
    state, score, arc = 0, 0.0, arcs.get
    for token in tokens:
        step = arc(state * words + token)
        while step is None:
            score += weight[state]
            state = lower[state]
            step = arc(state * words + token)
        score += step[0]
        state = step[1]
    return score


def lm_scores(docs: DataFrame, training: Column, order: int = 2, prior: float = PRIOR) -> DataFrame:
    """Scores of every text under a model learnt from the rows where ``training`` is true.

    Returns ``doc_id``, ``training``, ``n_tokens`` (with the end token),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability under add-one unigram counts) and ``score``. A null text
    counts as empty and has the end token only. Rows with equal or null ids are
    scored one by one; a null ``training`` is false.
    """
    chunks = 2 * partitions(docs.sparkSession)
    buckets = -(-chunks // 4)  # every chunk writes to every bucket, so few of them keep those rows long
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int").alias("chunk"),
        F.col("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"),
    )

    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        texts, train = raw_texts(rows["text"]), rows["training"].to_numpy()
        grams = Grams(texts, order)
        counted = np.repeat(train, grams.lengths)
        out = []
        for k, keys in enumerate(grams.keys):
            at = grams.at[k]
            own = np.bincount(at[counted & (at >= 0)], minlength=len(keys)).astype("<u4")
            cuts = bucket_cuts(keys, buckets)
            out += [(key[0].as_py(), b, k, packed(keys[i:j]), own[i:j].tobytes()) for b, (i, j) in enumerate(zip(cuts, cuts[1:]))]
        return pa.table(dict(zip(("chunk", "bucket", "k", "keys", "counts"), map(list, zip(*out)))), pa.schema([("chunk", pa.int32()), ("bucket", pa.int32()), ("k", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))

    def answer(key: tuple, rows: pa.Table) -> pa.Table:
        asked = rows.to_pylist()
        out = []
        for k in range(order):
            mine = [r for r in asked if r["k"] == k]
            keys = [unpacked(r["keys"]) for r in mine]
            distinct, index = np.unique(np.concatenate(keys), return_inverse=True)
            sums = np.bincount(index, np.concatenate([np.frombuffer(r["counts"], "<u4") for r in mine]), len(distinct)).astype(np.int64)
            facts = [int(sums.sum()), int((sums > 0).sum()), int((sums == 1).sum())]
            for r, part in zip(mine, np.split(index, np.cumsum([len(x) for x in keys])[:-1])):
                out.append((r["chunk"], r["bucket"], k, sums[part].astype("<i8").tobytes(), *facts))
        return pa.table(dict(zip(names, map(list, zip(*out)))), replies)

    names = ("chunk", "bucket", "k", "counts", "total", "known", "once")
    replies = pa.schema([("chunk", pa.int32()), ("bucket", pa.int32()), ("k", pa.int32()), ("counts", pa.binary()), *((x, pa.int64()) for x in names[4:])])

    def score(rows: pa.Table, told: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({f.name: pa.array([], f.type) for f in result}, result)
        grams = Grams(raw_texts(rows["text"]), order)
        told = told.sort_by([("k", "ascending"), ("bucket", "ascending")])
        k = told["k"].to_numpy()
        answers = told["counts"].to_pylist()
        counts = [np.frombuffer(b"".join(x for x, y in zip(answers, k) if y == o), "<i8") for o in range(order)]
        total, known, once = (int(told[x].to_numpy()[k == 0].sum()) for x in names[4:])
        arcs, weight, lower = automaton(grams, counts, total, known, once, prior)
        words, tokens = len(grams.keys[0]), grams.at[0]
        ends = grams.starts + grams.lengths
        scores = [walk(tokens[i:j].tolist(), words, arcs, weight, lower) for i, j in zip(grams.starts, ends)]
        mine = counts[0][tokens]
        base = np.add.reduceat(np.log10((mine + 1) / (total + known + 1)), grams.starts)
        seen = np.add.reduceat((mine > 0).astype(np.int64), grams.starts)
        columns = [rows["doc_id"], rows["training"], grams.lengths, seen, np.full(len(seen), total), base, np.array(scores)]
        return pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=result)

    id_type = docs.schema["doc_id"].dataType
    result = pa.schema([("doc_id", to_arrow_type(id_type)), ("training", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    questions = dealt.groupBy("chunk").applyInArrow(ask, "chunk int, bucket int, k int, keys binary, counts binary")
    answers = questions.groupBy("bucket").applyInArrow(answer, "chunk int, bucket int, k int, counts binary, total long, known long, once long")
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"doc_id {id_type.simpleString()}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )

