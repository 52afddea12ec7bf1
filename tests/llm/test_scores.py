"""Language-model scores, toxicity and token counts against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from rows import documents, odd_documents, prose

from airshed.llm import lm_scoring, token_counts, toxicity


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_scores(texts, train, order, prior):
    """The model's formulas with dictionaries of tuples."""
    end = ("end",)
    runs = [[*words(t), end] for t in texts]
    counts = Counter(tuple(r[i : i + k]) for r, t in zip(runs, train) if t for k in range(1, order + 1) for i in range(len(r) - k + 1))
    single = {g: c for g, c in counts.items() if len(g) == 1}
    total, once = sum(single.values()), sum(c == 1 for c in single.values())

    def p(gram):
        if len(gram) == 1:
            return (single.get(gram) or once + 1) / (total + once + 1)
        return (counts[gram] + prior * p(gram[1:])) / (counts[gram[:-1]] + prior)

    for r in runs:
        score = sum(math.log10(p(tuple(r[max(0, i + 1 - order) : i + 1]))) for i in range(len(r)))
        base = sum(math.log10((single.get((w,), 0) + 1) / (total + len(single) + 1)) for w in r)
        yield len(r), sum((w,) in single for w in r), total, base, score


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_the_plain_model(spark, order):
    rng = random.Random(order)
    texts = [prose(rng, rng.randrange(40), 30) for _ in range(60)] + [None, "", "Only NEW words", "only new words"]
    got = lm_scoring.lm_scores(documents(spark, texts), F.col("doc_id") % 3 != 0, order, 5.0).orderBy("doc_id").collect()
    want = list(plain_scores(texts, [i % 3 != 0 for i in range(len(texts))], order, 5.0))
    assert len(got) == len(texts)
    for g, w in zip(got, want):
        assert (g.n_tokens, g.n_known, g.train_tokens) == w[:3]
        assert g.base_score == pytest.approx(w[3]) and g.score == pytest.approx(w[4])


def test_word_probabilities_add_up_to_one(spark):
    texts = ["a b a c", "b a b", "a", "b", "c", "unseen", ""]
    got = {r.doc_id: 10**r.score for r in lm_scoring.lm_scores(documents(spark, texts), F.col("doc_id") < 2, 1).collect()}
    end = got[6]  # an empty text is the end token alone
    assert sum(got[i] / end for i in (2, 3, 4, 5)) + end == pytest.approx(1)


def test_scores_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = lm_scoring.lm_scores(docs, F.col("doc_id") > 3)
    assert got.count() == docs.count() and got.where("score IS NULL OR isnan(score)").count() == 0
    assert lm_scoring.lm_scores(docs.limit(0), F.lit(True)).count() == 0


def labelled(spark, n, seed):
    """Made-up documents; the toxic ones hold an invented insult now and then."""
    rng = random.Random(seed)
    texts, toxic = [], []
    for i in range(n):
        bad = i % 4 == 0
        text = prose(rng, 60, 200).split(" ")
        for _ in range(3 * bad):
            text.insert(rng.randrange(len(text)), rng.choice(("zworfelquag", "glibbertwit", "snurfclod")))
        texts.append(" ".join(text))
        toxic.append(int(bad))
    return documents(spark, texts), spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")


def test_toxicity_held_out(spark):
    docs, labels = labelled(spark, 600, 1)
    model, share = toxicity.learn(docs, labels, F.col("doc_id") < 400)
    assert model and share == pytest.approx(0.25, abs=0.02)
    scores = toxicity.toxicity_scores(docs.where("doc_id >= 400"), model, share).join(labels, "doc_id").collect()
    right = sum((r.score >= 0.5) == (r.toxic == 1) for r in scores)
    assert len(scores) == 200 and right >= 190
    kept = toxicity.without_toxic(docs.where("doc_id >= 400"), model, share)
    assert kept.columns == docs.columns and 145 <= kept.count() <= 155


def test_toxicity_of_odd_rows(spark):
    docs, labels = labelled(spark, 400, 2)
    learnt = toxicity.learn(docs, labels)
    odd = odd_documents(spark)
    got = toxicity.toxicity_scores(odd, *learnt)
    assert got.count() == odd.count() and got.where("score BETWEEN 0 AND 1").count() == odd.count()
    assert toxicity.without_toxic(odd, *learnt).columns == odd.columns
    for few in (labels.where("toxic = 0"), labels.limit(0)):
        model, share = toxicity.learn(docs, few)
        assert model is None and share == 0 and toxicity.toxicity_scores(odd, model, share).count() == odd.count()


PIECES = [("▁", -3.0), ("▁▁", -4.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("▁a", -5.0), ("ba", -4.0), ("▁ab", -7.0), ("aba", -6.0), ("ñ", -5.0), (".", -1.0), ("c", -9.0)]


def reference_tokenizer(pieces):
    from tokenizers import Tokenizer, models, normalizers

    vocabulary = [("<unk>", 0.0), *((f"<0x{i:02X}>", 0.0) for i in range(256)), *pieces]
    made = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    made.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    return made


def test_token_counts_equal_the_tokenizer(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("aaabbb  c.ñ\nZ東") for _ in range(rng.randrange(1, 60))) for _ in range(300)] + ["   ", "a", "Z"]
    lengths = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(spark, texts), PIECES).collect()}
    # the tokenizer takes the lowest score of its whole vocabulary for unknown characters, byte tokens included
    made = reference_tokenizer(PIECES)
    assert lengths == {i: len(made.encode(t).ids) for i, t in enumerate(texts)}


def test_token_counts_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = token_counts.count_tokens(docs, PIECES)
    assert got.count() == docs.count()
    assert {r.n_tokens for r in got.where("doc_id IN (0, 1)").collect()} == {0}
    assert token_counts.count_tokens(docs.limit(0), PIECES).count() == 0
