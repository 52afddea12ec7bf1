"""Small document tables made up for the tests, odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int, pool: int = 400) -> str:
    """Made-up words with a few line ends."""
    made = ["".join(rng.choice(("ba", "do", "ki", "lu", "me", "ño", "ry")) for _ in range(1 + rng.randrange(4))) for _ in range(pool)]
    return "".join(rng.choice(made) + rng.choice((" ", " ", " ", " ", ", ", "\n")) for _ in range(words)).strip()


def documents(spark: SparkSession, texts: list, first: int = 0, source: str = "s") -> DataFrame:
    rows = [(first + i, t, "en", f"{source}{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null and empty texts, ties, repeated rows, null ids and sources, a very long text, and columns whose names operators use inside."""
    rng = random.Random(3)
    long = prose(rng, 60_000)
    texts = [None, "", " \t\n", "one", "one", "a b", "Same words here again now.", "same words here again now.", "x" * 5000, long, "é́ ñ 東京 😀 \x00 end"]
    rows = [(i, t, "en", None if i % 4 == 0 else "s", 0) for i, t in enumerate(texts)]
    rows += [(7, "same words here again now.", "en", "s", 0)] * 2 + [(None, "no id", None, None, None), (None, None, None, None, None)]
    extra = {c: F.lit(1) for c in ("size", "copies", "target", "component_id", "fingerprint", "score", "chunk", "range", "host", "gone", "a", "b")}
    return spark.createDataFrame(rows, SCHEMA).withColumns(extra)
