"""Line deduplication against a plain version that compares all lines with each other; number tables, repeated and missing ids."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from rows import documents, odd_documents, prose

from airshed.llm import line_templates

SAID = "All rights reserved by the makers of this fine page since {} for ever"


def plain(rows: list[tuple]) -> list[tuple]:
    """Each row's text after dropping lines whose template, by pairwise comparison, a smaller id has."""
    def fields(line):
        return ["#" if re.search("[0-9]", w) else w for w in line.lower().split()]

    where: dict[str, set] = {}
    for i, (_, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            if line.split():
                where.setdefault(line, set()).add(i)

    def same(a, b):
        x, y = fields(a), fields(b)
        if len(x) != len(y) or a == b:
            return a == b
        if 2 * x.count("#") > len(x) or 2 * y.count("#") > len(y) or len(x) < 3:
            return False
        return x[:4] == y[:4] and sum(p == q for p, q in zip(x, y)) >= 0.8 * len(x)

    out = []
    for doc_id, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            docs = set().union(*(w for other, w in where.items() if line.split() and same(line, other)), set())
            f = fields(line)
            needed = 5 if len(f) < 3 or 2 * f.count("#") > len(f) else 2
            ids = [rows[i][0] for i in docs if rows[i][0] is not None]
            if not (len(docs) >= needed and ids and doc_id != min(ids)):
                kept.append(line)
        out.append((doc_id, None if text is None else "\n".join(kept)))
    return out


@pytest.mark.parametrize("leaf", [line_templates.LEAF, 2])
def test_equals_the_plain_version(spark, monkeypatch, leaf):
    """With tiny groups, templates are matched within groups first and then across them."""
    monkeypatch.setattr(line_templates, "LEAF", leaf)
    rng = random.Random(leaf)
    rows = []
    for i in range(40):
        lines = [" ".join(prose(rng, 9).split()) for _ in range(3)] + [f"{rng.random():.3f} {rng.random():.3f} {i}"] * 2
        lines += [SAID.format(1990 + i)] * (i % 3 == 0) + ["Read more."] * (i % 2) + ["0 0 0"] * (i < 4) + ["1 1 1"] * (i < 7)
        rng.shuffle(lines)
        rows.append((i // 2 if i < 10 else i, "\n".join(lines)))
    rows += [(None, SAID.format("now")), (None, f"Only documents without an id say this\n{rows[20][1]}"), (None, "Only documents without an id say this"), (3, None), (4, "")]
    got = line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(plain(rows))


def test_rows_of_numbers_and_rows_of_one_id_keep_their_lines(spark):
    texts = ["7.0 99.2 41\nfirst shared line of words", "12.5 3.1 88\nsecond own line of words", "1 2 3"]
    rows = [(1, texts[0]), (2, texts[1]), (5, "first shared line of words\nanother line that is here"), (5, "x\nprecious unique sentence nobody else has"), (6, texts[2])]
    got = {(r.doc_id, r.text) for r in line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, texts[0]), (2, texts[1]), (5, "another line that is here"), (5, rows[3][1]), (6, texts[2])}


def test_odd_rows_stay(spark):
    odd = odd_documents(spark)
    assert line_templates.without_recurring_lines(odd).count() == odd.count()
    assert line_templates.without_recurring_lines(documents(spark, [])).count() == 0
