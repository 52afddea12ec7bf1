"""Deduplication, mixing, decontamination, token files and page texts against plain versions."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from rows import documents, odd_documents, prose

from airshed.llm import decontamination, fingerprints, html_text, jobs, line_templates, mixing, rans, simhash, token_files


def reachable(nodes, near):
    """Smallest node reachable from each, by plain search."""
    out = {}
    for n in sorted(nodes):
        todo = [] if n in out else [n]
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = n
                todo += [y for y in nodes if y not in out and near(x, y)]
    return out


@pytest.mark.parametrize("bits", [0, 1, 3, 4])
def test_trie_join_finds_every_link(spark, bits):
    rng = random.Random(bits)
    prints = {rng.getrandbits(64) for _ in range(150)} | {0, (1 << 64) - 1}
    for x in list(prints)[:60]:  # chains of near fingerprints, and a dense group
        for _ in range(rng.randrange(4)):
            x ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6)))
            prints.add(x)
    dense = rng.getrandbits(64)
    prints |= {dense ^ 1 << a ^ 1 << b for a in range(12) for b in range(12)}
    prints = sorted(prints)
    leaves = spark.createDataFrame([(int(np.uint64(x).astype(np.int64)), i) for i, x in enumerate(prints)], "fingerprint long, node long")
    found = {r.node: r.component for r in simhash.components(simhash.links(leaves, bits)).collect()}
    want = reachable(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= bits)
    assert {i: found.get(i, i) for i in want} == want


def test_simhash_equals_the_plain_formula(spark):
    rng = random.Random(2)
    texts = [prose(rng, rng.randrange(30), 20) for _ in range(50)] + ["", None, "One two", "A b c d"]

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    got = {r.doc_id: r.fingerprint % (1 << 64) for r in simhash.fingerprints(documents(spark, texts)).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = simhash.near_duplicates(docs)
    assert got.count() == docs.count()
    assert {r.component_id for r in got.where("fingerprint = 0").collect()} == {0}
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 4").count() == 0 and kept.where("doc_id = 3").count() == 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_documents_without_an_id_link_others_and_are_kept_once(spark):
    rng = random.Random(5)
    texts = [" ".join(prose(rng, 60).split()) for _ in range(4)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (4, texts[1]), (5, texts[2]), (5, texts[2]), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("kept"))
    kept = simhash.keep_first(docs).collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted([(texts[0], 0), (texts[1], 4), (texts[2], 5), (texts[3], 0)])
    assert {r.row for r in kept} == {"kept"}

    base = simhash.fingerprint(texts[0].encode())  # 0 - 1 - 2, where only the middle one lacks an id
    signed = [x - (x >> 63 << 64) for x in (base, base ^ 0xF, base ^ 0xFF)]
    prints = spark.createDataFrame(list(zip((9, None, 3), signed)), "doc_id long, fingerprint long")
    assert {r.component_id for r in simhash.groups(prints).collect()} == {3}


def test_fingerprints_follow_paragraphs(spark):
    texts = ["a b c\nd e f\ng", "g\na b c\nd e f", "a b c\nd e f", "a b c\nd e g\ng", "", None]
    v = {r.doc_id: r for r in documents(spark, texts).select("doc_id", fingerprints.text_vector(F.col("text")).alias("v")).collect()}
    assert v[0].v == v[1].v and v[4].v == v[5].v and len({tuple(v[i].v) for i in (0, 2, 3, 4)}) == 4
    pair = spark.createDataFrame([(v[2].v, documents(spark, ["g"]).select(fingerprints.text_vector(F.col("text"))).first()[0])], "a array<long>, b array<long>")
    put = pair.select(fingerprints.merged_vector(F.col("a"), F.col("b")).alias("s"), "b")
    assert put.first().s == v[0].v
    assert put.select(fingerprints.merged_vector(F.col("s"), F.col("b"), -1)).first()[0] == v[2].v


def test_edited_texts_and_their_likeness(spark):
    import hashlib

    rng = random.Random(9)
    texts = [prose(rng, rng.randrange(40, 90)) for _ in range(80)] + ["", "é", None]
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(documents(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    for i, t in enumerate(plain):
        half = len(t) // 2
        edited = t[: len(t) - half] + plain[(i + 1) % len(plain)][:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(t)
    assert np.mean([rows[i].near_edited > rows[i].near_next + 0.1 for i in range(79)]) > 0.95
    odd = odd_documents(spark)
    assert fingerprints.edited_fingerprints(odd).count() == odd.count()
    assert fingerprints.edited_fingerprints(odd.limit(0)).count() == 0


def test_likeness_of_very_long_texts(spark):
    rng = random.Random(12)
    made = lambda: "\n".join(f"{rng.getrandbits(40):x}" for _ in range(110_000))
    a, b = made(), made()
    edited = a[: len(a) // 2] + b[: len(a) // 2]
    v = {r.doc_id: r.v for r in documents(spark, [a, b, edited]).select("doc_id", fingerprints.text_vector(F.col("text")).alias("v")).collect()}
    pairs = spark.createDataFrame([(v[0], v[1], v[2])], "a array<long>, b array<long>, c array<long>")
    near = pairs.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("c"))).first()
    assert near[0] < 0.4 < 0.5 < near[1] < 0.95


def test_targets_stop_at_three_times_the_source():
    assert mixing.source_targets({"a": 10, "b": 10, None: 10}) == pytest.approx({"a": 5, "b": 10, None: 15})
    assert mixing.source_targets({"a": 100, "b": 1, "c": 19}) == pytest.approx({"a": 60, "b": 3, "c": 57})
    assert mixing.source_targets({"a": 0}) == {"a": 0}


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 50)
    rng = random.Random(4)
    docs = documents(spark, [prose(rng, rng.randrange(1, 60)) for _ in range(700)])
    first = mixing.per_document(mixing.mix_units(docs)).toPandas()
    assert len(first) == 700 and (first["copies"] <= 3).all()
    for _, part in first.groupby("source"):
        assert abs((part["copies"] * part["size"]).sum() - part["target"].iloc[0]) <= part["size"].max()
    again = mixing.per_document(mixing.mix_units(docs.repartition(3))).toPandas()
    assert dict(zip(first["doc_id"], first["copies"])) == dict(zip(again["doc_id"], again["copies"]))
    taken = Counter(r.doc_id for r in mixing.mixed_documents(docs).collect())
    assert taken == {d: c for d, c in zip(first["doc_id"], first["copies"]) if c}


def test_rounding_keeps_expectations():
    import pandas as pd

    rng = np.random.default_rng(1)
    size = [5, 1, 9, 2]
    runs = [mixing.traded(pd.DataFrame({"size": size, "chance": 0.3, "draw": rng.integers(-(1 << 63), (1 << 63) - 1, 4)})) for _ in range(4000)]
    mean = pd.concat(runs).groupby("size")["chance"].mean()
    assert all(abs(m - 0.3) < 0.04 for m in mean)
    assert all(abs((r["size"] * r["chance"]).sum() - 0.3 * 17) < 1e-9 for r in runs)


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert mixing.per_document(mixing.mix_units(docs)).count() == docs.count()
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def fewest_edits(item, text):
    """Edits to turn ``item`` into the nearest stretch of ``text``."""
    cost = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(cost[j - 1] + (a != b), cost[j] + 1, new[-1] + 1))
        cost = new
    return min(cost)


def test_benchmark_matches_equal_plain_alignment(spark):
    rng = random.Random(6)
    items = [" ".join(prose(rng, n).split()) for n in (12, 25, 40)]
    texts = []
    for i in range(60):
        own = list(items[i % 3])
        for _ in range(rng.randrange(0, 9)):
            at = rng.randrange(len(own))
            own[at : at + rng.randrange(2)] = rng.choice(("", "q", "zz"))
        texts.append(prose(rng, 30) + " " + "".join(own).replace(" ", "\n ", 2) + " " + prose(rng, 20))
    block = decontamination.Benchmark(list(enumerate(items)))
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "short"), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontamination.benchmark_matches(documents(spark, texts), benchmark).collect()}
    want = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            edits = fewest_edits(item.lower(), " ".join(text.lower().split()))
            if edits <= block.edits[i]:
                want[d, i] = edits
    assert got == want and len(want) > 15
    clean = decontamination.without_matches(documents(spark, texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == set(range(60)) - {d for d, _ in want}


def test_short_items_match_word_for_word(spark):
    """Made-up questions; some texts only hold a part of one or continue its last word."""
    items = ["What is the capital of Australia?", "name the longest river", "Yes", "Name the longest"]
    texts = ["Quiz: what is  the capital\nof AUSTRALIA? Canberra.", "What is the capital of Austria?", "rename the longest rivers", "Name the longest river.", "yes", "Yes, of course"]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontamination.benchmark_matches(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(0, 0, 0), (3, 1, 0), (3, 3, 0), (4, 2, 0)]
    assert {r.doc_id for r in decontamination.without_matches(documents(spark, texts), benchmark).collect()} == {1, 2, 5}


def test_items_that_open_alike_are_searched_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(decontamination, "MOST_HITS", 20_000)
    opening = "read the following passage and answer the question below in one short sentence "
    items = [(i, opening + f"number {i:04} about the year {i * 7919 % 3001:04}") for i in range(500)]
    block = decontamination.Benchmark(items)
    text, _ = decontamination.codes([opening * 30 + items[123][1]])
    assert max(len(item) for item, _ in block.hits(text)) <= 20_000
    best = min(block.matches(text), key=lambda m: m[3])
    assert best[0] == 123 and best[3] == 0 and best[2] == len(text)


def test_benchmark_search_of_odd_rows(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, "A made-up benchmark passage that is long enough to be looked for in texts.")], "item_id long, text string")
    assert decontamination.benchmark_matches(docs, items).count() == 0
    assert decontamination.without_matches(docs, items).count() == docs.count()
    assert decontamination.benchmark_matches(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 5000, rans.LANES * (rans.MARK + 3) + 17])
def test_coding_round_trip(n):
    symbols = np.minimum(np.random.default_rng(n).geometric(0.02, n), 400)
    ids, share = rans.frequency_table(np.bincount(symbols, minlength=500))
    coded = rans.encode(np.searchsorted(ids, symbols), share)
    assert np.array_equal(ids[rans.decode(*coded, share, n)], symbols)
    if len(coded[2]) > 1:  # from a checkpoint on
        assert np.array_equal(ids[rans.decode(*coded, share, n, 1)], symbols[rans.MARK * rans.LANES :])


def test_token_files_round_trip(spark, scratch, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK", 500)
    text = jobs.tokenizer_file(jobs.TOKENIZER).decode()
    made = Tokenizer.from_str(text)
    odd = ["It's the CAT's 'stuff', x²y été É́ naïve—yes...no ₂3 a'b 'll", "ﬁ ΣΑΣ İstanbul ﷺ <|endoftext|> 東京!? don't 12,5%%% a_b", "&&&. .%%% word.word Ünï,"]
    rng = random.Random(8)
    texts = [None, "", *odd, *(prose(rng, rng.randrange(300)) for _ in range(60))]
    path = os.path.join(scratch, "tokens")
    token_files.write_tokens(documents(spark, texts).repartition(5), text, 1, path)
    rows = sorted(token_files.read_documents(spark, path).collect())
    start = 0
    for i, (row, t) in enumerate(zip(rows, texts, strict=True)):
        ids = made.encode(t or "", add_special_tokens=False).ids + [1]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_token_files_of_odd_rows(spark, scratch):
    text = jobs.tokenizer_file(jobs.TOKENIZER).decode()
    docs = odd_documents(spark)
    for n, rows in enumerate((docs, docs.limit(0))):
        token_files.write_tokens(rows, text, 1, f"{scratch}/{n}")
        assert token_files.read_documents(spark, f"{scratch}/{n}").count() == rows.count()


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<div class="top">Site name and slogan</div><div id="cookie-notice">We use cookies</div><nav><ul><li>Home<li>More</ul></nav>
{0}<h1>Title&nbsp;{1} &amp; more</h1><p>First   <b>bold</b>
text {1}<br>goes on<p>Second <a href="x">link {1}</a></p><form><input value="x">Sign up</form>{2}
<div class="comments"><p>Reader {1} says hi</p></div><aside>Other</aside><div class="foot">Made by us</div><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("wrap", [("<article>", "</article>"), ("<div class='body'>", "</div>")])
def test_page_text_is_the_article(spark, wrap):
    pages = [(i, "http://Example.org/a" if i % 2 else "https://example.org:80/b", PAGE.format(wrap[0], i, wrap[1])) for i in range(12)]
    pages += [(20, None, None), (21, "odd", ""), (22, "odd", "<p>no host"), (23, "http://other.org", "plain < text"), (23, "http://other.org", "plain < text")]
    got = html_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit(1))).collect()
    texts = defaultdict(list)
    for r in got:
        texts[r.page_id].append(r.text)
        assert r.n_chars == len(r.text)
    for i in range(12):
        assert texts[i] == [f"Title {i} & more\n\nFirst bold text {i} goes on\n\nSecond link {i}"]
    assert (texts[20], texts[21], texts[22], texts[23]) == ([""], [""], ["no host"], ["plain < text"] * 2)


@pytest.mark.parametrize("around", ["div", "main", "article"])
def test_what_a_site_repeats_goes_whatever_its_length(spark, around):
    links = "".join(f"<li>Link {i}</li>" for i in range(10))
    page = "<{0}><ul class='x'>{1}</ul><div class='y'>Closed on holidays</div><p>Text {2}</p><p>More of {2}</p></{0}>"
    pages = spark.createDataFrame([(i, "http://example.org/", page.format(around, links, i)) for i in range(8)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.main_texts(pages).collect()} == {i: f"Text {i}\n\nMore of {i}" for i in range(8)}


def test_recurring_lines_stay_once(spark):
    own = [" ".join(prose(random.Random(i), 12).split()) for i in range(4)]
    said = "All rights reserved by the makers of this fine page since {} for ever"
    texts = [f"{own[0]}\n{said.format(1999)}", f"{said.format(2004)}\n{own[1]}\nYes.", f"Yes.\n{own[2]}\n{own[2]}", said.format("once"), f"\n{own[3]}\n", None, ""]
    rows = {r.doc_id: r for r in line_templates.without_recurring_lines(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(7)] == [texts[0], f"{own[1]}\nYes.", texts[2], "", texts[4], None, ""]
    assert [rows[i].n_dropped for i in range(7)] == [0, 1, 0, 1, 0, 0, 0]
    odd = odd_documents(spark)
    assert line_templates.without_recurring_lines(odd).count() == odd.count()
    assert line_templates.without_recurring_lines(odd.limit(0)).count() == 0


def test_short_lines_go_where_many_documents_have_them(spark):
    texts = [f"les.\n{i}\nPage {i}\nw{'abcdefgh'[i]}\n2024" + "\nrare one" * (i < 4) for i in range(8)]
    rows = {r.doc_id: r for r in line_templates.without_recurring_lines(documents(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[0].n_dropped == 0
    for i in range(1, 8):
        assert rows[i].text == f"{i}\nw{'abcdefgh'[i]}" + "\nrare one" * (i < 4) and rows[i].n_dropped == 3
