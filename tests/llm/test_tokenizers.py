"""Alignment of two tokenizers and packing of token sequences, against plain versions."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from rows import documents, odd_documents, prose
from tokenizers import Tokenizer

from airshed.llm import alignment, byte_bpe, jobs, packing


@pytest.fixture(scope="module")
def bpe() -> str:
    return jobs.tokenizer_file(jobs.BYTE_BPE).decode()


def odd_texts(spark):
    """The odd documents, words joined by other white space, text without blanks, and markers that only look like special tokens."""
    rng = random.Random(5)
    mixed = [prose(rng, 300).replace(", ", ",\t").replace("ba", "x\r") for _ in range(20)]
    more = documents(spark, [*mixed, "東京" * 900, "a▁b", "ok <|endoftext|> <s>"], 1000)
    return odd_documents(spark).select("doc_id", "text").union(more.select("doc_id", "text"))


def test_fast_encoder_gives_the_ids_of_the_file(bpe):
    full, fast = Tokenizer.from_str(bpe), byte_bpe.encoder(bpe)
    rng = random.Random(4)
    marks = ["a", "foo", " ", "  ", "\n", "\t", "\xa0", "é", "東", "1", "'s", "!", "\x00", "😀", "<|endoftext|>", "​", "\x1c"]
    for _ in range(3000):
        text = "".join(rng.choice(marks) for _ in range(rng.randrange(12)))
        assert fast.encode(text, allowed_special="all") == full.encode(text, add_special_tokens=False).ids


def plain_alignment(texts: list, bpe: str, pieces: bytes) -> list[tuple]:
    """The alignment of each text by definition, comparing all tokens of a group with each other."""
    a, b = Tokenizer.from_str(bpe), sentencepiece.SentencePieceProcessor(model_proto=pieces)
    a.encode_special_tokens = True
    back = byte_bpe.written_bytes()
    found, documents_with = [], Counter()
    for text in texts:
        said = (" " + (text or "")).encode()
        x = [(i, bytes(back[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        y = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text or "") for p in [b.id_to_piece(i)]]
        if not text or not b"".join(t for _, t in x) == said == b"".join(t for _, t in y):
            found.append(None)
            continue
        groups, links, ends, i, j = [], [], [0, 0], 0, 0
        open_x, open_y = [], []
        while i < len(x) or j < len(y):
            side, k, rest = (open_x, 0, x) if ends[0] <= ends[1] else (open_y, 1, y)
            token, size = rest[i if k == 0 else j][0], len(rest[i if k == 0 else j][1])
            side.append((token, ends[k], ends[k] + size))
            ends[k] += size
            i, j = i + (k == 0), j + (k == 1)
            if ends[0] == ends[1]:
                groups.append(",".join(str(t[0]) for t in open_x) + "|" + ",".join(str(t[0]) for t in open_y))
                links += [(p[0], q[0]) for p in open_x for q in open_y if max(p[1], q[1]) < min(p[2], q[2])]
                open_x, open_y = [], []
        found.append((len(x), len(y), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        documents_with.update(set(links))
    best = defaultdict(int)
    for (i, _), n in documents_with.items():
        best[i] = max(best[i], n)
    return [
        (0, 0, 0, 0, 0, 0, "") if f is None
        else (*f[:3], len(f[3]), sum(documents_with[x] == best[x[0]] for x in f[3]), sum(documents_with[x] for x in f[3]), f[4])
        for f in found
    ]


@pytest.mark.parametrize("chunk", [alignment.CHUNK, 300])
def test_alignment_equals_the_plain_version(spark, bpe, chunk):
    docs, pieces = odd_texts(spark), jobs.tokenizer_file(jobs.PIECES)
    rows = docs.collect()
    want = Counter((r.doc_id, *found) for r, found in zip(rows, plain_alignment([r.text for r in rows], bpe, pieces)))
    assert Counter(map(tuple, alignment.alignments(docs, bpe, pieces, chunk).collect())) == want
    assert alignment.alignments(docs.limit(0), bpe, pieces, chunk).count() == 0


def test_fragments_join_in_any_grouping():
    """Streams cut at any place of their own, so that groups lie across several fragments."""
    rng = random.Random(8)
    for _ in range(200):
        total = rng.randrange(1, 40)
        a, b = (sorted({*rng.sample(range(1, total + 1), rng.randrange(total)), total}) for _ in range(2))
        a, b = (alignment.Tokens(np.array([rng.randrange(9) for _ in e]), np.array(e)) for e in (a, b))
        whole = alignment.Fragment.of(a, b, 9).whole()
        places = sorted(rng.randrange(total + 1) for _ in range(4))
        cuts = [[0, *np.searchsorted(s.ends, places, "right").tolist(), len(s.ids)] for s in (a, b)]
        parts = [alignment.Fragment.of(a[i:j], b[k:m], 9) for i, j, k, m in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        found = parts[0].whole()
        assert (found.text, found.counts) == (whole.text, whole.counts)
        assert found.codes.tolist() == whole.codes.tolist() and found.times.tolist() == whole.times.tolist()
        assert int(whole.times.sum()) == len(a.ids) + len(b.ids) - whole.counts[2]


@pytest.mark.parametrize("window", [64, 1024])
def test_packed_sequences_hold_every_token_once(spark, bpe, window):
    docs = odd_texts(spark)
    encode = Tokenizer.from_str(bpe).encode
    want = Counter((r.doc_id, np.array([*encode(r.text or "", add_special_tokens=False).ids, 7], "<u4").tobytes()) for r in docs.collect())
    rows = packing.packed(docs, bpe, 7, window).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert 4 * r.length == len(r.ids)
        sequences[r.sequence_id].append((r.offset, r.offset + r.length))
        texts[r.doc_id].append((r.start, r.doc_tokens, bytes(r.ids)))
    single = {d: t for d, t in want if sum(x[0] == d for x in want.elements()) == 1}
    for doc_id, ids in single.items():
        assert b"".join(x for _, _, x in sorted(texts[doc_id])) == ids and {4 * n for _, n, _ in texts[doc_id]} == {len(ids)}
    assert sum(r.length for r in rows) == sum(len(t) // 4 for _, t in want.elements())
    assert sorted(sequences) == list(range(len(sequences)))
    lengths = []
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and all(a[1] == b[0] for a, b in zip(places, places[1:]))
        lengths.append(places[-1][1])
    short = [n for n in lengths if n != window]
    assert len(set(short)) == len(short) and all(n & (n - 1) == 0 and n < window for n in short)
    assert packing.packed(docs.limit(0), bpe, 7, window).count() == 0


def test_packing_plan_rarely_cuts_pieces():
    """A large histogram of mixed lengths is used up by whole pieces but for a few."""
    sizes, counts = np.unique(np.random.default_rng(1).lognormal(6, 1, 100_000).astype(int) % 1024 + 1, return_counts=True)
    plan = packing.plan(dict(zip(sizes.tolist(), counts.tolist())), 1024)
    assert sum(n - plan.rest[s][0] for s, n in zip(sizes.tolist(), counts.tolist())) < 0.05 * counts.sum()


def test_checksums_of_the_packing_job(spark, sf0001):
    """Checksums of the job are those of the documents' ids."""
    encode = Tokenizer.from_str(jobs.tokenizer_file(jobs.BYTE_BPE).decode()).encode
    texts = {r.doc_id: r.text for r in jobs.table(spark, sf0001, "documents").collect()}
    for r in jobs.packed_sequences(spark, sf0001).collect():
        ids = np.array([*encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
