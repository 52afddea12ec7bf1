"""Token counts of texts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character; a Viterbi pass keeps, for each position, only the best score that
reaches it and the number of pieces on that path. Ties go as in the tokenizer:
of equal scores the path whose last piece is longest wins. A character that no
single-character piece covers may be an unknown one, ten below the worst score;
it is then written as its UTF-8 bytes, one token each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a blank in vocabulary pieces
UNKNOWN_PENALTY = 10.0


class PieceCounter(dict):
    """Number of pieces of a text; remembers the counts of its segments.

    Where no piece has a blank behind another character, the best path passes
    between a character and a following blank, so each blank-led word is
    counted by itself, once. The memory is emptied at ``most`` segments.
    """

    def __init__(self, pieces: list[tuple[str, float]], most: int = 1_000_000):
        super().__init__()
        self.most = most
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.singles = {piece for piece, _ in pieces if len(piece) == 1}
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces)
        newline = "" if any("\n" in piece for piece, _ in pieces) else "\n"
        self.segments = (lambda text: [text]) if crossing else re.compile(f"{SPACE}*[^{SPACE}{newline}]+|{SPACE}+|\n").findall

    def __missing__(self, segment: str) -> int:
        if len(self) >= self.most:
            self.clear()
        n = self.viterbi(segment)
        if len(segment) < 64:
            self[segment] = n
        return n

    def viterbi(self, text: str) -> int:
        """Pieces on the best path through ``text``."""
        best: list[float | None] = [0.0] + [None] * len(text)
        pieces = [0] * (len(text) + 1)
        at = 0  # characters before it have had their turn as unknown ones
        for end, match in chain(self.automaton.iter(text), [(len(text), None)]):
            while at < end:
                if text[at] not in self.singles:
                    score = best[at] + self.unknown
                    if best[at + 1] is None or score > best[at + 1]:
                        best[at + 1], pieces[at + 1] = score, pieces[at] + len(text[at].encode("utf-8", "surrogatepass"))
                at += 1
            if match:  # matches come by end, then longest first, so a later one must be better
                begin = end + 1 - match[0]
                score = best[begin] + match[1]
                if best[end + 1] is None or score > best[end + 1]:
                    best[end + 1], pieces[end + 1] = score, pieces[begin] + 1
        return pieces[-1]

    def count(self, text: str) -> int:
        """Tokens of a whole text, which gets one leading blank; 0 if it is empty."""
        return sum(map(self.__getitem__, self.segments(SPACE + text.replace(" ", SPACE)))) if text else 0


def read_pieces(model: bytes) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model, without control and byte tokens."""
    import sentencepiece

    found = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(found.get_piece_size())
    return [(found.id_to_piece(i), found.get_score(i)) for i in ids if not (found.is_byte(i) or found.is_control(i) or found.is_unknown(i) or found.is_unused(i))]


@lru_cache(1)
def counter_of(pieces: tuple) -> PieceCounter:
    """One counter a Python worker, which keeps it between tasks."""
    return PieceCounter(pieces)


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document.

    Null and empty texts have 0 tokens. Rows with equal or null ids are counted
    one by one. The vocabulary has a fixed size and goes to every task.
    """
    pieces = tuple(pieces)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(pieces)
        for b in batches:
            n = [counter.count(x or "") for x in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(counted, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long")
