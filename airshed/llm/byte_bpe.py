"""Byte-level BPE tokenizer files, read into an encoder that handles whole texts quickly.

The ids are those that the file gives in the library it was written for.
"""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

# how byte-level BPE splits a text before merging
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def written_bytes() -> dict[str, int]:
    """The character that stands for each byte in such files: itself if printable, else the next one from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(2)
def encoder(file: str) -> tiktoken.Encoding:
    """The encoder of a tokenizer file's content; a Python worker keeps it between tasks."""
    parsed = json.loads(file)
    split = parsed["pre_tokenizer"] or {}
    if parsed["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
        raise ValueError("not a plain byte-level BPE tokenizer")
    special = {t["content"]: t["id"] for t in parsed["added_tokens"] if t["special"]}
    of = written_bytes()
    ranks = {bytes(of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
