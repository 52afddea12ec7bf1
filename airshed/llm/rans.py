"""Range asymmetric numeral system over token ids, with interleaved states.

``LANES`` states take turns: the token at position ``i`` belongs to state
``i % LANES``, so one vector operation codes a row of tokens. States lie in
[2**31, 2**63) and shed 32-bit words. Encoding goes from the last row to the
first. At every ``MARK`` rows it notes all states and the words so far, and a
decoder can begin at any of these checkpoints.
"""

from __future__ import annotations

import numpy as np

LANES = 2048
MARK = 128
SCALE = 20  # frequencies of a table add up to 2**SCALE
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


def frequency_table(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids that occur and their shares of 2**SCALE, each at least 1.

    At most 2**SCALE different ids can be told apart, far more than a
    tokenizer's vocabulary has.
    """
    ids = np.flatnonzero(counts)
    if len(ids) > 1 << SCALE:
        raise ValueError(f"{len(ids)} different ids; a table holds {1 << SCALE}")
    if not len(ids):
        return ids, ids
    spare = (1 << SCALE) - len(ids)
    exact = counts[ids] * (spare / counts[ids].sum())
    share = np.floor(exact).astype(np.int64)
    rest = np.argsort(share - exact, kind="stable")[: spare - int(share.sum())]
    share[rest] += 1
    return ids, share + 1


def encode(symbols: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, and states and word offsets at the checkpoints, of ``symbols`` (indexes into ``share``)."""
    freq = share.astype(np.uint64)
    below = np.cumsum(freq) - freq
    most = freq << np.uint64(63 - SCALE)
    state = np.full(LANES, LOW)
    rows = -(-len(symbols) // LANES)
    shed, states, marks = [], [], []
    written = 0
    for row in range(rows - 1, -1, -1):
        part = symbols[row * LANES : (row + 1) * LANES]
        x, f = state[: len(part)], freq[part]
        full = x >= most[part]
        out = x[full]
        shed.append(out.astype("<u4"))
        written += len(out)
        x = np.where(full, x >> WORD, x)
        q = x // f
        state[: len(part)] = (q << np.uint64(SCALE)) + (x - q * f) + below[part]
        if row % MARK == 0:
            states.append(state.copy())
            marks.append(written)
    words = np.concatenate(shed[::-1]) if shed else np.zeros(0, "<u4")
    states = np.array(states[::-1], "<u8").reshape(-1, LANES)
    return words, states, (written - np.array(marks[::-1], np.int64)).astype("<i8")


def decode(words: np.ndarray, states: np.ndarray, marks: np.ndarray, share: np.ndarray, length: int, first: int = 0) -> np.ndarray:
    """Symbols from checkpoint ``first`` on; ``length`` counts those of the whole block."""
    freq = share.astype(np.uint64)
    below = np.cumsum(freq) - freq
    owner = np.repeat(np.arange(len(freq), dtype=np.int32), share)
    out = np.empty(length, np.int32)
    if not length:
        return out
    at, state = int(marks[first]), states[first].copy()
    start = first * MARK * LANES
    for i in range(start, length, LANES):
        x = state[: min(LANES, length - i)]
        slot = x & np.uint64((1 << SCALE) - 1)
        symbol = owner[slot]
        x = freq[symbol] * (x >> np.uint64(SCALE)) + slot - below[symbol]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << WORD) | words[at : at + len(low)]
        at += len(low)
        state[: len(x)] = x
        out[i : i + len(x)] = symbol
    return out[start:]
