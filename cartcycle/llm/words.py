"""Hashes of all words of a batch of texts at once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

BLANK, LETTER, DIGIT, SIGN = range(4)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Words:
    """Words of a batch in reading order; ``ends`` is exclusive and counts bytes."""

    bytes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    hashes: np.ndarray  # of the lower-case word
    texts: np.ndarray  # the row each word is in


@cache
def _kinds() -> np.ndarray:
    kinds = np.full(256, SIGN, dtype=np.uint8)
    kinds[:33] = BLANK
    kinds[128:] = LETTER
    for first, last, kind in (("a", "z", LETTER), ("A", "Z", LETTER), ("0", "9", DIGIT)):
        kinds[ord(first) : ord(last) + 1] = kind
    return kinds


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, dtype=np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def words_of(column: pa.Array, signs: bool = False) -> Words:
    """Runs of letters and runs of digits, and with ``signs`` runs of signs; a null text has none."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, dtype=np.uint8)
    offsets = offsets - offsets[0]
    low = raw + 32 * ((raw >= 65) & (raw <= 90)).astype(np.uint8)
    kinds = _kinds()[raw]
    if raw.size and raw.max() > 127:
        second = 1 + np.flatnonzero(raw[:-1] == 0xC3)  # accented capitals
        second = second[(raw[second] >= 0x80) & (raw[second] <= 0x9E) & (raw[second] != 0x97)]
        low[second] += 32
        marks = np.flatnonzero((raw[:-2] == 0xE2) & (raw[1:-1] == 0x80))  # dashes and quotation marks
        for k in range(3):
            kinds[marks + k] = SIGN
    if not signs:
        kinds[kinds == SIGN] = BLANK
    new = np.ones(len(raw) + 1, dtype=bool)
    new[1:-1] = kinds[1:] != kinds[:-1]
    new[offsets] = True  # no word goes on in the next text
    edges = np.flatnonzero(new)
    starts, ends = edges[:-1], edges[1:]
    inside = kinds[starts] != BLANK if len(starts) else np.zeros(0, dtype=bool)
    starts, ends = starts[inside], ends[inside]
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((low.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(raw)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(raw) + 1)[starts])
    return Words(raw, starts, ends, kinds[starts], hashes, np.searchsorted(offsets, starts, side="right") - 1)


def windows(hashes: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and where each begins."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    at = np.flatnonzero(texts[:n] == texts[size - 1 :])
    return mixed(total[at]), at
