"""Rolling hashes over concatenated texts, vectorized with numpy.

Arithmetic is modulo 2**64 with odd multipliers; every hash is finished by a mixing
step. Two different items share a hash with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


_known = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)``, doubling a kept table as needed."""
    table = _known[base]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 2**64))])
    _known[base] = table
    return table[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Rolling:
    """Hashes of any stretch of a sequence of 64-bit items, from prefix sums."""

    def __init__(self, items: np.ndarray):
        self.sums = np.zeros(len(items) + 1, dtype=np.uint64)
        np.cumsum(items * _powers(_INVERSE, len(items)), out=self.sums[1:])
        self.shift = _powers(_BASE, len(items) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.shift[start])

    def windows(self, size: int) -> np.ndarray:
        """Hash of every stretch of ``size`` items, by its first item."""
        n = len(self.sums) - size
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mixed((self.sums[size:] - self.sums[:n]) * self.shift[:n])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string array and the offsets of its texts. NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    found = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return found[offsets[0]:offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of ``text`` (or one row), as
    the hash arrays take many times the room of the text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, end - at)
            at = end


def framed(texts: pa.Array, front: int, mark: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each followed by ``mark``, with ``front`` marks before the
    first; and where each text begins (and the total)."""
    data, offsets = text_bytes(texts)
    n = len(offsets) - 1
    out = np.full(len(data) + n + front, mark, dtype=np.uint8)
    keep = np.ones(len(out), dtype=bool)
    keep[:front] = False
    keep[offsets[1:] + np.arange(n) + front] = False
    out[keep] = data
    return out, offsets + np.arange(n + 1) + front


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts in order, and the index of each text's first
    word (and the total)."""
    data, offsets = framed(texts, 1, 32)
    edges = np.flatnonzero(np.diff(_BLANK[data]))  # before each word's first byte, at its last
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    return Rolling(data.astype(np.uint64) + np.uint64(1)).of(starts, ends), np.searchsorted(starts, offsets)


def anchors(items: Rolling, size: int, gram: int) -> np.ndarray:
    """For every stretch of ``size`` items, where inside it the ``gram`` items with
    the smallest hash begin (the first of equal ones). Equal stretches agree on it."""
    hashes = items.windows(gram)
    width = size - gram + 1
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    bits = np.uint64(max(1, int(len(hashes)).bit_length()))
    best = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    have = 1
    while have < width:
        step = min(have, width - have)
        best = np.minimum(best[:-step], best[step:])
        have += step
    return (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
