"""A run-compressed Burrows-Wheeler index that finds long matches in repetitive bytes.

The suffixes of all segments are sorted; the byte before each suffix, in that order,
is the Burrows-Wheeler transform. Repetitive segments give few, long runs of one byte.
Only the suffixes at run ends are sampled and matched with their neighbour in the next
run. Inside a run no match has to be measured: the suffixes one byte earlier match one
byte longer, so the match lies within one that begins further left. Reading a segment
from left to right, the matching statistic drops by one per byte until the next sample.
"""

from __future__ import annotations

import numpy as np

from batchwright.llm.hashing import Rolling


def _ordered(key: np.ndarray, width: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions by ``key`` (of ``width`` bits), then by position, and the sorted keys.
    Where a position of ``bits`` bits fits beside the key, plain sorting is much faster."""
    if width + bits > 63:
        order = np.argsort(key, kind="stable")
        return order, key[order]
    packed = key << bits | np.arange(len(key))
    packed.sort()
    return packed & ((1 << bits) - 1), packed >> bits


def suffix_order(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of ``data`` by the suffix that begins there and stops at the
    position's ``ends``; equal suffixes by position. The sorted length doubles."""
    n = len(data)
    bits = (n + 1).bit_length()
    left = ends - np.arange(n)
    symbols = np.append(data.astype(np.int64) + 1, np.zeros(3, dtype=np.int64))
    key, width = np.zeros(n, dtype=np.int64), 36
    for ahead in range(4):
        key = key << 9 | np.where(left > ahead, symbols[ahead:ahead + n], 0)
    known, longest = 4, left.max(initial=0)
    while True:
        order, ranked = _ordered(key, width, bits)
        if known >= longest:
            return order
        rank = np.zeros(n + known, dtype=np.int64)
        rank[order] = np.cumsum(np.append(True, ranked[1:] != ranked[:-1]))
        key, width = rank[:n] << bits | np.where(left > known, rank[known:], 0), 2 * bits
        known *= 2


def run_ends(data: np.ndarray, first: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of at least ``size`` bytes on both sides of every border between
    runs of the transform. The start of a segment is a run of its own."""
    order = suffix_order(data, ends)
    order = order[ends[order] - order >= size]
    before = np.roll(data, 1).astype(np.int16)
    before[first] = -1
    before = before[order]
    border = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0))
    return order[border], order[border + 1]


def repeated_spans(data: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the bytes covered by a stretch of ``size`` bytes that also
    starts elsewhere. ``first`` says where the segments of ``data`` begin; none is
    empty and no match crosses their borders."""
    lengths = np.diff(np.append(first, len(data)))
    ends = np.repeat(first + lengths, lengths)
    a, b = run_ends(data, first, ends, size)
    items = Rolling(data.astype(np.uint64) + np.uint64(1))
    equal = items.of(a, a + size) == items.of(b, b + size)
    a, b = a[equal], b[equal]
    low, high = np.full(len(a), size), np.minimum(ends[a] - a, ends[b] - b)
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = items.of(a, a + middle) == items.of(b, b + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    start, end = np.concatenate([a, b]), np.concatenate([a + low, b + low])
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.append(True, start[1:] >= reach[:-1])[:len(start)])
    return start[new], reach[np.append(new[1:], len(start)) - 1] if len(new) else reach
