"""Stretches of a text that repeat with a period, found and collapsed.

A run is a stretch of words in which each word equals the one a period further, long
enough and with enough repetitions, and which no neighbouring word extends. Every run
contains a Lyndon word of its period's length that is the longest one at its position,
either in the order of the words or in the reverse order. So the longest Lyndon words
of all positions, in both orders, are the only candidates: each is compared with what
follows and precedes it, and the common extensions on both sides give the run.

The longest Lyndon words come from the first phase of a suffix sorter that groups
suffixes by them (``lyndon_lengths``). It is linear but sequential, so it only sees
the stretches where a run can lie: in a run, each group of ``GRAM`` words occurs again
in the same text.

NULL and blank texts have no words and no runs. Repeated rows are treated alike. A
task holds a few arrays of 8 bytes a word for one text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.llm.hashing import Rolling, mixed, small_batches, word_hashes
from batchwright.llm.text import whole_text
from batchwright.session import ship_package

LEAST_WORDS, LEAST_TIMES = 24, 3
#: A run of LEAST_WORDS words or more and LEAST_TIMES periods or more is at least
#: GRAM words longer than two of its periods.
GRAM = LEAST_WORDS // LEAST_TIMES
RUN = ("start", "length", "period")


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position.

    Suffixes are grouped by the Lyndon word they begin with, at first one item, and
    groups are taken from the greatest down. The nearest position before a taken word
    that is not taken itself begins a Lyndon word that reaches over it. Positions that
    grow by more words than their group's others sort higher: they leave it for a new
    group just above."""
    n = len(ranks)
    order = np.argsort(ranks, kind="stable")
    sizes = np.unique(ranks, return_counts=True)[1]
    group = np.zeros(n, dtype=np.int64)
    group[order] = np.repeat(np.arange(len(sizes)), sizes)
    group = group.tolist()
    members = [m.tolist() for m in np.split(order, np.cumsum(sizes)[:-1])]
    below, above = list(range(-1, len(sizes) - 1)), [*range(1, len(sizes)), -1]
    length = [1] * n
    open_left = list(range(n + 1))  # item i + 1 leads to the nearest open position up to i, plus 1
    taken = len(sizes) - 1 if n else -1
    while taken >= 0:
        words = [s for s in members[taken] if group[s] == taken]
        members[taken] = None
        for s in words:
            open_left[s + 1] = s
        times: dict[int, int] = {}
        for s in words:
            while open_left[s] != s:
                open_left[s] = open_left[open_left[s]]
                s = open_left[s]
            if s:
                times[s - 1] = times.get(s - 1, 0) + 1
        rising: dict[tuple[int, int], list[int]] = {}
        for s, k in times.items():
            length[s] += k * length[words[0]]
            rising.setdefault((-k, group[s]), []).append(s)
        for k, old in sorted(rising):
            new, higher = len(members), above[old]
            members.append(rising[k, old])
            for s in members[new]:
                group[s] = new
            below.append(old)
            above.append(higher)
            above[old] = new
            if higher >= 0:
                below[higher] = new
        taken = below[taken]
    return np.array(length, dtype=np.int64)


def _common(items: Rolling, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many items, at most ``most``, are equal from ``a`` and ``b`` on: forwards
    (``step`` 1) or backwards from the items before them (-1)."""
    low, high = np.zeros(len(a), dtype=np.int64), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        ends = [np.sort([x, x + step * middle], axis=0) for x in (a, b)]
        equal = items.of(*ends[0]) == items.of(*ends[1])
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def find_runs(hashes: np.ndarray, border: np.ndarray) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in a sequence of item hashes, by start,
    then period. Where ``border`` is true lies an item that equals no other."""
    items = Rolling(np.where(border, mixed(~np.arange(len(hashes), dtype=np.uint64)), hashes))
    ranks = np.where(border, 0, np.unique(hashes, return_inverse=True)[1] + 1)
    found = []
    for ordered in (ranks, np.where(border, 0, len(ranks) + 1 - ranks)):
        period = lyndon_lengths(ordered)
        at = np.flatnonzero(~border & (np.arange(len(ranks)) + 2 * period <= len(ranks)))
        period = period[at]
        twice = items.of(at, at + period) == items.of(at + period, at + 2 * period)
        at, period = at[twice], period[twice]
        after = _common(items, at, at + period, len(ranks) - at - period, 1)
        before = _common(items, at, at + period, at, -1)
        found.append(np.stack([at - before, before + period + after, period], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_TIMES * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _possible(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions of the words that a run can cover, in order: those in stretches of
    word groups that occur again in their text."""
    n = len(hashes) - GRAM + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    grams = Rolling(hashes).windows(GRAM) + mixed(text[:n].astype(np.uint64) + np.uint64(1))
    inside = np.flatnonzero(text[:n] == text[GRAM - 1:])
    order = inside[np.argsort(grams[inside])]
    equal = grams[order[1:]] == grams[order[:-1]]
    again = order[(np.append(equal, False) | np.append(False, equal))[:len(order)]]
    depth = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(depth, again, 1)
    np.add.at(depth, again + GRAM, -1)
    covered = np.flatnonzero(np.cumsum(depth[:-1]))
    new = np.flatnonzero(np.append(True, (np.diff(covered) > 1) | (np.diff(text[covered]) > 0))[:len(covered)])
    length = np.diff(np.append(new, len(covered)))
    return covered[np.repeat(length >= LEAST_WORDS, length)]


def runs_of_texts(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs in texts whose words have these ``hashes``; text i begins at ``first[i]``.
    Starts count from the first word of all texts."""
    at = _possible(hashes, first)
    if not len(at):
        return np.zeros((0, 3), dtype=np.int64)
    text = np.searchsorted(first, at, side="right")
    gap = np.flatnonzero((np.diff(at) > 1) | (np.diff(text) > 0)) + 1
    place = np.insert(at, gap, -1)
    runs = find_runs(hashes[place], place < 0)
    runs[:, 0] = place[runs[:, 0]]
    return runs


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        hashes, first = word_hashes(batch["text"])
        runs = runs_of_texts(hashes, first)
        repeated = np.zeros(len(hashes) + 1, dtype=np.int64)
        np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
        keep = np.cumsum(repeated) == 0
        of_text = np.searchsorted(runs[:, 0], first)
        texts = []
        for i, text in enumerate(batch["text"]):
            words = text.as_buffer().to_pybytes().split()
            if of_text[i] < of_text[i + 1]:
                words = compress(words, keep[first[i]:first[i + 1]].tolist())
            texts.append(b" ".join(words).decode())
        runs[:, 0] -= np.repeat(first[:-1], np.diff(of_text))
        spans = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], list(RUN))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(first)), pa.ListArray.from_arrays(of_text.astype(np.int32), spans),
             pa.array(texts, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def without_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every document: its runs (``start,
    length, period`` in words, by start, then period) and its words, joined by blanks,
    without the repetitions after each run's first period."""
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text(F.col("text")).alias("text")).mapInArrow(
        _collapse, f"doc_id {id_type}, n_words bigint, "
                   "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def most_repeated(runs: Column) -> Column:
    """The run with the greatest length by period, the first of equal ones; NULL
    without runs."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(more(r, best), r).otherwise(best))
