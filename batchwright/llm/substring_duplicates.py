"""Removing passages that documents share.

A window is a fixed number of consecutive words. A word is removed when a window
that covers it also starts anywhere else, in the same document or another.

Windows are told apart by Rabin-Karp hashes and counted in Spark. To avoid moving a
row for every word of the corpus, a first round counts anchors: the word group with
the smallest hash in each window, which equal windows share. Only windows whose
anchor occurs twice can be repeated, and only they are hashed and counted in full.
A task counts its own repeats before anything is moved, so a passage found in very
many documents adds at most one row per task to any group.

Rows that share id and text get the same answer and count as separate occurrences.
NULL, empty and short texts have no windows and stay whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwright.llm.hashing import Rolling, anchors, small_batches, word_hashes
from batchwright.llm.text import whole_text
from batchwright.session import ship_package

GRAM = 8
_FLUSH = 1_000_000
_SOLE, _FIRST, _AGAIN = 0, 1, 2
Found = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _occurrences(hashes: np.ndarray, salt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark each hash as the only one here, the first of several or a further one.
    Further ones are known to be repeated; they get a hash of their own place, so
    that they spread over the cluster."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    state = np.zeros(len(hashes), dtype=np.int8)
    state[order[:-1][same]] = _FIRST
    state[order[1:][same]] = _AGAIN
    return np.where(state == _AGAIN, salt, hashes), state


def _located(find: Found) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that emits ``hash, state, key, pos`` for what ``find``
    returns as (hash, row in the batch, position)."""
    def emit(held: list) -> Iterator[pa.RecordBatch]:
        hashes, key, pos = map(np.concatenate, zip(*held))
        place = (key.view(np.uint64) + pos.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes, state = _occurrences(hashes, place)
        out = pa.table({"hash": hashes.view(np.int64), "state": state, "key": key, "pos": pos.astype(np.int32)})
        yield from out.to_batches(max_chunksize=100_000)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in small_batches(batches):
            hashes, row, pos = find(batch)
            held.append((hashes, batch["key"].to_numpy()[row], pos))
            size += len(hashes)
            if size >= _FLUSH:
                yield from emit(held)
                held, size = [], 0
        if size:
            yield from emit(held)
    return task


def repeated_positions(docs: DataFrame, find: Found, name: str) -> DataFrame:
    """``key`` and an array ``name`` of the positions whose hash occurs at least twice
    in the table."""
    rows = docs.mapInArrow(_located(find), "hash bigint, state tinyint, key bigint, pos int")
    here = Window.partitionBy("hash", F.col("state") == _AGAIN)
    return (rows.withColumn("n", F.count(F.lit(1)).over(here)).where(f"n > 1 or state <> {_SOLE}")
            .groupBy("key").agg(F.collect_set("pos").alias(name)))


def _window_anchors(batch: pa.RecordBatch, size: int) -> tuple[Rolling, np.ndarray, ...]:
    """The words' hashes, where each text begins, and every window inside one text:
    its first word, its text's row and its anchor."""
    hashes, first = word_hashes(batch["text"])
    items = Rolling(hashes)
    anchor = anchors(items, size, GRAM)
    start = np.arange(len(anchor))
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(start)]
    whole = start + size <= first[row + 1]
    return items, first, start[whole], row[whole], anchor[whole]


def _find_anchors(size: int) -> Found:
    def find(batch: pa.RecordBatch):
        items, first, _, row, anchor = _window_anchors(batch, size)
        new = np.ones(len(anchor), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
        at, row = anchor[new], row[new]
        return items.of(at, at + GRAM), row, at - first[row]
    return find


def _find_windows(size: int) -> Found:
    def find(batch: pa.RecordBatch):
        items, first, start, row, anchor = _window_anchors(batch, size)
        hits = batch["anchors"]
        counts = hits.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        marked = np.zeros(first[-1] + 1, dtype=bool)
        marked[hits.flatten().to_numpy() + np.repeat(first[:-1], counts)] = True
        keep = marked[anchor]
        start, row = start[keep], row[keep]
        return items.of(start, start + size), row, start - first[row]
    return find


def _cut(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Drop the words that the windows starting at ``starts`` cover."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            total, removed, kept = [], [], []
            for text, starts in zip(batch["text"].to_pylist(), batch["starts"]):
                words = text.translate(_TO_BLANK).split(" ")
                words = [w for w in words if w]
                total.append(len(words))
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, dtype=np.int32)
                    at = starts.values.to_numpy()
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + size, -1)
                    words = [w for w, c in zip(words, np.cumsum(edges)) if not c]
                removed.append(total[-1] - len(words))
                kept.append(" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])
    return task


_TO_BLANK = dict.fromkeys(range(9, 14), " ")


def without_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_text``; the kept
    words are joined by single blanks."""
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.xxhash64("doc_id", whole_text(F.col("text"))).alias("key"),
                       whole_text(F.col("text")).alias("text"))
    marked = docs.join(repeated_positions(docs, _find_anchors(window_words), "anchors"), "key", "left")
    starts = repeated_positions(marked, _find_windows(window_words), "starts")
    return docs.join(starts, "key", "left").mapInArrow(
        _cut(window_words), f"doc_id {id_type}, n_words bigint, n_removed bigint, kept_text string")
