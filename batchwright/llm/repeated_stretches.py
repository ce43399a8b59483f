"""Removing long byte sequences that occur more than once in a corpus.

Every text is its UTF-8 bytes. A byte is removed when a stretch of ``size`` bytes
that covers it also starts anywhere else, in the same document or another.

Equal stretches share an anchor, the group of ``GRAM`` bytes with the smallest hash
in them. A first round counts anchors in Spark. The neighbourhood of every repeated
anchor is then sent to the task that its hash names, so all stretches that could be
equal meet in one place. There a run-length Burrows-Wheeler index of the neighbourhoods
yields the long matches. A neighbourhood that a task has seen before is known to be
repeated and is not sent again.

NULL, empty and short texts stay whole. Rows that share id and text count as
separate occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.llm.hashing import Rolling, anchors, small_batches, text_bytes
from batchwright.llm.run_length_index import repeated_spans
from batchwright.llm.substring_duplicates import Found, repeated_positions
from batchwright.llm.text import whole_text
from batchwright.session import ship_package

GRAM = 64
_SEGMENT = "anchor bigint, key bigint, start bigint, stretches int, known boolean, bytes binary"


def _anchored(batch: pa.RecordBatch, size: int):
    """Rolling hashes of the batch's bytes, the bytes, where each text begins, and the
    runs of stretches with one anchor: first stretch, number, text's row, anchor."""
    data, first = text_bytes(batch["text"])
    items = Rolling(data.astype(np.uint64) + np.uint64(1))
    anchor = anchors(items, size, GRAM)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(anchor)]
    start = np.flatnonzero(np.arange(len(anchor)) + size <= first[row + 1])
    anchor, row = anchor[start], row[start]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    return items, data, first, start[at], np.diff(np.append(at, len(start))), row[at], anchor[at]


def _find_anchors(size: int) -> Found:
    def find(batch: pa.RecordBatch):
        items, _, first, _, _, row, anchor = _anchored(batch, size)
        return items.of(anchor, anchor + GRAM), row, anchor - first[row]
    return find


def _neighbourhoods(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            items, data, first, start, n, row, anchor = _anchored(batch, size)
            hits = batch["anchors"]
            counts = hits.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            marked = np.zeros(len(data) + 1, dtype=bool)
            marked[hits.flatten().to_numpy() + np.repeat(first[:-1], counts)] = True
            keep = marked[anchor]
            start, n, row, anchor = start[keep], n[keep], row[keep], anchor[keep]
            whole = items.of(start, start + n + size - 1)
            _, at, back, times = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
            sent = np.zeros(len(start), dtype=bool)
            sent[at] = True
            spread = np.where(sent, items.of(anchor, anchor + GRAM), whole + start.astype(np.uint64))
            raw = data.tobytes()
            segments = [raw[a:a + k + size - 1] if s else None for a, k, s in zip(start, n, sent)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(spread.view(np.int64)), pa.array(batch["key"].to_numpy()[row]),
                 pa.array(start - first[row]), pa.array(n.astype(np.int32)), pa.array(times[back] > 1),
                 pa.array(segments, pa.binary())],
                ["anchor", "key", "start", "stretches", "known", "bytes"])
    return task


def _whole_anchors(batches: Iterator[pa.RecordBatch], size: int = 250_000) -> Iterator[pa.Table]:
    """Rows sorted by anchor, in tables of about ``size`` bytes that never part the
    rows of an anchor."""
    held, room, limit = [], 0, size
    for batch in batches:
        held.append(batch)
        room += batch.nbytes
        if room < limit:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        anchor = table["anchor"].to_numpy()
        starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        filled = np.cumsum(pc.binary_length(table["bytes"]).fill_null(0).to_numpy(), dtype=np.int64)
        at = 0
        while at < starts[-1]:
            full = np.searchsorted(filled, (filled[at - 1] if at else 0) + size)
            end = starts[min(max(np.searchsorted(starts, full, side="right") - 1,
                                 np.searchsorted(starts, at) + 1), len(starts) - 1)]
            yield table.slice(at, end - at)
            at = end
        held = table.slice(at).to_batches()
        room = sum(b.nbytes for b in held)
        limit = max(size, 2 * room)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _meet(size: int):
    """Which bytes of the neighbourhoods lie in stretches that occur twice, as ``key,
    start, end``."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _whole_anchors(batches):
            key, start, n, known = (block[c].to_numpy() for c in ("key", "start", "stretches", "known"))
            spans = [(key[known], start[known], (start + n + size - 1)[known])]
            sent = block["bytes"].is_valid()
            if pc.any(sent).as_py():
                data = np.frombuffer(b"".join(block["bytes"].filter(sent).to_pylist()), dtype=np.uint8)
                key, start, length = (x[sent.to_numpy()] for x in (key, start, n.astype(np.int64) + size - 1))
                first = np.cumsum(length) - length
                low, high = repeated_spans(data, first, size)
                segment = np.searchsorted(first, low, side="right") - 1
                shift = start[segment] - first[segment]
                spans.append((key[segment], low + shift, high + shift))
            yield from pa.table(dict(zip(("key", "start", "end"), map(np.concatenate, zip(*spans))))).to_batches(
                max_chunksize=100_000)
    return task


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        total, removed, runs, kept = [], [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            data = text.as_buffer().to_pybytes()
            at, parts, count = 0, [], 0
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                if start > at or not count:
                    parts.append(data[at:start])
                    count += 1
                at = max(at, end)
            parts.append(data[at:])
            kept.append(b"".join(parts))
            total.append(len(data))
            removed.append(len(data) - len(kept[-1]))
            runs.append(count)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(x, pa.int64()) for x in (total, removed, runs)), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_stretches(docs: DataFrame, size: int = 400) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept`` (binary)."""
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.xxhash64("doc_id", whole_text(F.col("text"))).alias("key"),
                       whole_text(F.col("text")).alias("text"))
    marked = docs.join(repeated_positions(docs, _find_anchors(size), "anchors"), "key", "left")
    spans = (marked.mapInArrow(_neighbourhoods(size), _SEGMENT).repartition("anchor")
             .sortWithinPartitions("anchor").mapInArrow(_meet(size), "key bigint, start bigint, end bigint").distinct()
             .groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return docs.join(spans, "key", "left").mapInArrow(
        _cut, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
