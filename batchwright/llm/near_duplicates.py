"""Near-duplicates by DartMinHash signatures and banding.

A document is the set of its word shingles. Darts with hashed places are thrown at
a plane of element weight and rank; an element is hit by the darts that land in its
region, and every document with that element sees the same darts. For each of the
signature's coordinates the earliest dart is kept. Two documents agree on a
coordinate with a probability equal to their Jaccard similarity, and a signature
costs about ``k log k`` darts whatever the document's length.

Signatures are cut into bands. In each bucket of equal bands, every set is first
compared with two members drawn at random per band, so a bucket costs as many
comparisons as it has members. Candidate pairs are confirmed on their whole shingle
sets. Confirmed links form classes (connected components), found by star contraction
in Spark.

Two members of a bucket can be alike while both differ from the drawn ones, as in a
large group of texts that share a template. Buckets that still hold several classes
are therefore searched in full: sets as similar as required have one of their rarest
shingles in common, so the sets are joined by those.

Documents with equal shingle sets are one set from the start and always in one
class. Texts shorter than a shingle are one shingle of all their words; documents
without words are classes of their own text only, so empty texts form one class.
The row with the smallest ``doc_id`` stands for its class, NULL ids first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.llm.hashing import Rolling, mixed, small_batches, word_hashes
from batchwright.llm.text import keep_rows, saved, whole_text
from batchwright.session import ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
_DARTS = round(BANDS * ROWS * (math.log(BANDS * ROWS) + 4))


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted, and the index where each
    text's begin (and the total)."""
    hashes, first = word_hashes(texts)
    items, count = Rolling(hashes), np.diff(first)
    sets = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    row = np.repeat(np.arange(len(count)), sets)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sets) - sets, sets) + first[row]
    found = items.of(at, np.minimum(at + size, first[row + 1]))
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.searchsorted(row[new], np.arange(len(count) + 1))


def _unit_cells(elements: np.ndarray, first: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Elements cut into cells of weight 1, the last one of each partly filled: the cells,
    where each set's begin (and the total) and how far they are filled."""
    count = np.ceil(weights).astype(np.int64)
    ends = np.append(0, np.cumsum(count))
    nth = np.arange(ends[-1]) - np.repeat(ends[:-1], count)
    cells = np.repeat(elements, count)
    cells = np.where(nth > 0, mixed(cells + nth.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)), cells)
    return cells, ends[first], np.minimum(np.repeat(weights, count) - nth, 1.0)


def signatures(elements: np.ndarray, first: np.ndarray, k: int, darts: int,
               weights: np.ndarray | None = None) -> np.ndarray:
    """``k`` values for each set: the earliest dart of every coordinate.

    With positive ``weights`` of the elements, two sets agree on a coordinate with a
    probability equal to their weighted Jaccard similarity; without, all weigh 1.

    The rank axis is cut into cells. The number of darts an element gets in a cell
    is Poisson distributed, and that number, the darts' ranks and coordinates all
    come from hashes. A set looks at ranks up to ``darts / size``, which is where
    it has seen that many darts."""
    filled = None
    if weights is not None:
        elements, first, filled = _unit_cells(elements, first, weights)
    sizes = np.diff(first) if filled is None else np.diff(np.append(0.0, np.cumsum(filled))[first])
    best = np.full(len(sizes) * k, np.iinfo(np.uint64).max, dtype=np.uint64)
    row = np.repeat(np.arange(len(sizes)), np.diff(first))
    limit = (darts / np.maximum(sizes, 1e-9))[row]
    low, cell = 0.0, 0
    while len(elements):
        high = (0.25, 1.0)[cell] if cell < 2 else low + 1
        width = high - low
        chances = [math.exp(-width) * width**i / math.factorial(i) for i in range(16)]
        steps = (np.cumsum(chances) * 2.0**64).clip(max=2.0**64 - 4096).astype(np.uint64)
        own = mixed(elements + np.uint64((2 * cell + 1) * 0xA24BAED4963EE407 % 2**64))
        count = np.searchsorted(steps, own, side="right")
        hit = np.flatnonzero(count)
        nth = 0
        while len(hit):
            dart = mixed(own[hit] + np.uint64((nth + 1) * 0x9FB21C651E98DF25 % 2**64))
            rank = (low + width * (dart >> np.uint64(11)).astype(np.float64) / 2.0**53).astype(np.float32)
            seen = rank <= limit[hit]
            if filled is not None:
                height = mixed(dart ^ np.uint64(0x94D049BB133111EB)) >> np.uint64(11)
                seen &= height.astype(np.float64) / 2.0**53 < filled[hit]
            label = mixed(dart)[seen]
            place = row[hit][seen] * k + (label % np.uint64(k)).astype(np.int64)
            value = (rank[seen].view(np.uint32).astype(np.uint64) << np.uint64(32)) | (label >> np.uint64(32))
            np.minimum.at(best, place, value)
            nth += 1
            hit = hit[count[hit] > nth]
        low, cell = high, cell + 1
        more = limit > low
        elements, row, limit = elements[more], row[more], limit[more]
        filled = filled if filled is None else filled[more]
    return best.reshape(len(sizes), k)


def _sketch(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, first = _shingles(batch["text"], size)
            values = signatures(found, first, BANDS * ROWS, _DARTS).reshape(-1, ROWS)
            powers = np.array([pow(0x9E3779B97F4A7C15, i, 2**64) for i in range(1, ROWS + 1)], dtype=np.uint64)
            bands = mixed((values * powers).sum(axis=1, dtype=np.uint64)).view(np.int64)
            sums = np.zeros(len(found) + 1, dtype=np.uint64)
            np.cumsum(mixed(found), out=sums[1:])
            whole = mixed(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(whole.view(np.int64)),
                 pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands))],
                ["doc_id", "text_hash", "node", "shingles", "bands"])
    return task


def _sets(size: int):
    """The shingle set of each text as packed 32-bit hashes, and the other 32 bits."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, first = _shingles(batch["text"], size)
            short = (found >> np.uint64(32)).astype("<u4")  # sorted within a text as before
            packed = [pa.array([half[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
                      for half in (short, found.astype("<u4"))]
            yield pa.RecordBatch.from_arrays([batch["node"], *packed], ["node", "items", "rest"])
    return task


def _single_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of the sets, as its whole hash."""
    for batch in batches:
        for node, *halves in zip(batch["node"], batch["items"], batch["rest"]):
            high, low = (np.frombuffer(x.as_buffer(), dtype="<u4").astype(np.uint64) for x in halves)
            item = ((high << np.uint64(32)) | low).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(item), node.as_py())), pa.array(item)],
                                             ["node", "item"])


def _confirmed(least: float):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["items_a"], batch["items_b"]):
                a, b = (np.frombuffer(x.as_buffer(), dtype="<u4") for x in (a, b))
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                common = np.count_nonzero(both[1:] == both[:-1])
                keep.append(common >= least * (len(both) - common) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return task


def _bucket_members(sketch: DataFrame) -> DataFrame:
    """``node, band, key, n, drawn`` for the members of every bucket with different
    sets: their number, and the first and the last in an order drawn per band."""
    nodes = sketch.where("shingles > 0").groupBy("node").agg(F.first("bands").alias("bands"))
    rows = saved(nodes.select("node", F.posexplode("bands").alias("band", "key")), "bands")
    drawn = F.struct(F.xxhash64("band", "node"), F.col("node").alias("node"))
    buckets = saved(rows.groupBy("band", "key")
                    .agg(F.min(drawn).alias("low"), F.max(drawn).alias("high"), F.count(F.lit(1)).alias("n"))
                    .where("low.node <> high.node")
                    .select("band", "key", "n", F.array("low.node", "high.node").alias("drawn")), "buckets")
    return rows.join(buckets, ["band", "key"]).select("node", "band", "key", "n", "drawn")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of each set and the drawn members of its buckets."""
    pairs = members.select("node", F.explode("drawn").alias("other"))
    return (pairs.where("node <> other")
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())


def _links(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar enough."""
    sets = sets.select("node", "items")
    return (pairs.join(sets.toDF("a", "items_a"), "a").join(sets.toDF("b", "items_b"), "b")
            .mapInArrow(_confirmed(similarity), "a bigint, b bigint"))


def _unsettled(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``node, root`` of the members of buckets that hold several classes. In buckets
    of up to three, the drawn members have met all others."""
    rows = saved(members.where("n > 3").select("node", "band", "key").join(roots, "node", "left")
                 .withColumn("root", F.coalesce("root", "node")), "crowded-buckets")
    several = (rows.groupBy("band", "key").agg(F.min("root").alias("low"), F.max("root").alias("high"))
               .where("low <> high"))
    return rows.join(several, ["band", "key"], "left_semi").select("node", "root").distinct()


def _sharing_rare_items(nodes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of different classes among ``nodes`` (``node, root``) that hold
    every pair of the given similarity.

    Each set is ordered by how many sets have an item, rarest first. What two sets
    share lies at or behind their first common item, so similar sets have that item
    near the front: within ``1 - similarity`` of the longer set, and nearer still in
    the shorter one. The text of a shared template comes later and joins nothing."""
    held = sets.join(nodes, "node")
    items = saved(held.select("node", "items", "rest").mapInArrow(_single_items, "node bigint, item bigint"),
                  "single-items")
    shared = items.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = (items.join(shared, "item").groupBy("node")
              .agg(F.sort_array(F.collect_list(F.struct("n", "item"))).alias("ranked")))
    size, left = F.col("size"), F.col("left")
    # Items of one set only come first; they take places but join nothing.
    front = saved(ranked.join(held.select("node", "root", (F.length("items") / 4).cast("bigint").alias("size")), "node")
                  .select("node", "root", "size", F.size("ranked").alias("shared"), F.posexplode("ranked"))
                  .select("node", "root", "size", F.col("col.item").alias("item"),
                          (F.col("shared") - F.col("pos")).alias("left"))
                  .where(left >= similarity * size - 1e-6), "rare-items")
    share = similarity / (1 + similarity)
    short = front.where(left >= 2 * share * size - 1e-6).toDF("a", "root_a", "size_a", "item", "left_a")
    long = front.toDF("b", "root_b", "size_b", "item", "left_b")
    return (short.join(long, "item")
            .where((F.col("root_a") != F.col("root_b")) & (F.struct("size_a", "a") < F.struct("size_b", "b"))
                   & (F.least("left_a", "left_b") >= share * (F.col("size_a") + F.col("size_b")) - 1e-6))
            .select("a", "b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``: the smallest node that
    it is connected with. Each round links the neighbours of a node to the smallest
    of them, first the larger ones, then the others, until only stars remain."""
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select("a", "b")
        if larger:
            both = both.union(edges.select("b", "a"))
        else:
            both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        both = saved(both, "links")
        least = saved(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")), "links")
        joined = both.join(least, "a")
        out = (joined.where("b > a") if larger else joined).select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            out = out.union(least.select("a", F.col("m").alias("b")))
        return out.where("a <> b").distinct()

    before = None
    while True:
        links = saved(star(star(links, True), False), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _joined_classes(roots: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after the classes that ``links`` between ``nodes`` connect are one."""
    if links.isEmpty():
        return roots
    between = (links.join(nodes.toDF("a", "root_a"), "a").join(nodes.toDF("b", "root_b"), "b")
               .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
    merged = components(saved(between, "links")).toDF("root", "first")
    known = roots.select("node", "root").union(merged.select("root", "root")).union(
        merged.select("first", "first")).distinct()
    return saved(known.join(merged, "root", "left").select("node", F.coalesce("first", "root").alias("root")), "classes")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id, class_id`` (the ``doc_id`` that stands for
    the class), ``class_size, kept, text_hash``."""
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.xxhash64(whole_text(F.col("text"))).alias("text_hash"),
                       whole_text(F.col("text")).alias("text"))
    sketch = saved(docs.mapInArrow(_sketch(shingle_words), f"doc_id {id_type}, text_hash bigint, "
                                   "node bigint, shingles bigint, bands array<bigint>"), "sketches")
    members = saved(_bucket_members(sketch), "bucket-members")
    pairs = saved(_candidates(members), "candidates")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    texts = saved(sketch.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("one"))
                  .join(wanted, "node"), "candidates")
    # Candidates grow with the corpus, so they are never broadcast.
    sets = saved(docs.join(texts.hint("merge"), docs["doc_id"].eqNullSafe(F.col("one.doc_id"))
                           & (docs["text_hash"] == F.col("one.text_hash")))
                 .select("node", "text").mapInArrow(_sets(shingle_words), "node bigint, items binary, rest binary")
                 .dropDuplicates(["node"]), "shingle-sets")
    roots = components(saved(_links(pairs, sets, similarity), "links"))
    unsettled = saved(_unsettled(members, roots), "unsettled")
    if not unsettled.isEmpty():
        more = saved(_links(saved(_sharing_rare_items(unsettled, sets, similarity), "candidates"),
                            sets, similarity), "links")
        roots = _joined_classes(roots, unsettled, more)
    classed = saved(sketch.select("doc_id", "text_hash", "node").join(roots, "node", "left")
                    .select("doc_id", "text_hash", F.coalesce("root", "node").alias("root")), "classes")
    classes = saved(classed.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"),
                                                F.count(F.lit(1)).alias("class_size")), "classes")
    return classed.join(classes, "root").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
         & (F.col("text_hash") == F.col("first.text_hash"))).alias("kept"), "text_hash")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class of near-duplicates, columns unchanged."""
    kept = near_duplicates(docs).where("kept")
    return keep_rows(docs, saved(kept.groupBy("doc_id", "text_hash")
                                 .agg(F.count(F.lit(1)).alias("copies")), "survivors"))
