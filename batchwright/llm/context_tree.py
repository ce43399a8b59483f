"""Language-model scores by context-tree weighting.

The model predicts each byte of the lower-cased text from the bytes before it. A
byte is eight binary decisions, and for each decision every context length up to
``DEPTH`` has a Krichevsky-Trofimov estimate from the training texts. Context-tree
weighting mixes the estimates over all lengths, each weighted by how well it
explains the training data. Where a context never occurs in the training texts, the
longest shorter one that does takes its share.

Every context of the training texts is kept, so the model grows with the corpus and
stays in Spark. Contexts that share their latest two bytes form a tree of their own
and are weighted in one task; the driver adds the contexts of one byte and none (at
most 65,280 decisions). Documents are scored in groups, and each group is sent the
predictions for its own byte sequences only.

Beside it, a word score: the sum of add-one smoothed log frequencies of the words
and of one end mark per text. Word counts reach the groups in the same way.

NULL and empty texts are one end mark and have a model score of the end alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.llm.hashing import framed, small_batches, text_bytes, word_hashes
from batchwright.llm.text import saved, whole_text
from batchwright.session import ship_package

DEPTH = 4
_GROUP_BYTES = 16_000_000
_TREE_GRAMS = 200_000
_END = np.uint64(0x5851F42D4C957F2D)   # hash that stands for the end mark
_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[65:91] += 32


def _lowered(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(_UPPER[data].tobytes()))


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts and their end marks with the ``DEPTH`` bytes before it,
    the latest byte lowest; and where each text begins (and the total). Before a text
    stand zeros, whatever text precedes it."""
    data, first = framed(texts, DEPTH, 0)
    first = first - DEPTH
    gram = np.zeros(len(data) - DEPTH, dtype=np.int64)
    for back in range(DEPTH + 1):
        gram |= data[DEPTH - back:len(data) - back].astype(np.int64) << (8 * back)
    for nth in range(DEPTH):
        at = first[:-1] + nth
        gram[at[at < len(gram)]] &= (1 << 8 * (nth + 1)) - 1
    return gram, first


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at ``x + 7``, brought back by the recurrence."""
    product = np.ones_like(x)
    for i in range(7):
        product *= x + i
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - np.log(product)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a bit sequence with these counts."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0)
            - 1.1447298858494002)


class Weighting:
    """Context-tree weighting of some binary decisions, from long contexts to short.

    ``key`` names a decision: the context's bytes, latest lowest, above the byte that
    holds the bits decided so far behind a leading one. ``longer`` is the log weight
    of what lies below each key, None where nothing does."""

    def __init__(self, key: np.ndarray, zeros: np.ndarray, ones: np.ndarray,
                 longer: np.ndarray | None, depths: range):
        self.levels = []
        for depth in depths:
            key, at = np.unique(key & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
            total = lambda x: np.bincount(at, weights=x, minlength=len(key))
            zeros, ones = total(zeros), total(ones)
            weight = own = _log_kt(zeros, ones)
            share = np.ones(len(key))
            if longer is not None:
                weight = np.logaddexp(own, total(longer)) - np.log(2)
                share = np.exp(own - np.log(2) - weight)
            self.levels.append((at, share, (ones + 0.5) / (zeros + ones + 1), zeros + ones > 0))
            longer = weight
        self.key, self.zeros, self.ones, self.weight = key, zeros, ones, longer

    def predicted(self, mixed: np.ndarray, left: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each decision given at first: the mixed chance of a one so far, the share
        left for longer contexts, and the estimate of the longest context seen. The
        arguments are the same for the shortest contexts here."""
        for at, share, one, seen in reversed(self.levels):
            mixed = np.where(seen, mixed + left * share * one, mixed)
            left = np.where(seen, left * (1 - share), left)
            last = np.where(seen, one, last)
            mixed, left, last = mixed[at], left[at], last[at]
        return mixed, left, last


def _decisions(trees: pa.Table) -> Iterator[tuple[np.ndarray, Weighting]]:
    """The bit that each gram has at each of the eight places, and the weighting of the
    decisions there over contexts of two bytes and more."""
    gram, n = trees["gram"].to_numpy(), trees["n"].to_numpy().astype(float)
    for place in range(8):
        bit = gram >> (7 - place) & 1
        key = gram >> 8 << 8 | (gram & 255 | 256) >> (8 - place)
        yield bit, Weighting(key, n * (1 - bit), n * bit, None, range(DEPTH, 1, -1))


def _tree_weights(trees: pa.Table) -> pa.Table:
    """Counts and log weights of the trees, summed by latest byte and decision."""
    found = []
    for _, tree in _decisions(trees):
        key, at = np.unique(tree.key & 0xFFFF, return_inverse=True)
        found.append([key, *(np.bincount(at, weights=x) for x in (tree.zeros, tree.ones, tree.weight))])
    return pa.table(dict(zip(("key", "zeros", "ones", "weight"), map(np.concatenate, zip(*found)))))


def byte_predictions(grams: DataFrame) -> DataFrame:
    """``gram, log10``: the log10 probability of each gram's latest byte after the bytes
    before it. ``grams`` has each gram once, with its count ``n`` in the training texts
    (0 for one that is only to be predicted)."""
    slots = grams.count() // _TREE_GRAMS + 8
    latest = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF))
    trees = grams.groupBy(F.pmod(F.xxhash64(latest), F.lit(slots)))
    rows = (trees.applyInArrow(_tree_weights, "key bigint, zeros double, ones double, weight double")
            .groupBy("key").agg(F.sum("zeros"), F.sum("ones"), F.sum("weight")).collect())
    key, zeros, ones, weight = np.array(rows, dtype=float).reshape(-1, 4).T
    key = key.astype(np.int64)
    short = np.zeros((3, 65536))
    top = Weighting(key, zeros, ones, weight, range(1, -1, -1))
    start = np.zeros(len(top.key))
    short[:, key] = top.predicted(start, start + 1, start + 0.5)

    def predict(trees: pa.Table) -> pa.Table:
        log10 = np.zeros(len(trees))
        for bit, tree in _decisions(trees):
            mixed, left, last = tree.predicted(*short[:, tree.key & 0xFFFF])
            one = (mixed + left * last).clip(1e-12, 1 - 1e-12)
            log10 += np.log10(np.where(bit == 1, one, 1 - one))
        return pa.table({"gram": trees["gram"], "log10": log10})

    return trees.applyInArrow(predict, "gram bigint, log10 double")


def held_out(doc_id: Column) -> Column:
    """One document in seven, by a checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 7 == 2


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by the end mark; and each text's start."""
    hashes, first = word_hashes(texts)
    return np.insert(hashes, first[1:], _END), first + np.arange(len(first))


def _counted(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct items of several counts, with their summed counts."""
    items, at = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
    return items, np.bincount(at, weights=np.concatenate([n for _, n in found]), minlength=len(items)).astype(np.int64)


def _group_items(group: pa.Table) -> pa.Table:
    """The distinct words and grams of a group and how often its training texts have them."""
    found = {False: [], True: []}
    for batch in small_batches(group.to_batches()):
        texts, trained = _lowered(batch["text"]), ~batch["held_out"].to_numpy(zero_copy_only=False)
        for is_gram, (items, first) in ((False, _tokens(texts)), (True, _grams(texts))):
            for counts in (True, False):
                some, n = np.unique(items[np.repeat(trained == counts, np.diff(first))], return_counts=True)
                found[is_gram].append((some.view(np.int64), n * counts))
    (word, n_word), (gram, n_gram) = _counted(found[False]), _counted(found[True])
    return pa.table({"part": pa.repeat(group["part"][0], len(word) + len(gram)),
                     "is_gram": np.repeat([False, True], [len(word), len(gram)]),
                     "item": np.concatenate([word, gram]), "n": np.concatenate([n_word, n_gram])})


def scored(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of
    every document; the held-out ones teach neither model anything."""
    spark = docs.sparkSession
    ship_package(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", whole_text(F.col("text")).alias("text"), held_out(F.col("doc_id")).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // _GROUP_BYTES + 8))
    docs = docs.withColumn("part", parts)
    items = saved(docs.groupBy("part").applyInArrow(
        _group_items, "part bigint, is_gram boolean, item bigint, n bigint"), "item-counts")
    totals = saved(items.groupBy("is_gram", "item").agg(F.sum("n").alias("n")), "item-counts")
    words = totals.where("not is_gram")
    known = words.where("n > 0").agg(F.sum("n"), F.count(F.lit(1))).first()
    trained, distinct = known[0] or 0, known[1]
    predictions = byte_predictions(totals.where("is_gram").select(F.col("item").alias("gram"), "n"))
    values = saved(words.select("is_gram", "item", F.col("n").cast("double").alias("value"))
                   .union(predictions.select(F.lit(True), "gram", "log10")), "item-values")

    def score(group: pa.Table, values: pa.Table) -> pa.Table:
        is_gram = values["is_gram"].to_numpy()
        item, value = values["item"].to_numpy(), values["value"].to_numpy()

        def looked_up(items: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            order = np.argsort(item[wanted])
            return value[wanted][order][np.searchsorted(item[wanted][order], items)]

        out = []
        for batch in small_batches(group.to_batches()):
            texts = _lowered(batch["text"])
            (tokens, first), (grams, begin) = _tokens(texts), _grams(texts)
            seen = looked_up(tokens.view(np.int64), ~is_gram)
            sums = lambda x, first: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
            out.append(pa.table({
                "doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": np.diff(first),
                "n_known": sums(seen > 0, first), "train_tokens": np.full(len(first) - 1, trained),
                "base_score": sums(np.log10((seen + 1) / (trained + distinct + 1)), first),
                "score": sums(looked_up(grams, is_gram), begin)}))
        return pa.concat_tables(out)

    return docs.groupBy("part").cogroup(
        items.join(values, ["is_gram", "item"]).select("part", "is_gram", "item", "value").groupBy("part")
    ).applyInArrow(score, f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, "
                          "train_tokens bigint, base_score double, score double")
