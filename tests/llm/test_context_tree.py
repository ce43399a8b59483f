"""Byte predictions against a plain recursion, and as probabilities."""

import math
from collections import Counter

import pyarrow as pa
import pytest

import plain
from batchwright.llm import context_tree

DEPTH = context_tree.DEPTH
TEXTS = ["banana bandana cab", "abba", "", "漢字 cab"]


def _training():
    found = Counter()
    for text in TEXTS:
        data = bytes(DEPTH) + text.encode() + b"\0"
        for i in range(DEPTH, len(data)):
            found[tuple(data[i - DEPTH:i][::-1]), data[i]] += 1
    return found


@pytest.fixture(scope="module")
def predictions(spark):
    code = lambda context, byte: byte | sum(x << 8 * (i + 1) for i, x in enumerate(context))
    training = _training()
    unseen = [tuple(b"zzzz"), tuple(b"nazz")]
    asked = {(c, b): 0 for c in [*sorted({c for c, _ in training})[:4], *unseen] for b in range(256)} | training
    rows = spark.createDataFrame([(code(*k), n) for k, n in asked.items()], "gram bigint, n bigint")
    found = {r["gram"]: r["log10"] for r in context_tree.byte_predictions(rows).collect()}
    return {k: found[code(*k)] for k in asked}


def test_grams_do_not_cross_texts():
    gram, first = context_tree._grams(pa.array(TEXTS))
    found = Counter((tuple(int(g) >> 8 * (i + 1) & 255 for i in range(DEPTH)), int(g) & 255) for g in gram)
    assert found == _training() and first[-1] == len(gram)


def test_predictions_equal_a_plain_recursion(predictions):
    for (context, byte), found in list(predictions.items())[::37]:
        assert math.isclose(found, plain.next_byte_log10(_training(), DEPTH, context, byte), abs_tol=1e-6)


def test_chances_after_a_context_sum_to_one(predictions):
    sums = Counter()
    for (context, _), log10 in predictions.items():
        sums[context] += 10**log10
    whole = [c for c in sums if sum(k[0] == c for k in predictions) == 256]
    assert len(whole) == 6 and all(math.isclose(sums[c], 1) for c in whole)
