"""The best matches of vectors against scoring every pair."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchwright.llm.nearest_vectors import best_scores, nearest

SCHEMA = "vec_id bigint, embedding array<float>, row int, length string"


def _vectors(n, clusters, rng):
    """Made-up vectors around a few centres, with ties, copies and unusable ones."""
    centres = [[rng.gauss(0, 4) for _ in range(8)] for _ in range(clusters)]
    rows = [(i, [round(c + rng.gauss(0, .3), 1) for c in rng.choice(centres)]) for i in range(n)]
    rows += [rows[0], rows[0], (10, rows[50][1]), (None, rows[0][1]), (5 * n, None), (5 * n + 5, []),
             (20, [None] * 8), (30, [math.nan] * 8), (40, [math.inf] + [0.0] * 7), (50, [1.0, 2.0]), (55, [2.0, 1.0])]
    return [(*r, 1, "x") for r in rows]


def _plain(rows, k, scale):
    usable = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v, *_ in rows
              if v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (query, q) in enumerate(usable):
        if query is None or query % 10:
            continue
        scores = [(-sum(a * b for a, b in zip(q, v)), i is None, i or 0, i) for j, (i, v) in enumerate(usable)
                  if j != at and len(v) == len(q)]
        out += [(query, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


@pytest.mark.parametrize("settings", [{}, {"range_rows": 100}, {"range_rows": 100, "pairs_a_task": 3000.0}])
def test_equals_scoring_every_pair(spark, settings):
    rows = _vectors(700, 12, random.Random(8))
    found = nearest(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, **settings)
    assert Counter(map(tuple, found.collect())) == _plain(rows, 5, 256)


def test_huge_components_stay_exact(spark):
    rows = [(i, [float(2**30 + 128 * i), float(-i)], 1, "x") for i in range(12)]
    found = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, scale=1.0)
    assert Counter(map(tuple, found.collect())) == _plain(rows, 5, 1)


def test_blocks_out_of_reach_are_skipped():
    rng = np.random.default_rng(1)
    centres = rng.integers(-200, 200, (20, 16)) * 1.0
    vectors = np.repeat(centres, 64, axis=0) + rng.integers(-3, 4, (1280, 16))
    scored = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, np.ndarray) and self.ndim == 3:
                scored.append(len(key))
            return super().__getitem__(key)

    query, vector, score = best_scores(centres, np.full(20, -1), np.full(20, -np.inf), vectors.view(Watched), 5)
    assert sum(scored) < 20 * 20 / 4
    want = np.sort(centres @ vectors.T, axis=1)[:, -5]
    assert all(score[query == i].min() == want[i] for i in range(20))


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], 1, "x")], SCHEMA)
    assert nearest(one, F.col("vec_id") % 10 == 0).count() == 0
    assert nearest(one.limit(0), F.col("vec_id") % 10 == 0).count() == 0
