"""Longest Lyndon words and periodic runs against brute force."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import plain
from batchwright.llm import periodic_runs


def _runs(words):
    """All runs, by comparing the words with themselves at every period."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        equal = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i + q - start
                if length >= max(24, 3 * q) and not any(
                        words[start:start + length - d] == words[start + d:start + length] for d in range(1, q)):
                    found.append((start, length, q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def _without(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts(n):
    """Made-up texts of stretches with many periods, some nested or side by side."""
    rng = random.Random(5)
    texts = []
    for _ in range(n):
        words = []
        for _ in range(rng.randint(1, 6)):
            base = [f"w{rng.randint(0, rng.choice([1, 3, 90]))}" for _ in range(rng.randint(1, 15))]
            words += (base * 90)[:rng.randint(1, 90)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts


def test_longest_lyndon_words():
    rng = random.Random(3)
    for _ in range(1500):
        items = [rng.randint(0, rng.randint(0, 3)) for _ in range(rng.randint(0, 14))]
        want = []
        for i in range(len(items)):
            end = i + 1
            while end < len(items) and items[end:] > items[i:]:
                end += 1
            want.append(end - i)
        assert periodic_runs.lyndon_lengths(np.array(items, dtype=np.int64)).tolist() == want, items


def test_runs_and_collapsed_texts(spark, rows):
    made = [(i, t) for i, t in enumerate(_texts(300) + [r[1] for r in rows])] + [(None, "a b " * 40), (1, "a " * 30)]
    found = periodic_runs.without_periodic_runs(spark.createDataFrame(made, "doc_id bigint, text string"))
    want, total = [], 0
    for i, text in made:
        words = plain.WORD.findall(text or "")
        runs = _runs(words)
        total += len(runs)
        want.append((i, len(words), tuple(runs), _without(words, runs)))
    got = [(r["doc_id"], r["n_words"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in found.collect()]
    assert Counter(got) == Counter(want) and total > 300


def test_most_repeated_run(spark):
    runs = spark.createDataFrame([([(0, 30, 10), (5, 24, 8), (9, 61, 20)],), ([(0, 30, 10), (1, 60, 20)],), ([],)],
                                 "runs array<struct<start: bigint, length: bigint, period: bigint>>")
    found = [r[0] for r in runs.select(periodic_runs.most_repeated(F.col("runs"))).collect()]
    assert [tuple(r) if r else None for r in found] == [(9, 61, 20), (0, 30, 10), None]


def test_no_rows(no_docs):
    assert periodic_runs.without_periodic_runs(no_docs).count() == 0
