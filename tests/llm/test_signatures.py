"""Weighted signatures agree as often as their sets are similar."""

import numpy as np

from batchwright.llm.hashing import mixed
from batchwright.llm.near_duplicates import signatures


def _agreement(a: dict, b: dict, k: int = 4096) -> float:
    elements = mixed(np.array([*a, *b], dtype=np.uint64))
    weights = np.array([*a.values(), *b.values()], dtype=float)
    one, other = signatures(elements, np.array([0, len(a), len(a) + len(b)]), k, 12 * k, weights)
    return float(np.mean(one == other))


def test_agreement_is_the_weighted_similarity():
    rng = np.random.default_rng(3)
    a = dict(zip(range(1, 41), rng.uniform(0.1, 4, 40)))
    b = {i: w * rng.choice([0.5, 1, 1.5]) for i, w in a.items() if i > 5} | {99: 2.5}
    weight = lambda x, i: x.get(i, 0.0)
    both = a.keys() | b.keys()
    similar = sum(min(weight(a, i), weight(b, i)) for i in both) / sum(max(weight(a, i), weight(b, i)) for i in both)
    assert abs(_agreement(a, b) - similar) < 0.04
    assert _agreement(a, a) == 1 and _agreement({1: 1.0}, {2: 1.0}) == 0
    assert abs(_agreement({1: 0.2}, {1: 0.1}) - 0.5) < 0.04


def test_weight_one_equals_no_weight():
    elements = mixed(np.arange(1, 60, dtype=np.uint64))
    first = np.array([0, 0, 20, 59])
    plain = signatures(elements, first, 64, 600)
    similar = lambda x, y: float(np.mean(x == y))
    weighted = signatures(elements, first, 64, 600, np.ones(59))
    assert all(similar(x, y) == 1 for x, y in zip(plain, weighted))
