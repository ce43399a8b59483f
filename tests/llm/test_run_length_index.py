"""The run-length index against a count of all stretches."""

import numpy as np
import pytest

import plain
from batchwright.llm.run_length_index import repeated_spans, suffix_order


def _segments(seed):
    """Random segments over few bytes, with copies and shared passages."""
    draw = np.random.default_rng(seed)
    text = lambda n: draw.choice([0, 97, 255], n).astype(np.uint8).tobytes()
    shared = text(12)
    found = [text(int(n)) for n in draw.integers(1, 40, 12)] + [text(5) + shared + text(4) for _ in range(3)]
    return found + found[:2] + [b"a" * 20]


@pytest.mark.parametrize("seed", range(40))
def test_spans_equal_a_plain_count(seed):
    segments = _segments(seed)
    data = np.frombuffer(b"".join(segments), dtype=np.uint8)
    first = np.cumsum([0, *map(len, segments)])[:-1]
    covered = np.zeros(len(data), dtype=int)
    for start, end in zip(*repeated_spans(data, first, 7)):
        covered[start:end] = 1
    assert covered.tolist() == [x for cover in plain.repeated_cover(segments, 7) for x in cover]


def test_suffixes_are_sorted():
    segments = _segments(1)
    ends = np.repeat(np.cumsum([len(s) for s in segments]), [len(s) for s in segments])
    data = b"".join(segments)
    found = suffix_order(np.frombuffer(data, dtype=np.uint8), ends)
    assert found.tolist() == sorted(range(len(data)), key=lambda i: (data[i:ends[i]], i))


def test_nothing_repeats_in_nothing():
    empty = np.zeros(0, dtype=np.uint8)
    assert all(len(x) == 0 for x in repeated_spans(empty, np.zeros(0, dtype=np.int64), 7))
