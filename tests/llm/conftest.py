import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

SCHEMA = "doc_id bigint, text string, source string, key int, label int, part string"


def _rows():
    """Made-up documents: prose, exact and near copies, personal data, odd texts and
    ids, repeated rows, and extra columns named like columns the operators use."""
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("aeioutrnsl") for _ in range(rng.randint(2, 9))) for _ in range(n))
    base, long = prose(120), prose(3000)
    texts = [base, base.upper(), base.replace(base.split()[60], "other", 1), long, long + " end", prose(300),
             base + "\n" + prose(80) + "\n" + base, None, "", " \t\n", "one", "İx <|endoftext|> é́ 漢字 'll",
             "mail a.b@c.example.com or a@b.c_x@d.com, 10.0.0.1 1.2.3.999, +1 (555) 010-9999 4111 1111 1111 1111",
             "same line\nsame line\nsame line\n" * 30, "*** $$$ " * 60, "1" * 3000 + "@" + "a" * 3000]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, 1, 2, "x") for i, t in enumerate(texts)]
    return rows + [rows[0], rows[0], (None, base, "s1", None, None, None), (3, prose(60), "s2", None, None, None)]


@pytest.fixture(scope="session")
def rows():
    return _rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
