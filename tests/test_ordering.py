"""Distributed row numbering against a brute-force sort."""

import random

from pyspark.sql import functions as F

from batchwright.operators.ordering import number_rows


def test_number_rows_matches_sorted_order(spark):
    rnd = random.Random(7)
    groups = ["A", "B", "C"]
    rows = []
    for i in range(3000):
        # one group holds most rows, keys repeat and some are NULL
        g = "A" if rnd.random() < 0.7 else rnd.choice(groups)
        k = None if rnd.random() < 0.05 else rnd.randint(0, 50)
        rows.append((g, k, f"s{rnd.randint(0, 9)}", i))
    df = spark.createDataFrame(rows, "g string, k int, s string, uid int").repartition(13)
    got = {r["uid"]: r["n"] for r in number_rows(df, ["g"], ["k", "s", "uid"], "n").collect()}

    def key(r):
        return (r[1] is None, r[1] if r[1] is not None else 0, r[2], r[3])

    for g in groups:
        ordered = sorted((r for r in rows if r[0] == g), key=key)
        assert [got[r[3]] for r in ordered] == list(range(1, len(ordered) + 1))


def test_number_rows_ignores_input_partitioning(spark):
    df = spark.range(500).select((F.col("id") % 3).cast("string").alias("g"),
                                 (F.col("id") * 7 % 101).alias("k"), "id")
    a = {r["id"]: r["n"] for r in number_rows(df.repartition(1), ["g"], ["k", "id"], "n").collect()}
    b = {r["id"]: r["n"] for r in number_rows(df.repartition(17), ["g"], ["k", "id"], "n").collect()}
    assert a == b
