"""Exact search for the vectors with the highest inner product, by skipping blocks.

Components are turned into integers, ``floor(scale * x)``. Vectors are put in order of
their strongest component and cut into blocks of neighbours. Each block keeps the
greatest and least value of every component, which bound the score of all its vectors
for a query. A query takes its blocks in order of that bound, scores every vector of a
block, and stops once no bound reaches the lowest score it still has to beat.

Spark deals out the work: ranges of blocks times parts of the queries, each pair one
task. Queries first search the range they lie in; the scores found there are what the
other ranges have to beat. How many blocks are skipped depends on the data: vectors
without any clusters have all to be scored.

A vector that is NULL, empty or holds a NULL or non-finite component takes no part.
Only vectors of equal length are compared. Rows that repeat an id count separately.
Scores beyond 64 bits are cut to them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwright.llm.text import saved
from batchwright.session import ship_package

BLOCK, LOT = 64, 256
_MATCH = "row bigint, query_id {id}, vec_id {id}, score bigint"


def _integers(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    flat = np.floor(vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    flat = flat.reshape(len(vectors), -1)
    exact = np.abs(flat).max(initial=0) ** 2 * flat.shape[1] < 2**53
    return flat if exact else np.array([[int(x) for x in v] for v in flat], dtype=object)


def best_scores(queries: np.ndarray, own: np.ndarray, least: np.ndarray, vectors: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and score of all pairs that can be among a query's ``k`` best:
    the score reaches both ``least`` and the query's k-th best score. ``own`` is the
    vector that a query must not find, -1 if there is none."""
    n = len(vectors)
    places = np.append(np.arange(n), np.full(-n % BLOCK, n - 1)).reshape(-1, BLOCK)
    blocks = vectors[places]
    bound = (np.maximum(queries, 0) @ blocks.max(axis=1).T + np.minimum(queries, 0) @ blocks.min(axis=1).T)
    places[-1, BLOCK - (-n % BLOCK):] = -1
    order = np.argsort(-bound, axis=1, kind="stable")
    best = np.repeat(least[:, None], k, axis=1).astype(bound.dtype)
    found = []
    for start in range(0, len(queries), LOT):
        active = np.arange(start, min(start + LOT, len(queries)))
        for nth in range(len(blocks)):
            block = order[active, nth]
            going = bound[active, block] >= best[active, -1]
            active, block = active[going], block[going]
            if not len(active):
                break
            score = np.matmul(blocks[block], queries[active][:, :, None])[:, :, 0]
            place = places[block]
            fits = (score >= best[active, -1:]) & (place >= 0) & (place != own[active, None])
            query, column = np.nonzero(fits)
            found.append((active[query], place[query, column], score[query, column]))
            better = np.flatnonzero(fits.any(axis=1))
            both = np.concatenate([best[active[better]], np.where(fits, score, -math.inf)[better]], axis=1)
            best[active[better]] = -np.sort(-both, axis=1)[:, :k]
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
    query, vector, score = map(np.concatenate, zip(*found))
    last = score >= best[query, -1]
    return query[last], vector[last], score[last]


def _search(k: int, scale: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best vectors of one range for the queries of one part."""
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if queries.num_rows and vectors.num_rows:
            vectors = vectors.sort_by("row")
            rows = vectors["row"].to_numpy()
            asked = queries["row"].to_numpy()
            own = np.searchsorted(rows, asked)
            own = np.where(rows[np.minimum(own, len(rows) - 1)] == asked, own, -1)
            least = queries["least"].to_numpy(zero_copy_only=False).astype(np.float64)
            query, vector, score = best_scores(
                _integers(queries["embedding"], scale), own, np.where(np.isnan(least), -math.inf, least),
                _integers(vectors["embedding"], scale), k)
        else:
            query = vector = score = np.zeros(0, dtype=np.int64)
        limit = 2**63 - 1
        found = pa.table({
            "row": queries["row"].take(query), "query_id": queries["vec_id"].take(query),
            "vec_id": vectors["vec_id"].take(vector),
            "score": pa.array([max(-limit, min(limit, int(s))) for s in score], pa.int64())})
        found = found.sort_by([("row", "ascending"), ("score", "descending"), ("vec_id", "ascending")])
        row = found["row"].to_numpy()
        return found.filter(pa.array(np.arange(len(row)) - np.searchsorted(row, row) < k))
    return search


def _first(matches: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query, with their ``rank``."""
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, asks: Column, k: int = 5, scale: float = 256.0,
            range_rows: int = 4096, pairs_a_task: float = 4e9) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row where ``asks`` holds, the ``k``
    rows of ``vectors`` (``vec_id, embedding``) with the highest scores, itself left out;
    ties go to the smaller id.

    There are ranges of ``range_rows`` rows, but no more than 64 until a task would score
    over ``pairs_a_task`` pairs; then ranges and parts grow so that the rows and queries
    sent to tasks stay in balance."""
    ship_package(vectors.sparkSession)
    strength = F.transform("embedding", lambda x: F.abs(x.cast("double")) * scale)
    whole = (F.size("embedding") > 0) & F.forall(strength, lambda x: x.isNotNull() & (x < math.inf))
    strongest = F.array_position(strength, F.array_max(strength)).cast("int")
    rows = (vectors.select("vec_id", "embedding", F.coalesce(asks, F.lit(False)).alias("asks")).where(whole)
            .withColumns({"length": F.size("embedding"), "strongest": strongest}))
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    tasks = n * asking / pairs_a_task
    ranges = max(1, min(64, math.ceil(n / range_rows)), math.ceil(math.sqrt(50 * tasks)))
    parts = max(1, math.ceil(tasks / ranges))
    order = ("length", "strongest", F.get("embedding", F.col("strongest") - 1), "vec_id")
    rows = saved(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order).select(
        "vec_id", "embedding", "asks", "length", F.spark_partition_id().alias("range"),
        F.monotonically_increasing_id().alias("row")), "vectors")
    ranges = (rows.agg(F.max("range")).first()[0] or 0) + 1
    part = F.pmod(F.hash("row"), F.lit(parts)).alias("part")
    schema = _MATCH.format(id=vectors.schema["vec_id"].dataType.simpleString())

    def search(queries: DataFrame, candidates: DataFrame) -> DataFrame:
        by = ("length", "range", "part")
        candidates = candidates.select(*(F.col(c).alias(c) for c in candidates.columns))  # apart from queries
        return queries.groupBy(*by).cogroup(candidates.groupBy(*by)).applyInArrow(_search(k, scale), schema)

    queries = rows.where("asks").select("row", "vec_id", "embedding", "length", "range")
    near = saved(search(queries.withColumns({"part": F.lit(0), "least": F.lit(None).cast("bigint")}),
                        rows.withColumn("part", F.lit(0))), "near-vectors")
    reached = near.groupBy("row").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("least"))
    others = F.filter(F.sequence(F.lit(0), F.lit(ranges - 1)), lambda r: r != F.col("range"))
    far = search(queries.join(reached, "row", "left").select(
        "row", "vec_id", "embedding", "length", "least", part, F.explode(others).alias("range")),
        rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    return _first(near.unionByName(far), k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
