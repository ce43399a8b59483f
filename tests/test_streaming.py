"""Streaming jobs against their batch equivalents, including a restart."""

import datetime as dt
import os
import time

from batchwright.operators.tags import profile_from_links, tag_link_join
from batchwright.operators.upsert import latest_link_versions
from batchwright.sources.link_table import current_links
from batchwright.sources.tables import SCHEMAS
from batchwright.streaming.links import start_link_upsert
from batchwright.streaming.profiles import current_profiles, start_profile_stream

T = dt.datetime


def _arrive(spark, rows, folder, index):
    """Write ``rows`` as the ``index``-th arriving file of ``folder``."""
    staging = folder + f"-part{index}"
    spark.createDataFrame(rows, SCHEMAS["model_tags"]).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"f{index:04d}.parquet")
    os.rename(os.path.join(staging, part), target)
    stamp = time.time() - 1000 + index
    os.utime(target, (stamp, stamp))


# Link versions: a repeated row, a late older version, a deletion, NULL times.
FILES = [
    [(1, "Entity", 10, 100, T(2022, 1, 1), T(2022, 1, 1), None),
     (2, "Entity", 10, 200, T(2022, 1, 2), T(2022, 1, 2), None),
     (3, "Case", 11, 100, T(2022, 1, 3), T(2022, 1, 3), None)],
    [(1, "Entity", 10, 100, T(2022, 1, 1), T(2022, 1, 1), None),
     (2, "Entity", 10, 200, T(2022, 1, 2), T(2023, 5, 5), T(2023, 5, 5)),
     (4, "Entity", 12, 300, None, None, None)],
    [(2, "Entity", 10, 200, T(2022, 1, 2), T(2022, 1, 2), None),
     (5, "Contact", 13, 100, T(2021, 1, 1), T(2021, 1, 1), None),
     (4, "Entity", 12, 301, T(2020, 1, 1), T(2020, 1, 1), None)],
]


def test_link_stream_equals_batch_upsert_after_restart(spark, tmp_path):
    source, target, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _arrive(spark, FILES[0], source, 0)
    _arrive(spark, FILES[1], source, 1)
    start_link_upsert(spark, source, target, ckpt).awaitTermination()
    _arrive(spark, FILES[2], source, 2)
    start_link_upsert(spark, source, target, ckpt).awaitTermination()
    every = spark.createDataFrame([r for f in FILES for r in f], SCHEMAS["model_tags"])
    want = sorted(tuple(r) for r in latest_link_versions(every).collect())
    got = sorted(tuple(r) for r in current_links(spark, target).collect())
    assert got == want
    assert {r[0]: r[6] is not None for r in got}[2]  # the later deletion wins


def test_versioned_profile_stream_follows_latest_arrival(spark, tmp_path):
    tags = spark.createDataFrame(
        [(100, "Japan", 1, None, None, None), (200, "Batch 3", 2, None, None, None),
         (300, "Approved", 4, None, None, None), (301, "Reviewed", 4, None, None, None)],
        SCHEMAS["tags"])
    source, target, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    for i, rows in enumerate(FILES):
        _arrive(spark, rows, source, i)
    start_profile_stream(spark, source, target, ckpt).awaitTermination()
    got = {r["model_id"]: r.asDict() for r in current_profiles(spark, target, tags).collect()}
    # link 2 (Batch 3) was deleted, then arrived live again; link 4 was replaced by 301
    assert got[10]["country"] == "Japan" and got[10]["batch"] == "Batch 3"
    assert got[12]["decisions"] == "Reviewed"
    assert set(got) == {10, 12}
    latest = spark.createDataFrame(
        [FILES[0][0], FILES[2][0], FILES[2][2]], SCHEMAS["model_tags"]).where(
        "deleted_at IS NULL")
    batch = {r["model_id"]: r.asDict()
             for r in profile_from_links(tag_link_join(latest, tags, "Entity")).collect()}
    assert got == batch


def test_approval_stream_drops_repeats_across_batches_and_restarts(spark, tmp_path):
    from pyspark.sql import functions as F

    from batchwright.streaming.approvals import start_case_row_stream, streamed_case_rows
    # made-up case keys and workbook names for the test
    candidates = spark.createDataFrame(
        [("Peru", 8, 2, "200#1", "Peru,Batch 8,Send Scheduled Emails"),
         ("Japan", 10, 1, "100#1", "Japan,Kanto,Batch 10,Send Scheduled Emails")],
        "market string, batch_no int, entity_id long, case_id string, entity_tags string")
    first = [("200#1", "2024", 1, 2, "a.xlsx", 2), ("100#1", "2022", 3, 5, "a.xlsx", 3)]
    second = [("200#1", "2024", 1, 2, "a.xlsx", 2), ("200#1", "2023", 4, 2, "b.xlsx", 2),
              ("999#9", "2024", 1, 1, "b.xlsx", 3), (None, None, None, 1, "b.xlsx", 4)]
    source, out, ckpt, snap = (str(tmp_path / n) for n in ("in", "out", "ckpt", "snap"))
    schema = SCHEMAS["approvals"]

    def arrive(rows, index):
        staging = source + f"-part{index}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        os.makedirs(source, exist_ok=True)
        target = os.path.join(source, f"f{index:04d}.parquet")
        os.rename(os.path.join(staging, part), target)
        stamp = time.time() - 100 + index
        os.utime(target, (stamp, stamp))

    arrive(first, 0)
    start_case_row_stream(spark, source, candidates, snap, out, ckpt).awaitTermination()
    arrive(second, 1)
    start_case_row_stream(spark, source, candidates, snap, out, ckpt).awaitTermination()
    got = sorted((r["case_id"], r["sheet_file"], r["sheet_row"], r["batch_no"])
                 for r in streamed_case_rows(spark, out).collect())
    assert got == [("100#1", "a.xlsx", 3, 10), ("200#1", "a.xlsx", 2, 8),
                   ("200#1", "b.xlsx", 2, 8)]
    assert streamed_case_rows(spark, out).where(F.col("market").isNull()).count() == 0


def test_profile_stream_of_copies_matches_batch_profile_after_restart(spark, tmp_path):
    from batchwright.operators.tags import tag_profile
    tags = spark.createDataFrame(
        [(100, "Japan", 1, None, None, None), (101, "Peru", 1, None, None, None),
         (200, "Batch 3", 2, None, None, None), (300, "Approved", 4, None, None, None),
         (301, "Reviewed", 4, None, None, None), (302, "GOV", 5, None, None, None)],
        SCHEMAS["tags"])
    # link versions that are copies of each other, arriving repeatedly and late
    links = [
        [(1, "Entity", 10, 100, T(2022, 1, 1), T(2022, 1, 1), None),
         (2, "Entity", 10, 301, T(2022, 1, 2), T(2022, 1, 2), None),
         (3, "Entity", 11, 101, T(2022, 1, 2), T(2022, 1, 2), None)],
        [(1, "Entity", 10, 100, T(2022, 1, 1), T(2022, 1, 1), None),
         (4, "Entity", 10, 300, T(2022, 1, 3), T(2022, 1, 3), None),
         (5, "Entity", 11, 200, T(2022, 1, 3), T(2023, 1, 3), T(2023, 1, 3))],
        [(6, "Entity", 10, 301, T(2020, 1, 1), T(2020, 1, 1), None),
         (7, "Entity", 11, 302, T(2020, 1, 1), T(2020, 1, 1), None),
         (8, "Case", 10, 101, T(2020, 1, 1), T(2020, 1, 1), None)],
    ]
    source, target, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _arrive(spark, links[0], source, 0)
    start_profile_stream(spark, source, target, ckpt).awaitTermination()
    _arrive(spark, links[1], source, 1)
    _arrive(spark, links[2], source, 2)
    start_profile_stream(spark, source, target, ckpt).awaitTermination()
    got = {r["model_id"]: r.asDict() for r in current_profiles(spark, target, tags).collect()}
    every = spark.createDataFrame([r for f in links for r in f], SCHEMAS["model_tags"])
    want = {r["model_id"]: r.asDict() for r in tag_profile(every, tags, "Entity").collect()}
    assert got == want
    assert got[10]["decisions"] == "Approved, Reviewed, Reviewed"


def test_profile_stream_follows_new_tags_deletions_and_moves_after_restart(spark, tmp_path):
    names = [(100, "Japan", 1, None, None, None), (101, "Peru", 1, None, None, None)]
    source, target, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _arrive(spark, [(1, "Entity", 10, 101, None, None, None), (2, "Entity", 11, 101, None, None, None),
                    (3, "Entity", 12, 100, None, None, None)], source, 0)
    start_profile_stream(spark, source, target, ckpt).awaitTermination()
    # a tag that sorts before the others is added while the stream is down
    tags = spark.createDataFrame([*names, (99, "Chile", 1, None, None, None)], SCHEMAS["tags"])
    _arrive(spark, [(2, "Entity", 11, 101, None, None, T(2023, 1, 1)),
                    (3, "Entity", 13, 100, None, None, None)], source, 1)
    start_profile_stream(spark, source, target, ckpt).awaitTermination()
    got = {r["model_id"]: r["country"] for r in current_profiles(spark, target, tags).collect()}
    assert got == {10: "Peru", 13: "Japan"}
