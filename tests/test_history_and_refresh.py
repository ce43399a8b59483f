"""Batch state over time against single points, and refreshed landed tables."""

import datetime as dt
import os

from batchwright.functions.expressions import batch_number
from batchwright.operators.batches import campaign_latest_batch, market_latest_batch
from batchwright.operators.history import existing_at
from batchwright.operators.profile_history import profile_history
from batchwright.plans import batching
from batchwright.sources import refresh
from batchwright.sources.jdbc import read_landed
from batchwright.sources.landing import write_version
from batchwright.sources.refresh import refresh_tables
from batchwright.sources.tables import SCHEMAS, CrmTables

T = dt.datetime


def test_history_equals_the_state_at_single_points(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    t = CrmTables(spark, tables_dir)
    history = {}
    for r in batching.batch_state_history(spark, tables_dir).collect():
        history.setdefault(r["as_of"], set()).add(tuple(r)[1:])
    assert len(history) > 40
    for point in (T(2021, 5, 1), T(2022, 1, 1), T(2023, 8, 1), T(2025, 1, 1)):
        frames = [existing_at(t.get(n), point) for n in ("tags", "model_tags", "entities", "campaigns", "campaign_targets")]
        want = market_latest_batch(campaign_latest_batch(*frames)).withColumn("batch_no", batch_number("batch_name"))
        assert history.get(point.date(), set()) == {tuple(r) for r in want.collect()}


def test_rows_count_from_their_creation_until_their_deletion(spark):
    # made-up rows: one campaign, one entity, three batch tags that come and go at borders of months
    frame = lambda name, *rows: spark.createDataFrame(rows, SCHEMAS[name])
    old = T(2021, 1, 1)
    tables = (frame("tags", *[(i, f"Batch {i}", 2, old, old, None) for i in (1, 2, 3)]),
              frame("model_tags", (1, "Entity", 1, 1, None, None, None), (2, "Entity", 1, 2, T(2022, 2, 1), None, T(2022, 4, 1)),
                    (3, "Entity", 1, 3, T(2022, 2, 1, 0, 0, 1), None, T(2022, 3, 1, 0, 0, 1)),
                    (4, "Entity", 1, 3, T(2022, 4, 2), None, T(2022, 4, 9))),
              frame("entities", (1, "E", None, old, old, None)), frame("campaigns", (1, "Peru", old, old, None)),
              frame("campaign_targets", (1, 1, 1, old, T(2022, 5, 1))))
    from batchwright.operators.history import batch_state_history
    found = batch_state_history(*tables, dt.date(2022, 1, 1), dt.date(2022, 12, 1)).collect()
    assert {r["as_of"].month: r["batch_no"] for r in found} == {1: 1, 2: 2, 3: 3, 4: 1}


def test_periods_in_which_a_profile_stays_the_same(spark):
    # made-up links: a year in Peru under two batches, a gap, then Japan without a beginning for record 2
    day = lambda month, n=1: T(2022, month, n)
    tags = spark.createDataFrame(
        [(1, "Peru", 1, None, None, None), (2, "Batch 1", 2, day(2), None, None), (3, "Batch 2", 2, None, None, day(6)),
         (4, "Japan", 1, None, None, None), (5, None, 1, None, None, None), (6, "EDU", 5, None, None, None)], SCHEMAS["tags"])
    links = [(1, 1, day(1), day(4)), (1, 1, day(4), day(8)), (1, 1, day(2), day(3)), (1, 2, day(1), None),
             (1, 3, day(3), day(9)), (1, 1, day(10), None), (1, 6, day(1), None), (1, 1, day(11), day(11)),
             (2, 4, None, day(5)), (2, 5, None, None), (3, 6, None, None)]
    links = [(i, "Entity", m, t, since, None, until) for i, (m, t, since, until) in enumerate(links)]
    found = profile_history(spark.createDataFrame(links + links[:3], SCHEMAS["model_tags"]), tags, "Entity")
    assert sorted(tuple(r) for r in found.orderBy("valid_from").collect() if r["model_id"] == 1) == sorted([
        (1, day(1), day(2), "Peru", None, None), (1, day(2), day(3), "Peru", None, "Batch 1"),
        (1, day(3), day(6), "Peru", None, "Batch 2"), (1, day(6), day(8), "Peru", None, "Batch 1"),
        (1, day(8), day(10), None, None, "Batch 1"), (1, day(10), None, "Peru", None, "Batch 1")], key=lambda r: r[1])
    assert [tuple(r) for r in found.where("model_id != 1").collect()] == [(2, None, day(5), "Japan", None, None)]


def test_refresh_reads_changes_once(spark, tmp_path):
    landed, since = str(tmp_path / "landed"), T(2024, 1, 1)
    row = lambda i, name, created, updated, deleted=None: (i, name, None, created, updated, deleted)
    old, new = T(2023, 1, 1), T(2024, 2, 2)
    before = [row(1, "a", old, old), row(2, "b", old, old), row(3, "c", old, old), row(4, "d", None, None), row(4, "d", None, None)]
    write_version(spark.createDataFrame(before, SCHEMAS["entities"]), f"{landed}/entities")
    # row 1 differs without a newer time, so it must not be read
    now = [row(1, "x", old, old), row(2, "B", old, new), row(3, "c", old, old, new), row(4, "d", None, None),
           row(5, "e", new, new), row(5, "e", new, new)]
    source = lambda name: spark.createDataFrame(now, SCHEMAS[name])
    refreshed = lambda: [tuple(r) for r in refresh_tables(spark, landed, source, since, ["entities"]).collect()]
    held = lambda: sorted((r["id"], r["name"], r["deleted_at"]) for r in read_landed(spark, landed, "entities").collect())
    assert refreshed() == [("entities", 1, 2, 2, 4)]
    after = [(1, "a", None), (2, "B", None), (3, "c", new), (4, "d", None), (5, "e", None)]
    versions = os.listdir(f"{landed}/entities")
    assert held() == after
    assert refreshed() == [("entities", 0, 0, 5, 4)] and os.listdir(f"{landed}/entities") == versions
    # a refresh that stops before its version is complete leaves the tables readable
    os.makedirs(f"{landed}/entities/v-99999999999999999999-stopped")
    assert held() == after


def test_refresh_goes_through_a_landed_table_once(spark, tmp_path, monkeypatch):
    landed, since, old = str(tmp_path / "landed"), T(2024, 1, 1), T(2023, 1, 1)
    rows = [(i, "made up", None, old, old, None) for i in range(20)]
    write_version(spark.createDataFrame(rows, SCHEMAS["entities"]), f"{landed}/entities")
    now = spark.createDataFrame(rows[1:] + [(0, "made up", None, old, old, since)], SCHEMAS["entities"])
    reads = []
    monkeypatch.setattr(refresh, "read_landed", lambda *a: reads.append(a) or read_landed(*a))
    found = refresh_tables(spark, landed, lambda name: now, since, ["entities"])
    assert [tuple(r) for r in found.collect()] == [("entities", 0, 1, 19, 19)] and len(reads) == 1
