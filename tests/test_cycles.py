"""Cycles, import changes and reviews, worked out by hand on the small dataset of ``golden``."""

import datetime as dt
import os

import pytest
from batchwright.plans import reviewing, tagging
from batchwright.sources.tables import SCHEMAS, CrmTables, read_table
from golden import write_golden_tables

MAIL = "Send Scheduled Emails"


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden_tables(spark, str(tmp_path_factory.mktemp("cycles")))


def test_tags_that_an_import_would_change(spark, golden):
    found = {}
    for r in reviewing.import_tag_changes(spark, golden).collect():
        found.setdefault((r["model_type"], r["model_id"]), {})[r["tag_name"]] = r["tag_exists"]
    peru = {"Peru": True, "Batch 2": True, MAIL: False}
    japan = {"Japan": True, "Kanto": True, "Batch 9": True, MAIL: False}
    assert found == {
        ("Entity", 1): {MAIL: False}, ("Entity", 2): {"Batch 3": False, MAIL: False},
        ("Entity", 5): {"Batch 3": False, MAIL: False}, ("Case", 1): {"Client Approved": False, "Batch 10": True},
        ("Case", 2): {"Client Approved": False, "Batch 3": False}, ("Case", 3): {"Client Approved": False, "Batch 3": False},
        ("Contact", 1): japan, ("Contact", 3): japan, ("Contact", 7): {k: v for k, v in japan.items() if k != "Kanto"},
        ("Contact", 5): peru, ("Contact", 6): peru, ("Contact", 8): {"Philippines": True, "Batch 2": True, MAIL: False}}


def test_entities_with_contradicting_rows(spark, golden):
    assert [tuple(r) for r in reviewing.entity_import_conflicts(spark, golden).collect()] == [(2, 2, 1, 2, 1, 2)]


def test_records_to_exclude(spark, golden):
    found = {(r["kind"], r["record_id"]): tuple(r)[4:] for r in reviewing.export_exclusion_review(spark, golden).collect()}
    assert found == {("case", 1): (False, False, True, "GOV"), ("contact", 1): (False, False, True, "GOV"),
                     ("contact", 3): (False, False, True, "GOV"), ("case", 3): (True, False, False, None),
                     ("contact", 6): (True, False, False, None), ("contact", 7): (False, True, False, None)}


def test_each_address_is_mailed_once(spark):
    # made-up contacts and addresses
    exported = spark.createDataFrame([(i, "Peru", f"t{i}") for i in range(1, 8)],
                                     "contact_id bigint, market string, contact_tags string")
    people = spark.createDataFrame(
        [(1, "A@x.example.com"), (2, " a@X.example.com\t"), (3, None), (4, "  "), (5, "b@x.example.com"), (6, ""),
         (9, "c@x.example.com")], "id bigint, email string")
    addresses, unreachable = reviewing.mailing_list(exported, people)
    assert sorted(tuple(r) for r in addresses.collect()) == [
        ("a@x.example.com", 1, "Peru", "t1", 2), ("b@x.example.com", 5, "Peru", "t5", 1)]
    assert {r["contact_id"] for r in unreachable.collect()} == {3, 4, 6, 7}


def test_differences_to_an_earlier_run(spark, golden):
    found = {(r["kind"], r["record_id"]): tuple(r)[2:]
             for r in reviewing.outreach_run_changes(spark, golden, dt.datetime(2023, 1, 1)).collect()}
    tags = lambda *names: ",".join([*names, MAIL])
    assert found == {
        ("case", 2): ("changed", tags("Peru", "Batch 100"), tags("Peru", "Batch 3")),
        ("case", 3): ("changed", tags("Peru", "Batch 100"), tags("Peru", "Batch 3")),
        ("case", 4): ("removed", tags("Japan", "Batch 10"), None),
        ("contact", 3): ("added", None, tags("Japan", "Kanto", "Batch 9")),
        ("contact", 4): ("removed", tags("Japan", "Kanto", "Batch 9"), None),
        ("contact", 5): ("added", None, tags("Peru", "Batch 2")),
        ("contact", 6): ("changed", tags("Peru", "Batch 99"), tags("Peru", "Batch 2")),
        ("contact", 8): ("changed", tags("Philippines", "Batch 9"), tags("Philippines", "Batch 2"))}
    assert reviewing.outreach_run_changes(spark, golden).isEmpty()


def test_spellings_of_a_tag_are_merged(spark, tmp_path):
    tags = [(1, "Japan", 1), (2, "japan", 1), (3, " JAPAN ", 1), (4, "Japan", None), (5, "Peru", 1), (6, "peru ", 1), (7, "UAE", 1)]
    links = [(1, "Entity", 1, 1), (2, "Entity", 2, 1), (3, "Entity", 1, 2), (4, "Entity", 3, 2), (5, "Entity", 3, 3),
             (5, "Entity", 3, 3), (6, "Case", 1, 3), (7, "Entity", 4, 4), (8, "Entity", 4, 6), (9, "Entity", 4, 5), (10, "entity", 4, 6)]
    t = CrmTables.from_frames(
        spark, tags=spark.createDataFrame([(*r, None, None, None) for r in tags], SCHEMAS["tags"]),
        model_tags=spark.createDataFrame([(*r, None, None, None) for r in links], SCHEMAS["model_tags"]))
    found = {tuple(r) for r in tagging.merge_tag_spellings(t, str(tmp_path / "a")).collect()}
    # Peru and "peru " have one and two links, so the padded spelling stays
    assert found == {(3, "Entity", 1, 2, 1, "dropped"), (4, "Entity", 3, 2, 1, "moved"), (5, "Entity", 3, 3, 1, "dropped"),
                     (6, "Case", 1, 3, 1, "moved"), (9, "Entity", 4, 5, 6, "dropped")}
    merged = CrmTables(spark, str(tmp_path / "a"))
    held = {(r["model_type"], r["model_id"], r["tag_id"]) for r in merged.model_tags.where("deleted_at IS NULL").collect()}
    assert held == {("Entity", 1, 1), ("Entity", 2, 1), ("Entity", 3, 1), ("Case", 1, 1), ("Entity", 4, 4), ("Entity", 4, 6), ("entity", 4, 6)}
    assert {r["id"] for r in merged.tags.where("deleted_at IS NULL").collect()} == {1, 4, 6, 7}
    assert tagging.merge_tag_spellings(merged, str(tmp_path / "b")).isEmpty()
