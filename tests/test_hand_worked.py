"""Jobs against results worked out by hand on the small dataset of ``golden``."""

import datetime as dt

import pytest

from batchwright.functions.expressions import batch_number
from batchwright.plans import batching, exporting, selecting, tagging
from batchwright.sources.tables import SCHEMAS, CrmTables
from golden import write_golden_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden_tables(spark, str(tmp_path_factory.mktemp("hand")))


def test_entity_profiles(spark, golden):
    got = {r["model_id"]: tuple(r)[1:] for r in tagging.tag_profile_entity(spark, golden).collect()}
    assert got[1] == ("Japan", "Kanto", "Batch 9", "GOV", "Investigation On-Hold", "Reviewed, Approved")
    assert got[2] == ("Peru", None, "Batch 2", None, None, None)
    assert got[4] == ("UAE", None, "Batch 2", None, None, None)


def test_case_and_contact_profiles(spark, golden):
    cases = {r["model_id"]: r["country"] for r in tagging.tag_profile_case(spark, golden).collect()}
    assert cases == {1: "Japan", 2: "Peru", 3: "Peru", 4: "Japan", 6: "UAE"}
    contacts = {r["model_id"]: r["batch"] for r in tagging.tag_profile_contact(spark, golden).collect()}
    assert contacts == {2: "Batch 2"}


def test_campaign_chain_and_latest_batches(spark, golden):
    chain = {(r["campaign_name"], r["entity_id"], r["tag_name"])
             for r in batching.campaign_chain_join(spark, golden).collect()}
    assert chain == {("Japan 2024", 1, "Batch 9"), ("Japan 2024", 1, "Batch 10"),
                     ("JAPAN 2025", 6, "Batch 2"), ("Peru 2024", 2, "Batch 2"),
                     ("philippines a", 3, "Batch 2"), ("UAE 2024", 4, "Batch 2")}
    latest = {r["campaign_name"]: r["highest_batch_name"]
              for r in batching.campaign_latest_batch(spark, golden).collect()}
    assert latest["Japan 2024"] == "Batch 9" and latest["JAPAN 2025"] == "Batch 2"


def test_key_list_keeps_listed_cases(spark, golden):
    assert selecting.in_list_filter(spark, golden).collect() == []  # no workbook of that name
    found = selecting.in_list_filter(spark, golden, "approved_cases_0001.xlsx").collect()
    assert {(r["id"], r["case_id"], r["entity_id"], r["deleted_at"] is not None) for r in found} == {
        (1, "100#1", 1, False), (2, "200#1", 2, False), (3, "500#1", 5, False), (4, "600#1", 6, True),
        (5, "300#1", 3, False)}


def test_rebatched_cases_look_at_the_case_row(spark, golden, tmp_path):
    folder = write_golden_tables(spark, str(tmp_path))
    # two live cases share a key; only the second, in no export of its own, has a batch tag
    t = CrmTables(spark, folder)
    extra = spark.createDataFrame([(9, "100#1", 1, "Open", None, None, None)], SCHEMAS["cases"])
    extra.write.mode("append").parquet(f"{folder}/cases.parquet")
    spark.createDataFrame([(900, "Case", 9, 21, None, None, None)], SCHEMAS["model_tags"]).write.mode(
        "append").parquet(f"{folder}/model_tags.parquet")
    assert t is not None and exporting.rebatched_cases(spark, folder).collect() == []


def test_batch_number_needs_a_final_digit(spark):
    rows = spark.createDataFrame([("Batch 12",), ("Batch 12\n",), ("Wave",), ("Batch 007",)], "n string")
    assert [r[0] for r in rows.select(batch_number("n")).collect()] == [12, None, None, 7]


def test_merging_an_extract_twice_changes_nothing(spark):
    from batchwright.operators.upsert import merge_link_versions
    day = dt.datetime(2022, 1, 1)
    first = spark.createDataFrame([(1, "Entity", 1, 5, day, day, None)], SCHEMAS["model_tags"])
    later = spark.createDataFrame([(1, "Entity", 2, 5, day, day.replace(year=2023), None),
                                   (2, "Case", 1, 5, day, day, None)], SCHEMAS["model_tags"])
    once = merge_link_versions(first, later)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, merge_link_versions(once, later).collect()))
    assert {r["id"]: r["model_id"] for r in once.collect()} == {1: 2, 2: 1}
