"""Approximate and learned results checked against exact computations."""

import os

import pytest
from pyspark.sql import functions as F

from batchwright.plans import auditing, exporting
from batchwright.plans.scoring import score_cases
from batchwright.sources.tables import CrmTables


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_tag_reach_within_error_bound(spark, mid_dir):
    approx = {(r["tag_id"], r["model_type"]): r["approx_records"]
              for r in auditing.tag_reach_approx(spark, mid_dir).collect()}
    exact = {(r["tag_id"], r["model_type"]): r["n_records"]
             for r in auditing.tag_usage_counts(spark, mid_dir).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(2, 0.05 * n), key


def test_quantiles_bracket_their_rank(spark, mid_dir):
    q = F.col("revenue_opportunity_invoice_item_0_quantity")
    values = {}
    for r in exporting.case_export(spark, mid_dir).where(q.isNotNull()).select(
            "market", q.alias("v")).collect():
        values.setdefault(r["market"], []).append(r["v"])
    rows = auditing.approved_quantity_quantiles(spark, mid_dir).collect()
    assert {r["market"] for r in rows} == set(values)
    for r in rows:
        vs = values[r["market"]]
        assert r["n"] == len(vs)
        for target, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert est in vs
            le = sum(v <= est for v in vs)
            lt = sum(v < est for v in vs)
            slack = max(1, 0.01 * len(vs))
            assert lt - slack <= target * len(vs) <= le + slack


def test_propensity_scores_rank_held_out_cases(spark, mid_dir):
    t = CrmTables(spark, mid_dir)
    scored, auc = score_cases(t.cases, t.model_tags, t.tags, t.approvals)
    assert auc >= 0.70
    n_live = t.cases.where("deleted_at IS NULL").count()
    assert scored.count() == n_live
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
