"""Distributed ranking, approximate aggregates and model folds against brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from brewlens.operators import boosting, churn, tiers, totals
from brewlens.plans import dashboard_jobs as D
from brewlens.plans import table_jobs as T
from brewlens.sources.ingest import load_sales


def test_approx_distinct_orders_within_three_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    sales = load_sales(spark, folder)
    exact = {(r["city"], r["month"]): r["n"] for r in
             sales.groupBy("city", "month").agg(F.count_distinct("order_id").alias("n")).collect()}
    est = {(r["city"], r["month"]): r["orders_est"] for r in totals.approx_distinct_orders(sales).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert est[key] >= 1
        assert abs(est[key] - n) <= 0.03 * n, (key, est[key], n)


def test_approx_tier_cuts_within_one_percent_of_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    sales = load_sales(spark, folder)
    m = sorted(r["m"] for r in tiers.store_day_members(sales).collect())
    n = len(m)
    cuts = {r["p"]: r["cut"] for r in D.approx_member_tier_cuts(spark, folder).collect()}
    assert sorted(cuts) == [0.25, 0.5, 0.75]
    prev = None
    for p in (0.25, 0.5, 0.75):
        c = cuts[p]
        lo = next(i for i, v in enumerate(m) if v == c)
        hi = max(i for i, v in enumerate(m) if v == c)
        target = int(p * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
        assert prev is None or c >= prev
        prev = c


def _members(spark, n, churn_of):
    return spark.createDataFrame(
        [(i, "C", "store", 1 + i % 30, 1 + i % 7, float(10 + i % 13), i % 50, (i % 10) / 10, churn_of(i))
         for i in range(1, n + 1)],
        "member_id bigint, city string, channel string, tenure_months int, frequency int, "
        "monetary double, recency_days int, promo_sensitivity double, churn int",
    )


def test_churn_folds_follow_the_stratified_rule(spark):
    m = _members(spark, 57, lambda i: 1 if i % 4 == 0 else 0)
    folded, n = churn.with_folds(m)
    assert n == 57
    got = {r["member_id"]: r["fold"] for r in folded.collect()}
    labels = {i: (1 if i % 4 == 0 else 0) for i in range(1, 58)}
    # brute force: sorted labels give fold sizes, members fill folds in id order
    ordered = sorted(labels.values())
    want = {}
    for label in (0, 1):
        start = ordered.index(label)
        count = ordered.count(label)
        sizes = [sum(1 for j in range(start, start + count) if j % 5 == f) for f in range(5)]
        ids = sorted(i for i, lab in labels.items() if lab == label)
        k = 0
        for f, size in enumerate(sizes):
            for mid in ids[k:k + size]:
                want[mid] = f
            k += size
    assert got == want


def test_churn_scores_each_member_once_and_needs_fifty(spark):
    m50 = _members(spark, 50, lambda i: i % 2)
    scores = churn.cv_scores(m50, trees=3).collect()
    assert sorted(r["member_id"] for r in scores) == list(range(1, 51))
    assert all(0.0 <= r["proba"] <= 1.0 and r["pred"] == int(r["proba"] > 0.5) for r in scores)
    m49 = _members(spark, 49, lambda i: i % 2)
    assert churn.cv_scores(m49, trees=3).count() == 0
    assert churn.baseline(m49).count() == 0


def test_churn_models_of_all_folds_grow_in_the_same_passes(spark):
    members = _members(spark, 100, lambda i: i % 3 % 2).persist()
    last_job = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup())
    members.count()
    start = last_job()
    churn.cv_scores(members, trees=20)
    assert last_job() - start < 120  # five models of twenty trees of three levels


def test_a_churn_model_learns_nothing_from_its_own_fold(spark):
    def models(label_of_fold_0):
        rows = [(i % 2, i, i % 7, label_of_fold_0 if i % 2 == 0 else int(i > 40)) for i in range(100)]
        return boosting.boost(spark.createDataFrame(rows, "fold int, x int, y int, churn int"), ["x", "y"], 2, 4, 2, 0.1)

    values = [np.array([3.0, 90.0]), np.array([1.0, 1.0])]
    (a, b), (c, d) = models(0), models(1)
    assert a.probability(values).tolist() == c.probability(values).tolist() and a.probability(values)[0] < 0.5 < a.probability(values)[1]
    assert (b.probability(values) < 0.5).all() and (d.probability(values) > 0.5).all()


def test_churn_metrics_auc_by_rank_sum(spark):
    scores = spark.createDataFrame(
        [(1, 0, 1, 0.9, 1), (2, 0, 1, 0.4, 0), (3, 0, 0, 0.4, 0), (4, 0, 0, 0.1, 0), (5, 0, 0, 0.6, 1)],
        "member_id bigint, fold int, churn int, proba double, pred int",
    )
    r = churn.cv_metrics(scores).collect()[0]
    # positives 0.9, 0.4 against negatives 0.4, 0.1, 0.6: (3 + 1.5) / 6
    assert r["auc"] == pytest.approx(0.75)
    assert r["accuracy"] == pytest.approx(3 / 5)
    assert r["f1"] == pytest.approx(2 * 1 / (2 * 1 + 1 + 1))
    assert r["baseline_accuracy"] == pytest.approx(3 / 5) and r["positive_rate"] == pytest.approx(40.0)


def test_churn_importance_is_a_ranked_distribution(spark):
    m = _members(spark, 80, lambda i: 1 if i % 50 < 12 else 0)
    rows = churn.importance(m, trees=5).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert all(r["importance"] >= 0 for r in rows)


def test_snapshot_and_report_cover_every_output(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    outputs = {r["output"] for r in D.dashboard_snapshot(spark, folder).select("output").distinct().collect()}
    assert {"summary", "metrics", "basket_rules", "forecast", "insights", "welch_tests"} <= outputs
    assert {"rfm_summary", "churn_cv_metrics", "churn_importance", "churn_baseline"} <= outputs
    found = {r["insight"] for r in D.insights_report(spark, folder).collect()}
    assert "hero_product" in found and "tier_means" in found


def test_written_ingest_equals_sales_rows(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    written = T.ingest_order_lines(spark, folder, store_dir=scratch)
    want = load_sales(spark, folder).select(*written.columns)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, want.collect()))
    months = {p.split("=")[1] for p in os.listdir(os.path.join(scratch, "sales")) if p.startswith("month=")}
    assert months == {r[0] for r in written.select("month").distinct().collect()}


def test_snapshot_rows_equal_standalone_queries(spark, data_root):
    import json

    folder = os.path.join(data_root, "sf0.001")
    snap = D.dashboard_snapshot(spark, folder)
    for name in ("summary", "category_share", "welch_tests"):
        got = sorted(json.dumps(json.loads(r["row"]), sort_keys=True)
                     for r in snap.where(F.col("output") == name).collect())
        alone = getattr(D, name)(spark, folder)
        want = sorted(json.dumps(json.loads(r[0]), sort_keys=True)
                      for r in alone.select(F.to_json(F.struct(*alone.columns))).collect())
        assert got == want, name


def test_churn_model_quality_on_held_out_folds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = T.churn_cv_scores(spark, folder).persist()
    m = churn.cv_metrics(scores).collect()[0]
    assert m["auc"] >= 0.75
    assert m["accuracy"] >= m["baseline_accuracy"]
    base = T.churn_baseline(spark, folder).collect()[0]
    assert m["n"] == base["n"] and m["positive_rate"] == pytest.approx(base["positive_rate"])
