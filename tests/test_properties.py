"""Relations that must hold between results, whatever the data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from brewlens.operators.filters import SalesFilter
from brewlens.plans import dashboard_jobs as D
from brewlens.plans import table_jobs as T
from brewlens.sources import ingest
from brewlens.sources.raw import read_order_lines


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def test_months_add_up_to_the_total(spark, folder):
    total = D.summary(spark, folder).collect()[0]
    months = D.monthly_trend(spark, folder).agg(F.sum("qty"), F.sum("revenue")).collect()[0]
    assert months[0] == total["total_qty"]
    assert months[1] == pytest.approx(total["total_revenue"])


def test_filter_then_aggregate_equals_aggregate_then_select(spark, folder):
    cities = D.city_rank(spark, folder).orderBy("rank").limit(3).collect()
    for c in cities:
        one = D.summary(spark, folder, SalesFilter(city=c["city"])).collect()[0]
        assert (one["total_qty"], one["total_revenue"]) == (c["qty"], pytest.approx(c["revenue"]))


def test_statuses_partition_the_line_numbers(spark, folder):
    raw = read_order_lines(spark, folder)
    n = raw.select("line_no").distinct().count()
    counts = T.ingest_reject_counts(spark, folder).agg(F.sum("lines")).collect()[0][0]
    good = {r[0] for r in ingest.sales_from_raw(raw).select("line_no").collect()}
    bad = {r[0] for r in ingest.quarantine_from_raw(raw).select("line_no").collect()}
    assert counts == n and len(good) + len(bad) == n and not good & bad


def test_tiers_partition_their_units(spark, folder):
    units = D.storeday_weighted(spark, folder).where(F.col("member_w").isNotNull()).count()
    assert D.member_tier_strict(spark, folder).agg(F.sum("units")).collect()[0][0] == units
    n_sd = D.store_days(spark, folder).where(F.col("member").isNotNull()).count()
    assert D.insight_tier_means(spark, folder).agg(F.sum("units")).collect()[0][0] == n_sd


def test_pair_measures_are_consistent(spark, folder):
    pairs = D.basket_all_pairs(spark, folder).collect()
    assert pairs
    for p in pairs:
        assert p["cooc"] >= 1 and p["a"] < p["b"]
        # support = cooc / N and confidence = cooc / cnt(a), so cnt(a) / N = support / confidence
        share_a = p["support"] / p["confidence"]
        assert 0 < share_a <= 1 + 1e-12
        # lift = cooc N / (cnt(a) cnt(b)) is at most 1 / max(share a, share b)
        assert p["lift"] * share_a <= 1 + 1e-9


@pytest.mark.parametrize("parts", [3, 11])
def test_results_do_not_depend_on_partitioning(spark, folder, parts):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        got = sorted(map(tuple, D.store_rank(spark, folder).collect()))
        tiers = sorted(map(tuple, D.member_tier(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == sorted(map(tuple, D.store_rank(spark, folder).collect()))
    assert tiers == sorted(map(tuple, D.member_tier(spark, folder).collect()))


@pytest.mark.parametrize("flt", [SalesFilter(), SalesFilter(city="Ashvenmoor,", month="2025-03"),
                                 SalesFilter(product="Plum Velvet Foam", category="fruit tea")])
def test_raw_path_and_table_path_agree(spark, folder, flt):
    table = D.filtered_sales(spark, folder, flt)
    raw = D.filtered_sales_from_raw(spark, folder, flt).select(*table.columns)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, raw.collect()))
