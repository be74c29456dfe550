"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os

import pytest
from brewlens.operators import totals
from brewlens.operators.filters import SalesFilter
from brewlens.plans import dashboard_jobs as D
from brewlens.sources import ingest
from brewlens.sources.raw import read_order_lines
from brewlens.sources.tables import ingested_sales
from brewlens.streaming.sales_feed import merge_sales_batch


def _plan(df) -> str:
    """The executed (final adaptive) plan of a collected frame."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_raw_path_has_one_exchange_before_the_checks(spark, folder):
    plan = _plan(totals.summary(ingest.sales_from_raw(read_order_lines(spark, folder))))
    assert plan.count("hashpartitioning(line_no") == 1
    # the checks run after the exchange, not inside the scan
    scan = [ln for ln in plan.split("\n") if "FileScan" in ln][0]
    assert "RLIKE" not in scan.upper()
    assert "ReadSchema: struct<line_no:bigint,sale_date:string,order_id:string" in plan


def test_filtered_dashboard_query_prunes_months_and_pushes_filters(spark, folder):
    plan = _plan(D.summary(spark, folder, SalesFilter(city="Ashvenmoor", month="2025-07")))
    scan = [ln for ln in plan.split("\n") if "FileScan" in ln][0]
    assert "PartitionFilters: [isnotnull(month" in scan and "2025-07" in scan
    assert "PushedFilters:" in scan and "EqualTo(city,Ashvenmoor)" in scan


@pytest.mark.parametrize("name", ["store_days", "basket_rules", "price_elasticity", "metrics", "forecast"])
def test_no_cartesian_products_or_python_in_dashboard_plans(spark, folder, name):
    plan = _plan(getattr(D, name)(spark, folder))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_store_day_grain_aggregates_before_its_exchange(spark, folder):
    plan = _plan(D.store_days(spark, folder))
    lines = plan.split("\n")
    ex = next(i for i, ln in enumerate(lines) if "Exchange hashpartitioning(store_id" in ln)
    assert "partial_" in lines[ex + 1]


@pytest.mark.parametrize("name", ["product_rank", "product_detail", "anomaly_days", "storeday_weighted"])
def test_sales_lines_are_aggregated_by_hash(spark, folder, name):
    # of the aggregates, the lowest one reads all sales lines
    lines = [ln for ln in _plan(getattr(D, name)(spark, folder)).split("\n") if "Aggregate" in ln]
    assert "HashAggregate" in lines[-1] and "partial_" in lines[-1]


def test_filter_choices_are_ranked_without_a_window(spark, folder):
    assert "Window" not in _plan(D.meta_distinct(spark, folder))


def test_lines_are_checked_once_where_rejected_ones_are_picked(spark, folder):
    plan = _plan(ingest.quarantine_from_raw(read_order_lines(spark, folder)))
    filters = [ln for ln in plan.split("\n") if " Filter " in ln]
    assert filters and not any("RLIKE" in ln for ln in filters)


def test_sales_are_written_without_a_shuffle_or_sort_of_all_lines(spark, folder, scratch):
    tracker = spark._jsparkSession.sharedState().statusStore()
    before = tracker.executionsCount()
    ingest.write_sales_of(read_order_lines(spark, folder), scratch)
    plans = [tracker.executionsList(before, 100).apply(i).physicalPlanDescription() for i in range(tracker.executionsCount() - before)]
    written = next(p for p in plans if "InsertIntoHadoopFsRelationCommand" in p).split("== Initial Plan ==")[0]
    # the only exchange of whole lines is that of the repeated ones
    assert "rebalance" not in written.lower() and "Sort [month" not in written


def test_a_batch_is_merged_without_a_shuffle_of_all_lines(spark, folder, scratch):
    tracker = spark._jsparkSession.sharedState().statusStore()
    lines = read_order_lines(spark, folder)
    sales, quarantine = os.path.join(scratch, "sales"), os.path.join(scratch, "quarantine")
    merge_sales_batch(lines.where("line_no % 2 = 0"), sales, quarantine)
    before = tracker.executionsCount()
    merge_sales_batch(lines, sales, quarantine)
    plans = [tracker.executionsList(before, 100).apply(i).physicalPlanDescription() for i in range(tracker.executionsCount() - before)]
    written = next(p for p in plans if "InsertIntoHadoopFsRelationCommand" in p and "/sales" in p).split("== Initial Plan ==")[0]
    assert "rebalance" not in written.lower() and "SortMergeJoin" not in written
