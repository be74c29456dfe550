"""Streaming jobs over a small feed: restart, re-delivery, late lines, replay."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rows import raw_lines
from brewlens.sources import ingest
from brewlens.sources.ingest import read_sales_table, sales_from_raw
from brewlens.streaming import sales_feed


def _batches(spark):
    """Two made-up export deliveries: a copy, a months-late line, a bad date."""
    night1 = dt.datetime(2025, 3, 6, 2, 0)
    night2 = dt.datetime(2025, 6, 1, 2, 0)
    first = [
        {"line_no": 1, "sale_date": "2025-03-05", "quantity": "2", "batch_ts": night1},
        {"line_no": 2, "sale_date": "2025-03-05", "quantity": "3", "batch_ts": night1, "store_id": "B"},
        {"line_no": 3, "sale_date": "2025-03-05", "quantity": "1", "batch_ts": night1, "discount": "0.1"},
        {"line_no": 4, "sale_date": "2025/03/05", "batch_ts": night1},          # rejected
    ]
    second = [
        {"line_no": 2, "sale_date": "2025-03-05", "quantity": "3", "batch_ts": night1, "store_id": "B"},  # copy
        {"line_no": 5, "sale_date": "2025-01-20", "quantity": "4", "batch_ts": night2},   # months late
        {"line_no": 6, "sale_date": "2025-05-31", "quantity": "5", "batch_ts": night2},
        {"line_no": 4, "sale_date": "2025/03/05", "batch_ts": night1},          # rejected again
    ]
    return raw_lines(spark, first), raw_lines(spark, second)


def _deliver(df, feed, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(feed, name))


def test_sales_load_resumes_after_stop(spark, scratch):
    first, second = _batches(spark)
    feed, sales_dir, quarantine = (os.path.join(scratch, p) for p in ("feed", "sales", "quarantine"))
    ckpt = os.path.join(scratch, "ckpt")
    _deliver(first, feed, "b1")
    sales_feed.start_sales_load(spark, feed, sales_dir, quarantine, ckpt, available_now=True).awaitTermination()
    assert read_sales_table(spark, sales_dir).count() == 3
    _deliver(second, feed, "b2")
    sales_feed.start_sales_load(spark, feed, sales_dir, quarantine, ckpt, available_now=True).awaitTermination()
    got = read_sales_table(spark, sales_dir)
    want = sales_from_raw(first.unionByName(second))
    assert got.count() == 5
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    q = spark.read.parquet(quarantine).collect()
    assert [(r["line_no"], r["reason"]) for r in q] == [(4, "bad_date")]


@pytest.mark.parametrize("most", [0, 10_000_000])
def test_merge_adds_only_lines_that_the_table_lacks(spark, scratch, monkeypatch, most):
    monkeypatch.setattr(ingest, "MOST_REPEATED_LINES", most)
    first, second = _batches(spark)
    sales_dir, quarantine = os.path.join(scratch, "sales"), os.path.join(scratch, "q")
    for batch in (first, second.unionByName(first).unionByName(second)):
        sales_feed.merge_sales_batch(batch, sales_dir, quarantine)
    got = read_sales_table(spark, sales_dir).collect()
    assert sorted(got, key=str) == sorted(sales_from_raw(first.unionByName(second)).collect(), key=str)
    assert len(got) == 5
    assert spark.read.parquet(quarantine).count() == 1


def test_replayed_batch_adds_nothing(spark, scratch):
    first, _ = _batches(spark)
    sales_dir, quarantine = os.path.join(scratch, "sales"), os.path.join(scratch, "q")
    sales_feed.merge_sales_batch(first, sales_dir, quarantine)
    sales_feed.merge_sales_batch(first, sales_dir, quarantine)
    assert read_sales_table(spark, sales_dir).count() == 3
    assert spark.read.parquet(quarantine).count() == 1


def test_running_totals_count_each_line_once(spark, scratch):
    first, second = _batches(spark)
    feed = os.path.join(scratch, "feed")
    daily_out, sd_out = os.path.join(scratch, "daily"), os.path.join(scratch, "storeday")
    for name, df in (("b1", first), ("b2", second)):
        _deliver(df, feed, name)
        sales_feed.start_daily_totals(
            spark, feed, daily_out, os.path.join(scratch, "c1"), available_now=True).awaitTermination()
        sales_feed.start_store_day_totals(
            spark, feed, sd_out, os.path.join(scratch, "c2"), available_now=True).awaitTermination()
    sales = sales_from_raw(first.unionByName(second))
    want = {str(r["date"]): (r["q"], r["n"]) for r in
            sales.groupBy("date").agg(F.sum("quantity").alias("q"), F.count(F.lit(1)).alias("n")).collect()}
    got = {str(r["date"]): (r["qty"], r["lines"]) for r in sales_feed.read_latest(spark, daily_out, ["date"]).collect()}
    assert got == want
    sd = {(r["store_id"], str(r["date"])): (r["qty"], r["disc"]) for r in
          sales_feed.read_latest(spark, sd_out, ["store_id", "date", "weather", "is_holiday", "campaign"]).collect()}
    assert sd[("B", "2025-03-05")] == (3, 0.0)
    assert sd[("ASV-00001", "2025-03-05")] == (3, 0.1)
    assert len(sd) == 4


def test_compaction_keeps_current_values(spark, scratch):
    first, second = _batches(spark)
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "daily")
    _deliver(first, feed, "b1")
    sales_feed.start_daily_totals(spark, feed, out, os.path.join(scratch, "c"), available_now=True).awaitTermination()
    before = sorted(map(tuple, sales_feed.read_latest(spark, out, ["date"]).collect()))
    upto = sales_feed.compact(spark, out, ["date"])
    assert upto >= 0
    assert sorted(map(tuple, sales_feed.read_latest(spark, out, ["date"]).collect())) == before
    _deliver(second, feed, "b2")
    sales_feed.start_daily_totals(spark, feed, out, os.path.join(scratch, "c"), available_now=True).awaitTermination()
    sales = sales_from_raw(first.unionByName(second))
    want = {str(r["date"]): r["q"] for r in sales.groupBy("date").agg(F.sum("quantity").alias("q")).collect()}
    got = {str(r["date"]): r["qty"] for r in sales_feed.read_latest(spark, out, ["date"]).collect()}
    assert got == want


def test_state_is_not_read_again_to_count_its_keys(spark, scratch):
    first, _ = _batches(spark)
    feed = os.path.join(scratch, "feed")
    _deliver(first, feed, "b1")
    query = sales_feed.start_daily_totals(spark, feed, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), available_now=True)
    query.awaitTermination()
    states = [state for progress in query.recentProgress for state in progress["stateOperators"]]
    assert sum(state["numRowsUpdated"] for state in states) > 0
    assert all(state["numRowsTotal"] <= 0 for state in states)
