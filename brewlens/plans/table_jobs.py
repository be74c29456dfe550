"""Ingest, feed-health and member-model jobs over the raw tables in a data folder.

Jobs that write tables put them in a fresh folder under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) unless a target folder is given,
so every executor can reach them and no machine-local path is used.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.operators import churn, feed_health, order_history, rfm
from brewlens.session import checkpoint_dir
from brewlens.sources import conflicts, ingest
from brewlens.sources.raw import (
    read_member_profiles, read_member_profiles_csv, read_order_lines, read_order_lines_csv, read_table,
)
from brewlens.sources.tables import churn_scores, ingested_sales


LOG = logging.getLogger("brewlens")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "brewlens", f"{label}-{uuid.uuid4().hex}")


def _report(counts: DataFrame, folder: str, what: str) -> None:
    """Keep the counts beside the tables and log them."""
    counts.write.mode("overwrite").parquet(folder)
    LOG.info("%s: %s", what, ", ".join(f"{r[0]}={r[1]}" for r in counts.collect()))


def ingest_order_lines(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write sales (by month), quarantine and counts; return the written sales rows."""
    store = store_dir or scratch_folder(spark, "ingest")
    sales_dir = os.path.join(store, "sales")
    counts = ingest.ingest_order_lines(
        read_order_lines(spark, data_dir), sales_dir, os.path.join(store, "sales_quarantine")
    )
    _report(counts, os.path.join(store, "sales_ingest_counts"), "order-line ingest")
    return ingest.read_sales_table(spark, sales_dir)


def ingest_csv_exports(spark: SparkSession, lines: str, members: str, store_dir: str | None = None) -> DataFrame:
    """Load sales and members from headed CSV exports at two paths; return the written sales rows.

    Both tables replace earlier ones. Without a member export the members table is empty.
    """
    store = store_dir or scratch_folder(spark, "csv-ingest")
    sales_dir = os.path.join(store, "sales")
    counts = ingest.ingest_order_lines(read_order_lines_csv(spark, lines), sales_dir, os.path.join(store, "sales_quarantine"))
    _report(counts, os.path.join(store, "sales_ingest_counts"), "order-line ingest")
    counts = ingest.ingest_member_profiles(read_member_profiles_csv(spark, members), os.path.join(store, "members"))
    _report(counts, os.path.join(store, "members_ingest_counts"), "member ingest")
    return ingest.read_sales_table(spark, sales_dir)


def ingest_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.reject_counts(read_order_lines(spark, data_dir))


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.quarantine_from_raw(read_order_lines(spark, data_dir)).select(*ingest.QUARANTINE_COLUMNS)


def ingest_member_profiles(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write the members table and its counts; return the written rows."""
    store = store_dir or scratch_folder(spark, "members")
    members_dir = os.path.join(store, "members")
    counts = ingest.ingest_member_profiles(read_member_profiles(spark, data_dir), members_dir)
    _report(counts, os.path.join(store, "members_ingest_counts"), "member ingest")
    return spark.read.parquet(members_dir).select(*ingest.MEMBER_COLUMNS)


def member_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.member_counts(read_member_profiles(spark, data_dir))


def startup_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load missing or empty tables from the raw exports; report per table."""
    return ingest.startup_load(spark, data_dir, store_dir or scratch_folder(spark, "store"))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_health.duplicate_deliveries(read_order_lines(spark, data_dir))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_health.arrival_lag_profile(ingested_sales(spark, data_dir))


def late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_health.late_restatements(ingested_sales(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores(ingest.load_members(spark, data_dir))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_summary(ingest.load_members(spark, data_dir))


def member_city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.member_city_profile(ingest.load_members(spark, data_dir), ingested_sales(spark, data_dir))


def churn_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_scores(spark, data_dir)


def churn_cv_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.cv_metrics(churn_scores(spark, data_dir))


def churn_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.importance(ingest.load_members(spark, data_dir))


def churn_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.baseline(ingest.load_members(spark, data_dir))


def churn_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.curve(churn_scores(spark, data_dir))


def member_profiles_from_orders(spark: SparkSession, data_dir: str, cutoff: dt.date = order_history.CUTOFF) -> DataFrame:
    tables = (read_table(spark, data_dir, name) for name in ("customer", "orders", "lineitem", "nation"))
    return order_history.member_profiles(*tables, cutoff=cutoff)


def churn_watchlist(spark: SparkSession, data_dir: str, today: dt.date = order_history.CUTOFF, months: int = 6) -> DataFrame:
    """Each customer's risk of placing no order in the next ``months``, learned from who did so in the last ones."""

    def profiles(since: Column) -> DataFrame:
        tables = (read_table(spark, data_dir, name) for name in ("customer", "orders", "lineitem", "nation"))
        return order_history.member_profiles(*tables, cutoff=since, until=F.add_months(since, months))

    return churn.watchlist(profiles(F.add_months(F.lit(today), -months)), profiles(F.lit(today)))


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_history.repeat_purchase_cohorts(read_table(spark, data_dir, "orders"))


def sales_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicts.sales_conflicts(ingested_sales(spark, data_dir))
