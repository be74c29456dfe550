"""Structured Streaming jobs over the order-line export feed.

The feed is a folder where the store export drops batches of raw order lines
(Parquet files with the raw export schema). Three jobs read it as a stream:

* ``start_sales_load`` keeps the month-partitioned sales table current: each
  micro-batch is validated, and good lines are inserted when their line_no is
  not in the table yet (copies and late re-deliveries add nothing); rejected
  lines go to the quarantine table once per line_no. The comparison only reads
  the line numbers of the months the batch touches, so a batch costs what its months hold, not
  the whole table. Progress lives in the checkpoint folder, and because the
  merge is insert-if-absent, replaying a batch after a crash adds nothing.
* ``start_daily_totals`` and ``start_store_day_totals`` maintain aggregates
  with streaming state: lines are deduplicated by line_no with no watermark
  (a line may arrive months late and must still count once), then summed.
  Updated groups of every micro-batch are written as a changelog folder per
  batch id; ``read_latest`` gives the current value of every group. Rewriting
  a batch id replaces its folder, so a replayed batch leaves no double rows.

State for the deduplication grows with the number of distinct lines; the
RocksDB state store keeps it on local disk of the executors instead of the
JVM heap.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brewlens.operators.store_days import STORE_DAY_KEYS, campaign_label
from brewlens.sources.ingest import SALES_COLUMNS, classify_order_lines, months_of, quarantine_from_raw, write_sales_of
from brewlens.sources.raw import ORDER_LINE_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_KEYS_SETTING = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def raw_line_stream(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw order lines arriving in ``feed_dir`` as a streaming DataFrame."""
    reader = spark.readStream.schema(ORDER_LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_dir)


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    if spark.conf.get(COUNT_KEYS_SETTING, None) is None:
        # counting the keys would look up every new one a second time
        spark.conf.set(COUNT_KEYS_SETTING, "false")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


# ---------------------------------------------------------------- sales table

def merge_sales_batch(batch: DataFrame, sales_dir: str, quarantine_dir: str) -> None:
    """Insert a batch's new good lines into sales and new rejects into quarantine.

    Lines are compared with the table by their numbers alone; whole lines are checked and written where they are read.
    """
    spark = batch.sparkSession
    months = months_of(batch)
    if months:
        known = None
        if _path_exists(spark, sales_dir):
            # the schema is given: a write that was cut short leaves a folder without data files
            known = spark.read.schema("line_no bigint, month string").parquet(sales_dir).where(F.col("month").isin(months))
        write_sales_of(batch, sales_dir, "append", known)
    bad = quarantine_from_raw(batch)
    if _path_exists(spark, quarantine_dir):
        seen = spark.read.schema("line_no bigint").parquet(quarantine_dir)
        bad = bad.join(seen, "line_no", "left_anti")
    bad.write.mode("append").parquet(quarantine_dir)


def start_sales_load(
    spark: SparkSession,
    feed_dir: str,
    sales_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the incremental sales load; restart with the same checkpoint to resume."""
    stream = raw_line_stream(spark, feed_dir, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, _batch_id: merge_sales_batch(df, sales_dir, quarantine_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- running totals

def _good_unique_lines(stream: DataFrame) -> DataFrame:
    good = classify_order_lines(stream).where(F.col("reason").isNull())
    return good.select(*SALES_COLUMNS).dropDuplicates(["line_no"])


def daily_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("date").agg(
        F.sum("quantity").cast("bigint").alias("qty"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def store_day_totals(lines: DataFrame) -> DataFrame:
    return (
        lines.withColumn("campaign", campaign_label())
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            F.max("discount").alias("disc"),
            F.avg("member_pct").alias("member"),
            F.sum("quantity").cast("bigint").alias("qty"),
            F.sum("revenue").alias("rev"),
        )
    )


def _write_changes(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    batch.write.mode("overwrite").parquet(os.path.join(out_dir, "changes", f"batch_id={batch_id}"))


def _start_totals(spark, feed_dir, out_dir, checkpoint, aggregate, max_files_per_trigger, available_now):
    _use_rocksdb(spark)
    totals = aggregate(_good_unique_lines(raw_line_stream(spark, feed_dir, max_files_per_trigger)))
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _write_changes(df, batch_id, out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_daily_totals(spark, feed_dir, out_dir, checkpoint, max_files_per_trigger=None,
                       available_now=False) -> StreamingQuery:
    """Running (date, qty, revenue, lines) totals, each line_no counted once."""
    return _start_totals(spark, feed_dir, out_dir, checkpoint, daily_totals,
                         max_files_per_trigger, available_now)


def start_store_day_totals(spark, feed_dir, out_dir, checkpoint, max_files_per_trigger=None,
                           available_now=False) -> StreamingQuery:
    """Running store-day aggregates, each line_no counted once."""
    return _start_totals(spark, feed_dir, out_dir, checkpoint, store_day_totals,
                         max_files_per_trigger, available_now)


def _list_ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    if not _path_exists(spark, folder):
        return []
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    ids = []
    for st in fs.listStatus(jvm_path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            ids.append(int(name[len(prefix):]))
    return sorted(ids)


def _latest_of(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _current(spark: SparkSession, out_dir: str, keys: list[str]) -> tuple[DataFrame | None, int]:
    """Newest snapshot plus the change batches after it, before reduction."""
    snaps = _list_ids(spark, os.path.join(out_dir, "snapshots"), "upto=")
    upto = snaps[-1] if snaps else -1
    parts = []
    if snaps:
        snap = spark.read.parquet(os.path.join(out_dir, "snapshots", f"upto={upto}"))
        parts.append(snap.withColumn("batch_id", F.lit(upto)))
    changes_dir = os.path.join(out_dir, "changes")
    later = [b for b in _list_ids(spark, changes_dir, "batch_id=") if b > upto]
    if later:
        changes = spark.read.parquet(changes_dir).where(F.col("batch_id") > upto)
        parts.append(changes)
    if not parts:
        return None, upto
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows, max([upto] + later)


def read_latest(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Current value of every group: its row from the highest batch id.

    Only the newest snapshot and the change batches written after it are
    read (batch folders are pruned by id).
    """
    rows, _ = _current(spark, out_dir, keys)
    if rows is None:
        raise FileNotFoundError(f"no totals written under {out_dir}")
    return _latest_of(rows, keys)


def compact(spark: SparkSession, out_dir: str, keys: list[str]) -> int:
    """Write a snapshot of the current values; returns the batch id it covers.

    Later reads start from this snapshot, so their cost no longer grows with
    the number of micro-batches. Older folders are left for the retention
    policy of the storage.
    """
    rows, upto = _current(spark, out_dir, keys)
    if rows is None:
        return -1
    target = os.path.join(out_dir, "snapshots", f"upto={upto}")
    if not _path_exists(spark, os.path.join(target, "_SUCCESS")):
        _latest_of(rows, keys).write.mode("overwrite").parquet(target)
    return upto
