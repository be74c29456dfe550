"""Validated ingest of the order-line and member exports.

Order lines: every text field is trimmed, the sale day and five measures are
parsed, and each line gets at most one reject reason (the first failing check).
Good lines become the ``sales`` table, written partitioned by month; rejected
lines go to a quarantine table with their reason. The export sometimes
delivers the same line twice (an exact copy with the same ``line_no``); each
``line_no`` counts once everywhere.

Members: integer and decimal measures must parse, otherwise the row is dropped
(and counted). One row per ``member_id``.

Everything here is a projection plus at most one shuffle of whole rows on the uniformly
spread ``line_no`` / ``member_id`` key, so it scales with the cluster and no hot key
(a flagship store, a busy day) lands in one task.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlens.functions.text import WHITESPACE as _WS
from brewlens.functions.text import (
    INF_PATTERN,
    NAN_PATTERN,
    INTEGER_PATTERN,
    ISO_DAY_PATTERN,
    DECIMAL_PATTERN,
    clean_text,
    is_finite,
    number_value,
)
from brewlens.sources.raw import read_member_profiles, read_order_lines

# Reject reasons of an order line, in the order the checks run.
REJECT_REASONS = [
    "bad_date",
    "invalid_calendar",
    "blank_order",
    "unparsable",
    "non_finite",
    "negative",
    "bad_discount",
]

NUMERIC_FIELDS = ["unit_price", "quantity", "discount", "revenue", "member_pct"]
TEXT_FIELDS = [
    "city", "store_id", "order_id", "product", "category",
    "weather", "season", "is_holiday", "campaign",
]

SALES_COLUMNS = [
    "line_no", "batch_ts", "date", "month", "city", "store_id", "order_id",
    "product", "category", "unit_price", "quantity", "discount", "revenue",
    "member_pct", "weather", "season", "is_holiday", "campaign",
]

#: Lines delivered more than once up to which their numbers are sent to every executor.
MOST_REPEATED_LINES = 10_000_000
#: Spark's setting for files that a task may write at once; without it rows are sorted by folder first.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 24

# every field of an export line, kept as delivered for review and correction
RAW_FIELDS = ["sale_date", *TEXT_FIELDS, *NUMERIC_FIELDS]

QUARANTINE_COLUMNS = [
    "line_no", "reason", "sale_date", "order_id", "quantity", "discount", "revenue",
]


def _reject_reason(values: dict[str, Column]) -> Column:
    """First failing check, from already parsed columns (null = good line).

    The sum of all measures times zero is null if one of them is no number, NaN if
    one isn't finite and otherwise zero, which takes less code than ten single checks.
    The partition number takes no part in the result: it makes the optimizer compute
    the reason once, instead of repeating the whole check in filters on it.
    """
    zeros = reduce(Column.__add__, (values[name] * 0.0 for name in NUMERIC_FIELDS))
    reason = (
        F.when(~F.col("_day_ok"), F.lit("bad_date"))
        .when(F.col("date").isNull(), F.lit("invalid_calendar"))
        .when(F.col("order_id") == "", F.lit("blank_order"))
        .when(zeros.isNull(), F.lit("unparsable"))
        .when(F.isnan(zeros), F.lit("non_finite"))
        .when((values["quantity"] < 0) | (values["revenue"] < 0), F.lit("negative"))
        .when((values["discount"] < 0) | (values["discount"] > 1), F.lit("bad_discount"))
    )
    return F.when(F.spark_partition_id() >= 0, reason)


def classify_order_lines(raw: DataFrame) -> DataFrame:
    """Typed view of raw order lines with a ``reason`` column (null = good).

    Built in three projections (trim, parse, check) so every pattern match
    and cast runs once per value; the optimizer keeps the projections apart
    because their expensive results are referenced more than once. Raw fields
    are kept under ``raw_<name>`` for the quarantine output. Nothing is
    deduplicated here.
    """
    raw_cols = [F.col(c).alias(f"raw_{c}") for c in
                RAW_FIELDS]
    trimmed = raw.select(
        "line_no", "batch_ts", *raw_cols,
        clean_text("sale_date").alias("_day_text"),
        *[clean_text(name).alias(name) for name in TEXT_FIELDS],
        *[clean_text(name).alias(f"_t_{name}") for name in NUMERIC_FIELDS],
    )
    parsed = trimmed.select(
        "line_no", "batch_ts", *[f"raw_{c}" for c in
                                 RAW_FIELDS],
        *TEXT_FIELDS,
        F.col("_day_text").rlike(ISO_DAY_PATTERN).alias("_day_ok"),
        # the reason checks the strict dddd-dd-dd form before the date, so on
        # good lines the plain cast (a fast parser, null for impossible days)
        # reads exactly that form
        F.col("_day_text").try_cast("date").alias("date"),
        F.substring("_day_text", 1, 7).alias("_month"),
        *[number_value(F.col(f"_t_{name}")).alias(f"_v_{name}") for name in NUMERIC_FIELDS],
    )
    values = {name: F.col(f"_v_{name}") for name in NUMERIC_FIELDS}
    return parsed.select(
        "line_no",
        "batch_ts",
        "date",
        F.when(F.col("date").isNotNull(), F.col("_month")).alias("month"),
        *TEXT_FIELDS,
        values["unit_price"].alias("unit_price"),
        values["quantity"].try_cast("bigint").alias("quantity"),
        values["discount"].alias("discount"),
        values["revenue"].alias("revenue"),
        values["member_pct"].alias("member_pct"),
        _reject_reason(values).alias("reason"),
        *[f"raw_{name}" for name in RAW_FIELDS],
    )


def once_per_line(classified: DataFrame) -> DataFrame:
    """One row per line_no. Copies are exact, so any copy will do.

    Filtering on ``reason`` happens after this aggregate, which keeps the
    optimizer from copying the whole check into the scan filter.
    """
    return classified.dropDuplicates(["line_no"])


def classified_once(raw: DataFrame) -> DataFrame:
    """Classified lines, one per line_no.

    Raw lines are hash-partitioned by line_no first. That exchange is the one
    the deduplication needs anyway; placing it before the checks makes the
    pattern matching run in every post-shuffle task whatever the layout of
    the export files (a nightly export may be a few very large files), and
    the deduplication then needs no map-side pass over nearly unique keys.
    Only the raw columns a query uses are read and shuffled.
    """
    return once_per_line(classify_order_lines(raw.repartition("line_no")))


def sales_from_raw(raw: DataFrame) -> DataFrame:
    """Good order lines, one row per ``line_no``: the ``sales`` rows."""
    return classified_once(raw).where(F.col("reason").isNull()).select(*SALES_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The rejected ones of classified lines: line number, reason and all fields as delivered."""
    return classified.where(F.col("reason").isNotNull()).select(
        "line_no", "reason", *[F.col(f"raw_{name}").alias(name) for name in RAW_FIELDS]
    )


def quarantine_from_raw(raw: DataFrame) -> DataFrame:
    """Rejected order lines, one row per ``line_no``, with raw texts and reason.

    Lines are checked where they are read, so only rejected ones are shuffled.
    Copies of a line are alike and get the same reason.
    """
    return once_per_line(rejected_lines(classify_order_lines(raw)))


def reject_counts(raw: DataFrame) -> DataFrame:
    """Distinct ``line_no`` per status: 'loaded' or the reject reason.

    Lines are checked where they are read; only their numbers and reasons are shuffled.
    """
    return (
        once_per_line(classify_order_lines(raw).select("line_no", "reason"))
        .groupBy(F.coalesce(F.col("reason"), F.lit("loaded")).alias("status"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``sales`` rows built straight from the raw export in ``data_dir``."""
    return sales_from_raw(read_order_lines(spark, data_dir))


SALES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("batch_ts", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    *[T.StructField(c, T.StringType()) for c in TEXT_FIELDS],
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("member_pct", T.DoubleType()),
    T.StructField("month", T.StringType()),
])


def read_sales_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """A ``sales`` table written by :func:`write_sales` (month-partitioned).

    The schema is given, so the month folder names stay text.
    """
    return spark.read.schema(SALES_SCHEMA).parquet(table_dir).select(*SALES_COLUMNS)


def months_of(raw: DataFrame) -> list[str]:
    """Months of the sale days in raw order lines, those of rejected lines included; bounded by the time span of the data."""
    day = clean_text("sale_date")
    dated = raw.where(day.rlike(ISO_DAY_PATTERN) & day.try_cast("date").isNotNull())
    return [row[0] for row in dated.select(F.substring(day, 1, 7)).distinct().collect()]


def write_sales(sales: DataFrame, table_dir: str, mode: str = "overwrite") -> None:
    """Write the sales table with one folder per month, so month filters prune.

    The rebalance hint lets adaptive execution cut each month into files of
    the advisory size: a busy month is split over many tasks instead of one,
    and a quiet month does not leave one small file per task.
    """
    _write_by_month(sales.hint("rebalance", "month"), table_dir, mode)


def _write_by_month(sales: DataFrame, table_dir: str, mode: str) -> None:
    # static: months that the new rows lack go too
    sales.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("month").parquet(table_dir)


def _repeated_lines(raw: DataFrame, known: DataFrame | None) -> DataFrame:
    """Numbers of the lines delivered more than once or ``known`` already; only line numbers are shuffled."""
    numbers = raw.select("line_no", F.lit(1).alias("new"))
    if known is not None:
        numbers = numbers.unionByName(known.select("line_no", F.lit(0).alias("new")))
    counts = numbers.repartition("line_no").groupBy("line_no").agg(F.count(F.lit(1)).alias("n"), F.sum("new").alias("new"))
    return counts.where("n > 1 AND new > 0").select("line_no", (F.col("n") > F.col("new")).alias("_known"))


def write_sales_of(raw: DataFrame, table_dir: str, mode: str = "overwrite", known: DataFrame | None = None) -> None:
    """Write the sales table of raw order lines, by month, without moving most of them.

    Whole lines take many times the room of the export once they are shuffled or sorted.
    So the few numbers that were delivered again are found first, and only their lines are
    gathered to drop the copies. All others are checked and written where they are read,
    each task keeping a file open for every month it meets. If very many lines
    were delivered again, all are shuffled. Lines whose ``line_no`` is in ``known`` are left out.
    """
    spark = raw.sparkSession
    again = _repeated_lines(raw, known).persist(StorageLevel.DISK_ONLY)
    try:
        repeats = again.count()
        if repeats > MOST_REPEATED_LINES:
            sales = sales_from_raw(raw)
            write_sales(sales if known is None else sales.join(known.select("line_no"), "line_no", "left_anti"), table_dir, mode)
            return
        lines = raw
        if repeats:
            marked = raw.join(F.broadcast(again), "line_no", "left")
            single = F.col("_known").isNull() & F.col("line_no").isNotNull()
            copies = marked.where(~single & ~F.coalesce("_known", F.lit(False)))
            lines = marked.where(single).unionByName(once_per_line(copies)).select(*raw.columns)
        sales = classify_order_lines(lines).where(F.col("reason").isNull()).select(*SALES_COLUMNS)
        before = spark.conf.get(OPEN_FILES_SETTING)
        spark.conf.set(OPEN_FILES_SETTING, str(OPEN_FILES))
        try:
            _write_by_month(sales, table_dir, mode)
        finally:
            if before != str(OPEN_FILES):  # else another thread's write has set it and sets it back
                spark.conf.set(OPEN_FILES_SETTING, before)
    finally:
        again.unpersist()


def ingest_order_lines(raw: DataFrame, sales_dir: str, quarantine_dir: str) -> DataFrame:
    """Run the order-line ingest: write sales and quarantine, return counts.

    The two tables are written by two passes over the export rather than from
    a cached copy: caching the classified export would spill it whole to the
    executors' disks. The counts are those of the written tables, so a task
    that ran twice counts once. Returns (status, lines).
    """
    spark = raw.sparkSession
    write_sales_of(raw, sales_dir)
    rejected = quarantine_from_raw(raw)
    rejected.write.mode("overwrite").parquet(quarantine_dir)
    loaded = read_sales_table(spark, sales_dir).agg(F.lit("loaded").alias("status"), F.count(F.lit(1)).alias("lines"))
    written = spark.read.schema(rejected.schema).parquet(quarantine_dir)
    by_reason = written.groupBy(F.col("reason").alias("status")).agg(F.count(F.lit(1)).alias("lines"))
    return loaded.unionByName(by_reason).where("lines > 0")


# ---------------------------------------------------------------- members

MEMBER_COLUMNS = [
    "member_id", "city", "channel", "tenure_months", "frequency", "monetary",
    "recency_days", "promo_sensitivity", "churn",
]
INTEGER_FIELDS = ["tenure_months", "frequency", "recency_days", "churn"]
DECIMAL_FIELDS = ["monetary", "promo_sensitivity"]


def classify_members(raw: DataFrame) -> DataFrame:
    """Parsed member rows with a boolean ``ok`` (all measures parse)."""
    cols = [
        F.col("member_id"),
        F.coalesce(F.col("city"), F.lit("")).alias("city"),
        F.coalesce(F.col("channel"), F.lit("")).alias("channel"),
    ]
    ok = F.lit(True)
    for name in INTEGER_FIELDS:
        text = clean_text(name)
        value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
        ok = ok & value.isNotNull()
        cols.append(value.alias(name))
    for name in DECIMAL_FIELDS:
        text = clean_text(name)
        value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
        value = F.when(is_finite(value), value)
        ok = ok & value.isNotNull()
        cols.append(value.alias(name))
    return raw.select(*cols, ok.alias("ok"))


def members_from_raw(raw: DataFrame) -> DataFrame:
    """The ``members`` rows: parsed, one per ``member_id``."""
    once = classify_members(raw.repartition("member_id")).dropDuplicates(["member_id"])
    return once.where(F.col("ok")).select(*MEMBER_COLUMNS)


def member_counts(raw: DataFrame) -> DataFrame:
    """Distinct ``member_id`` loaded and dropped; both statuses always present."""
    per_member = (
        classify_members(raw.repartition("member_id")).select("member_id", "ok")
        .dropDuplicates(["member_id"])
    )
    spark = raw.sparkSession
    statuses = spark.createDataFrame([("loaded", True), ("dropped", False)], "status string, ok boolean")
    counted = per_member.groupBy("ok").agg(F.count(F.lit(1)).alias("members"))
    return (
        F.broadcast(statuses)
        .join(counted, "ok", "left")
        .select("status", F.coalesce("members", F.lit(0)).cast("bigint").alias("members"))
    )


def load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return members_from_raw(read_member_profiles(spark, data_dir))


def write_members(members: DataFrame, table_dir: str) -> None:
    members.write.mode("overwrite").parquet(table_dir)


def ingest_member_profiles(raw: DataFrame, members_dir: str) -> DataFrame:
    """Write the members table and return (status, members) counts.

    Both counts are observed on the deduplicated rows while the table is
    written, so no further pass is needed.
    """
    spark = raw.sparkSession
    seen = Observation("members")
    once = classify_members(raw.repartition("member_id")).dropDuplicates(["member_id"])
    once = once.observe(
        seen, F.count(F.lit(1)).alias("all"), F.sum(F.col("ok").cast("int")).alias("loaded")
    )
    write_members(once.where(F.col("ok")).select(*MEMBER_COLUMNS), members_dir)
    total, loaded = int(seen.get["all"] or 0), int(seen.get["loaded"] or 0)
    return spark.createDataFrame(
        [("loaded", loaded), ("dropped", total - loaded)], "status string, members bigint"
    )


# ---------------------------------------------------------------- start-up

def _table_rows(spark: SparkSession, path: str) -> int | None:
    """Row count of a Parquet table, or None when it does not exist.

    A folder without data files has no rows; a file that can't be read is an error.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path):
        return None
    return spark.read.schema("city string").parquet(path).count()


def startup_load(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Load sales and members from the raw exports only when missing or empty.

    ``store_dir`` holds the tables (``sales``, ``sales_quarantine``,
    ``members`` and the ingest counts). A non-empty table is never
    overwritten. Returns one row per
    table: (table_name, action, rows).
    """
    sales_dir = os.path.join(store_dir, "sales")
    quarantine_dir = os.path.join(store_dir, "sales_quarantine")
    members_dir = os.path.join(store_dir, "members")
    out = []
    rows = _table_rows(spark, sales_dir)
    if not rows:
        counts = ingest_order_lines(read_order_lines(spark, data_dir), sales_dir, quarantine_dir)
        counts.write.mode("overwrite").parquet(os.path.join(store_dir, "sales_ingest_counts"))
        out.append(("sales", "loaded", spark.read.parquet(sales_dir).count()))
    else:
        out.append(("sales", "kept", rows))
    rows = _table_rows(spark, members_dir)
    if not rows:
        counts = ingest_member_profiles(read_member_profiles(spark, data_dir), members_dir)
        counts.write.mode("overwrite").parquet(os.path.join(store_dir, "members_ingest_counts"))
        out.append(("members", "loaded", spark.read.parquet(members_dir).count()))
    else:
        out.append(("members", "kept", rows))
    return spark.createDataFrame(out, "table_name string, action string, rows bigint")


# ---------------------------------------------------------------- DuckDB statements of the results
# DuckDB statements stating what the ingest returns, over views named like the
# raw tables. Other modules extend SALES_CTE with their own query.

def _duck_chars(chars: str) -> str:
    return "||".join(f"chr({ord(c)})" for c in chars)


def _duck_clean(col: str) -> str:
    return f"coalesce(trim({col}, {_duck_chars(_WS)}), '')"


def _duck_value(t: str) -> str:
    return (
        f"CASE WHEN regexp_matches({t}, '{NAN_PATTERN}') THEN 'nan'::DOUBLE "
        f"WHEN regexp_matches({t}, '{DECIMAL_PATTERN}') OR regexp_matches({t}, '{INF_PATTERN}') "
        f"THEN try_cast({t} AS DOUBLE) END"
    )


def _duck_is_num(t: str) -> str:
    return (
        f"(regexp_matches({t}, '{DECIMAL_PATTERN}') OR regexp_matches({t}, '{NAN_PATTERN}') "
        f"OR regexp_matches({t}, '{INF_PATTERN}'))"
    )


CLASSIFIED_ORDER_LINES_CTE = (
    "WITH ol_clean AS (SELECT line_no, batch_ts, sale_date AS raw_sale_date, order_id AS raw_order_id, "
    "quantity AS raw_quantity, discount AS raw_discount, revenue AS raw_revenue, "
    + f"{_duck_clean('sale_date')} AS d_t, "
    + ", ".join(f"{_duck_clean(c)} AS {c}" for c in TEXT_FIELDS) + ", "
    + ", ".join(f"{_duck_clean(c)} AS {c}_t" for c in NUMERIC_FIELDS)
    + " FROM order_lines), "
    "ol_num AS (SELECT *, try_strptime(d_t, '%Y-%m-%d')::DATE AS date, "
    + ", ".join(f"{_duck_value(c + '_t')} AS {c}_v" for c in NUMERIC_FIELDS)
    + " FROM ol_clean), "
    "ol_classified AS (SELECT *, CASE "
    f"WHEN NOT regexp_matches(d_t, '{ISO_DAY_PATTERN}') THEN 'bad_date' "
    "WHEN date IS NULL THEN 'invalid_calendar' "
    "WHEN order_id = '' THEN 'blank_order' "
    "WHEN NOT (" + " AND ".join(_duck_is_num(c + "_t") for c in NUMERIC_FIELDS) + ") THEN 'unparsable' "
    "WHEN NOT (" + " AND ".join(f"isfinite({c}_v)" for c in NUMERIC_FIELDS) + ") THEN 'non_finite' "
    "WHEN quantity_v < 0 OR revenue_v < 0 THEN 'negative' "
    "WHEN discount_v < 0 OR discount_v > 1 THEN 'bad_discount' END AS reason FROM ol_num), "
    "ol_once AS (SELECT * FROM ol_classified QUALIFY row_number() OVER (PARTITION BY line_no) = 1)"
)

# The sales rows: good lines, one per line_no.
SALES_CTE = (
    CLASSIFIED_ORDER_LINES_CTE
    + ", sales AS (SELECT line_no, batch_ts, date, strftime(date, '%Y-%m') AS month, "
    "city, store_id, order_id, product, category, unit_price_v AS unit_price, "
    "CAST(trunc(quantity_v) AS BIGINT) AS quantity, discount_v AS discount, revenue_v AS revenue, "
    "member_pct_v AS member_pct, weather, season, is_holiday, campaign "
    "FROM ol_once WHERE reason IS NULL)"
)

SALES_SQL = SALES_CTE + " SELECT * FROM sales"

REJECT_COUNTS_SQL = (
    CLASSIFIED_ORDER_LINES_CTE
    + " SELECT coalesce(reason, 'loaded') AS status, count(*)::BIGINT AS lines "
    "FROM ol_once GROUP BY 1"
)

QUARANTINED_LINES_SQL = (
    CLASSIFIED_ORDER_LINES_CTE
    + " SELECT line_no, reason, raw_sale_date AS sale_date, raw_order_id AS order_id, "
    "raw_quantity AS quantity, raw_discount AS discount, raw_revenue AS revenue "
    "FROM ol_once WHERE reason IS NOT NULL"
)

_DUCK_INT = "'" + INTEGER_PATTERN + "'"
_DUCK_DEC = "'" + DECIMAL_PATTERN + "'"

MEMBERS_CTE = (
    "WITH mp_clean AS (SELECT member_id, coalesce(city, '') AS city, coalesce(channel, '') AS channel, "
    + ", ".join(f"{_duck_clean(c)} AS {c}_t" for c in INTEGER_FIELDS + DECIMAL_FIELDS)
    + " FROM member_profiles), mp_parsed AS (SELECT member_id, city, channel, "
    + ", ".join(
        f"CASE WHEN regexp_matches({c}_t, {_DUCK_INT}) THEN try_cast({c}_t AS INTEGER) END AS {c}"
        for c in INTEGER_FIELDS
    )
    + ", "
    + ", ".join(
        f"CASE WHEN regexp_matches({c}_t, {_DUCK_DEC}) AND isfinite(try_cast({c}_t AS DOUBLE)) "
        f"THEN try_cast({c}_t AS DOUBLE) END AS {c}"
        for c in DECIMAL_FIELDS
    )
    + " FROM mp_clean), mp_once AS (SELECT *, "
    + " AND ".join(f"{c} IS NOT NULL" for c in INTEGER_FIELDS + DECIMAL_FIELDS)
    + " AS ok FROM mp_parsed QUALIFY row_number() OVER (PARTITION BY member_id) = 1), "
    "members AS (SELECT " + ", ".join(MEMBER_COLUMNS) + " FROM mp_once WHERE ok)"
)

MEMBERS_SQL = MEMBERS_CTE + " SELECT * FROM members"

MEMBER_COUNTS_SQL = (
    MEMBERS_CTE
    + " SELECT s.status, coalesce(c.members, 0)::BIGINT AS members FROM "
    "(VALUES ('loaded', true), ('dropped', false)) s(status, ok) "
    "LEFT JOIN (SELECT ok, count(*) AS members FROM mp_once GROUP BY ok) c ON s.ok = c.ok"
)
