"""Health of the order-line feed: re-deliveries and late arrivals.

The export delivers most lines the night after the sale, some days or
months later, and sometimes delivers a line twice. These reports size the
lateness handling of the feed and monitor re-delivery; each is one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlens.sources.ingest import SALES_CTE

FIRST_REPORT_LAG_DAYS = 1


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """line_no values delivered more than once, with copies and first arrival."""
    return (
        raw.groupBy("line_no")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("batch_ts").alias("first_batch_ts"))
        .where(F.col("copies") > 1)
    )


def lag_days(sales: DataFrame) -> F.Column:
    """Whole days from the sale day to the calendar day of the export batch."""
    return F.datediff(F.to_date("batch_ts"), F.col("date"))


def arrival_lag_profile(sales: DataFrame) -> DataFrame:
    """Lines per (sale month, lag in days)."""
    return (
        sales.groupBy("month", lag_days(sales).alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def late_restatements(sales: DataFrame) -> DataFrame:
    """Per sale day: cups known the day after, final cups, restatement, late lines."""
    late = lag_days(sales) > FIRST_REPORT_LAG_DAYS
    return sales.groupBy("date").agg(
        F.sum(F.when(~late, F.col("quantity")).otherwise(F.lit(0))).cast("bigint").alias("qty_first"),
        F.sum("quantity").cast("bigint").alias("qty_final"),
        F.sum(F.when(late, F.col("quantity")).otherwise(F.lit(0))).cast("bigint").alias("restated"),
        F.count(F.when(late, 1)).alias("late_lines"),
    )


# ---------------------------------------------------------------- DuckDB statements of the results

DUPLICATE_DELIVERIES_SQL = (
    "SELECT line_no, count(*)::BIGINT AS copies, min(batch_ts) AS first_batch_ts "
    "FROM order_lines GROUP BY line_no HAVING count(*) > 1"
)

ARRIVAL_LAG_PROFILE_SQL = SALES_CTE + (
    " SELECT month, (CAST(batch_ts AS DATE) - date)::INTEGER AS lag_days, count(*)::BIGINT AS lines "
    "FROM sales GROUP BY ALL"
)

LATE_RESTATEMENTS_SQL = SALES_CTE + (
    ", l AS (SELECT *, CAST(batch_ts AS DATE) - date AS lag FROM sales) "
    "SELECT date, coalesce(sum(quantity) FILTER (WHERE lag <= 1), 0)::BIGINT AS qty_first, "
    "sum(quantity)::BIGINT AS qty_final, "
    "coalesce(sum(quantity) FILTER (WHERE lag > 1), 0)::BIGINT AS restated, "
    "count(*) FILTER (WHERE lag > 1)::BIGINT AS late_lines FROM l GROUP BY date"
)
