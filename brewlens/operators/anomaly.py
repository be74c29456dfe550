"""Unusual days of total cups, with a likely cause.

The daily series is one aggregate over the sales rows (one row per date, or
per city and date); the likely-cause row of each date, the line with the
smallest line_no, is picked with ``min_by`` from rows that are already
grouped, so no per-date lookup or join is needed. Statistics and flags are windows over the
daily rows, whose number the time span bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlens.sources.ingest import SALES_CTE

Z_THRESHOLD = 3.0
DOD_THRESHOLD = 30.0
MIN_DAYS = 7
TOP_DAYS = 15
# Weather values counted as bad weather when explaining a flagged day.
BAD_WEATHER = ["light rain", "thunderstorm", "overcast"]


def daily_series(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(by..., date, qty, mean, std, z, dod, n_days, first) per date present."""
    keys = list(by or [])
    causes = sales.groupBy(*keys, "date", "is_holiday", "campaign", "weather").agg(
        F.sum("quantity").alias("q"), F.min("line_no").alias("line_no")
    )
    daily = causes.groupBy(*keys, "date").agg(
        F.sum("q").cast("bigint").alias("qty"),
        F.min_by(F.struct("is_holiday", "campaign", "weather"), "line_no").alias("first"),
    )
    whole = Window.partitionBy(*keys)
    ordered = whole.orderBy("date")
    mean = F.avg("qty").over(whole)
    std = F.stddev_pop("qty").over(whole)
    prev = F.lag("qty").over(ordered)
    out = daily.select(
        *keys, "date", "qty", "first",
        mean.alias("mean"), std.alias("std"),
        F.count(F.lit(1)).over(whole).alias("n_days"),
        F.try_divide((F.col("qty") - prev) * 100.0, F.when(prev != 0, prev)).alias("dod"),
    )
    return out.withColumn(
        "z", F.when(F.col("std") != 0, (F.col("qty") - F.col("mean")) / F.col("std")).otherwise(F.lit(0.0))
    )


def anomaly_days(sales: DataFrame, by: list[str] | None = None, top: int = TOP_DAYS) -> DataFrame:
    """Flagged dates (|z| >= 3 or |dod| >= 30), cause and detail, top 15 by |z|."""
    keys = list(by or [])
    s = daily_series(sales, keys).where(F.col("n_days") >= MIN_DAYS)
    flagged = s.where((F.abs("z") >= Z_THRESHOLD) | (F.abs("dod") >= DOD_THRESHOLD))
    f = F.col("first")
    cause = (
        F.when(f["is_holiday"] == "Y", "holiday")
        .when(f["campaign"] != "", "campaign")
        .when(f["weather"].isin(BAD_WEATHER), "bad_weather")
        .otherwise("unexplained")
    )
    detail = (
        F.when(f["is_holiday"] == "Y", F.lit(None).cast("string"))
        .when(f["campaign"] != "", f["campaign"])
        .when(f["weather"].isin(BAD_WEATHER), f["weather"])
    )
    w = Window.partitionBy(*keys).orderBy(F.desc(F.round(F.abs("z"), 2)), "date")
    ranked = flagged.select(
        *keys, "date", "qty", "z", "dod", cause.alias("cause"), detail.alias("detail"),
        F.row_number().over(w).alias("rank"),
    )
    return ranked.where(F.col("rank") <= top)


def anomaly_stats(sales: DataFrame) -> DataFrame:
    """Mean, population std, thresholds and number of days of the series."""
    daily = sales.groupBy("date").agg(F.sum("quantity").alias("qty"))
    return daily.agg(
        F.avg("qty").alias("mean"),
        F.stddev_pop("qty").alias("std"),
        F.lit(Z_THRESHOLD).alias("threshold_z"),
        F.lit(DOD_THRESHOLD).alias("threshold_dod"),
        F.count(F.lit(1)).alias("total_days"),
    ).where(F.col("total_days") >= MIN_DAYS)


# ---------------------------------------------------------------- DuckDB statements of the results

def _anomaly_sql(keys: str) -> str:
    k = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}" if keys else ""
    return SALES_CTE + (
        f", d AS (SELECT {k}date, sum(quantity)::BIGINT AS qty, arg_min(is_holiday, line_no) AS h, "
        f"arg_min(campaign, line_no) AS c, arg_min(weather, line_no) AS wx FROM sales GROUP BY ALL), "
        f"s AS (SELECT *, avg(qty) OVER ({part}) AS mean, stddev_pop(qty) OVER ({part}) AS std, "
        f"count(*) OVER ({part}) AS n, lag(qty) OVER ({part} ORDER BY date) AS pq FROM d), "
        f"z AS (SELECT *, CASE WHEN std <> 0 THEN (qty - mean) / std ELSE 0 END AS z, "
        f"(qty - pq) * 100.0 / nullif(pq, 0) AS dod FROM s WHERE n >= 7), "
        f"f AS (SELECT {k}date, qty, z, dod, CASE WHEN h = 'Y' THEN 'holiday' WHEN c <> '' THEN 'campaign' "
        f"WHEN wx IN ('light rain', 'thunderstorm', 'overcast') THEN 'bad_weather' ELSE 'unexplained' END AS cause, "
        f"CASE WHEN h = 'Y' THEN NULL WHEN c <> '' THEN c WHEN wx IN ('light rain', 'thunderstorm', 'overcast') "
        f"THEN wx END AS detail, row_number() OVER ({part} ORDER BY round(abs(z), 2) DESC, date)::INTEGER AS rank "
        f"FROM z WHERE abs(z) >= 3 OR abs(dod) >= 30) "
        f"SELECT * FROM f WHERE rank <= 15"
    )


ANOMALY_DAYS_SQL = _anomaly_sql("")
ANOMALY_BY_CITY_SQL = _anomaly_sql("city")

ANOMALY_STATS_SQL = SALES_CTE + (
    ", d AS (SELECT date, sum(quantity) AS qty FROM sales GROUP BY date) "
    "SELECT avg(qty) AS mean, stddev_pop(qty) AS std, 3.0 AS threshold_z, 30.0 AS threshold_dod, "
    "count(*)::BIGINT AS total_days FROM d HAVING count(*) >= 7"
)
