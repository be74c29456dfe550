"""Member-share quartile tiers of store-days and city-days.

Cut points are the values at 0-based positions floor(0.25 n), floor(0.5 n)
and floor(0.75 n) of the ascending member shares. They are found exactly with
a distributed running count over the distinct values (see
``brewlens.functions.ordering``); only the three cut values reach the driver,
where they become literals of the bucketing expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlens.functions.ordering import values_at_positions
from brewlens.operators.store_days import STOREDAY_WEIGHTED_CTE
from brewlens.sources.ingest import SALES_CTE

TIER_NAMES = ["low", "mid_low", "mid_high", "high"]
QUARTILES = [0.25, 0.5, 0.75]


def quartile_cuts(units: DataFrame, col: str) -> tuple[list[float], int]:
    """Exact cuts c1..c3 of ``col`` over the non-null rows, and the row count."""
    found, n = values_at_positions(
        units.where(F.col(col).isNotNull()).select(col), col,
        lambda n: [int(p * n) for p in QUARTILES],
    )
    if n == 0:
        return [], 0
    by_pos = {r["pos"]: r["value"] for r in found.collect()}
    return [by_pos[int(p * n)] for p in QUARTILES], n


def _tier_table(spark) -> DataFrame:
    return spark.createDataFrame(
        [(i, TIER_NAMES[i]) for i in range(4)], "tier int, name string"
    )


def store_day_members(sales: DataFrame) -> DataFrame:
    """Units (store_id, date): m = mean member share, qty = cups."""
    return sales.groupBy("store_id", "date").agg(
        F.avg("member_pct").alias("m"), F.sum("quantity").cast("bigint").alias("qty")
    )


def member_tier(sales: DataFrame) -> DataFrame:
    """Store-day cups per member-share tier; only non-empty tiers, n >= 4."""
    spark = sales.sparkSession
    # store-day units are read twice (cuts, then tiers): written once
    units = store_day_members(sales).checkpoint(eager=True)
    cuts, n = quartile_cuts(units, "m")
    if n < 4:
        return spark.createDataFrame([], "tier int, name string, avg_qty double, units bigint")
    c1, c2, c3 = cuts
    m = F.col("m")
    tier = (
        F.when((m > -1) & (m <= c1), 0)
        .when((m > c1) & (m <= c2), 1)
        .when((m > c2) & (m <= c3), 2)
        .when((m > c3) & (m <= 101), 3)
    )
    agg = (
        units.withColumn("tier", tier).where(F.col("tier").isNotNull())
        .groupBy("tier").agg(F.avg("qty").alias("avg_qty"), F.count(F.lit(1)).alias("units"))
    )
    return F.broadcast(_tier_table(spark)).join(agg, "tier").select("tier", "name", "avg_qty", "units")


def _four_tiers(units: DataFrame, tier: F.Column, qty: str, mean_name: str) -> DataFrame:
    """Always four rows (tier 0..3): mean cups (0 when empty) and unit count."""
    spark = units.sparkSession
    agg = units.withColumn("tier", tier).groupBy("tier").agg(
        F.avg(qty).alias("_mean"), F.count(F.lit(1)).alias("units")
    )
    return (
        F.broadcast(_tier_table(spark).select("tier"))
        .join(agg, "tier", "left")
        .select(
            "tier",
            F.coalesce("_mean", F.lit(0.0)).alias(mean_name),
            F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        )
    )


def member_tier_strict(weighted: DataFrame) -> DataFrame:
    """City-day tiers: number of cuts strictly below the weighted member share."""
    spark = weighted.sparkSession
    units = weighted.where(F.col("member_w").isNotNull()).checkpoint(eager=True)
    cuts, n = quartile_cuts(units, "member_w")
    if n == 0:
        return spark.createDataFrame([], "tier int, mean_qty double, units bigint")
    m = F.col("member_w")
    tier = sum((m > F.lit(c)).cast("int") for c in cuts)
    return _four_tiers(units, tier, "qty", "mean_qty")


def tier_means(store_day_rows: DataFrame) -> DataFrame:
    """Store-day cups per member quartile tier, last tier unbounded; n >= 4."""
    spark = store_day_rows.sparkSession
    if not store_day_rows.is_cached:
        # read twice (cuts, then tiers): written once unless the caller caches it
        store_day_rows = store_day_rows.checkpoint(eager=True)
    cuts, n = quartile_cuts(store_day_rows, "member")
    if n < 4:
        return spark.createDataFrame([], "tier int, avg_qty double, units bigint")
    c1, c2, c3 = cuts
    m = F.col("member")
    tier = F.when(m <= c1, 0).when(m <= c2, 1).when(m <= c3, 2).otherwise(3)
    return _four_tiers(store_day_rows.where(m.isNotNull()), tier, "qty", "avg_qty")


def approx_member_tier_cuts(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate store-day member-share quartiles from a mergeable sketch.

    Rank error is about n / accuracy; the sketches merge map-side, so the cost
    stays one pass however many store-days there are.
    """
    units = store_day_members(sales)
    cuts = units.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("m", QUARTILES, accuracy).alias("c"),
    )
    return cuts.where(F.col("n") >= 4).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in QUARTILES]).alias("p"), F.col("c").alias("cut")))
        .alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.cut").cast("double").alias("cut"))


# ---------------------------------------------------------------- DuckDB statements of the results

def _cuts_sql(units: str, col: str) -> str:
    return (
        f"cuts AS (SELECT count(*) AS n, list_sort(list({col}))[floor(0.25 * count(*))::BIGINT + 1] AS c1, "
        f"list_sort(list({col}))[floor(0.5 * count(*))::BIGINT + 1] AS c2, "
        f"list_sort(list({col}))[floor(0.75 * count(*))::BIGINT + 1] AS c3 FROM {units} WHERE {col} IS NOT NULL)"
    )


MEMBER_TIER_SQL = SALES_CTE + (
    ", u AS (SELECT store_id, date, avg(member_pct) AS m, sum(quantity) AS qty FROM sales GROUP BY ALL), "
    + _cuts_sql("u", "m") + ", "
    "t AS (SELECT CASE WHEN m > -1 AND m <= c1 THEN 0 WHEN m > c1 AND m <= c2 THEN 1 "
    "WHEN m > c2 AND m <= c3 THEN 2 WHEN m > c3 AND m <= 101 THEN 3 END AS tier, qty FROM u, cuts WHERE n >= 4) "
    "SELECT tier::INTEGER AS tier, ['low', 'mid_low', 'mid_high', 'high'][tier + 1] AS name, "
    "avg(qty) AS avg_qty, count(*)::BIGINT AS units FROM t WHERE tier IS NOT NULL GROUP BY tier"
)

MEMBER_TIER_STRICT_SQL = STOREDAY_WEIGHTED_CTE + (
    ", u AS (SELECT * FROM wd WHERE member_w IS NOT NULL), " + _cuts_sql("u", "member_w") + ", "
    "t AS (SELECT (member_w > c1)::INT + (member_w > c2)::INT + (member_w > c3)::INT AS tier, qty FROM u, cuts), "
    "tiers AS (SELECT range AS tier FROM range(4), cuts WHERE n > 0) "
    "SELECT tiers.tier::INTEGER AS tier, coalesce(avg(t.qty), 0) AS mean_qty, count(t.qty)::BIGINT AS units "
    "FROM tiers LEFT JOIN t ON t.tier = tiers.tier GROUP BY tiers.tier"
)

STORE_DAYS_CTE = SALES_CTE + (
    ", sd AS (SELECT store_id, date, weather, is_holiday, CASE WHEN campaign = '' THEN 'none' ELSE campaign END AS campaign, "
    "max(discount) AS disc, avg(member_pct) AS member, sum(quantity)::BIGINT AS qty, sum(revenue) AS rev "
    "FROM sales GROUP BY ALL)"
)

INSIGHT_TIER_MEANS_SQL = STORE_DAYS_CTE + (
    ", " + _cuts_sql("sd", "member") + ", "
    "t AS (SELECT CASE WHEN member <= c1 THEN 0 WHEN member <= c2 THEN 1 WHEN member <= c3 THEN 2 ELSE 3 END AS tier, "
    "qty FROM sd, cuts WHERE member IS NOT NULL), "
    "tiers AS (SELECT range AS tier FROM range(4), cuts WHERE n >= 4) "
    "SELECT tiers.tier::INTEGER AS tier, coalesce(avg(t.qty), 0) AS avg_qty, count(t.qty)::BIGINT AS units "
    "FROM tiers LEFT JOIN t ON t.tier = tiers.tier GROUP BY tiers.tier"
)
