"""Welch two-sample t-tests on store-day cups.

Each store-day row is routed to the sides it belongs to (holiday or not,
deep or shallow discount, sunny or thunderstorm) and one aggregate computes
count, mean and sample variance per (test, side). The test statistics,
Welch-Satterthwaite degrees of freedom and p-values are Column expressions on
the three result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlens.functions.stats import duckdb_t_two_sided_p, t_two_sided_p
from brewlens.operators.tiers import STORE_DAYS_CTE

Z_95 = 1.96


def _side(test: str, side: str, cond: F.Column) -> F.Column:
    return F.when(cond, F.struct(F.lit(test).alias("test"), F.lit(side).alias("side")))


def welch_from_moments(m: DataFrame) -> DataFrame:
    """Test rows from (test, n_a, n_b, mean_a, mean_b, var_a, var_b)."""
    va_n = F.col("var_a") / F.col("n_a")
    vb_n = F.col("var_b") / F.col("n_b")
    se = F.sqrt(va_n + vb_n)
    pos = se > 0
    t = F.when(pos, (F.col("mean_a") - F.col("mean_b")) / se)
    df = F.when(
        pos,
        (va_n + vb_n) ** 2
        / (va_n ** 2 / (F.col("n_a") - 1) + vb_n ** 2 / (F.col("n_b") - 1)),
    )
    out = m.select(
        "test", "n_a", "n_b", "mean_a", "mean_b",
        (F.col("mean_a") - F.col("mean_b")).alias("diff"),
        se.alias("se"), t.alias("t"), df.alias("df"),
    )
    out = out.withColumn("p", t_two_sided_p(F.col("t"), F.col("df")))
    return out.select(
        "test", "n_a", "n_b", "mean_a", "mean_b", "diff", "t", "df", "p",
        (F.col("diff") - Z_95 * F.col("se")).alias("ci_low"),
        (F.col("diff") + Z_95 * F.col("se")).alias("ci_high"),
        F.coalesce(F.col("p") < 0.05, F.lit(False)).alias("significant"),
    )


def welch_tests(store_day_rows: DataFrame) -> DataFrame:
    """holiday (Y vs N), discount (>= 0.1 vs < 0.1), weather (sunny vs thunderstorm)."""
    sides = F.array(
        _side("holiday", "a", F.col("is_holiday") == "Y"),
        _side("holiday", "b", F.col("is_holiday") == "N"),
        _side("discount", "a", F.col("disc") >= 0.1),
        _side("discount", "b", F.col("disc") < 0.1),
        _side("weather", "a", F.col("weather") == "sunny"),
        _side("weather", "b", F.col("weather") == "thunderstorm"),
    )
    routed = store_day_rows.select(
        F.col("qty").cast("double").alias("x"),
        F.explode(F.filter(sides, lambda s: s.isNotNull())).alias("s"),
    )
    m = routed.groupBy("s.test").agg(
        F.count(F.when(F.col("s.side") == "a", 1)).alias("n_a"),
        F.count(F.when(F.col("s.side") == "b", 1)).alias("n_b"),
        F.avg(F.when(F.col("s.side") == "a", F.col("x"))).alias("mean_a"),
        F.avg(F.when(F.col("s.side") == "b", F.col("x"))).alias("mean_b"),
        F.var_samp(F.when(F.col("s.side") == "a", F.col("x"))).alias("var_a"),
        F.var_samp(F.when(F.col("s.side") == "b", F.col("x"))).alias("var_b"),
    ).where((F.col("n_a") >= 2) & (F.col("n_b") >= 2))
    return welch_from_moments(m)


# ---------------------------------------------------------------- DuckDB statements of the results

WELCH_TESTS_SQL = STORE_DAYS_CTE + (
    ", r AS (SELECT 'holiday' AS test, CASE is_holiday WHEN 'Y' THEN 'a' WHEN 'N' THEN 'b' END AS side, qty FROM sd "
    "UNION ALL SELECT 'discount', CASE WHEN disc >= 0.1 THEN 'a' WHEN disc < 0.1 THEN 'b' END, qty FROM sd "
    "UNION ALL SELECT 'weather', CASE weather WHEN 'sunny' THEN 'a' WHEN 'thunderstorm' THEN 'b' END, qty FROM sd), "
    "m AS (SELECT test, count(*) FILTER (WHERE side = 'a')::BIGINT AS n_a, count(*) FILTER (WHERE side = 'b')::BIGINT AS n_b, "
    "avg(qty) FILTER (WHERE side = 'a') AS mean_a, avg(qty) FILTER (WHERE side = 'b') AS mean_b, "
    "var_samp(qty) FILTER (WHERE side = 'a') AS var_a, var_samp(qty) FILTER (WHERE side = 'b') AS var_b "
    "FROM r WHERE side IS NOT NULL GROUP BY test), "
    "s AS (SELECT *, sqrt(var_a / n_a + var_b / n_b) AS se FROM m WHERE n_a >= 2 AND n_b >= 2), "
    "t AS (SELECT *, mean_a - mean_b AS diff, CASE WHEN se > 0 THEN (mean_a - mean_b) / se END AS t, "
    "CASE WHEN se > 0 THEN pow(var_a / n_a + var_b / n_b, 2) / (pow(var_a / n_a, 2) / (n_a - 1) "
    "+ pow(var_b / n_b, 2) / (n_b - 1)) END AS df FROM s), "
    "p AS (SELECT *, " + duckdb_t_two_sided_p("t", "df") + " AS p FROM t) "
    "SELECT test, n_a, n_b, mean_a, mean_b, diff, t, df, p, diff - 1.96 * se AS ci_low, diff + 1.96 * se AS ci_high, "
    "coalesce(p < 0.05, false) AS significant FROM p"
)
