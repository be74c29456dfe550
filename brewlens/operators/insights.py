"""Automatic findings for the dashboard's findings panel.

Each rule is a small aggregate over the filtered sales rows or the store-day
rows, reduced to at most one row. Rules that need several numbers from the
same grain compute them in one aggregate (conditional averages, ``min_by`` /
``max_by`` for best and worst); the few rules that combine two single-row
aggregates join them on a constant key.
``insights_report`` gathers every rule into one long table for one filter
setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlens.operators import basket, tiers
from brewlens.operators.tiers import STORE_DAYS_CTE
from brewlens.sources.ingest import SALES_CTE


def region(sales: DataFrame) -> DataFrame:
    """Best and worst city by revenue and their revenue ratio (>= 2 cities)."""
    c = sales.groupBy("city").agg(F.sum("revenue").alias("rev"))
    order = F.struct(-F.col("rev"), F.col("city"))
    r = c.groupBy().agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct("city", "rev"), order).alias("top"),
        F.max_by(F.struct("city", "rev"), order).alias("bottom"),
    ).where(F.col("n") >= 2)
    return r.select(
        F.col("top.city").alias("top_city"), F.col("top.rev").alias("top_revenue"),
        F.col("bottom.city").alias("bottom_city"), F.col("bottom.rev").alias("bottom_revenue"),
        F.when(F.col("bottom.rev") != 0, F.col("top.rev") / F.col("bottom.rev"))
        .otherwise(F.lit(0.0)).alias("ratio"),
    )


def _product_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product").agg(
        F.sum("revenue").alias("rev"), F.sum("quantity").cast("bigint").alias("qty")
    )


def hero_product(sales: DataFrame) -> DataFrame:
    """Top-revenue product (ties by name) and its share of all revenue."""
    p = _product_totals(sales)
    h = p.groupBy().agg(
        F.min_by(F.struct("product", "rev", "qty"), F.struct(-F.col("rev"), F.col("product"))).alias("h"),
        F.sum("rev").alias("total"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") > 0)
    return h.select(
        F.col("h.product").alias("product"), F.col("h.rev").alias("revenue"), F.col("h.qty").alias("qty"),
        F.when(F.col("total") != 0, F.col("h.rev") * 100.0 / F.col("total")).otherwise(F.lit(0.0))
        .alias("share_pct"),
    )


def season(sales: DataFrame) -> DataFrame:
    """Peak and low season by cups (>= 2 season values)."""
    s = sales.groupBy("season").agg(F.sum("quantity").cast("bigint").alias("qty"))
    r = s.groupBy().agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct("season", "qty"), F.struct(-F.col("qty"), F.col("season"))).alias("hi"),
        F.min_by(F.struct("season", "qty"), F.struct(F.col("qty"), F.col("season"))).alias("lo"),
    ).where(F.col("n") >= 2)
    return r.select(
        F.col("hi.season").alias("hi_season"), F.col("hi.qty").alias("hi_qty"),
        F.col("lo.season").alias("lo_season"), F.col("lo.qty").alias("lo_qty"),
    )


def discount_lift(store_day_rows: DataFrame) -> DataFrame:
    """Cup lift on discounted store-days and the shallowest vs deepest tier."""
    sd = store_day_rows.withColumn("tier", F.round("disc", 2))
    by_tier = sd.where(F.col("tier") > 0).groupBy("tier").agg(F.avg("qty").alias("q"))
    tiers_row = by_tier.groupBy().agg(
        F.min_by(F.struct("tier", "q"), "tier").alias("shallow"),
        F.max_by(F.struct("tier", "q"), "tier").alias("deep"),
        F.count(F.lit(1)).alias("nt"),
        F.lit(0).alias("_k"),
    )
    means = sd.groupBy().agg(
        F.avg(F.when(F.col("disc") > 0, F.col("qty"))).alias("mean_disc"),
        F.avg(F.when(F.col("disc") == 0, F.col("qty"))).alias("mean_nodisc"),
        F.lit(0).alias("_k"),
    )
    r = means.join(tiers_row, "_k").where(
        F.col("mean_disc").isNotNull() & F.col("mean_nodisc").isNotNull() & (F.col("nt") > 0)
    )
    return r.select(
        "mean_disc", "mean_nodisc",
        F.when(F.col("mean_nodisc") != 0, (F.col("mean_disc") / F.col("mean_nodisc") - 1) * 100)
        .alias("lift_pct"),
        F.round(F.col("shallow.tier") * 100).cast("int").alias("shallow_pct"),
        F.col("shallow.q").alias("shallow_qty"),
        F.round(F.col("deep.tier") * 100).cast("int").alias("deep_pct"),
        F.col("deep.q").alias("deep_qty"),
    )


def weather(store_day_rows: DataFrame) -> DataFrame:
    """Best and worst weather by mean store-day cups (>= 2 values)."""
    w = store_day_rows.groupBy("weather").agg(F.avg("qty").alias("q"))
    order = F.struct(-F.col("q"), F.col("weather"))
    r = w.groupBy().agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct("weather", "q"), order).alias("best"),
        F.max_by(F.struct("weather", "q"), order).alias("worst"),
    ).where(F.col("n") >= 2)
    return r.select(
        F.col("best.weather").alias("best_weather"), F.col("best.q").alias("best_qty"),
        F.col("worst.weather").alias("worst_weather"), F.col("worst.q").alias("worst_qty"),
    )


def holiday(store_day_rows: DataFrame) -> DataFrame:
    """Mean store-day cups on holidays ('Y') vs working days ('N')."""
    r = store_day_rows.groupBy().agg(
        F.avg(F.when(F.col("is_holiday") == "Y", F.col("qty"))).alias("holiday_qty"),
        F.avg(F.when(F.col("is_holiday") == "N", F.col("qty"))).alias("workday_qty"),
    ).where(F.col("holiday_qty").isNotNull() & F.col("workday_qty").isNotNull())
    return r.select(
        "holiday_qty", "workday_qty",
        F.when(F.col("workday_qty") != 0, (F.col("holiday_qty") / F.col("workday_qty") - 1) * 100)
        .alias("lift_pct"),
    )


def member_correlation(store_day_rows: DataFrame) -> DataFrame:
    """Pearson r of member share and store-day cups (>= 3 rows)."""
    r = store_day_rows.groupBy().agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("member", F.col("qty").cast("double")).alias("c"),
        F.var_pop("member").alias("vm"),
        F.var_pop(F.col("qty").cast("double")).alias("vq"),
    ).where(F.col("n") >= 3)
    rr = F.when((F.col("vm") > 0) & (F.col("vq") > 0), F.col("c")).otherwise(F.lit(0.0))
    return r.select(
        "n", rr.alias("r"), F.when(rr >= 0, "positive").otherwise("negative").alias("direction")
    )


def growth_gap(sales: DataFrame) -> DataFrame:
    """Hero product's strongest and weakest city by cups."""
    cp = sales.groupBy("city", "product").agg(
        F.sum("revenue").alias("rev"), F.sum("quantity").cast("bigint").alias("qty")
    )
    prod_rev = cp.groupBy("product").agg(F.sum("rev").alias("prev"))
    hero = prod_rev.groupBy().agg(
        F.min_by("product", F.struct(-F.col("prev"), F.col("product"))).alias("hero"),
        F.lit(0).alias("_k"),
    )
    n_cities = cp.select("city").distinct().agg(F.count(F.lit(1)).alias("nc"), F.lit(0).alias("_k"))
    hero_cities = (
        cp.withColumn("_k", F.lit(0))
        .join(hero, "_k")
        .where(F.col("product") == F.col("hero"))
        .groupBy("_k", "hero")
        .agg(
            F.count(F.lit(1)).alias("nh"),
            F.min_by(F.struct("city", "qty"), F.struct(-F.col("qty"), F.col("city"))).alias("strong"),
            F.min_by(F.struct("city", "qty"), F.struct(F.col("qty"), F.col("city"))).alias("weak"),
        )
    )
    r = hero_cities.join(n_cities, "_k").where((F.col("nc") >= 2) & (F.col("nh") >= 2))
    return r.select(
        F.col("hero").alias("product"),
        F.col("strong.city").alias("strong_city"), F.col("strong.qty").alias("strong_qty"),
        F.col("weak.city").alias("weak_city"), F.col("weak.qty").alias("weak_qty"),
    )


def discount_slope(store_day_rows: DataFrame) -> DataFrame:
    """Unweighted least-squares slope of tier mean cups on discount tier."""
    t = store_day_rows.groupBy(F.round("disc", 2).alias("tier")).agg(F.avg("qty").alias("m"))
    r = t.groupBy().agg(
        F.count(F.lit(1)).alias("tiers"),
        F.regr_slope("m", "tier").alias("slope"),
        F.avg("m").alias("mean_qty"),
    ).where(F.col("tiers") >= 2)
    return r.select(
        "tiers", "slope", "mean_qty",
        F.when(F.col("mean_qty") != 0, F.col("slope") * 0.1 / F.col("mean_qty") * 100).alias("pct"),
    )


def tier_means(store_day_rows: DataFrame) -> DataFrame:
    return tiers.tier_means(store_day_rows)


def best_pair(sales: DataFrame) -> DataFrame:
    return basket.best_pair(sales)


def insights_report(sales: DataFrame, store_day_rows: DataFrame) -> DataFrame:
    """Every finding for one filter setting: (insight, title, detail).

    ``detail`` holds the finding's numbers as JSON; rules without enough data
    contribute no row.
    """
    findings = [
        ("region", "Revenue gap between cities", region(sales)),
        ("hero_product", "Hero product share of revenue", hero_product(sales)),
        ("season", "Peak and low season", season(sales)),
        ("discount_lift", "Cup lift on discounted store-days", discount_lift(store_day_rows)),
        ("weather", "Best and worst weather", weather(store_day_rows)),
        ("holiday", "Holiday cup lift", holiday(store_day_rows)),
        ("member_correlation", "Member share and store-day cups", member_correlation(store_day_rows)),
        ("growth_gap", "Hero product growth room by city", growth_gap(sales)),
        ("discount_slope", "Cups per ten points of discount", discount_slope(store_day_rows)),
        ("tier_means", "Store-day cups by member tier", tier_means(store_day_rows)),
        ("best_pair", "Best bundle pair", best_pair(sales)),
    ]
    out = None
    for key, title, df in findings:
        part = df.select(
            F.lit(key).alias("insight"), F.lit(title).alias("title"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("detail"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- DuckDB statements of the results

INSIGHT_REGION_SQL = SALES_CTE + (
    ", c AS (SELECT city, sum(revenue) AS rev FROM sales GROUP BY city), "
    "o AS (SELECT *, row_number() OVER (ORDER BY rev DESC, city) AS a, "
    "row_number() OVER (ORDER BY rev, city DESC) AS z, count(*) OVER () AS n FROM c) "
    "SELECT t.city AS top_city, t.rev AS top_revenue, b.city AS bottom_city, b.rev AS bottom_revenue, "
    "CASE WHEN b.rev <> 0 THEN t.rev / b.rev ELSE 0 END AS ratio FROM o t JOIN o b ON t.a = 1 AND b.z = 1 WHERE t.n >= 2"
)

INSIGHT_HERO_PRODUCT_SQL = SALES_CTE + (
    ", p AS (SELECT product, sum(revenue) AS rev, sum(quantity)::BIGINT AS qty FROM sales GROUP BY product), "
    "o AS (SELECT *, row_number() OVER (ORDER BY rev DESC, product) AS a, sum(rev) OVER () AS tot FROM p) "
    "SELECT product, rev AS revenue, qty, CASE WHEN tot <> 0 THEN rev * 100.0 / tot ELSE 0 END AS share_pct "
    "FROM o WHERE a = 1"
)

INSIGHT_SEASON_SQL = SALES_CTE + (
    ", s AS (SELECT season, sum(quantity)::BIGINT AS qty FROM sales GROUP BY season), "
    "o AS (SELECT *, row_number() OVER (ORDER BY qty DESC, season) AS h, "
    "row_number() OVER (ORDER BY qty, season) AS l, count(*) OVER () AS n FROM s) "
    "SELECT h.season AS hi_season, h.qty AS hi_qty, l.season AS lo_season, l.qty AS lo_qty "
    "FROM o h JOIN o l ON h.h = 1 AND l.l = 1 WHERE h.n >= 2"
)

INSIGHT_DISCOUNT_LIFT_SQL = STORE_DAYS_CTE + (
    ", m AS (SELECT avg(qty) FILTER (WHERE disc > 0) AS mean_disc, avg(qty) FILTER (WHERE disc = 0) AS mean_nodisc FROM sd), "
    "t AS (SELECT round(disc, 2) AS tier, avg(qty) AS q FROM sd WHERE round(disc, 2) > 0 GROUP BY 1), "
    "e AS (SELECT arg_min(tier, tier) AS st, arg_min(q, tier) AS sq, arg_max(tier, tier) AS dt, arg_max(q, tier) AS dq, "
    "count(*) AS nt FROM t) "
    "SELECT mean_disc, mean_nodisc, CASE WHEN mean_nodisc <> 0 THEN (mean_disc / mean_nodisc - 1) * 100 END AS lift_pct, "
    "round(st * 100)::INTEGER AS shallow_pct, sq AS shallow_qty, round(dt * 100)::INTEGER AS deep_pct, dq AS deep_qty "
    "FROM m, e WHERE mean_disc IS NOT NULL AND mean_nodisc IS NOT NULL AND nt > 0"
)

INSIGHT_WEATHER_SQL = STORE_DAYS_CTE + (
    ", w AS (SELECT weather, avg(qty) AS q FROM sd GROUP BY weather), "
    "o AS (SELECT *, row_number() OVER (ORDER BY q DESC, weather) AS a, "
    "row_number() OVER (ORDER BY q, weather DESC) AS z, count(*) OVER () AS n FROM w) "
    "SELECT b.weather AS best_weather, b.q AS best_qty, w.weather AS worst_weather, w.q AS worst_qty "
    "FROM o b JOIN o w ON b.a = 1 AND w.z = 1 WHERE b.n >= 2"
)

INSIGHT_HOLIDAY_SQL = STORE_DAYS_CTE + (
    ", m AS (SELECT avg(qty) FILTER (WHERE is_holiday = 'Y') AS holiday_qty, "
    "avg(qty) FILTER (WHERE is_holiday = 'N') AS workday_qty FROM sd) "
    "SELECT holiday_qty, workday_qty, CASE WHEN workday_qty <> 0 THEN (holiday_qty / workday_qty - 1) * 100 END AS lift_pct "
    "FROM m WHERE holiday_qty IS NOT NULL AND workday_qty IS NOT NULL"
)

INSIGHT_MEMBER_CORRELATION_SQL = STORE_DAYS_CTE + (
    ", m AS (SELECT count(*)::BIGINT AS n, corr(member, qty) AS c, var_pop(member) AS vm, var_pop(qty) AS vq FROM sd) "
    "SELECT n, CASE WHEN vm > 0 AND vq > 0 THEN c ELSE 0 END AS r, "
    "CASE WHEN (CASE WHEN vm > 0 AND vq > 0 THEN c ELSE 0 END) >= 0 THEN 'positive' ELSE 'negative' END AS direction "
    "FROM m WHERE n >= 3"
)

INSIGHT_GROWTH_GAP_SQL = SALES_CTE + (
    ", p AS (SELECT product, sum(revenue) AS rev FROM sales GROUP BY product), "
    "h AS (SELECT product FROM p ORDER BY rev DESC, product LIMIT 1), "
    "c AS (SELECT city, sum(quantity)::BIGINT AS qty FROM sales WHERE product = (SELECT product FROM h) GROUP BY city), "
    "o AS (SELECT *, row_number() OVER (ORDER BY qty DESC, city) AS s, row_number() OVER (ORDER BY qty, city) AS w, "
    "count(*) OVER () AS n FROM c) "
    "SELECT (SELECT product FROM h) AS product, s.city AS strong_city, s.qty AS strong_qty, w.city AS weak_city, "
    "w.qty AS weak_qty FROM o s JOIN o w ON s.s = 1 AND w.w = 1 "
    "WHERE s.n >= 2 AND (SELECT count(DISTINCT city) FROM sales) >= 2"
)

INSIGHT_DISCOUNT_SLOPE_SQL = STORE_DAYS_CTE + (
    ", t AS (SELECT round(disc, 2) AS tier, avg(qty) AS m FROM sd GROUP BY 1), "
    "r AS (SELECT count(*)::BIGINT AS tiers, regr_slope(m, tier) AS slope, avg(m) AS mean_qty FROM t) "
    "SELECT tiers, slope, mean_qty, CASE WHEN mean_qty <> 0 THEN slope * 0.1 / mean_qty * 100 END AS pct "
    "FROM r WHERE tiers >= 2"
)
