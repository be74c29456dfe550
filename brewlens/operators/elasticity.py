"""Own-price elasticity from a within-product log-log regression.

Points are (product, store, day) groups with a realised price and cups. The
pooled regression of demeaned ln(qty) on demeaned ln(price) only needs, per
product, the point count and the centred sums of squares and cross products,
which Spark's variance and covariance aggregates compute stably and merge
map-side. Summing them over the products with at least three points gives the
slope, fit and standard error without joining the means back to the points,
so a product holding most of the points never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlens.functions.ordering import with_rank_offsets
from brewlens.functions.stats import duckdb_t_two_sided_p, t_two_sided_p
from brewlens.sources.ingest import SALES_CTE

MIN_POINTS_PER_PRODUCT = 3
MIN_POINTS = 10
SCATTER_POINTS = 200


def price_points(sales: DataFrame) -> DataFrame:
    """(product, store_id, date, price, qty) with positive price and cups."""
    pts = sales.groupBy("product", "store_id", "date").agg(
        F.sum("revenue").alias("rev"), F.sum("quantity").cast("bigint").alias("qty")
    )
    pts = pts.select(
        "product", "store_id", "date",
        F.try_divide(F.col("rev"), F.when(F.col("qty") != 0, F.col("qty").cast("double"))).alias("price"),
        "qty",
    )
    return pts.where((F.col("price") > 0) & (F.col("qty") > 0))


def price_elasticity(sales: DataFrame) -> DataFrame:
    """One row: elasticity, r2, se, t, p, n (no row with fewer than 10 points)."""
    pts = price_points(sales).select(
        "product", F.log("price").alias("x"), F.log(F.col("qty").cast("double")).alias("y")
    )
    per = pts.groupBy("product").agg(
        F.count(F.lit(1)).alias("np"),
        (F.var_pop("x") * F.count(F.lit(1))).alias("sxx"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("syy"),
        (F.covar_pop("x", "y") * F.count(F.lit(1))).alias("sxy"),
    ).where(F.col("np") >= MIN_POINTS_PER_PRODUCT)
    tot = per.groupBy().agg(
        F.sum("np").alias("n"), F.sum("sxx").alias("sxx"),
        F.sum("syy").alias("syy"), F.sum("sxy").alias("sxy"),
    ).where(F.col("n") >= MIN_POINTS)
    b = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))
    out = tot.withColumn("b", b).withColumn(
        "ssres", F.greatest(F.col("syy") - F.col("b") * F.col("sxy"), F.lit(0.0))
    )
    r2 = F.when(F.col("syy") > 0, 1 - F.col("ssres") / F.col("syy")).otherwise(F.lit(0.0))
    se = F.when(
        (F.col("sxx") > 0) & (F.col("n") > 2),
        F.sqrt(F.col("ssres") / (F.col("n") - 2) / F.col("sxx")),
    ).otherwise(F.lit(0.0))
    out = out.withColumn("se", se)
    t = F.when(F.col("se") > 0, F.col("b") / F.col("se")).otherwise(F.lit(0.0))
    out = out.withColumn("t", t)
    return out.select(
        F.col("b").alias("elasticity"), r2.alias("r2"), "se", "t",
        t_two_sided_p(F.col("t"), (F.col("n") - 2).cast("double")).alias("p"),
        F.col("n").cast("bigint").alias("n"),
    )


def elasticity_scatter(sales: DataFrame, target: int = SCATTER_POINTS) -> DataFrame:
    """Every step-th kept point in (product, store_id, date) order, step = m // 200.

    Exact positions come from a distributed running count, so the sample is
    the same as from a full sort without sending all points to one task.
    """
    spark = sales.sparkSession
    pts = price_points(sales)
    counts = pts.groupBy("product").agg(F.count(F.lit(1)).alias("np"))
    kept = pts.join(counts.where(F.col("np") >= MIN_POINTS_PER_PRODUCT), "product", "left_semi")
    ranked, m = with_rank_offsets(kept, ["product", "store_id", "date"], name="position")
    if m < MIN_POINTS:
        return spark.createDataFrame(
            [], "product string, store_id string, date date, position bigint, price double, qty bigint"
        )
    step = max(1, m // target)
    return ranked.where(F.col("position") % step == 0).select(
        "product", "store_id", "date", "position", "price", "qty"
    )


def price_change_effect(sales: DataFrame) -> DataFrame:
    """Cups per product before and from the first change of its list price.

    The list price of a product in a month is its most frequent unit_price
    (ties to the lower price); the change month is the first month whose list
    price differs from that of the product's previous month present. Units
    are the product's (store_id, date) groups; before and after means of their
    cups give the quantity change, and ln(qty ratio) / ln(price ratio) the
    implied elasticity. Products whose list price never changes have no row.
    Every step is an aggregate over bounded keys (product x month x price) or
    a partial aggregate over the product's store-days.
    """
    prices = sales.groupBy("product", "month", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    listed = prices.groupBy("product", "month").agg(
        F.max_by("unit_price", F.struct(F.col("n"), -F.col("unit_price"))).alias("price")
    )
    w = Window.partitionBy("product").orderBy("month")
    steps = listed.withColumn("prev", F.lag("price").over(w)).where(
        F.col("prev").isNotNull() & (F.col("price") != F.col("prev"))
    )
    change = steps.groupBy("product").agg(
        F.min_by(F.struct("month", "prev", "price"), "month").alias("c")
    ).select(
        "product", F.col("c.month").alias("change_month"),
        F.col("c.prev").alias("old_price"), F.col("c.price").alias("new_price"),
    )
    units = sales.groupBy("product", "store_id", "date", "month").agg(F.sum("quantity").alias("q"))
    sides = units.join(change, "product").groupBy(
        "product", "change_month", "old_price", "new_price"
    ).agg(
        F.avg(F.when(F.col("month") < F.col("change_month"), F.col("q"))).alias("qty_before"),
        F.avg(F.when(F.col("month") >= F.col("change_month"), F.col("q"))).alias("qty_after"),
    )
    ratio_ok = (F.col("qty_before") > 0) & (F.col("qty_after") > 0) & (F.col("old_price") > 0) \
        & (F.col("new_price") > 0)
    return sides.select(
        "product", "change_month", "old_price", "new_price",
        ((F.col("new_price") / F.col("old_price") - 1) * 100).alias("price_change_pct"),
        "qty_before", "qty_after",
        ((F.col("qty_after") / F.col("qty_before") - 1) * 100).alias("qty_change_pct"),
        F.when(ratio_ok, F.log(F.col("qty_after") / F.col("qty_before"))
               / F.log(F.col("new_price") / F.col("old_price"))).alias("implied_elasticity"),
    )


# ---------------------------------------------------------------- DuckDB statements of the results

POINTS_CTE = SALES_CTE + (
    ", pt AS (SELECT product, store_id, date, sum(revenue) / nullif(sum(quantity), 0) AS price, "
    "sum(quantity)::BIGINT AS qty FROM sales GROUP BY ALL), "
    "pk AS (SELECT * FROM pt WHERE price > 0 AND qty > 0), "
    "kept AS (SELECT * FROM pk WHERE product IN (SELECT product FROM pk GROUP BY product HAVING count(*) >= 3))"
)

PRICE_ELASTICITY_SQL = POINTS_CTE + (
    ", dm AS (SELECT ln(price) - avg(ln(price)) OVER (PARTITION BY product) AS x, "
    "ln(qty) - avg(ln(qty)) OVER (PARTITION BY product) AS y FROM kept), "
    "s AS (SELECT count(*) AS n, sum(x * x) AS sxx, sum(y * y) AS syy, sum(x * y) AS sxy FROM dm HAVING count(*) >= 10), "
    "b AS (SELECT *, CASE WHEN sxx > 0 THEN sxy / sxx ELSE 0 END AS b FROM s), "
    "r AS (SELECT *, greatest(syy - b * sxy, 0) AS ssres FROM b), "
    "e AS (SELECT *, CASE WHEN sxx > 0 AND n > 2 THEN sqrt(ssres / (n - 2) / sxx) ELSE 0 END AS se FROM r), "
    "t AS (SELECT *, CASE WHEN se > 0 THEN b / se ELSE 0 END AS t FROM e) "
    "SELECT b AS elasticity, CASE WHEN syy > 0 THEN 1 - ssres / syy ELSE 0 END AS r2, se, t, "
    + duckdb_t_two_sided_p("t", "(n - 2)::DOUBLE") + " AS p, n::BIGINT AS n FROM t"
)

ELASTICITY_SCATTER_SQL = POINTS_CTE + (
    ", o AS (SELECT *, (row_number() OVER (ORDER BY product, store_id, date) - 1)::BIGINT AS position, "
    "count(*) OVER () AS m FROM kept) "
    "SELECT product, store_id, date, position, price, qty FROM o "
    "WHERE m >= 10 AND position % greatest(1, m // 200) = 0"
)

PRICE_CHANGE_EFFECT_SQL = SALES_CTE + (
    ", pr AS (SELECT product, month, unit_price, count(*) AS n FROM sales GROUP BY ALL), "
    "li AS (SELECT product, month, arg_max(unit_price, (n, -unit_price)) AS price FROM pr GROUP BY ALL), "
    "st AS (SELECT *, lag(price) OVER (PARTITION BY product ORDER BY month) AS prev FROM li), "
    "ch AS (SELECT product, arg_min(month, month) AS change_month, arg_min(prev, month) AS old_price, "
    "arg_min(price, month) AS new_price FROM st WHERE prev IS NOT NULL AND price <> prev GROUP BY product), "
    "un AS (SELECT product, store_id, date, month, sum(quantity) AS q FROM sales GROUP BY ALL), "
    "sd AS (SELECT ch.product, change_month, old_price, new_price, "
    "avg(q) FILTER (WHERE month < change_month) AS qty_before, "
    "avg(q) FILTER (WHERE month >= change_month) AS qty_after FROM un JOIN ch USING (product) GROUP BY ALL) "
    "SELECT product, change_month, old_price, new_price, (new_price / old_price - 1) * 100 AS price_change_pct, "
    "qty_before, qty_after, (qty_after / qty_before - 1) * 100 AS qty_change_pct, "
    "CASE WHEN qty_before > 0 AND qty_after > 0 AND old_price > 0 AND new_price > 0 "
    "THEN ln(qty_after / qty_before) / ln(new_price / old_price) END AS implied_elasticity FROM sd"
)
