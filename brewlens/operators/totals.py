"""Dashboard totals, rankings and trends over the (filtered) sales rows.

Every function takes a ``sales`` DataFrame (see ``brewlens.sources.ingest``)
that the caller has already filtered. Aggregations are declared once and Spark
plans them as partial (map-side) plus final aggregates, so a store or product
holding a large share of the rows never concentrates raw rows in one task.
Rankings and month-over-month changes run on the aggregated rows, whose number
is bounded by the product, city and month vocabularies, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlens.functions.ordering import with_rank_offsets
from brewlens.session import checkpoint_dir
from brewlens.sources.ingest import MEMBERS_CTE, SALES_CTE

SEASON_ORDER = ["spring", "summer", "autumn", "winter"]
META_DIMS = ["city", "category", "product", "weather", "season", "campaign"]


def _sum_qty() -> F.Column:
    return F.sum("quantity").cast("bigint").alias("qty")


def _sum_rev() -> F.Column:
    return F.sum("revenue").alias("revenue")


def _pct_change(cur: F.Column, prev: F.Column) -> F.Column:
    """(cur - prev) * 100 / prev, null when prev is null or 0."""
    return F.try_divide((cur - prev) * 100.0, F.when(prev != 0, prev))


def summary(sales: DataFrame) -> DataFrame:
    """One row: total cups, revenue, line count, mean member share."""
    return sales.agg(
        F.sum("quantity").cast("bigint").alias("total_qty"),
        F.sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_records"),
        F.avg("member_pct").alias("avg_member"),
    )


def monthly_trend(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Cups and revenue per month present, with month-over-month change.

    The change compares with the closest earlier month present; gaps are
    skipped. ``by`` adds leading grouping columns (e.g. city) so one pass
    serves every value of that dimension.
    """
    keys = list(by or [])
    monthly = sales.groupBy(*keys, "month").agg(_sum_qty(), _sum_rev())
    w = Window.partitionBy(*keys).orderBy("month") if keys else Window.orderBy("month")
    prev = F.lag("qty").over(w)
    return monthly.select(
        *keys, "month", "qty", "revenue",
        F.round(_pct_change(F.col("qty"), prev), 1).alias("mom"),
    )


def product_rank(sales: DataFrame) -> DataFrame:
    """Products by cups sold; category is the smallest of the product's rows."""
    # texts are grouped first, so the pass over all lines aggregates numbers only, by hash
    parts = sales.groupBy("product", "category").agg(_sum_qty(), _sum_rev())
    agg = parts.groupBy("product").agg(
        F.min("category").alias("category"), F.sum("qty").alias("qty"), F.sum("revenue").alias("revenue")
    )
    w = Window.orderBy(F.desc("qty"), "product")
    return agg.select("product", "category", "qty", "revenue",
                      F.row_number().over(w).alias("rank"))


def product_rank_by_metric(sales: DataFrame) -> DataFrame:
    """Product ranking under each switchable measure, 'qty' and 'revenue'."""
    agg = sales.groupBy("product").agg(
        F.sum("quantity").cast("double").alias("qty"), F.sum("revenue").alias("revenue")
    )
    long = agg.select(
        "product",
        F.explode(F.array(
            F.struct(F.lit("qty").alias("metric"), F.col("qty").alias("value")),
            F.struct(F.lit("revenue").alias("metric"), F.col("revenue").alias("value")),
        )).alias("m"),
    ).select("product", "m.metric", "m.value")
    w = Window.partitionBy("metric").orderBy(F.desc("value"), "product")
    return long.withColumn("rank", F.row_number().over(w))


def city_rank(sales: DataFrame) -> DataFrame:
    """Cities by revenue, with cups sold ('' is a city value like any other)."""
    agg = sales.groupBy("city").agg(_sum_qty(), _sum_rev())
    w = Window.orderBy(F.desc("revenue"), "city")
    return agg.withColumn("rank", F.row_number().over(w))


def store_rank(sales: DataFrame) -> DataFrame:
    """Stores by revenue (ties by store_id), with city, cups and trading days.

    Unlike cities and products, the store base grows with the data, so the
    rank comes from the distributed running count instead of a window over
    all stores in one task.
    """
    agg = sales.groupBy("store_id").agg(
        F.min("city").alias("city"), _sum_qty(), _sum_rev(),
        F.count_distinct("date").alias("days"),
    )
    ranked, _ = with_rank_offsets(agg, [F.desc("revenue"), F.col("store_id")], name="pos")
    return ranked.select(
        "store_id", "city", "qty", "revenue", "days", (F.col("pos") + 1).cast("int").alias("rank")
    )


def season_totals(sales: DataFrame) -> DataFrame:
    """Cups and revenue per season value, with display order spring..winter."""
    agg = sales.groupBy("season").agg(_sum_qty(), _sum_rev())
    order = F.array_position(F.array(*[F.lit(s) for s in SEASON_ORDER]), F.col("season"))
    return agg.withColumn("season_order", F.when(order > 0, order.cast("int")))


def category_share(sales: DataFrame) -> DataFrame:
    """Share of cups per category; shares sum to 100."""
    agg = sales.groupBy("category").agg(_sum_qty())
    total = F.sum("qty").over(Window.partitionBy())
    w = Window.orderBy(F.desc("qty"), "category")
    return agg.select(
        "category", "qty",
        F.try_divide(F.col("qty") * 100.0, F.when(total != 0, total)).alias("share_pct"),
        F.row_number().over(w).alias("rank"),
    )


def city_product_matrix(sales: DataFrame) -> DataFrame:
    """City x product cups with 0-based axis positions; absent pairs omitted."""
    agg = sales.groupBy("city", "product").agg(_sum_qty())
    return agg.select(
        "city", "product", "qty",
        (F.dense_rank().over(Window.orderBy("city")) - 1).alias("city_index"),
        (F.dense_rank().over(Window.orderBy("product")) - 1).alias("product_index"),
    )


def product_detail(sales: DataFrame) -> DataFrame:
    """Per-product cups, revenue, realised price, member share, discount, reach."""
    # as in product_rank; the groups are bounded by the vocabularies
    parts = sales.groupBy("product", "category", "city").agg(
        _sum_qty(),
        _sum_rev(),
        F.sum("member_pct").alias("m"), F.count("member_pct").alias("m_n"),
        F.sum("discount").alias("d"), F.count("discount").alias("d_n"),
    )
    agg = parts.groupBy("product").agg(
        F.min("category").alias("category"),
        F.sum("qty").alias("qty"),
        F.sum("revenue").alias("revenue"),
        F.try_divide(F.sum("m"), F.sum("m_n")).alias("m"),
        F.try_divide(F.sum("d"), F.sum("d_n")).alias("d"),
        F.count_distinct("city").alias("city_cnt"),
    )
    w = Window.orderBy(F.desc("revenue"), "product")
    return agg.select(
        "product", "category", "qty", "revenue",
        F.round(F.try_divide(F.col("revenue"), F.when(F.col("qty") != 0, F.col("qty"))), 1)
        .alias("unit_price"),
        F.round("m", 1).alias("avg_member"),
        F.round("d", 3).alias("avg_discount"),
        "city_cnt",
        F.row_number().over(w).alias("rank"),
    )


def product_monthly(sales: DataFrame) -> DataFrame:
    """Dense month x product grid of cups, 0 where a product sold nothing.

    The months present form one small array (bounded by the time span) that
    every product row joins on a constant key and explodes; the month x
    product sums are then joined in. No cross join and nothing collected to
    the driver.
    """
    # product x month sums: bounded by the vocabularies, written once, read thrice
    cells = sales.groupBy("product", "month").agg(F.sum("quantity").alias("q")).checkpoint(eager=True)
    months = cells.groupBy().agg(F.collect_set("month").alias("months"), F.lit(0).alias("_k"))
    products = cells.select("product").distinct().withColumn("_k", F.lit(0))
    grid = products.join(months, "_k").select("product", F.explode("months").alias("month"))
    return grid.join(cells, ["product", "month"], "left").select(
        "month", "product", F.coalesce(F.col("q"), F.lit(0)).cast("bigint").alias("qty")
    )


def city_geo(sales: DataFrame, coords: DataFrame) -> DataFrame:
    """Cups and revenue per city with coordinates; unmatched cities keep nulls.

    The coordinate list is a fixed, small dimension table, so it is broadcast.
    """
    agg = sales.groupBy("city").agg(_sum_qty(), _sum_rev())
    return agg.join(F.broadcast(coords.select("city", "lon", "lat")), "city", "left")


def map_points(sales_category_month: DataFrame, coords: DataFrame) -> DataFrame:
    """City bubbles that can be placed on the map (coordinates known).

    Callers pass sales filtered by category and month only: the map keeps
    every city visible whatever the city and product filters say.
    """
    return city_geo(sales_category_month, coords).where(F.col("lon").isNotNull())


def meta_distinct(sales: DataFrame) -> DataFrame:
    """Distinct non-empty values of each filter dimension, plus the months.

    The number of campaigns grows with the data, so positions come from the
    distributed running count, less that of the dimension's first value.
    """
    pairs = [F.struct(F.lit(d).alias("dim"), F.col(d).alias("value")) for d in META_DIMS]
    pairs.append(F.struct(F.lit("month").alias("dim"), F.col("month").alias("value")))
    values = (
        sales.select(F.explode(F.array(*pairs)).alias("p"))
        .select("p.dim", "p.value")
        .where((F.col("dim") == "month") | (F.col("value") != ""))
        .distinct()
    )
    ranked, _ = with_rank_offsets(values, ["dim", "value"], name="pos")
    first = ranked.groupBy("dim").agg(F.min("pos").alias("first"))  # one row per dimension
    return ranked.join(F.broadcast(first), "dim").select("dim", "value", (F.col("pos") - F.col("first") + 1).cast("int").alias("position"))


def approx_distinct_orders(sales: DataFrame, rsd: float = 0.0075) -> DataFrame:
    """Estimated distinct orders per (city, month) from HyperLogLog++ sketches.

    Sketches merge map-side, so the shuffle carries one register array per
    group and task instead of the order ids. rsd 0.0075 gives 2^15 registers
    (24 KB per group, standard error about 0.6 %), so a 3 % error is about
    five standard errors even for groups far beyond the linear-counting range;
    the (city, month) groups are bounded by the city list and the time span.
    """
    return sales.groupBy("city", "month").agg(
        F.greatest(F.approx_count_distinct("order_id", rsd).cast("double"), F.lit(1.0))
        .alias("orders_est")
    )


# ---------------------------------------------------------------- metrics

def _metric_rows(agg: DataFrame, keys: list[str], items: list[tuple[str, F.Column]]) -> DataFrame:
    return agg.select(
        *keys,
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"))
            for name, value in items
        ])).alias("r"),
    ).select(*keys, "r.metric", "r.value")


def _sales_metric_parts(sales: DataFrame, keys: list[str], coverage: bool):
    """The base aggregate (with coverage counts when asked) and the month series."""
    aggs = [
        F.sum("quantity").alias("q"),
        F.sum("revenue").alias("rv"),
        F.count_distinct("order_id").alias("o"),
        F.avg("member_pct").alias("mb"),
        F.count_distinct("date").alias("dd"),
    ]
    if coverage:
        aggs += [
            F.count_distinct("city").alias("c"), F.count_distinct("store_id").alias("s"),
            F.count_distinct("product").alias("p"), F.count_distinct("category").alias("k"),
        ]
    base = sales.groupBy(*keys).agg(*aggs)
    monthly = sales.groupBy(*keys, "month").agg(F.sum("quantity").cast("double").alias("q"))
    return base, monthly


def _metric_long(base: DataFrame, monthly: DataFrame, keys: list[str]) -> DataFrame:
    orders = F.col("o")
    main = _metric_rows(base, keys, [
        ("total_qty", F.col("q")),
        ("total_revenue", F.col("rv")),
        ("orders", orders),
        ("avg_ticket", F.when(orders > 0, F.col("rv") / orders).otherwise(F.lit(0.0))),
        ("basket_size", F.when(orders > 0, F.col("q") / orders).otherwise(F.lit(0.0))),
        ("avg_member", F.col("mb")),
        ("period_days", F.col("dd")),
        ("daily_qty", F.when(F.col("dd") > 0, F.col("q") / F.col("dd")).otherwise(F.lit(0.0))),
    ])
    # month series (bounded by the time span) -> lag -> change of the last month
    w = Window.partitionBy(*keys).orderBy("month") if keys else Window.orderBy("month")
    last = (
        monthly.withColumn("pq", F.lag("q").over(w))
        .groupBy(*keys)
        .agg(F.max_by(F.struct("q", "pq"), "month").alias("l"))
    )
    mom = last.select(
        *keys, F.lit("last_mom").alias("metric"),
        _pct_change(F.col("l.q"), F.col("l.pq")).alias("value"),
    )
    return main.unionByName(mom)


def sales_metrics(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Unrounded sales metrics in long form: (by..., metric, value).

    total_qty, total_revenue, orders, avg_ticket, basket_size, avg_member,
    period_days, daily_qty and last_mom. One aggregate pass computes the
    totals and distinct counts (Spark expands the distinct counts and merges
    them map-side); the month series for last_mom is a second, tiny aggregate.
    """
    keys = list(by or [])
    base, monthly = _sales_metric_parts(sales, keys, coverage=False)
    return _metric_long(base, monthly, keys)


def metrics(sales: DataFrame, members: DataFrame) -> DataFrame:
    """The metric dictionary: (metric, value_num, value_text).

    Sales metrics follow the filter; repeat_rate reads all members. The
    coverage row counts distinct cities, stores, products and categories in
    the same aggregate as the totals, which is computed once for both.
    """
    checkpoint_dir(sales.sparkSession)
    base, monthly = _sales_metric_parts(sales, [], coverage=True)
    base = base.checkpoint()
    num = _metric_long(base, monthly, []).select(
        "metric", F.col("value").alias("value_num"), F.lit(None).cast("string").alias("value_text")
    )
    repeat = members.agg(
        F.try_divide(
            F.sum(F.when(F.col("frequency") >= 2, 1).otherwise(0)) * 100.0,
            F.when(F.count(F.lit(1)) > 0, F.count(F.lit(1))),
        ).alias("value_num")
    ).select(F.lit("repeat_rate").alias("metric"), "value_num",
             F.lit(None).cast("string").alias("value_text"))
    cov = base.select(
        F.lit("coverage").alias("metric"),
        F.lit(None).cast("double").alias("value_num"),
        F.format_string("%d cities / %d stores / %d products / %d categories",
                        "c", "s", "p", "k").alias("value_text"),
    )
    return num.unionByName(repeat).unionByName(cov)


def metrics_by_city(sales: DataFrame) -> DataFrame:
    """The sales metrics for every city value at once: (city, metric, value)."""
    return sales_metrics(sales, by=["city"])


# ---------------------------------------------------------------- DuckDB statements of the results

SUMMARY_SQL = SALES_CTE + (
    " SELECT sum(quantity)::BIGINT AS total_qty, sum(revenue) AS total_revenue, "
    "count(*)::BIGINT AS total_records, avg(member_pct) AS avg_member FROM sales"
)

MONTHLY_TREND_SQL = SALES_CTE + (
    ", m AS (SELECT month, sum(quantity)::BIGINT AS qty, sum(revenue) AS revenue FROM sales GROUP BY month) "
    "SELECT month, qty, revenue, round((qty - lag(qty) OVER (ORDER BY month)) * 100.0 "
    "/ nullif(lag(qty) OVER (ORDER BY month), 0), 1) AS mom FROM m"
)

MONTHLY_TREND_BY_CITY_SQL = SALES_CTE + (
    ", m AS (SELECT city, month, sum(quantity)::BIGINT AS qty, sum(revenue) AS revenue FROM sales GROUP BY city, month) "
    "SELECT city, month, qty, revenue, round((qty - lag(qty) OVER (PARTITION BY city ORDER BY month)) * 100.0 "
    "/ nullif(lag(qty) OVER (PARTITION BY city ORDER BY month), 0), 1) AS mom FROM m"
)

PRODUCT_RANK_SQL = SALES_CTE + (
    ", p AS (SELECT product, min(category) AS category, sum(quantity)::BIGINT AS qty, sum(revenue) AS revenue "
    "FROM sales GROUP BY product) "
    "SELECT *, row_number() OVER (ORDER BY qty DESC, product)::INTEGER AS rank FROM p"
)

PRODUCT_RANK_BY_METRIC_SQL = SALES_CTE + (
    ", p AS (SELECT product, sum(quantity)::DOUBLE AS qty, sum(revenue) AS revenue FROM sales GROUP BY product), "
    "l AS (SELECT product, 'qty' AS metric, qty AS value FROM p UNION ALL "
    "SELECT product, 'revenue', revenue FROM p) "
    "SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, product)::INTEGER AS rank FROM l"
)

CITY_RANK_SQL = SALES_CTE + (
    ", c AS (SELECT city, sum(quantity)::BIGINT AS qty, sum(revenue) AS revenue FROM sales GROUP BY city) "
    "SELECT *, row_number() OVER (ORDER BY revenue DESC, city)::INTEGER AS rank FROM c"
)

STORE_RANK_SQL = SALES_CTE + (
    ", s AS (SELECT store_id, min(city) AS city, sum(quantity)::BIGINT AS qty, sum(revenue) AS revenue, "
    "count(DISTINCT date)::BIGINT AS days FROM sales GROUP BY store_id) "
    "SELECT *, row_number() OVER (ORDER BY revenue DESC, store_id)::INTEGER AS rank FROM s"
)

SEASON_TOTALS_SQL = SALES_CTE + (
    " SELECT season, sum(quantity)::BIGINT AS qty, sum(revenue) AS revenue, "
    "(CASE season WHEN 'spring' THEN 1 WHEN 'summer' THEN 2 WHEN 'autumn' THEN 3 "
    "WHEN 'winter' THEN 4 END)::INTEGER AS season_order FROM sales GROUP BY season"
)

CATEGORY_SHARE_SQL = SALES_CTE + (
    ", c AS (SELECT category, sum(quantity)::BIGINT AS qty FROM sales GROUP BY category) "
    "SELECT category, qty, qty * 100.0 / nullif(sum(qty) OVER (), 0) AS share_pct, "
    "row_number() OVER (ORDER BY qty DESC, category)::INTEGER AS rank FROM c"
)

CITY_PRODUCT_MATRIX_SQL = SALES_CTE + (
    ", c AS (SELECT city, product, sum(quantity)::BIGINT AS qty FROM sales GROUP BY city, product) "
    "SELECT city, product, qty, (dense_rank() OVER (ORDER BY city) - 1)::INTEGER AS city_index, "
    "(dense_rank() OVER (ORDER BY product) - 1)::INTEGER AS product_index FROM c"
)

PRODUCT_DETAIL_SQL = SALES_CTE + (
    ", p AS (SELECT product, min(category) AS category, sum(quantity)::BIGINT AS qty, sum(revenue) AS revenue, "
    "avg(member_pct) AS m, avg(discount) AS d, count(DISTINCT city)::BIGINT AS city_cnt FROM sales GROUP BY product) "
    "SELECT product, category, qty, revenue, round(revenue / nullif(qty, 0), 1) AS unit_price, "
    "round(m, 1) AS avg_member, round(d, 3) AS avg_discount, city_cnt, "
    "row_number() OVER (ORDER BY revenue DESC, product)::INTEGER AS rank FROM p"
)

PRODUCT_MONTHLY_SQL = SALES_CTE + (
    ", mo AS (SELECT DISTINCT month FROM sales), pr AS (SELECT DISTINCT product FROM sales), "
    "c AS (SELECT month, product, sum(quantity) AS qty FROM sales GROUP BY month, product) "
    "SELECT mo.month, pr.product, coalesce(c.qty, 0)::BIGINT AS qty FROM mo CROSS JOIN pr "
    "LEFT JOIN c ON c.month = mo.month AND c.product = pr.product"
)

CITY_GEO_SQL = SALES_CTE + (
    ", c AS (SELECT city, sum(quantity)::BIGINT AS qty, sum(revenue) AS revenue FROM sales GROUP BY city) "
    "SELECT c.city, qty, revenue, k.lon, k.lat FROM c LEFT JOIN city_coords k ON k.city = c.city"
)

MAP_POINTS_SQL = CITY_GEO_SQL.replace("LEFT JOIN city_coords", "JOIN city_coords")

META_DISTINCT_SQL = SALES_CTE + (
    ", v AS (" + " UNION ".join(
        f"SELECT DISTINCT '{d}' AS dim, {d} AS value FROM sales WHERE {d} <> ''" for d in META_DIMS
    ) + " UNION SELECT DISTINCT 'month', month FROM sales) "
    "SELECT dim, value, row_number() OVER (PARTITION BY dim ORDER BY value)::INTEGER AS position FROM v"
)

_SALES_METRICS_BODY = (
    "SELECT {keys}sum(quantity) AS q, sum(revenue) AS rv, count(DISTINCT order_id) AS o, "
    "avg(member_pct) AS mb, count(DISTINCT date) AS dd FROM sales {group}"
)


def _sales_metrics_sql(keys: str) -> str:
    k = f"{keys}, " if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    part = f"PARTITION BY {keys} " if keys else ""
    join_on = f"USING ({keys})" if keys else "ON true"
    return SALES_CTE + (
        f", b AS ({_SALES_METRICS_BODY.format(keys=k, group=group)}), "
        f"mo AS (SELECT {k}month, sum(quantity) AS q FROM sales GROUP BY {k}month), "
        f"mr AS (SELECT {k}q, lag(q) OVER ({part}ORDER BY month) AS pq, "
        f"row_number() OVER ({part}ORDER BY month DESC) AS rn FROM mo), "
        f"lm AS (SELECT {k}(q - pq) * 100.0 / nullif(pq, 0) AS last_mom FROM mr WHERE rn = 1), "
        f"w AS (SELECT b.*, lm.last_mom FROM b LEFT JOIN lm {join_on}) "
        f"SELECT {k}metric, value FROM (SELECT {k}"
        "q::DOUBLE AS total_qty, rv::DOUBLE AS total_revenue, o::DOUBLE AS orders, "
        "CASE WHEN o > 0 THEN rv / o ELSE 0 END::DOUBLE AS avg_ticket, "
        "CASE WHEN o > 0 THEN q / o ELSE 0 END::DOUBLE AS basket_size, mb::DOUBLE AS avg_member, "
        "dd::DOUBLE AS period_days, CASE WHEN dd > 0 THEN q / dd ELSE 0 END::DOUBLE AS daily_qty, "
        "last_mom::DOUBLE AS last_mom FROM w) "
        "UNPIVOT INCLUDE NULLS (value FOR metric IN (total_qty, total_revenue, orders, avg_ticket, "
        "basket_size, avg_member, period_days, daily_qty, last_mom))"
    )


METRICS_BY_CITY_SQL = _sales_metrics_sql("city")

METRICS_SQL = (
    "WITH s AS (" + _sales_metrics_sql("") + "), "
    "mem AS (" + MEMBERS_CTE.replace("WITH ", "SELECT * FROM (WITH ", 1) + " SELECT * FROM members)), "
    "cov AS (" + SALES_CTE + " SELECT format('{} cities / {} stores / {} products / {} categories', "
    "count(DISTINCT city), count(DISTINCT store_id), count(DISTINCT product), count(DISTINCT category)) AS t FROM sales) "
    "SELECT metric, value AS value_num, NULL::VARCHAR AS value_text FROM s "
    "UNION ALL SELECT 'repeat_rate', 100.0 * count(*) FILTER (WHERE frequency >= 2) / nullif(count(*), 0), NULL FROM mem "
    "UNION ALL SELECT 'coverage', NULL, t FROM cov"
)
