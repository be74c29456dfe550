"""Store-day grain and the comparisons built on it.

A store-day is the unit the comparison analyses share: weather, holiday,
campaign and discount depth are set per store and day, so cups are summed per
store-day before they are compared. All grains here are plain group-bys with
map-side partial aggregation; the result has one row per store and day, which
grows with the number of stores, so later steps stay distributed as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlens.functions.ordering import with_rank_offsets
from brewlens.functions.text import shortest_float_text
from brewlens.sources.ingest import SALES_CTE

STORE_DAY_KEYS = ["store_id", "date", "weather", "is_holiday", "campaign"]


def campaign_label(col: str = "campaign") -> F.Column:
    """Campaign name, or 'none' for store-days without one."""
    return F.when(F.col(col) == "", F.lit("none")).otherwise(F.col(col))


def store_days(sales: DataFrame) -> DataFrame:
    """One row per (store, day, weather, holiday flag, campaign label).

    disc = deepest discount, member = mean member share, qty and rev sums.
    """
    return (
        sales.withColumn("campaign", campaign_label())
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            F.max("discount").alias("disc"),
            F.avg("member_pct").alias("member"),
            F.sum("quantity").cast("bigint").alias("qty"),
            F.sum("revenue").alias("rev"),
        )
    )


def weather_effect(sales: DataFrame) -> DataFrame:
    """Mean store-day cups per weather, ranked (units: store, day, weather)."""
    units = sales.groupBy("store_id", "date", "weather").agg(F.sum("quantity").alias("q"))
    agg = units.groupBy("weather").agg(F.avg("q").alias("avg_qty"))
    return agg.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("avg_qty"), "weather")))


def campaign_effect(sales: DataFrame) -> DataFrame:
    """Store-day cups and revenue per campaign label, ranked by revenue.

    Campaign names are free text and grow with the data, so the rank comes
    from the distributed running count.
    """
    units = (
        sales.withColumn("campaign", campaign_label())
        .groupBy("store_id", "date", "campaign")
        .agg(F.sum("quantity").alias("q"), F.sum("revenue").alias("r"))
    )
    agg = units.groupBy("campaign").agg(
        F.avg("q").alias("avg_qty"), F.sum("r").alias("revenue"), F.count(F.lit(1)).alias("days")
    )
    ranked, _ = with_rank_offsets(agg, [F.desc("revenue"), F.col("campaign")], name="pos")
    return ranked.select("campaign", "avg_qty", "revenue", "days", (F.col("pos") + 1).cast("int").alias("rank"))


def campaign_uplift(sales: DataFrame) -> DataFrame:
    """Per campaign, cups of its store-days against the same stores' campaign-free days of the month.

    A store-day ran every campaign found on its rows. Days of a store without
    any campaign-free day that month are counted but not compared.
    """
    units = sales.groupBy("store_id", "date").agg(
        F.min("month").alias("month"), F.sum("quantity").alias("cups"),
        F.collect_set(F.when(F.col("campaign") != "", F.col("campaign"))).alias("campaigns"),
    )
    free = F.when(F.size("campaigns") == 0, F.col("cups"))
    units = units.withColumn("base", F.avg(free).over(Window.partitionBy("store_id", "month")))
    matched = F.col("base").isNotNull()
    per_campaign = units.select("store_id", "cups", "base", F.explode("campaigns").alias("campaign")).groupBy("campaign").agg(
        F.count(F.lit(1)).alias("days"), F.count("base").alias("matched_days"),
        F.count_distinct(F.when(matched, F.col("store_id"))).alias("stores"),
        F.avg(F.when(matched, F.col("cups"))).alias("avg_qty"), F.avg("base").alias("base_qty"),
    )
    uplift = F.col("avg_qty") - F.col("base_qty")
    return per_campaign.select("*", uplift.alias("uplift"), F.when(F.col("base_qty") != 0, 100 * uplift / F.col("base_qty")).alias("uplift_pct"))


def holiday_effect(sales: DataFrame) -> DataFrame:
    """Mean store-day cups and revenue per holiday flag value."""
    units = sales.groupBy("store_id", "date", "is_holiday").agg(
        F.sum("quantity").alias("q"), F.sum("revenue").alias("r")
    )
    return units.groupBy("is_holiday").agg(
        F.avg("q").alias("avg_qty"), F.avg("r").alias("avg_revenue")
    ).withColumn(
        "label", F.when(F.col("is_holiday") == "Y", "holiday").otherwise("workday")
    )


WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def weekday_profile(sales: DataFrame) -> DataFrame:
    """Mean store-day cups and revenue per day of week (1 = Monday).

    Separates the weekly rhythm from the weather, holiday and campaign
    comparisons, which all use the same (store_id, date) units.
    """
    units = sales.groupBy("store_id", "date").agg(
        F.sum("quantity").alias("q"), F.sum("revenue").alias("r")
    )
    dow = ((F.dayofweek("date") + 5) % 7 + 1).cast("int")
    agg = units.groupBy(dow.alias("weekday")).agg(
        F.avg("q").alias("avg_qty"), F.avg("r").alias("avg_revenue"), F.count(F.lit(1)).alias("days")
    )
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    return agg.select("weekday", F.element_at(names, F.col("weekday")).alias("name"),
                      "avg_qty", "avg_revenue", "days")


def pay_tenths(disc: F.Column) -> F.Column:
    """Price paid in tenths of list price (0.15 -> 8.5); null at full price."""
    return F.when(disc != 0, F.floor((1 - disc) * 100 + 0.5) / 10)


def discount_effect(sales: DataFrame) -> DataFrame:
    """Per deepest store-day discount: mean cups, total revenue, store-days."""
    units = sales.groupBy("store_id", "date").agg(
        F.max("discount").alias("disc"), F.sum("quantity").alias("q"), F.sum("revenue").alias("r")
    )
    return units.groupBy("disc").agg(
        F.avg("q").alias("avg_qty"), F.sum("r").alias("revenue"), F.count(F.lit(1)).alias("days")
    ).withColumn("pay_tenths", pay_tenths(F.col("disc")))


def storeday_weighted(sales: DataFrame) -> DataFrame:
    """City-day grain with quantity-weighted member share.

    Weather, holiday flag and campaign come from the line with the largest
    line_no of the city-day (the last one read).
    """
    # texts are grouped first, so the pass over all lines aggregates numbers only, by hash
    parts = sales.groupBy("city", "date", "weather", "is_holiday", "campaign").agg(
        F.sum("quantity").alias("q"),
        F.sum("revenue").alias("r"),
        F.sum(F.col("member_pct") * F.col("quantity")).alias("mq"),
        F.max("discount").alias("d"),
        F.max("line_no").alias("line_no"),
    )
    agg = parts.groupBy("city", "date").agg(
        F.sum("q").cast("bigint").alias("qty"),
        F.sum("r").alias("rev"),
        F.sum("mq").alias("_mq"),
        F.max("d").alias("_d"),
        F.max_by(F.struct("weather", "is_holiday", "campaign"), "line_no").alias("_last"),
    )
    return agg.select(
        "city", "date", "qty", "rev",
        F.try_divide(F.col("_mq"), F.when(F.col("qty") != 0, F.col("qty").cast("double")))
        .alias("member_w"),
        F.greatest(F.col("_d"), F.lit(0.0)).alias("disc"),
        F.col("_last.weather").alias("weather"),
        F.col("_last.is_holiday").alias("is_holiday"),
        campaign_label("_last.campaign").alias("campaign"),
    )


def storeday_group_means(weighted: DataFrame) -> DataFrame:
    """Mean city-day cups per weather, holiday flag, campaign and discount.

    One pass: each city-day contributes one row per dimension.
    """
    dims = [
        F.struct(F.lit("weather").alias("dimension"), F.col("weather").alias("value")),
        F.struct(F.lit("is_holiday").alias("dimension"), F.col("is_holiday").alias("value")),
        F.struct(F.lit("campaign").alias("dimension"), F.col("campaign").alias("value")),
        F.struct(F.lit("disc").alias("dimension"), shortest_float_text(F.col("disc")).alias("value")),
    ]
    return (
        weighted.select("qty", F.explode(F.array(*dims)).alias("d"))
        .groupBy("d.dimension", "d.value")
        .agg(F.avg("qty").alias("mean_qty"), F.count(F.lit(1)).alias("units"))
    )


# ---------------------------------------------------------------- DuckDB statements of the results

STORE_DAYS_SQL = SALES_CTE + (
    " SELECT store_id, date, weather, is_holiday, CASE WHEN campaign = '' THEN 'none' ELSE campaign END AS campaign, "
    "max(discount) AS disc, avg(member_pct) AS member, sum(quantity)::BIGINT AS qty, sum(revenue) AS rev "
    "FROM sales GROUP BY ALL"
)

WEATHER_EFFECT_SQL = SALES_CTE + (
    ", u AS (SELECT store_id, date, weather, sum(quantity) AS q FROM sales GROUP BY ALL), "
    "a AS (SELECT weather, avg(q) AS avg_qty FROM u GROUP BY weather) "
    "SELECT *, row_number() OVER (ORDER BY avg_qty DESC, weather)::INTEGER AS rank FROM a"
)

CAMPAIGN_EFFECT_SQL = SALES_CTE + (
    ", u AS (SELECT store_id, date, CASE WHEN campaign = '' THEN 'none' ELSE campaign END AS campaign, "
    "sum(quantity) AS q, sum(revenue) AS r FROM sales GROUP BY ALL), "
    "a AS (SELECT campaign, avg(q) AS avg_qty, sum(r) AS revenue, count(*)::BIGINT AS days FROM u GROUP BY campaign) "
    "SELECT *, row_number() OVER (ORDER BY revenue DESC, campaign)::INTEGER AS rank FROM a"
)

HOLIDAY_EFFECT_SQL = SALES_CTE + (
    ", u AS (SELECT store_id, date, is_holiday, sum(quantity) AS q, sum(revenue) AS r FROM sales GROUP BY ALL) "
    "SELECT is_holiday, avg(q) AS avg_qty, avg(r) AS avg_revenue, "
    "CASE WHEN is_holiday = 'Y' THEN 'holiday' ELSE 'workday' END AS label FROM u GROUP BY is_holiday"
)

WEEKDAY_PROFILE_SQL = SALES_CTE + (
    ", u AS (SELECT store_id, date, sum(quantity) AS q, sum(revenue) AS r FROM sales GROUP BY ALL) "
    "SELECT isodow(date)::INTEGER AS weekday, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][isodow(date)] AS name, "
    "avg(q) AS avg_qty, avg(r) AS avg_revenue, count(*)::BIGINT AS days FROM u GROUP BY ALL"
)

DISCOUNT_EFFECT_SQL = SALES_CTE + (
    ", u AS (SELECT store_id, date, max(discount) AS disc, sum(quantity) AS q, sum(revenue) AS r "
    "FROM sales GROUP BY ALL) "
    "SELECT disc, avg(q) AS avg_qty, sum(r) AS revenue, count(*)::BIGINT AS days, "
    "CASE WHEN disc <> 0 THEN floor((1 - disc) * 100 + 0.5) / 10 END AS pay_tenths FROM u GROUP BY disc"
)

STOREDAY_WEIGHTED_CTE = SALES_CTE + (
    ", wd AS (SELECT city, date, sum(quantity)::BIGINT AS qty, sum(revenue) AS rev, "
    "sum(member_pct * quantity) / nullif(sum(quantity), 0) AS member_w, greatest(max(discount), 0) AS disc, "
    "arg_max(weather, line_no) AS weather, arg_max(is_holiday, line_no) AS is_holiday, "
    "arg_max(CASE WHEN campaign = '' THEN 'none' ELSE campaign END, line_no) AS campaign "
    "FROM sales GROUP BY city, date)"
)

STOREDAY_WEIGHTED_SQL = STOREDAY_WEIGHTED_CTE + " SELECT * FROM wd"

STOREDAY_GROUP_MEANS_SQL = STOREDAY_WEIGHTED_CTE + (
    " SELECT dimension, value, avg(qty) AS mean_qty, count(*)::BIGINT AS units FROM ("
    "SELECT 'weather' AS dimension, weather AS value, qty FROM wd UNION ALL "
    "SELECT 'is_holiday', is_holiday, qty FROM wd UNION ALL "
    "SELECT 'campaign', campaign, qty FROM wd UNION ALL "
    "SELECT 'disc', CAST(disc AS VARCHAR), qty FROM wd) GROUP BY dimension, value"
)

CAMPAIGN_UPLIFT_SQL = SALES_CTE + (
    ", u AS (SELECT store_id, date, month, sum(quantity) AS q, bool_and(campaign = '') AS free FROM sales GROUP BY ALL), "
    "b AS (SELECT store_id, month, avg(q) AS base FROM u WHERE free GROUP BY ALL), "
    "r AS (SELECT DISTINCT store_id, date, campaign FROM sales WHERE campaign <> ''), "
    "a AS (SELECT campaign, count(*)::BIGINT AS days, count(base)::BIGINT AS matched_days, "
    "count(DISTINCT r.store_id) FILTER (WHERE base IS NOT NULL)::BIGINT AS stores, avg(q) FILTER (WHERE base IS NOT NULL) AS avg_qty, "
    "avg(base) AS base_qty FROM r JOIN u USING (store_id, date) LEFT JOIN b USING (store_id, month) GROUP BY campaign) "
    "SELECT *, avg_qty - base_qty AS uplift, 100 * (avg_qty - base_qty) / nullif(base_qty, 0) AS uplift_pct FROM a"
)
