"""Member profiles from customers' own orders, as they were known on a given day.

Everything that describes a customer comes from orders before the day; later
orders only tell whether the customer came back. So a model trained on profiles
of one day can be used on those of another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CUTOFF = dt.date(2001, 2, 1)


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def dated_orders(orders: DataFrame) -> DataFrame:
    """Orders with a customer and a day."""
    return orders.where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL").select(
        "o_orderkey", "o_custkey", F.to_date("o_orderdate").alias("day"), F.coalesce("o_totalprice", F.lit(0.0)).alias("price")
    )


def member_profiles(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, nations: DataFrame, cutoff: dt.date | Column = CUTOFF, until: Column | None = None
) -> DataFrame:
    """One row per customer with an order before ``cutoff``, in the columns of the members table.

    promo_sensitivity is the share of order lines with a discount; churn is 1
    if there is no order from the cutoff on, or from then until just before ``until``. Order lines are reduced to two numbers an order before they meet the orders.
    """
    last_day = F.lit(cutoff)
    dated = dated_orders(orders)
    past = F.col("day") < last_day
    later = ~past if until is None else ~past & (F.col("day") < until)
    discounted = lines.where("l_orderkey IS NOT NULL").groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("l_discount") > 0, 1)).alias("discounted")
    )
    promo = (
        dated.where(past).select("o_orderkey", "o_custkey").join(discounted, F.col("o_orderkey") == F.col("l_orderkey"))
        .groupBy("o_custkey").agg((F.sum("discounted") / F.sum("lines")).alias("promo_sensitivity"))
    )
    first, last = F.min(F.when(past, F.col("day"))), F.max(F.when(past, F.col("day")))
    history = dated.groupBy("o_custkey").agg(
        (_month_number(last_day) - _month_number(first)).cast("int").alias("tenure_months"),
        F.count(F.when(past, 1)).cast("int").alias("frequency"),
        F.sum(F.when(past, F.col("price"))).alias("monetary"),
        F.datediff(last_day, last).alias("recency_days"),
        F.when(F.max(later), 0).otherwise(1).alias("churn"),
    ).where("frequency > 0")
    people = customers.select("c_custkey", "c_nationkey", F.coalesce("c_mktsegment", F.lit("")).alias("channel"))
    named = people.join(nations.select("n_nationkey", "n_name").dropDuplicates(["n_nationkey"]), F.col("c_nationkey") == F.col("n_nationkey"), "left")
    return (
        named.join(history, F.col("c_custkey") == F.col("o_custkey")).join(promo, "o_custkey", "left")
        .select(
            F.col("c_custkey").alias("member_id"), F.coalesce("n_name", F.lit("")).alias("city"), "channel", "tenure_months", "frequency", "monetary",
            "recency_days", F.coalesce("promo_sensitivity", F.lit(0.0)).alias("promo_sensitivity"), "churn",
        )
    )


def repeat_purchase_cohorts(orders: DataFrame) -> DataFrame:
    """Customers by the month of their first order, followed month by month to the latest order.

    Each customer's months are reduced to one row first; a customer repeats from
    the month of the second order on. Months without orders have rows too.
    """
    dated = dated_orders(orders).withColumn("month", _month_number(F.col("day")))
    months = dated.groupBy("o_custkey", "month").agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue"))
    whole = Window.partitionBy("o_custkey")
    so_far = F.sum("orders").over(whole.orderBy("month"))
    months = months.withColumn("first", F.min("month").over(whole)).withColumn("begins", (so_far >= 2) & (so_far - F.col("orders") < 2))
    cells = months.groupBy("first", "month").agg(
        F.count(F.lit(1)).alias("active"), F.count(F.when(F.col("begins"), 1)).alias("begun"), F.sum("revenue").alias("revenue")
    )
    # from here on there is a row for each pair of months at most
    latest = cells.agg(F.max("month")).first()[0]
    grid = cells.where("month = first").select(
        "first", F.col("active").alias("customers"), F.explode(F.sequence("first", F.lit(latest).cast("int"))).alias("month")
    )
    filled = grid.join(cells, ["first", "month"], "left").fillna(0, ["active", "begun", "revenue"])
    repeated = F.sum("begun").over(Window.partitionBy("first").orderBy("month"))
    year, month = F.floor((F.col("first") - 1) / 12), (F.col("first") - 1) % 12 + 1
    return filled.select(
        F.format_string("%04d-%02d", year, month).alias("cohort"), (F.col("month") - F.col("first")).cast("int").alias("age"),
        "customers", "active", repeated.alias("repeated"), (F.col("active") / F.col("customers")).alias("retention"), "revenue",
    ).withColumn("repeat_rate", 100 * F.col("repeated") / F.col("customers"))


REPEAT_PURCHASE_COHORTS_SQL = (
    "WITH o AS (SELECT o_custkey AS c, date_trunc('month', o_orderdate)::DATE AS m, coalesce(o_totalprice, 0) AS p FROM orders "
    "WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL), f AS (SELECT c, min(m) AS f FROM o GROUP BY c), "
    "g AS (SELECT f, count(*) AS customers, unnest(generate_series(f, (SELECT max(m) FROM o), INTERVAL 1 MONTH))::DATE AS m FROM f GROUP BY f), "
    "s AS (SELECT c, f, m, p, row_number() OVER (PARTITION BY c ORDER BY m) AS k FROM o JOIN f USING (c)) "
    "SELECT strftime(g.f, '%Y-%m') AS cohort, date_diff('month', g.f, g.m)::INTEGER AS age, any_value(customers)::BIGINT AS customers, "
    "count(DISTINCT c) FILTER (WHERE s.m = g.m)::BIGINT AS active, count(*) FILTER (WHERE k = 2)::BIGINT AS repeated, "
    "count(DISTINCT c) FILTER (WHERE s.m = g.m) / any_value(customers) AS retention, "
    "100 * count(*) FILTER (WHERE k = 2) / any_value(customers) AS repeat_rate, coalesce(sum(p) FILTER (WHERE s.m = g.m), 0) AS revenue "
    "FROM g LEFT JOIN s ON s.f = g.f AND s.m <= g.m GROUP BY g.f, g.m"
)

MEMBER_PROFILES_SQL = (
    "WITH o AS (SELECT *, o_orderdate::DATE AS day FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL), "
    "h AS (SELECT * FROM o WHERE day < DATE '2001-02-01'), "
    "p AS (SELECT o_custkey, avg((coalesce(l_discount, 0) > 0)::INTEGER) AS promo FROM h JOIN lineitem ON l_orderkey = o_orderkey GROUP BY 1), "
    "a AS (SELECT o_custkey, date_diff('month', min(day), DATE '2001-02-01')::INTEGER AS tenure_months, count(*)::INTEGER AS frequency, "
    "sum(coalesce(o_totalprice, 0)) AS monetary, date_diff('day', max(day), DATE '2001-02-01')::INTEGER AS recency_days FROM h GROUP BY 1) "
    "SELECT c_custkey AS member_id, coalesce(n_name, '') AS city, coalesce(c_mktsegment, '') AS channel, tenure_months, frequency, monetary, "
    "recency_days, coalesce(promo, 0) AS promo_sensitivity, "
    "CASE WHEN EXISTS (SELECT 1 FROM o WHERE o.o_custkey = c_custkey AND day >= DATE '2001-02-01') THEN 0 ELSE 1 END AS churn "
    "FROM customer JOIN a ON a.o_custkey = c_custkey LEFT JOIN p ON p.o_custkey = c_custkey LEFT JOIN nation ON n_nationkey = c_nationkey"
)
