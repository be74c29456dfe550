"""Why a city's revenue changed from one month to the next.

The change is split into cups sold, product mix, list prices and discounts, so
that a month with more cups at deeper discounts isn't mistaken for growth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlens.sources.ingest import SALES_CTE

#: Effects below this many units of money are rounding.
SMALLEST = 0.001


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """One row per city and month with an earlier month: the change in revenue and its four parts.

    Only months with cups count. Prices and discounts are compared for products
    sold in both months, at this month's cups; mix is what the other parts leave.
    """
    products = sales.groupBy("city", "month", "product").agg(
        F.sum("quantity").alias("q"), F.sum(F.col("unit_price") * F.col("quantity")).alias("listed"), F.sum("revenue").alias("paid")
    )
    months = products.groupBy("city", "month").agg(F.sum("q").alias("cups"), F.sum("paid").alias("revenue")).where("cups > 0")
    before = Window.partitionBy("city").orderBy("month")
    months = months.select("*", *(F.lag(c).over(before).alias(f"prev_{c}") for c in ("month", "cups", "revenue"))).where("prev_month IS NOT NULL")
    sold = products.where("q > 0").select("city", "month", "product", "q", (F.col("listed") / F.col("q")).alias("list"), (F.col("paid") / F.col("q")).alias("paid"))
    earlier = sold.select("city", F.col("month").alias("prev_month"), "product", F.col("list").alias("prev_list"), F.col("paid").alias("prev_paid"))
    prices = (
        months.select("city", "month", "prev_month").join(sold, ["city", "month"]).join(earlier, ["city", "prev_month", "product"])
        .groupBy("city", "month").agg(
            F.sum(F.col("q") * (F.col("list") - F.col("prev_list"))).alias("price"), F.sum(F.col("q") * (F.col("paid") - F.col("prev_paid"))).alias("both")
        )
    )

    def effect(value: Column) -> Column:
        return F.when(F.abs(value) >= SMALLEST, value).otherwise(F.lit(0.0))

    change = F.col("revenue") - F.col("prev_revenue")
    volume = (F.col("cups") - F.col("prev_cups")) * F.col("prev_revenue") / F.col("prev_cups")
    price, both = F.coalesce("price", F.lit(0.0)), F.coalesce("both", F.lit(0.0))
    return months.join(prices, ["city", "month"], "left").select(
        "city", "month", "prev_month", "revenue", effect(change).alias("change"), effect(volume).alias("volume"),
        effect(change - volume - both).alias("mix"), effect(price).alias("price"), effect(both - price).alias("discount"),
    )


REVENUE_BRIDGE_SQL = SALES_CTE + (
    ", m AS (SELECT city, month, sum(quantity) AS qq, sum(revenue) AS r FROM sales GROUP BY ALL HAVING sum(quantity) > 0), "
    "l AS (SELECT *, lag(month) OVER w AS pm, lag(qq) OVER w AS pq, lag(r) OVER w AS pr FROM m WINDOW w AS (PARTITION BY city ORDER BY month)), "
    "p AS (SELECT city, month, product, sum(quantity) AS q, sum(unit_price * quantity) / sum(quantity) AS li, sum(revenue) / sum(quantity) AS pa "
    "FROM sales GROUP BY ALL HAVING sum(quantity) > 0), "
    "e AS (SELECT l.city, l.month, sum(n.q * (n.li - o.li)) AS price, sum(n.q * (n.pa - o.pa)) AS both_ FROM l JOIN p n ON n.city = l.city AND n.month = l.month "
    "JOIN p o ON o.city = l.city AND o.month = l.pm AND o.product = n.product GROUP BY ALL), "
    "x AS (SELECT l.city, l.month, pm AS prev_month, r AS revenue, r - pr AS change, (qq - pq) * pr / pq AS volume, coalesce(price, 0) AS price, "
    "coalesce(both_, 0) - coalesce(price, 0) AS discount FROM l LEFT JOIN e ON e.city = l.city AND e.month = l.month WHERE pm IS NOT NULL), "
    "y AS (SELECT *, change - volume - price - discount AS mix FROM x) SELECT city, month, prev_month, revenue, "
    + ", ".join(f"CASE WHEN abs({c}) >= 0.001 THEN {c} ELSE 0 END AS {c}" for c in ("change", "volume", "mix", "price", "discount")) + " FROM y"
)
