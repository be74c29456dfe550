"""Headline figures for every combination of the dashboard filters.

Sums are taken once for each full combination and added up from there. Distinct
counts can't be added up. Orders are many, but many of them have the same products
in the same city and month. Orders with equal lists of full combinations are counted first, and only
each different list is spread over the sixteen patterns. Stores and days are reduced to
distinct values of each combination first.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlens.sources.ingest import SALES_CTE

DIMENSIONS = ["city", "category", "product", "month"]


def _orders(sales: DataFrame) -> DataFrame:
    """Distinct orders of every combination."""
    patterns = list(product((True, False), repeat=len(DIMENSIONS)))

    def cells(row):
        return F.array(*(
            F.struct(*((row[d] if fixed else F.lit(None).cast("string")).alias(d) for d, fixed in zip(DIMENSIONS, pattern))) for pattern in patterns
        ))

    per_order = sales.groupBy("order_id").agg(F.sort_array(F.collect_set(F.struct(*DIMENSIONS))).alias("rows"))
    alike = per_order.groupBy("rows").agg(F.count(F.lit(1)).alias("n"))
    found = alike.select("n", F.explode(F.array_distinct(F.flatten(F.transform("rows", cells)))).alias("cell"))
    return found.groupBy(*(F.col(f"cell.{d}").alias(d) for d in DIMENSIONS)).agg(F.sum("n").alias("orders"))


def filter_cube(sales: DataFrame) -> DataFrame:
    """One row per combination of city, category, product and month that has sales; null stands for all values."""
    sums = sales.groupBy(*DIMENSIONS).agg(
        F.sum("quantity").alias("qty"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"), F.sum("member_pct").alias("member")
    )
    parts = [
        sums.cube(*DIMENSIONS).agg(*(F.sum(c).alias(c) for c in ("qty", "revenue", "lines", "member"))),
        _orders(sales),
        *(
            sales.select(*DIMENSIONS, column).distinct().cube(*DIMENSIONS).agg(F.count_distinct(column).alias(name))
            for column, name in (("store_id", "stores"), ("date", "days"))
        ),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    figures = ["qty", "revenue", "lines", "member", "orders", "stores", "days"]
    # each figure comes from one part; grouping treats nulls as equal, a join wouldn't
    return together.groupBy(*DIMENSIONS).agg(*(F.max(c).alias(c) for c in figures)).select(
        *DIMENSIONS, F.col("qty").cast("bigint"), "revenue", "lines", (F.col("member") / F.col("lines")).alias("avg_member"), "orders", "stores", "days"
    )


FILTER_CUBE_SQL = SALES_CTE + (
    " SELECT city, category, product, month, sum(quantity)::BIGINT AS qty, sum(revenue) AS revenue, count(*)::BIGINT AS lines, "
    "avg(member_pct) AS avg_member, count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT store_id)::BIGINT AS stores, "
    "count(DISTINCT date)::BIGINT AS days FROM sales GROUP BY CUBE (city, category, product, month) HAVING count(*) > 0"
)
