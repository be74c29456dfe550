"""RFM scoring and segments of members.

R comes from quintile edges of recency with linear interpolation between
order statistics; F and M from each member's rank (ties by member_id) among
all members. Both need exact positions in a sort of all members, which are
computed with the distributed running count of
``brewlens.functions.ordering``: no step gathers the members in one task, and
only the eight order statistics behind the four R edges reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlens.functions.ordering import values_at_positions, with_rank_offsets
from brewlens.functions.text import WHITESPACE, clean_text
from brewlens.sources.ingest import MEMBERS_CTE, SALES_CTE

SEGMENTS = ["champion", "loyal", "potential", "new", "at_risk"]


def recency_edges(members: DataFrame) -> list[float]:
    """Quintile edges e1..e4 of recency_days, linear interpolation.

    The position k(n-1)/5 is split into whole and fractional part with
    integer arithmetic, so an edge that falls on an order statistic is that
    value exactly.
    """
    def positions(n: int) -> list[int]:
        out = set()
        for k in range(1, 5):
            lo, rem = divmod(k * (n - 1), 5)
            out.add(lo)
            if rem:
                out.add(min(lo + 1, n - 1))
        return sorted(out)

    found, n = values_at_positions(members.select("recency_days"), "recency_days", positions)
    if n == 0:
        return []
    at = {r["pos"]: float(r["value"]) for r in found.collect()}
    edges = []
    for k in range(1, 5):
        lo, rem = divmod(k * (n - 1), 5)
        e = at[lo]
        if rem:
            e = e + (at[min(lo + 1, n - 1)] - e) * rem / 5
        edges.append(e)
    return edges


def _quintile_of_rank(pos: F.Column, n: int) -> F.Column:
    """Smallest k in 1..5 with rank <= 1 + (n - 1) k / 5, rank = pos + 1.

    That is ceil(5 pos / (n - 1)), at least 1; integers stay exact in a
    double far beyond any member count.
    """
    if n <= 1:
        return F.lit(1)
    return F.greatest(F.lit(1), F.floor((pos * 5 + (n - 2)) / F.lit(n - 1)).cast("int"))


def segment_of(score: F.Column) -> F.Column:
    return (
        F.when(score >= 13, "champion").when(score >= 11, "loyal")
        .when(score >= 9, "potential").when(score >= 7, "new").otherwise("at_risk")
    )


def scored_members(members: DataFrame) -> DataFrame:
    """Members with r, f, m, score and segment, measures kept alongside."""
    spark = members.sparkSession
    edges = recency_edges(members)
    if not edges:
        return spark.createDataFrame(
            [], "member_id bigint, r int, f int, m int, score int, segment string, "
            "monetary double, recency_days int, churn int"
        )
    base = members.select("member_id", "recency_days", "frequency", "monetary", "churn")
    by_f, n = with_rank_offsets(base, ["frequency", "member_id"], name="pos_f")
    by_m, _ = with_rank_offsets(by_f, ["monetary", "member_id"], name="pos_m")
    rec = F.col("recency_days")
    r = (
        F.when(rec <= edges[0], 5).when(rec <= edges[1], 4).when(rec <= edges[2], 3)
        .when(rec <= edges[3], 2).otherwise(1)
    )
    scored = by_m.select(
        "member_id",
        r.alias("r"),
        _quintile_of_rank(F.col("pos_f"), n).alias("f"),
        _quintile_of_rank(F.col("pos_m"), n).alias("m"),
        "monetary", "recency_days", "churn",
    )
    score = F.col("r") + F.col("f") + F.col("m")
    return scored.withColumn("score", score).withColumn("segment", segment_of(score))


def rfm_scores(members: DataFrame) -> DataFrame:
    """(member_id, r, f, m, score, segment) for every member."""
    return scored_members(members).select("member_id", "r", "f", "m", "score", "segment")


def rfm_summary(members: DataFrame) -> DataFrame:
    """Per segment: members, mean spend, mean recency, churn rate, order, total.

    The measures travel with the scored rows, so no join back to members.
    """
    agg = scored_members(members).groupBy("segment").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("monetary").alias("avg_monetary"),
        F.avg("recency_days").alias("avg_recency"),
        (F.avg("churn") * 100).alias("churn_rate"),
    )
    order = F.array_position(F.array(*[F.lit(s) for s in SEGMENTS]), F.col("segment")).cast("int")
    return agg.select(
        "segment", "members", "avg_monetary", "avg_recency", "churn_rate",
        order.alias("seg_order"),
        F.sum("members").over(Window.partitionBy()).alias("total"),
    )


def member_city_profile(members: DataFrame, sales: DataFrame) -> DataFrame:
    """Members, churn rate and mean spend per home city beside the city's sales.

    The city name is the only link between the member and sales exports; the
    member city is trimmed like the sales city is at ingest. The two per-city
    aggregates are stacked and folded by city, so no join is needed. A city
    present on one side only has nulls for the other side's measures.
    """
    m = members.groupBy(clean_text("city").alias("city")).agg(
        F.count(F.lit(1)).alias("members"),
        (F.avg("churn") * 100).alias("churn_rate"),
        F.avg("monetary").alias("avg_monetary"),
    )
    s = sales.groupBy("city").agg(
        F.sum("quantity").cast("bigint").alias("qty"), F.sum("revenue").alias("revenue")
    )
    none = {"members": "bigint", "churn_rate": "double", "avg_monetary": "double",
            "qty": "bigint", "revenue": "double"}
    cols = list(none)

    def padded(df: DataFrame) -> DataFrame:
        return df.select("city", *[
            F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in none.items()
        ])

    stacked = padded(m).unionByName(padded(s))
    return stacked.groupBy("city").agg(*[F.max(c).alias(c) for c in cols])


# ---------------------------------------------------------------- DuckDB statements of the results

def _edge_sql(k: int) -> str:
    lo = f"({k} * (n - 1)) // 5"
    rem = f"(({k} * (n - 1)) % 5)"
    return (
        f"(v[{lo} + 1] + (v[least({lo} + 1, n - 1) + 1] - v[{lo} + 1]) * {rem} / 5.0)"
    )


RFM_SCORES_CTE = MEMBERS_CTE + (
    ", st AS (SELECT count(*) AS n, list_sort(list(recency_days)) AS v FROM members), "
    "ed AS (SELECT n, " + ", ".join(f"{_edge_sql(k)} AS e{k}" for k in range(1, 5)) + " FROM st), "
    "rk AS (SELECT m.*, row_number() OVER (ORDER BY frequency, member_id) AS rf, "
    "row_number() OVER (ORDER BY monetary, member_id) AS rm FROM members m), "
    "sc AS (SELECT member_id, CASE WHEN recency_days <= e1 THEN 5 WHEN recency_days <= e2 THEN 4 "
    "WHEN recency_days <= e3 THEN 3 WHEN recency_days <= e4 THEN 2 ELSE 1 END AS r, "
    "CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (rf - 1) + n - 2) // (n - 1)) END AS f, "
    "CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (rm - 1) + n - 2) // (n - 1)) END AS m FROM rk, ed), "
    "rfm AS (SELECT member_id, r::INTEGER AS r, f::INTEGER AS f, m::INTEGER AS m, (r + f + m)::INTEGER AS score, "
    "CASE WHEN r + f + m >= 13 THEN 'champion' WHEN r + f + m >= 11 THEN 'loyal' WHEN r + f + m >= 9 THEN 'potential' "
    "WHEN r + f + m >= 7 THEN 'new' ELSE 'at_risk' END AS segment FROM sc)"
)

RFM_SCORES_SQL = RFM_SCORES_CTE + " SELECT * FROM rfm"

RFM_SUMMARY_SQL = RFM_SCORES_CTE + (
    ", j AS (SELECT rfm.segment, members.* FROM rfm JOIN members USING (member_id)), "
    "a AS (SELECT segment, count(*)::BIGINT AS members, avg(monetary) AS avg_monetary, avg(recency_days) AS avg_recency, "
    "100 * avg(churn) AS churn_rate FROM j GROUP BY segment) "
    "SELECT *, list_position(['champion', 'loyal', 'potential', 'new', 'at_risk'], segment)::INTEGER AS seg_order, "
    "(sum(members) OVER ())::BIGINT AS total FROM a"
)

_DUCK_WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)

MEMBER_CITY_PROFILE_SQL = (
    "WITH m AS (" + MEMBERS_CTE.replace("WITH ", "SELECT * FROM (WITH ", 1)
    + f" SELECT coalesce(trim(city, {_DUCK_WS}), '') AS city, count(*)::BIGINT AS members, "
    "100 * avg(churn) AS churn_rate, avg(monetary) AS avg_monetary FROM members GROUP BY 1)), "
    "s AS (" + SALES_CTE.replace("WITH ", "SELECT * FROM (WITH ", 1)
    + " SELECT city, sum(quantity)::BIGINT AS qty, sum(revenue) AS revenue FROM sales GROUP BY city)) "
    "SELECT coalesce(m.city, s.city) AS city, m.members, m.churn_rate, m.avg_monetary, s.qty, s.revenue "
    "FROM m FULL OUTER JOIN s ON m.city = s.city"
)
