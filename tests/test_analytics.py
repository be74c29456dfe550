"""Hand-computed examples for the analyses."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rows import raw_lines
from brewlens.operators import anomaly, elasticity, forecast, insights, rfm, store_days, tiers, totals, welch
from brewlens.functions.stats import t_two_sided_p
from brewlens.sources.ingest import sales_from_raw


def _sales(spark, rows):
    return sales_from_raw(raw_lines(spark, rows))


def test_month_over_month_skips_gaps_and_zero(spark):
    rows = [
        {"sale_date": "2025-01-10", "quantity": "10", "revenue": "1"},
        {"sale_date": "2025-03-10", "quantity": "15", "revenue": "1"},
        {"sale_date": "2025-04-10", "quantity": "0", "revenue": "0"},
        {"sale_date": "2025-05-10", "quantity": "5", "revenue": "1"},
    ]
    got = {r["month"]: r["mom"] for r in totals.monthly_trend(_sales(spark, rows)).collect()}
    assert got == {"2025-01": None, "2025-03": 50.0, "2025-04": -100.0, "2025-05": None}


def test_summary_of_no_rows(spark):
    empty = _sales(spark, [{"sale_date": "bad"}])
    r = totals.summary(empty).collect()[0]
    assert (r["total_qty"], r["total_revenue"], r["total_records"], r["avg_member"]) == (None, None, 0, None)


def test_discount_tier_is_deepest_discount_of_store_day(spark):
    rows = [
        {"store_id": "A", "discount": "0", "quantity": "2"},
        {"store_id": "A", "discount": "0.1", "quantity": "3"},
        {"store_id": "B", "discount": "0", "quantity": "4"},
    ]
    got = {r["disc"]: (r["avg_qty"], r["days"], r["pay_tenths"])
           for r in store_days.discount_effect(_sales(spark, rows)).collect()}
    assert got == {0.0: (4.0, 1, None), 0.1: (5.0, 1, 9.0)}


def test_pay_tenths_rounds_halves_up(spark):
    df = spark.createDataFrame([(0.15,), (0.05,)], "d double")
    got = [r[0] for r in df.select(store_days.pay_tenths(F.col("d"))).collect()]
    assert got == [8.5, 9.5]


def test_member_tier_cuts_and_sizes(spark):
    ms = [50, 60, 60, 70, 80, 90, 90, 95]
    rows = [{"store_id": f"S{i}", "member_pct": str(m), "quantity": str(i + 1)} for i, m in enumerate(ms)]
    got = {r["tier"]: (r["name"], r["units"]) for r in tiers.member_tier(_sales(spark, rows)).collect()}
    assert got == {0: ("low", 3), 1: ("mid_low", 2), 2: ("mid_high", 2), 3: ("high", 1)}
    assert tiers.member_tier(_sales(spark, rows[:3])).count() == 0


def test_anomaly_flags_jump_only(spark):
    qty = [10, 10, 14, 10, 10, 10, 10]
    rows = [{"sale_date": f"2025-03-0{i + 1}", "quantity": str(q), "is_holiday": "Y" if i == 2 else "N",
             "campaign": "Spring Sip"} for i, q in enumerate(qty)]
    got = anomaly.anomaly_days(_sales(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert str(r["date"]) == "2025-03-03" and r["dod"] == pytest.approx(40.0)
    assert r["z"] == pytest.approx((14 - 74 / 7) / 1.3997084, rel=1e-5)
    assert (r["cause"], r["detail"], r["rank"]) == ("holiday", None, 1)
    assert anomaly.anomaly_days(_sales(spark, rows[:6])).count() == 0


def test_welch_example(spark):
    sd = spark.createDataFrame(
        [("Y", 0.0, "x", q) for q in (1, 2, 3)] + [("N", 0.0, "x", q) for q in (2, 4, 6)],
        "is_holiday string, disc double, weather string, qty bigint",
    )
    r = {x["test"]: x for x in welch.welch_tests(sd).collect()}["holiday"]
    assert r["diff"] == pytest.approx(-2.0)
    assert r["t"] == pytest.approx(-1.549193, rel=1e-6)
    assert r["df"] == pytest.approx(2.941176, rel=1e-6)
    se = math.sqrt(1 / 3 + 4 / 3)
    assert r["ci_low"] == pytest.approx(-2 - 1.96 * se) and r["ci_high"] == pytest.approx(-2 + 1.96 * se)
    assert r["significant"] is False


@pytest.mark.parametrize("t", [0.0, 0.5, 1.96, 5.0, 12.0])
def test_t_p_value_matches_closed_forms(spark, t):
    df = spark.createDataFrame([(t, 1.0), (t, 2.0)], "t double, nu double")
    p1, p2 = [r[0] for r in df.select(t_two_sided_p(F.col("t"), F.col("nu"))).collect()]
    assert p1 == pytest.approx(1 - 2 * math.atan(abs(t)) / math.pi, rel=1e-6, abs=1e-12)
    assert p2 == pytest.approx(1 - abs(t) / math.sqrt(2 + t * t), rel=1e-6, abs=1e-12)


def test_elasticity_recovers_exact_exponent(spark):
    # q = k * p^-2 with whole cups: prices 1, 2, 4, 8, 16
    rows = []
    for product, k in (("P", 25600), ("Q", 51200)):
        for i, price in enumerate([1, 2, 4, 8, 16]):
            qty = k // price ** 2
            rows.append({"product": product, "store_id": "S", "sale_date": f"2025-03-{i + 10}",
                         "quantity": str(qty), "revenue": str(qty * price), "unit_price": str(price)})
    sales = _sales(spark, rows)
    r = elasticity.price_elasticity(sales).collect()[0]
    assert r["elasticity"] == pytest.approx(-2.0, abs=1e-9)
    assert r["r2"] == pytest.approx(1.0, abs=1e-9)
    assert r["n"] == 10
    # nine points in all: no row; a product with two points is dropped
    assert elasticity.price_elasticity(_sales(spark, rows[:9])).count() == 0
    three = rows + [{"product": "R", "store_id": "S", "sale_date": f"2025-04-0{i + 1}",
                     "quantity": "5", "revenue": str(5 * (i + 1))} for i in range(2)]
    assert elasticity.price_elasticity(_sales(spark, three)).collect()[0]["n"] == 10


def test_forecast_example(spark):
    rows = [{"sale_date": f"2025-0{m}-15", "quantity": str(q)} for m, q in ((1, 10), (2, 20), (3, 40))]
    got = {r["month"]: r for r in forecast.forecast(_sales(spark, rows)).collect()}
    assert [round(got[m]["forecast"], 2) for m in ("2025-04", "2025-05", "2025-06")] == [53.33, 68.33, 83.33]
    assert got["2025-04"]["upper"] - got["2025-04"]["forecast"] == pytest.approx(8.0017, abs=1e-4)
    assert forecast.forecast(_sales(spark, rows[:2])).count() == 0


def test_discount_slope_example(spark):
    sd = spark.createDataFrame([(0.0, 10), (0.1, 14), (0.2, 18), (0.2, 18)], "disc double, qty bigint")
    r = insights.discount_slope(sd).collect()[0]
    assert r["slope"] == pytest.approx(40.0) and r["pct"] == pytest.approx(28.571, abs=1e-3)


def _members(spark, recency, frequency, monetary=None):
    n = len(recency)
    monetary = monetary or [float(i) for i in range(n)]
    return spark.createDataFrame(
        [(i + 1, "C", "store", 5, frequency[i], monetary[i], recency[i], 0.1, i % 2) for i in range(n)],
        "member_id bigint, city string, channel string, tenure_months int, frequency int, "
        "monetary double, recency_days int, promo_sensitivity double, churn int",
    )


def test_rfm_recency_and_frequency_quintiles(spark):
    m = _members(spark, list(range(1, 11)), list(range(1, 11)))
    got = {r["member_id"]: r for r in rfm.rfm_scores(m).collect()}
    assert [got[i]["r"] for i in range(1, 11)] == [5, 5, 4, 4, 3, 3, 2, 2, 1, 1]
    m7 = _members(spark, [1] * 7, [3, 5, 8, 9, 12, 20, 30])
    got7 = {r["member_id"]: r["f"] for r in rfm.rfm_scores(m7).collect()}
    assert [got7[i] for i in range(1, 8)] == [1, 1, 2, 3, 4, 5, 5]


def test_rfm_segments(spark):
    df = spark.createDataFrame([(s,) for s in (13, 12, 11, 10, 9, 8, 7, 6)], "s int")
    assert [r[0] for r in df.select(rfm.segment_of(F.col("s"))).collect()] == [
        "champion", "loyal", "loyal", "potential", "potential", "new", "new", "at_risk"]
