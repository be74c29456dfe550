"""Values worked out by hand, and laws, for the cube, spelling, campaign, demand, backtest, churn curve and order-history jobs."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest

from rows import raw_lines
from brewlens.operators import bridge, churn, cube, demand, forecast, order_history, store_days, totals
from brewlens.operators.filters import SalesFilter
from brewlens.plans import dashboard_jobs, table_jobs
from brewlens.sources.ingest import sales_from_raw


def _sales(spark, rows):
    return sales_from_raw(raw_lines(spark, rows))


def _by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


# ---------------------------------------------------------------- metrics and map

def test_metrics_of_three_lines(spark):
    rows = [
        {"order_id": "o1", "quantity": "2", "revenue": "40", "member_pct": "40"}, {"order_id": "o1", "quantity": "2", "revenue": "20", "member_pct": "40"},
        {"order_id": "o2", "quantity": "6", "revenue": "60", "member_pct": "70", "sale_date": "2025-04-01", "city": ""},
    ]
    members = spark.createDataFrame([(1,), (2,), (5,), (1,)], "frequency int")
    got = {r["metric"]: r["value_text"] or r["value_num"] for r in totals.metrics(_sales(spark, rows), members).collect()}
    assert got == {
        "total_qty": 10, "total_revenue": 120, "orders": 2, "avg_ticket": 60, "basket_size": 5, "avg_member": 50, "repeat_rate": 50,
        "period_days": 2, "daily_qty": 5, "last_mom": 50, "coverage": "2 cities / 1 stores / 1 products / 1 categories",
    }


def test_map_shows_every_city_whatever_city_is_chosen(spark, scratch):
    rows = [{"city": "Ash", "quantity": "2"}, {"city": "Birch", "quantity": "3"}, {"city": "Birch", "sale_date": "2025-04-01"}, {"city": "Nowhere"}]
    raw_lines(spark, rows).write.parquet(os.path.join(scratch, "order_lines.parquet"))
    spark.createDataFrame([("Ash", 1.0, 2.0), ("Birch", 3.0, 4.0)], "city string, lon double, lat double").write.parquet(os.path.join(scratch, "city_coords.parquet"))
    got = dashboard_jobs.map_points(spark, scratch, SalesFilter(city="Ash", month="2025-03")).collect()
    assert {r["city"]: r["qty"] for r in got} == {"Ash": 2, "Birch": 3}


# ---------------------------------------------------------------- filter cube

def test_cube_counts_alike_orders_before_spreading_them_over_the_patterns(spark):
    plan = cube._orders(_sales(spark, [{}]))._jdf.queryExecution().optimizedPlan().toString()
    spread = plan.index("Generate explode")
    assert "Aggregate [rows#" in plan[spread:]


def test_cube_counts_an_order_once_in_every_combination(spark):
    rows = [
        {"order_id": "o1", "product": "A", "quantity": "2", "member_pct": "40"},
        {"order_id": "o1", "product": "B", "quantity": "3", "member_pct": "40"},
        {"order_id": "o2", "product": "A", "city": "", "store_id": "S2", "sale_date": "2025-04-01", "member_pct": "70"},
    ]
    got = _by(cube.filter_cube(_sales(spark, rows)), *cube.DIMENSIONS)
    whole, a = got[None, None, None, None], got[None, None, "A", None]
    assert (whole["qty"], whole["lines"], whole["orders"], whole["stores"], whole["days"], whole["avg_member"]) == (6, 3, 2, 2, 2, 50)
    assert (a["qty"], a["orders"], a["stores"], a["days"]) == (3, 2, 2, 2)
    assert got["", None, None, None]["orders"] == 1 and got[None, None, None, "2025-03"]["orders"] == 1
    assert cube.filter_cube(_sales(spark, [{"sale_date": "bad"}])).count() == 0


# ---------------------------------------------------------------- conformed names


# ---------------------------------------------------------------- campaigns

def test_campaign_days_meet_free_days_of_their_store_and_month(spark):
    def day(number, cups, campaign="", store="A", month="03"):
        return {"sale_date": f"2025-{month}-{number:02}", "quantity": str(cups), "campaign": campaign, "store_id": store}

    rows = [day(1, 10), day(2, 20), day(3, 12, "Sale"), day(3, 18), day(4, 15, "Sale", "B"), day(5, 40, "Sale", month="04"), day(6, 0, store="C"), day(7, 6, "Zero", "C")]
    got = _by(store_days.campaign_uplift(_sales(spark, rows)), "campaign")
    assert tuple(got["Sale",]) == ("Sale", 3, 1, 1, 30.0, 15.0, 15.0, 100.0)
    assert tuple(got["Zero",]) == ("Zero", 1, 1, 1, 6.0, 0.0, 6.0, None)
    alone = store_days.campaign_uplift(_sales(spark, rows[4:5])).first()
    assert tuple(alone) == ("Sale", 1, 0, 0, None, None, None, None)


# ---------------------------------------------------------------- demand drivers

def test_drivers_equal_least_squares_with_a_constant_for_each_store(spark):
    r = np.random.default_rng(5)
    rows = []
    for store in range(4):
        for day in range(40):
            rows.append({
                "store_id": f"S{store}", "sale_date": str(dt.date(2025, 3, 1) + dt.timedelta(day)), "is_holiday": r.choice(["Y", "N"]),
                "campaign": r.choice(["", "Sale"]), "weather": r.choice(["sunny", "light rain"]), "discount": r.choice(["0", "0.1", "0.2"]),
                "member_pct": "50", "quantity": str(int(r.integers(5, 60)) * (store + 1)),
            })
    got = _by(demand.demand_drivers(_sales(spark, rows)), "driver")
    used = ["holiday", "campaign", "bad_weather", "weekend", "discount"]  # the member share never varies
    assert {k for k, in got} == set(used)
    x = np.array([[
        w["is_holiday"] == "Y", w["campaign"] != "", w["weather"] != "sunny", dt.date.fromisoformat(w["sale_date"]).weekday() > 4, float(w["discount"]),
        *(w["store_id"] == f"S{s}" for s in range(4)),
    ] for w in rows], float)
    y = np.log([float(w["quantity"]) for w in rows])
    coef, rest, _, _ = np.linalg.lstsq(x, y, rcond=None)
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rest[0] / (160 - 9))
    for i, name in enumerate(used):
        row = got[name,]
        assert (row["coef"], row["se"], row["t"]) == pytest.approx((coef[i], se[i], coef[i] / se[i])) and row["n"] == 160
        assert row["effect_pct"] == pytest.approx(100 * (math.exp(coef[i]) - 1))


def test_no_drivers_without_a_single_solution(spark):
    def day(number, holiday, campaign, cups):
        return {"sale_date": f"2025-03-{number:02}", "is_holiday": holiday, "campaign": campaign, "quantity": str(cups)}

    together = [day(3 + i, "NY"[i % 2], ["", "Sale"][i % 2], 5 + i) for i in range(5)]  # Monday to Friday
    assert demand.demand_drivers(_sales(spark, together)).count() == 0
    apart = [{**r, "campaign": ""} for r in together]
    assert [r["driver"] for r in demand.demand_drivers(_sales(spark, apart)).collect()] == ["holiday"]
    assert demand.demand_drivers(_sales(spark, apart[:2])).count() == 0
    assert demand.demand_drivers(_sales(spark, [{"sale_date": "bad"}])).count() == 0


# ---------------------------------------------------------------- store demand

def _store_year(later_cups=None):
    """Stores of 20 and 60 usual cups that sell twice as much at weekends, and one that opens after the cutoff."""
    rows = []
    for store, level in (("A", 20), ("B", 60), ("New", 40)):
        for day in range(0 if store != "New" else 71, 84):
            date = dt.date(2025, 8, 25) + dt.timedelta(day)
            cups = level * (1 + (date.weekday() > 4))
            late = later_cups is not None and date > dt.date(2025, 10, 31)
            rows.append({"store_id": store, "city": "Ash", "sale_date": str(date), "quantity": str(later_cups if late else cups)})
    return rows


# ---------------------------------------------------------------- forecast backtest

def test_backtest_of_a_short_series(spark):
    rows = [{"sale_date": f"2025-0{m}-10", "quantity": str(q)} for m, q in ((1, 10), (2, 20), (3, 40), (4, 80))]
    row, = forecast.backtest(_sales(spark, rows), ["city"]).collect()
    assert (row["origin"], row["month"], row["horizon"], row["actual"], row["inside"]) == ("2025-03", "2025-04", 1, 80, False)
    assert (row["forecast"], row["ape"]) == pytest.approx((160 / 3, 100 / 3))


def test_backtest_equals_forecasts_made_month_by_month(spark):
    months = [f"{2023 + i // 12}-{i % 12 + 1:02}" for i in range(28) if i not in (5, 20)]
    rows = [{"sale_date": f"{m}-10", "quantity": str(20 + i + 9 * (i % 12 == 3) + i * i % 7)} for i, m in enumerate(months)]
    sales = _sales(spark, rows).cache()
    got = _by(forecast.backtest(sales, ["city"]), "origin", "month")
    want = {}
    for origin in months[2::6]:
        for r in forecast.forecast(sales.where(f"month <= '{origin}'")).collect():
            if r["month"] in months:
                want[origin, r["month"]] = r
    assert want and {k for k in got if k[0] in months[2::6]} == set(want)
    for key, r in want.items():
        assert [got[key][c] for c in ("forecast", "lower", "upper")] == pytest.approx([r["forecast"], r["lower"], r["upper"]])


# ---------------------------------------------------------------- churn curve

def test_curve_points_with_ties(spark):
    scores = spark.createDataFrame([(1, 0.9, 1), (2, 0.6, 1), (3, 0.6, 0), (4, 0.2, 0)], "member_id int, proba double, churn int")
    got = _by(churn.curve(scores), "threshold")
    assert tuple(got[0.6,]) == pytest.approx((0.6, 3, 2, 2 / 3, 1.0, 0.5))
    assert tuple(got[0.2,]) == (0.2, 4, 2, 0.5, 1.0, 1.0)
    only = churn.curve(scores.where("churn = 1")).collect()
    assert all(r["fpr"] is None and r["precision"] == 1 for r in only)
    assert churn.curve(scores.limit(0)).count() == 0


def test_area_under_the_curve_is_the_auc(spark):
    r = np.random.default_rng(2)
    rows = [(i, round(float(min(max(r.normal(0.4 + 0.2 * (i % 3 == 0), 0.2), 0), 1)), 2), int(i % 3 == 0), 0) for i in range(600)]
    scores = spark.createDataFrame(rows, "member_id int, proba double, churn int, pred int")
    points = sorted((p["fpr"], p["recall"]) for p in churn.curve(scores).collect())
    area = sum((x - a) * (y + b) / 2 for (a, b), (x, y) in zip([(0.0, 0.0), *points], points))
    assert area == pytest.approx(churn.cv_metrics(scores).first()["auc"])


# ---------------------------------------------------------------- profiles from orders

def test_nothing_after_the_cutoff_reaches_a_profile(spark):
    when = dt.datetime
    orders = [
        (1, 7, 10.0, when(2000, 12, 31, 23)), (2, 7, None, when(2001, 1, 30)), (3, 7, 99.0, when(2001, 2, 1)), (4, 8, 5.0, when(2001, 1, 31)),
        (5, None, 5.0, when(2001, 1, 1)), (6, 9, 5.0, None), (7, 9, 5.0, when(2001, 3, 1)),
    ]
    lines = [(1, 0.1), (1, 0.1), (2, None), (2, 0.0), (3, 0.5), (None, 0.2)]
    got = _by(order_history.member_profiles(
        spark.createDataFrame([(7, 1, "shop"), (8, None, None), (9, 1, "shop")], "c_custkey long, c_nationkey int, c_mktsegment string"),
        spark.createDataFrame(orders, "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp_ntz"),
        spark.createDataFrame(lines, "l_orderkey long, l_discount double"),
        spark.createDataFrame([(1, "Nordland")], "n_nationkey int, n_name string"),
    ), "member_id")
    assert {k: tuple(v)[1:] for k, v in got.items()} == {(7,): ("Nordland", "shop", 2, 2, 10.0, 2, 0.5, 0), (8,): ("", "", 1, 1, 5.0, 1, 0.0, 1)}


def _orders(spark, rows):
    return spark.createDataFrame(
        [(i, c, 5.0 + c, dt.datetime.fromisoformat(day)) for i, (c, day) in enumerate(rows)],
        "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp_ntz",
    )


def test_watchlist_learns_from_half_a_year_before(spark, scratch):
    # even customers buy every month, odd ones stopped before July 2000
    rows = [(c, f"{y}-{m:02}-05") for c in range(60) for y, m in ((2000, 3), (2000, 7), (2000, 9), (2000, 12), (2001, 1), (2001, 4)) if c % 2 == 0 or (y, m) < (2000, 7)]
    rows += [(60, "2001-01-20"), (61, "2001-08-01")]

    def watchlist(orders):
        tables = {
            "customer": spark.createDataFrame([(c, 1, "shop") for c in range(62)], "c_custkey long, c_nationkey int, c_mktsegment string"),
            "orders": _orders(spark, orders), "nation": spark.createDataFrame([(1, "Nordland")], "n_nationkey int, n_name string"),
            "lineitem": spark.createDataFrame([(0, 0.1)], "l_orderkey long, l_discount double"),
        }
        folder = os.path.join(scratch, str(len(orders)))
        for name, table in tables.items():
            table.write.parquet(os.path.join(folder, f"{name}.parquet"))
        return _by(table_jobs.churn_watchlist(spark, folder), "member_id")

    got, known = watchlist(rows), watchlist([r for r in rows if r[1] < "2001-02-01"])
    assert set(got) == {(c,) for c in range(61)}
    assert all(tuple(r[:4]) == pytest.approx(tuple(known[k][:4])) for k, r in got.items())  # what came later changes no risk
    assert [got[c,]["lapsed"] for c in (0, 1, 60)] == [0, 1, 1] and {r["lapsed"] for r in known.values()} == {1}
    assert (got[0,]["recency_days"], got[1,]["recency_days"]) == (27, 333)
    assert got[1,]["proba"] > 0.5 > got[0,]["proba"]


def test_no_watchlist_from_few_customers(spark):
    few = spark.createDataFrame([(1, 5, 1, 9.0, 3, 0.1, 0)], "member_id long, recency_days int, frequency int, monetary double, tenure_months int, promo_sensitivity double, churn int")
    assert churn.watchlist(few, few).count() == 0


def test_cohort_months_without_orders_have_rows(spark):
    orders = [(1, "A", 5.0, 1), (2, "B", 7.0, 1), (3, "A", None, 3)]
    df = spark.createDataFrame([(k, ord(c), p, dt.datetime(2024, m, 9)) for k, c, p, m in orders], "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp_ntz")
    got = sorted(tuple(r[c] for c in ("cohort", "age", "customers", "active", "repeated", "repeat_rate", "revenue")) for r in order_history.repeat_purchase_cohorts(df).collect())
    assert got == [("2024-01", 0, 2, 2, 0, 0.0, 12.0), ("2024-01", 1, 2, 0, 0, 0.0, 0.0), ("2024-01", 2, 2, 1, 1, 50.0, 0.0)]
    assert order_history.repeat_purchase_cohorts(df.limit(0)).count() == 0


# ---------------------------------------------------------------- bundles, bridge, conflicts


def test_bridge_of_a_city(spark):
    rows = [
        {"sale_date": "2025-01-05", "quantity": "10", "unit_price": "20", "revenue": "200"}, {"sale_date": "2025-02-05", "quantity": "0", "revenue": "0"},
        {"sale_date": "2025-03-05", "quantity": "20", "unit_price": "23", "revenue": "440"},
    ]
    row, = bridge.revenue_bridge(_sales(spark, rows)).collect()
    assert tuple(row)[1:] == ("2025-03", "2025-01", 440.0, 240.0, 200.0, 0.0, 60.0, -20.0)


# ---------------------------------------------------------------- CSV exports

def test_csv_files_with_line_breaks_and_headings_in_any_order(spark, scratch):
    # made-up exports: a product name over two lines, other columns first in the second file, a short line
    folder = os.path.join(scratch, "lines files")
    os.makedirs(folder)
    head = ["line_no", "sale_date", "city", "store_id", "order_id", "product", "unit_price", "quantity", "discount", "revenue", "member_pct", "weather", "campaign"]
    first = ["1", "2025-03-04", '"Ash, ""moor"""', "S1", "O1", '"Plum\n tea"', "20", "2", "0", "40", "50", "sunny", "Sale"]
    second = ["2", "2025-03-05", "Ash", "S1", "O2", "Mint", "20", "3", "0", "60", "50"]
    turned = ["3", "2025-03-06", "Ash", "S1", "O3", "Plum", "20", "4", "0", "80", "50", "sunny", ""]
    with open(os.path.join(folder, "a.csv"), "w", newline="") as file:
        file.write("\r\n".join(map(",".join, (head, first, second))) + "\r\n")
    with open(os.path.join(folder, "b.csv"), "w") as file:
        file.write("\n".join(map(",".join, (head[::-1], turned[::-1]))))
    got = _by(table_jobs.ingest_csv_exports(spark, folder, os.path.join(scratch, "none"), os.path.join(scratch, "store")), "line_no")
    assert [(got[k,]["city"], got[k,]["product"], got[k,]["quantity"], got[k,]["campaign"]) for k in (1, 2, 3)] == [
        ('Ash, "moor"', "Plum\n tea", 2, "Sale"), ("Ash", "Mint", 3, ""), ("Ash", "Plum", 4, ""),
    ]
    assert len(got) == 3 and spark.read.parquet(os.path.join(scratch, "store", "members")).count() == 0
