"""Validation of raw order lines and member rows."""

from __future__ import annotations

import os

import pytest

from rows import raw_lines
from brewlens.operators.filters import SalesFilter, apply_filter, split_items
from brewlens.sources import ingest
from brewlens.sources.raw import MEMBER_PROFILE_SCHEMA, read_member_profiles_csv, read_order_lines_csv


def _reasons(spark, rows):
    raw = raw_lines(spark, rows)
    q = {r["line_no"]: r["reason"] for r in ingest.quarantine_from_raw(raw).collect()}
    good = {r["line_no"]: r for r in ingest.sales_from_raw(raw).collect()}
    return q, good


def test_reject_reasons_in_check_order(spark):
    # made-up export lines, most with a deliberate defect
    rows = [
        {},                                        # 1 good
        {"sale_date": "2025/01/01"},               # 2 bad_date
        {"sale_date": "2025-13-99"},               # 3 invalid_calendar
        {"order_id": "   "},                       # 4 blank_order
        {"quantity": "abc"},                       # 5 unparsable
        {"quantity": "-1"},                        # 6 negative
        {"quantity": "2.7"},                       # 7 good, 2 cups
        {"discount": "1.2"},                       # 8 bad_discount
        {"revenue": "-0.1"},                       # 9 negative
        {"revenue": "nan"},                        # 10 non_finite
        {"sale_date": "2025-02-30"},               # 11 invalid_calendar
        {"unit_price": "1,234.5"},                 # 12 unparsable
        {"member_pct": "-NaN"},                    # 13 non_finite
        {"revenue": "inf", "quantity": "x"},       # 14 unparsable comes before non_finite
        {"sale_date": None, "order_id": None},     # 15 bad_date comes first
        {"quantity": None},                        # 16 unparsable
        {"discount": "10%"},                       # 17 unparsable
    ]
    q, good = _reasons(spark, rows)
    assert q == {
        2: "bad_date", 3: "invalid_calendar", 4: "blank_order", 5: "unparsable",
        6: "negative", 8: "bad_discount", 9: "negative", 10: "non_finite",
        11: "invalid_calendar", 12: "unparsable", 13: "non_finite", 14: "unparsable",
        15: "bad_date", 16: "unparsable", 17: "unparsable",
    }
    assert set(good) == {1, 7}
    assert good[7]["quantity"] == 2


def test_trims_unicode_space_and_keeps_case(spark):
    rows = [{"city": " Ashvenmoor　", "product": "plum  velvet foam\t",
             "quantity": " 3 ", "sale_date": " 2025-03-04"}]
    _, good = _reasons(spark, rows)
    r = good[1]
    assert r["city"] == "Ashvenmoor"
    assert r["product"] == "plum  velvet foam"
    assert r["quantity"] == 3
    assert r["month"] == "2025-03"


def test_null_text_becomes_empty_and_copies_count_once(spark):
    rows = [{"line_no": 5, "campaign": None, "weather": None}, {"line_no": 5, "campaign": None, "weather": None}]
    raw = raw_lines(spark, rows)
    sales = ingest.sales_from_raw(raw).collect()
    assert len(sales) == 1
    assert sales[0]["campaign"] == "" and sales[0]["weather"] == ""
    counts = {r["status"]: r["lines"] for r in ingest.reject_counts(raw).collect()}
    assert counts == {"loaded": 1}


def test_members_parse_rules(spark):
    # made-up member rows, some with deliberately unparsable measures
    rows = [
        (1, "A", "store", "12", "3", "100.5", "10", "0.5", "0"),
        (2, "A", "store", "12.0", "3", "100.5", "10", "0.5", "0"),    # decimal integer
        (3, " B", None, " 7 ", "+2", "1e2", "0", ".25", "1"),         # untrimmed city kept
        (4, "A", "store", "12", "3", "1,024.5", "10", "0.5", "0"),    # thousands separator
        (5, "A", "store", "12", "3", "nan", "10", "0.5", "0"),        # non-finite
        (6, "A", "store", "", "3", "10", "10", "0.5", "0"),           # empty
        (1, "A", "store", "12", "3", "100.5", "10", "0.5", "0"),      # exact copy
    ]
    raw = spark.createDataFrame(rows, MEMBER_PROFILE_SCHEMA)
    members = {r["member_id"]: r for r in ingest.members_from_raw(raw).collect()}
    assert set(members) == {1, 3}
    assert members[3]["city"] == " B" and members[3]["channel"] == ""
    assert members[3]["frequency"] == 2 and members[3]["monetary"] == 100.0
    counts = {r["status"]: r["members"] for r in ingest.member_counts(raw).collect()}
    assert counts == {"loaded": 2, "dropped": 4}


def test_filter_items_are_not_trimmed():
    assert split_items("A,,B") == ["A", "B"]
    assert split_items("") == []
    assert split_items(" A") == [" A"]


def test_filter_applies_fields_and_month(spark):
    rows = [
        {"city": "A", "sale_date": "2025-03-04"},
        {"city": "B", "sale_date": "2025-03-05"},
        {"city": "A", "sale_date": "2025-04-01"},
        {"city": "a", "sale_date": "2025-03-04"},
    ]
    sales = ingest.sales_from_raw(raw_lines(spark, rows))
    got = apply_filter(sales, SalesFilter(city="A,,B", month="2025-03"))
    assert sorted(r["line_no"] for r in got.collect()) == [1, 2]
    assert apply_filter(sales, SalesFilter()).count() == 4


def test_startup_load_loads_once_then_keeps(spark, data_root, scratch):
    import os
    first = {r["table_name"]: (r["action"], r["rows"])
             for r in ingest.startup_load(spark, os.path.join(data_root, "sf0.001"), scratch).collect()}
    second = {r["table_name"]: (r["action"], r["rows"])
              for r in ingest.startup_load(spark, os.path.join(data_root, "sf0.001"), scratch).collect()}
    assert first["sales"][0] == "loaded" and first["members"][0] == "loaded"
    assert second == {"sales": ("kept", first["sales"][1]), "members": ("kept", first["members"][1])}


def test_raw_prefilter_keeps_every_line_the_filter_keeps(spark, data_root):
    import os

    from brewlens.operators.filters import prefilter_raw
    from brewlens.sources.raw import read_order_lines

    folder = os.path.join(data_root, "odd")
    raw = read_order_lines(spark, folder)
    sales = ingest.sales_from_raw(raw)
    for flt in (SalesFilter(city="Ashvenmoor,Brellick"), SalesFilter(month="2025-07"),
                SalesFilter(product="Plum Velvet Foam", category="fruit tea,milk tea", month="2025-02")):
        want = sorted(r[0] for r in apply_filter(sales, flt).select("line_no").collect())
        got = sorted(r[0] for r in apply_filter(ingest.sales_from_raw(prefilter_raw(raw, flt)), flt)
                     .select("line_no").collect())
        assert got == want and len(want) > 0


def test_ingested_table_follows_the_export(spark, scratch):
    import os

    from rows import raw_lines
    from brewlens.sources.tables import export_fingerprint, ingested_sales

    path = os.path.join(scratch, "order_lines.parquet")
    raw_lines(spark, [{"quantity": "2"}, {"quantity": "3"}]).write.parquet(path)
    first = export_fingerprint(spark, scratch)
    assert sorted(r["quantity"] for r in ingested_sales(spark, scratch).collect()) == [2, 3]
    assert export_fingerprint(spark, scratch) == first
    raw_lines(spark, [{"quantity": "4"}, {"quantity": "5"}, {"quantity": "6"}]).write.mode("overwrite").parquet(path)
    assert export_fingerprint(spark, scratch) != first
    assert sorted(r["quantity"] for r in ingested_sales(spark, scratch).collect()) == [4, 5, 6]


def test_ingested_table_follows_every_file_of_the_export(spark, scratch):
    import shutil

    from brewlens.sources.tables import ingested_sales

    def export(name, *quantities):
        folder = os.path.join(scratch, name)
        raw_lines(spark, [{"quantity": q} for q in quantities]).coalesce(1).write.parquet(folder)
        return next(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))

    def quantities():
        return sorted(r["quantity"] for r in ingested_sales(spark, scratch).collect())

    day = os.path.join(scratch, "order_lines.parquet", "day=1")
    os.makedirs(day)
    shutil.copyfile(export("first", "2", "3"), os.path.join(day, "a.parquet"))
    top = os.stat(os.path.dirname(day)).st_mtime_ns
    assert quantities() == [2, 3]
    shutil.copyfile(export("corrected", "4", "5", "6"), os.path.join(day, "a.parquet"))  # same file, new content
    assert quantities() == [4, 5, 6]
    spark.read.parquet(os.path.join(scratch, "first")).selectExpr("line_no + 10 AS line_no", "* EXCEPT (line_no)").coalesce(1).write.parquet(os.path.join(scratch, "more"))
    more = next(f for f in os.listdir(os.path.join(scratch, "more")) if f.endswith(".parquet"))
    shutil.copyfile(os.path.join(scratch, "more", more), os.path.join(day, "b.parquet"))
    assert quantities() == [2, 3, 4, 5, 6]
    assert os.stat(os.path.dirname(day)).st_mtime_ns == top


def test_ingest_jobs_report_counts(spark, data_root, scratch):
    import os

    from brewlens.plans import table_jobs as T

    folder = os.path.join(data_root, "odd")
    sales = T.ingest_order_lines(spark, folder, store_dir=scratch)
    counts = {r["status"]: r["lines"] for r in spark.read.parquet(os.path.join(scratch, "sales_ingest_counts")).collect()}
    assert counts["loaded"] == sales.count()
    members = T.ingest_member_profiles(spark, folder, store_dir=scratch)
    mc = {r["status"]: r["members"] for r in spark.read.parquet(os.path.join(scratch, "members_ingest_counts")).collect()}
    assert mc["loaded"] == members.count()
    from brewlens.sources.raw import read_member_profiles, read_order_lines
    assert mc == {r["status"]: r["members"] for r in ingest.member_counts(read_member_profiles(spark, folder)).collect()}
    assert counts == {r["status"]: r["lines"] for r in ingest.reject_counts(read_order_lines(spark, folder)).collect()}


def test_parallel_first_reads_share_one_table(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    from brewlens.sources.tables import ingested_sales, sales_table_dir

    raw_lines(spark, [{}, {"quantity": "3"}]).write.parquet(os.path.join(scratch, "order_lines.parquet"))
    # what a writer that died leaves behind
    os.makedirs(os.path.join(sales_table_dir(spark, scratch).removeprefix("file:"), "part-dead", "_temporary"))
    with ThreadPoolExecutor(6) as pool:
        assert list(pool.map(lambda _: ingested_sales(spark, scratch).count(), range(6))) == [2] * 6


def test_a_published_table_is_found_again_and_not_written_twice(spark, scratch):
    from brewlens.sources import tables

    raw_lines(spark, [{}, {"quantity": "3"}]).write.parquet(os.path.join(scratch, "order_lines.parquet"))
    spark.conf.set(tables.TABLES_SETTING, os.path.join(scratch, "shared"))
    try:
        assert tables.ingested_sales(spark, scratch).count() == 2
        folder = tables.sales_table_dir(spark, scratch)
    finally:
        spark.conf.unset(tables.TABLES_SETTING)
    assert folder.startswith(os.path.join(scratch, "shared"))

    def write(path):
        raise AssertionError("written again")

    assert ingest.read_sales_table(spark, tables.published_table(spark, folder, write)).count() == 2
    assert len([f for f in os.listdir(folder) if not f.startswith(".")]) == 2  # the table and the note


def test_without_a_member_export_there_are_no_members(spark, scratch):
    from brewlens.plans import table_jobs as T

    assert T.ingest_member_profiles(spark, scratch).count() == 0
    assert T.churn_cv_scores(spark, scratch).count() == 0


def test_startup_load_keeps_a_table_it_cannot_read(spark, scratch, data_root):
    folder = os.path.join(scratch, "sales", "month=2025-01")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.parquet"), "w") as file:
        file.write("damaged")
    with pytest.raises(Exception, match="part-0"):
        ingest.startup_load(spark, os.path.join(data_root, "sf0.001"), scratch)
    assert os.listdir(folder) == ["part-0.parquet"]


def test_csv_exports(spark, tmp_path):
    # made-up export files; the second line has a bad date, the last one lacks its trailing fields
    (tmp_path / "lines.csv").write_text(
        "日期,城市,门店编号,订单号,产品名称,产品类别,单价(元),销量(杯),折扣,实付金额(元),会员占比(%),天气,季节,是否节假日,营销活动\n"
        '2025-03-04,Ashvenmoor,S1,O1,"Plum, ""velvet""",tea,20.0,2,0.1,36.0,50,sunny,spring,N,\n'
        "2025/03/04,Ashvenmoor,S1,O2,Plum,tea,20.0,2,0.1,36.0,50,sunny,spring,N,\n"
        "2025-03-05,Ashvenmoor,S1,O3,Plum,tea,20.0,1,0,20.0,50\n",
        encoding="utf-8",
    )
    raw = read_order_lines_csv(spark, str(tmp_path / "lines.csv"))
    good = {r["order_id"]: r for r in ingest.sales_from_raw(raw).collect()}
    assert set(good) == {"O1", "O3"}
    assert good["O1"]["product"] == 'Plum, "velvet"' and good["O1"]["quantity"] == 2
    assert good["O3"]["weather"] == "" and good["O3"]["batch_ts"] is not None
    assert [(r["order_id"], r["reason"]) for r in ingest.quarantine_from_raw(raw).collect()] == [("O2", "bad_date")]

    (tmp_path / "members.csv").write_text(
        "member_id,city,channel,tenure_months,frequency,monetary,recency_days,promo_sensitivity,churn\n"
        "1,Ashvenmoor,app,12,3,99.5,7,0.2,0\nx,Ashvenmoor,app,12,3,99.5,7,0.2,0\n2,Ashvenmoor,app,?,3,99.5,7,0.2,0\n"
    )
    members = ingest.members_from_raw(read_member_profiles_csv(spark, str(tmp_path / "members.csv"))).collect()
    assert [(m["member_id"], m["monetary"], m["churn"]) for m in members] == [(1, 99.5, 0)]


@pytest.mark.parametrize("most", [ingest.MOST_REPEATED_LINES, 0])
def test_written_sales_are_those_of_the_export_whatever_was_delivered_again(spark, scratch, monkeypatch, most):
    monkeypatch.setattr(ingest, "MOST_REPEATED_LINES", most)
    rows = [{"line_no": n, "sale_date": f"2025-{1 + n % 12:02}-03", "quantity": "x" if n % 7 == 0 else "2"} for n in range(40)]
    raw = raw_lines(spark, rows + rows[:15] + rows[:5] + [{"line_no": None}] * 2)
    ingest.write_sales_of(raw, scratch)
    written = ingest.read_sales_table(spark, scratch).collect()
    assert sorted(written, key=str) == sorted(ingest.sales_from_raw(raw).collect(), key=str)
    assert len(written) == 35
    assert spark.conf.get(ingest.OPEN_FILES_SETTING) == "0"
