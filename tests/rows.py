"""Builders of small raw export rows for tests."""

from __future__ import annotations

import datetime as dt

from brewlens.sources.raw import ORDER_LINE_SCHEMA, ORDER_LINE_TEXT_COLUMNS

DEFAULT_LINE = {
    "sale_date": "2025-03-04", "city": "Ashvenmoor", "store_id": "ASV-00001",
    "order_id": "ASV-00001-20250304-0100001", "product": "Plum Velvet Foam",
    "category": "fruit tea", "unit_price": "20.0", "quantity": "1", "discount": "0.0",
    "revenue": "20.0", "member_pct": "50", "weather": "sunny", "season": "spring",
    "is_holiday": "N", "campaign": "",
}


def raw_lines(spark, rows: list[dict], start: int = 1):
    """Raw order lines: each dict overrides the default text fields.

    ``line_no`` and ``batch_ts`` may be given; otherwise lines are numbered
    from ``start`` and arrive the day after the sale.
    """
    out = []
    for i, r in enumerate(rows):
        fields = {**DEFAULT_LINE, **r}
        line_no = r.get("line_no", start + i)
        ts = r.get("batch_ts", dt.datetime(2025, 3, 5, 2, 0, 0))
        out.append((line_no, ts, *[fields[c] for c in ORDER_LINE_TEXT_COLUMNS]))
    return spark.createDataFrame(out, ORDER_LINE_SCHEMA)
