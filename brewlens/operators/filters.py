"""Dashboard filters on city, category, product and month.

Each of city, category and product is a comma-separated text; empty items are
dropped, items are not trimmed, and an empty list leaves the field unfiltered.
Month is a single 'yyyy-MM' value. Every dashboard analysis takes the filtered
sales rows, so the filter is applied once, before any shuffle; the month
predicate is written as a date range as well, which lets a month-partitioned
sales table prune folders and Parquet row groups.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlens.functions.text import clean_text


def split_items(text: str | None) -> list[str]:
    """Non-empty items of a comma-separated text, untrimmed ('A,,B' -> A, B)."""
    if not text:
        return []
    return [item for item in text.split(",") if item != ""]


@dataclass(frozen=True)
class SalesFilter:
    city: str = ""
    category: str = ""
    product: str = ""
    month: str = ""

    def is_empty(self) -> bool:
        return not (split_items(self.city) or split_items(self.category)
                    or split_items(self.product) or self.month)

    def only(self, *fields: str) -> "SalesFilter":
        """The same filter keeping only the named fields (others unfiltered)."""
        return SalesFilter(**{f: getattr(self, f) for f in fields})


NO_FILTER = SalesFilter()


def _month_bounds(month: str) -> tuple[dt.date, dt.date] | None:
    try:
        start = dt.datetime.strptime(month, "%Y-%m").date()
    except ValueError:
        return None
    nxt = dt.date(start.year + (start.month // 12), start.month % 12 + 1, 1)
    return start, nxt


def prefilter_raw(raw: DataFrame, flt: SalesFilter | None) -> DataFrame:
    """Raw export lines that can pass the filter, before any shuffle.

    Copies of a line are exact, so keeping or dropping lines here cannot
    change which line_no survive. The conditions compare the trimmed text the
    ingest would produce, so no line that passes ``apply_filter`` after
    validation is dropped; ``apply_filter`` still runs afterwards. A filtered
    dashboard view thus shuffles only the lines of its cities, products or
    month.
    """
    if flt is None or flt.is_empty():
        return raw
    out = raw
    for field in ("city", "category", "product"):
        items = split_items(getattr(flt, field))
        if items:
            out = out.where(clean_text(field).isin(items))
    if flt.month:
        out = out.where(F.substring(clean_text("sale_date"), 1, 7) == flt.month)
    return out


def apply_filter(sales: DataFrame, flt: SalesFilter | None) -> DataFrame:
    """Sales rows matching the filter; exact comparisons (case, space, form)."""
    if flt is None or flt.is_empty():
        return sales
    out = sales
    for field in ("city", "category", "product"):
        items = split_items(getattr(flt, field))
        if items:
            out = out.where(F.col(field).isin(items))
    if flt.month:
        bounds = _month_bounds(flt.month)
        if bounds:
            out = out.where((F.col("date") >= F.lit(bounds[0])) & (F.col("date") < F.lit(bounds[1])))
        out = out.where(F.col("month") == flt.month)
    return out
