"""Number recognition and trimming against a direct Python statement of the rules."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brewlens.functions.text import WHITESPACE, clean_text, number_value

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)


def python_value(text: str | None):
    """Trim Unicode white space; a decimal or NaN/infinity spelling parses."""
    t = (text or "").strip(WHITESPACE)
    if DECIMAL.fullmatch(t) or SPECIAL.fullmatch(t):
        return float(t)
    return None


pieces = st.sampled_from(
    ["1", "2.7", ".5", "5.", "1e3", "-4", "+0.25", "nan", "-NaN", "Inf", "-infinity", "abc",
     "1,234.5", "10%", "", "N/A", "1_000", "1e", "e5", "--1", "0x1A", "1.2.3", "7E-2"]
)
spaces = st.sampled_from(["", " ", "\t", " ", "　", "  "])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(spaces, pieces, spaces), min_size=150, max_size=150))
def test_number_rule_matches_python(spark, items):
    texts = [a + p + b for a, p, b in items] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(number_value(clean_text("t"))).collect()]
    for text, g in zip(texts, got):
        want = python_value(text)
        if want is None or g is None:
            assert g is None and want is None, (text, g, want)
        elif math.isnan(want):
            assert math.isnan(g), text
        else:
            assert g == want, (text, g, want)


def test_trim_removes_unicode_space_only_at_the_ends(spark):
    texts = ["  Plum  Velvet　", "\tA B\n", " x ", None, "   "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clean_text("t")).collect()]
    assert got == ["Plum  Velvet", "A B", "x", "", ""]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=0, max_value=1, allow_nan=False),
    st.sampled_from([0.0, 0.05, 0.12, 1.0, 1e-4, 1.5e-4, 9.99e-4, 1e-5, 2.5e-7, 0.001, 1e7, 1.5e7, 1e16, 123456789.25, 5.960464477539063e-08, 0.1 + 0.2]),
), min_size=60, max_size=60))
def test_shortest_float_text_matches_repr(spark, values):
    from brewlens.functions.text import shortest_float_text

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(shortest_float_text(F.col("x"))).collect()]
    for v, g in zip(values, got):
        assert float(g) == v, (v, g)
        # subnormal doubles: the JVM's digit generation (before Java 19) may
        # give a longer text that still reads back; the layout is checked above
        if v == 0 or v >= 2.2250738585072014e-308:
            assert g == repr(v), (v, g)
