"""Text cleaning and number recognition shared by the ingest jobs.

Exports arrive as text. These helpers are plain Column expressions, so they
stay inside whole-stage code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad .. hair space (U+2000-U+200A), line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Spellings of not-a-number and infinity, any letter case, optional sign.
NAN_PATTERN = r"^[+-]?[nN][aA][nN]$"
INF_PATTERN = r"^[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])$"
# Any number text the export may carry: a decimal number or a NaN/infinity
# spelling, each with an optional sign.
NUMBER_PATTERN = (
    r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|[nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])$"
)
# An integer: optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# An ISO calendar day as text: four digits, dash, two digits, dash, two digits.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def clean_text(col: Column | str) -> Column:
    """Trim Unicode white space at both ends; null becomes ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.trim(c, F.lit(WHITESPACE)), F.lit(""))


def number_value(trimmed: Column) -> Column:
    """Double value of trimmed number text; null when it is not a number.

    One pattern match per value. The SQL cast reads every matching text except
    signed NaN spellings, which are the only matches it leaves null.
    """
    return F.when(
        trimmed.rlike(NUMBER_PATTERN),
        F.coalesce(trimmed.try_cast("double"), F.lit(float("nan"))),
    )


def is_finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def shortest_float_text(value: Column) -> Column:
    """Shortest decimal text that reads back as the same double, in the common
    repr layout: plain digits for 1e-4 <= |x| < 1e16 ('0.0', '0.05', '0.0001'),
    otherwise a mantissa and a signed two-digit exponent ('1e-05', '1.5e+16').

    The first of 15, 16 and 17 significant digits that reads back is the shortest.
    """
    def digits_of(places: int) -> Column:
        return F.format_string(f"%.{places - 1}e", value)

    text = (
        F.when(digits_of(15).try_cast("double") == value, digits_of(15))
        .when(digits_of(16).try_cast("double") == value, digits_of(16))
        .otherwise(digits_of(17))
    )
    negative = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    exponent = F.substring_index(text, "e", -1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(text, "e", 1), r"[-.]", ""), "(?<=.)0+$", "")
    whole = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), "0")
    fraction = F.substring(whole, exponent + 2, 400)
    scientific = F.concat(
        F.substring(digits, 1, 1), F.when(F.length(digits) > 1, F.concat(F.lit("."), F.substring(digits, 2, 400))).otherwise(F.lit("")),
        F.when(exponent < 0, F.lit("e-")).otherwise(F.lit("e+")),
        F.when(F.abs(exponent) < 10, F.lit("0")).otherwise(F.lit("")), F.abs(exponent).cast("string"),
    )
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), value.cast("string")).otherwise(F.concat(
        negative,
        F.when((exponent < -4) | (exponent >= 16), scientific)
        .when(exponent < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits))
        .otherwise(F.concat(F.substring(whole, 1, exponent + 1), F.lit("."), F.when(fraction == "", F.lit("0")).otherwise(fraction))),
    ))
