"""What drives the cups of a store-day, with all drivers weighed against each other.

Comparing holidays with other days also compares the weather, campaigns and
discounts that happen to go with them. A least-squares fit of all drivers at
once tells them apart. Each store is compared with itself: its own means are
taken off first. All that the fit needs is a small matrix of summed
cross-products, so only that reaches the driver, whatever the number of store-days.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DRIVERS = ["holiday", "campaign", "bad_weather", "weekend", "discount", "member"]
BAD_WEATHER = ["light rain", "thunderstorm", "overcast"]
RESULT = "driver string, coef double, se double, t double, effect_pct double, n bigint"
#: Drivers whose scaled cross-products have a smaller eigenvalue than this can't be told apart.
SMALLEST_EIGENVALUE = 1e-10


def driver_units(sales: DataFrame) -> DataFrame:
    """Store-days with cups: y = ln of the cups, and the value of each driver."""

    def any_row(condition: Column) -> Column:
        return F.max(condition.cast("double"))

    units = sales.groupBy("store_id", "date").agg(
        F.sum("quantity").alias("cups"),
        any_row(F.col("is_holiday") == "Y").alias("holiday"),
        any_row(F.col("campaign") != "").alias("campaign"),
        any_row(F.col("weather").isin(BAD_WEATHER)).alias("bad_weather"),
        F.max("discount").alias("discount"),
        F.avg("member_pct").alias("member"),
    )
    weekend = F.dayofweek("date").isin(1, 7).cast("double")
    return units.where("cups > 0").select("store_id", F.log("cups").alias("y"), weekend.alias("weekend"), *(d for d in DRIVERS if d != "weekend"))


def demand_drivers(sales: DataFrame) -> DataFrame:
    """One row per driver: its effect on ln cups, standard error, t value and effect in percent.

    Drivers that vary within no store are left out. There are no rows when the
    store-days are too few, or when drivers always change together, so that no single solution exists.
    """
    spark = sales.sparkSession
    names = ["y", *DRIVERS]
    pairs = list(combinations_with_replacement(names, 2))
    by_store = driver_units(sales).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"),
        *((F.covar_pop(a, b) * F.count(F.lit(1))).alias(f"{a}_{b}") for a, b in pairs),
        *((F.min(d) < F.max(d)).alias(f"varies_{d}") for d in DRIVERS),
    )
    total = by_store.agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("stores"),
        *(F.sum(f"{a}_{b}").alias(f"{a}_{b}") for a, b in pairs), *(F.max(f"varies_{d}").alias(f"varies_{d}") for d in DRIVERS),
    ).first()
    used = [d for d in DRIVERS if total[f"varies_{d}"]]
    df = (total["n"] or 0) - total["stores"] - len(used)
    if not used or df < 1:
        return spark.createDataFrame([], RESULT)

    def summed(a: str, b: str) -> float:
        return total[f"{a}_{b}"] if names.index(a) <= names.index(b) else total[f"{b}_{a}"]

    products = np.array([[summed(a, b) for b in used] for a in used])
    with_y = np.array([summed("y", d) for d in used])
    scale = np.sqrt(np.diag(products))
    scaled = products / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled)[0] < SMALLEST_EIGENVALUE:
        return spark.createDataFrame([], RESULT)
    inverse = np.linalg.inv(scaled) / np.outer(scale, scale)
    coef = inverse @ with_y
    rest = summed("y", "y") - float(coef @ with_y)
    rest = rest if rest > 1e-12 * summed("y", "y") else 0.0  # below that only rounding is left
    errors = np.sqrt(np.diag(inverse) * rest / df)
    return spark.createDataFrame(
        [(d, float(c), float(e), float(c / e) if e else None, 100 * math.expm1(c), total["n"]) for d, c, e in zip(used, coef, errors)], RESULT
    )
