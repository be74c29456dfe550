"""Monthly cup forecast: linear trend plus calendar-month seasonal term.

The monthly series (one row per month present, or per city and month) is one
aggregate; the least-squares fit, detrended values, seasonal means and
residual spread are windows over those few rows. The three forecast months are
generated per series with ``sequence`` and ``explode``; the seasonal term of a
future month comes from a small map of calendar month to seasonal mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlens.sources.ingest import SALES_CTE

HORIZON = 3
MIN_MONTHS = 3
Z_95 = 1.96
#: Cups by which an actual value may miss the band through rounding alone.
NEAR_MISS = 1e-6


def fitted_history(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    """History months with index, fit, detrended value and seasonal term."""
    keys = list(by or [])
    monthly = sales.groupBy(*keys, "month").agg(F.sum("quantity").cast("bigint").alias("qty"))
    whole = Window.partitionBy(*keys)
    idx = monthly.withColumn(
        "idx", (F.row_number().over(whole.orderBy("month")) - 1).cast("int")
    ).withColumn("n", F.count(F.lit(1)).over(whole))
    fit = idx.withColumn("slope", F.regr_slope("qty", "idx").over(whole)).withColumn(
        "intercept", F.regr_intercept("qty", "idx").over(whole)
    ).where(F.col("n") >= MIN_MONTHS)
    fit = fit.withColumn("trend", F.col("intercept") + F.col("slope") * F.col("idx"))
    fit = fit.withColumn("detrended", F.col("qty") - F.col("trend"))
    fit = fit.withColumn("cal", F.substring("month", 6, 2).cast("int"))
    fit = fit.withColumn("seasonal", F.avg("detrended").over(Window.partitionBy(*keys, "cal")))
    return fit.withColumn(
        "rstd",
        F.sqrt(F.sum(F.col("detrended") ** 2).over(whole) / F.greatest(F.lit(1), F.col("n") - 2)),
    )


def forecast_history(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    keys = list(by or [])
    return fitted_history(sales, keys).select(
        *keys, "month", "idx", "qty", "trend", "detrended", "seasonal"
    )


def _fit_summary(hist: DataFrame, keys: list[str]) -> DataFrame:
    """One row per series: fit, last month, season map and peak month."""
    per_cal = hist.groupBy(*keys, "cal").agg(
        F.first("seasonal").alias("season"), F.min("idx").alias("first_idx"),
        F.first("slope").alias("slope"), F.first("intercept").alias("intercept"),
        F.first("rstd").alias("rstd"), F.first("n").alias("n"), F.max("month").alias("last"),
    )
    summary = per_cal.groupBy(*keys).agg(
        F.first("slope").alias("slope"), F.first("intercept").alias("intercept"),
        F.first("rstd").alias("rstd"), F.first("n").alias("n"), F.max("last").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("cal", "season"))).alias("season_of"),
        F.max_by("cal", F.struct(F.col("season"), -F.col("first_idx"))).alias("peak_month"),
    )
    # a global aggregate yields one row even without history months
    return summary.where(F.col("n").isNotNull())


def forecast(sales: DataFrame, by: list[str] | None = None, horizon: int = HORIZON) -> DataFrame:
    """Next ``horizon`` calendar months after the last month present."""
    keys = list(by or [])
    fit = _fit_summary(fitted_history(sales, keys), keys)
    ahead = fit.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    day = F.add_months(F.to_date(F.concat(F.col("last"), F.lit("-01"))), F.col("k"))
    season = F.coalesce(F.element_at(F.col("season_of"), F.month(day)), F.lit(0.0))
    value = F.col("intercept") + F.col("slope") * (F.col("n") - 1 + F.col("k")) + season
    band = Z_95 * F.col("rstd")
    return ahead.select(
        *keys,
        F.date_format(day, "yyyy-MM").alias("month"),
        value.alias("forecast"),
        (value - band).alias("lower"),
        (value + band).alias("upper"),
        (2 * band).alias("width"),
    )


def seasonal_peak(sales: DataFrame) -> DataFrame:
    """Slope, intercept, residual spread and the strongest seasonal month."""
    fit = _fit_summary(fitted_history(sales), [])
    return fit.select("slope", "intercept", "rstd", F.col("peak_month").cast("int"))


def backtest(sales: DataFrame, by: list[str]) -> DataFrame:
    """Forecasts made from every past month of every series, beside what was sold.

    A fit needs only sums over the months up to its origin, so running windows
    give the fits of all origins at once. The seasonal term of a month comes
    from the same calendar month of earlier years, all of which lie before the origin.
    """
    monthly = sales.groupBy(*by, "month").agg(F.sum("quantity").cast("bigint").alias("actual"))
    in_order = Window.partitionBy(*by).orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    years_before = Window.partitionBy(*by, F.substring("month", 6, 2)).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    series = monthly.withColumn("idx", F.row_number().over(in_order) - 1).withColumn("number", number)
    squares = F.regr_syy("actual", "idx").over(so_far) - F.regr_slope("actual", "idx").over(so_far) * F.regr_sxy("actual", "idx").over(so_far)
    fits = series.withColumn("fit", F.struct(
        F.col("month").alias("origin"), F.col("number").alias("number"), F.col("idx").alias("idx"),
        F.regr_slope("actual", "idx").over(so_far).alias("slope"), F.regr_intercept("actual", "idx").over(so_far).alias("intercept"),
        F.sqrt(F.greatest(squares, F.lit(0.0)) / F.greatest(F.lit(1), F.col("idx") - 1)).alias("rstd"),
    ))
    # the origins of a month's forecasts are among the months just before it
    origins = F.array(*(F.lag("fit", k).over(in_order) for k in range(1, HORIZON + 1)))
    made = fits.select(
        *by, "month", "actual", "number", origins.alias("fits"),
        F.avg("actual").over(years_before).alias("usual"), F.avg("idx").over(years_before).alias("usual_idx"),
    ).select("*", F.explode("fits").alias("o"))
    horizon = (F.col("number") - F.col("o.number")).cast("int")
    trend = F.col("o.intercept") + F.col("o.slope") * (F.col("o.idx") + horizon)
    season = F.coalesce(F.col("usual") - F.col("o.intercept") - F.col("o.slope") * F.col("usual_idx"), F.lit(0.0))
    band = Z_95 * F.col("o.rstd")
    value, actual = F.col("forecast"), F.col("actual")
    return (
        made.where((F.col("o.idx") >= MIN_MONTHS - 1) & (horizon <= HORIZON))
        .select(*by, "o.origin", "month", horizon.alias("horizon"), (trend + season).alias("forecast"), band.alias("band"), "actual")
        .select(
            *by, "origin", "month", "horizon", "forecast", (value - F.col("band")).alias("lower"), (value + F.col("band")).alias("upper"), "actual",
            F.when(actual != 0, 100 * F.abs(value - actual) / actual).alias("ape"),
            (F.abs(value - actual) <= F.col("band") + NEAR_MISS).alias("inside"),
        )
    )


# ---------------------------------------------------------------- DuckDB statements of the results

def _history_sql(keys: str) -> str:
    k = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}" if keys else ""
    return SALES_CTE + (
        f", mo AS (SELECT {k}month, sum(quantity)::BIGINT AS qty FROM sales GROUP BY ALL), "
        f"ix AS (SELECT *, (row_number() OVER ({part} ORDER BY month) - 1)::INTEGER AS idx, "
        f"count(*) OVER ({part}) AS n FROM mo), "
        f"fit AS (SELECT *, regr_slope(qty, idx) OVER ({part}) AS slope, "
        f"regr_intercept(qty, idx) OVER ({part}) AS intercept FROM ix WHERE n >= 3), "
        f"tr AS (SELECT *, intercept + slope * idx AS trend, qty - (intercept + slope * idx) AS detrended, "
        f"CAST(substr(month, 6, 2) AS INTEGER) AS cal FROM fit), "
        f"hist AS (SELECT *, avg(detrended) OVER (PARTITION BY {k}cal) AS seasonal, "
        f"sqrt(sum(detrended * detrended) OVER ({part}) / greatest(1, n - 2)) AS rstd FROM tr)"
    )


FORECAST_HISTORY_SQL = _history_sql("") + " SELECT month, idx, qty, trend, detrended, seasonal FROM hist"


def _forecast_sql(keys: str) -> str:
    k = f"{keys}, " if keys else ""
    return _history_sql(keys) + (
        f", last AS (SELECT {k}max(month) AS last, any_value(slope) AS slope, any_value(intercept) AS intercept, "
        f"any_value(rstd) AS rstd, any_value(n) AS n FROM hist {'GROUP BY ' + keys if keys else ''}), "
        f"seas AS (SELECT DISTINCT {k}cal, seasonal FROM hist), "
        f"fut AS (SELECT last.*, k, (CAST(last || '-01' AS DATE) + k * INTERVAL 1 MONTH)::DATE AS d FROM last, range(1, 4) t(k)), "
        f"f AS (SELECT fut.*, intercept + slope * (n - 1 + k) + coalesce(seas.seasonal, 0) AS forecast FROM fut "
        f"LEFT JOIN seas ON {' AND '.join([f'seas.{c} = fut.{c}' for c in keys.split(', ')] + ['']) if keys else ''}"
        f"seas.cal = month(d)) "
        f"SELECT {k}strftime(d, '%Y-%m') AS month, forecast, forecast - 1.96 * rstd AS lower, "
        f"forecast + 1.96 * rstd AS upper, 2 * 1.96 * rstd AS width FROM f"
    )


FORECAST_SQL = _forecast_sql("")
FORECAST_BY_CITY_SQL = _forecast_sql("city")

SEASONAL_PEAK_SQL = _history_sql("") + (
    ", pc AS (SELECT cal, any_value(seasonal) AS s, min(idx) AS fi FROM hist GROUP BY cal) "
    "SELECT (SELECT any_value(slope) FROM hist) AS slope, (SELECT any_value(intercept) FROM hist) AS intercept, "
    "(SELECT any_value(rstd) FROM hist) AS rstd, cal::INTEGER AS peak_month FROM pc "
    "ORDER BY s DESC, fi LIMIT 1"
)

# every origin fitted on its own months
FORECAST_BACKTEST_SQL = SALES_CTE + (
    ", mo AS (SELECT city, month, sum(quantity)::BIGINT AS qty, (month || '-01')::DATE AS d FROM sales GROUP BY ALL), "
    "pts AS (SELECT o.city, o.month AS origin, o.d AS od, h.month, h.d, h.qty, "
    "row_number() OVER (PARTITION BY o.city, o.month ORDER BY h.month) - 1 AS idx, count(*) OVER (PARTITION BY o.city, o.month) AS n "
    "FROM mo o JOIN mo h ON h.city = o.city AND h.month <= o.month), "
    "fit AS (SELECT city, origin, od, n, regr_slope(qty, idx) AS b, regr_intercept(qty, idx) AS a FROM pts WHERE n >= 3 GROUP BY ALL), "
    "det AS (SELECT p.city, p.origin, month(p.d) AS cal, p.qty - a - b * p.idx AS r FROM pts p JOIN fit USING (city, origin)), "
    "sp AS (SELECT city, origin, sqrt(sum(r * r)) AS s FROM det GROUP BY ALL), "
    "se AS (SELECT city, origin, cal, avg(r) AS season FROM det GROUP BY ALL), "
    "f AS (SELECT fit.city, fit.origin, t.month, k::INTEGER AS horizon, a + b * (n - 1 + k) + coalesce(season, 0) AS forecast, "
    "1.96 * s / sqrt(greatest(1, n - 2)) AS band, t.qty AS actual FROM fit CROSS JOIN range(1, 4) h(k) "
    "JOIN mo t ON t.city = fit.city AND t.d = (od + k * INTERVAL 1 MONTH)::DATE JOIN sp ON sp.city = fit.city AND sp.origin = fit.origin "
    "LEFT JOIN se ON se.city = fit.city AND se.origin = fit.origin AND se.cal = month(t.d)) "
    "SELECT city, origin, month, horizon, forecast, forecast - band AS lower, forecast + band AS upper, actual, "
    "CASE WHEN actual <> 0 THEN 100 * abs(forecast - actual) / actual END AS ape, abs(forecast - actual) <= band + 0.000001 AS inside FROM f"
)
