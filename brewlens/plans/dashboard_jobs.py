"""Dashboard jobs over the raw tables in a data folder.

Each job takes a session and the folder holding ``order_lines``,
``member_profiles`` and ``city_coords``, reads the sales table that is ingested
once for each export (``brewlens.sources.tables``), applies the dashboard
filter and runs one analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.operators import anomaly, basket, bridge, churn, cube, demand, insights, spelling, store_forecast
from brewlens.operators import elasticity as el
from brewlens.operators import forecast as fc
from brewlens.operators import store_days as sd
from brewlens.operators import rfm, tiers, totals, welch
from brewlens.operators.filters import NO_FILTER, SalesFilter, apply_filter, prefilter_raw
from brewlens.sources.ingest import load_members, sales_from_raw
from brewlens.sources.raw import read_city_coords, read_order_lines
from brewlens.sources.tables import churn_scores, ingested_sales


def filtered_sales(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Sales rows matching the filter, read from the ingested sales table."""
    return apply_filter(ingested_sales(spark, data_dir), flt)


def filtered_sales_from_raw(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """The same rows built straight from the raw export; raw lines are narrowed first."""
    raw = prefilter_raw(read_order_lines(spark, data_dir), flt)
    return apply_filter(sales_from_raw(raw), flt)


def filter_sales(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return filtered_sales(spark, data_dir, flt)


def meta_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.meta_distinct(ingested_sales(spark, data_dir))


def summary(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return totals.summary(filtered_sales(spark, data_dir, flt))


def monthly_trend(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return totals.monthly_trend(filtered_sales(spark, data_dir, flt))


def monthly_trend_by_city(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return totals.monthly_trend(filtered_sales(spark, data_dir, flt), by=["city"])


def product_rank(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return totals.product_rank(filtered_sales(spark, data_dir, flt))


def product_rank_by_metric(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return totals.product_rank_by_metric(filtered_sales(spark, data_dir, flt))


def store_rank(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return totals.store_rank(filtered_sales(spark, data_dir, flt))


def weekday_profile(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return sd.weekday_profile(filtered_sales(spark, data_dir, flt))


def city_rank(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return totals.city_rank(filtered_sales(spark, data_dir, flt))


def season_totals(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return totals.season_totals(filtered_sales(spark, data_dir, flt))


def category_share(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return totals.category_share(filtered_sales(spark, data_dir, flt))


def city_product_matrix(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return totals.city_product_matrix(filtered_sales(spark, data_dir, flt))


def product_detail(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return totals.product_detail(filtered_sales(spark, data_dir, flt))


def product_monthly(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return totals.product_monthly(filtered_sales(spark, data_dir, flt))


def city_geo(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return totals.city_geo(filtered_sales(spark, data_dir, flt), read_city_coords(spark, data_dir))


def map_points(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    sales = filtered_sales(spark, data_dir, flt.only("category", "month"))
    return totals.map_points(sales, read_city_coords(spark, data_dir))


def metrics(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return totals.metrics(filtered_sales(spark, data_dir, flt), load_members(spark, data_dir))


def metrics_by_city(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return totals.metrics_by_city(filtered_sales(spark, data_dir, flt))


def approx_distinct_orders(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return totals.approx_distinct_orders(filtered_sales(spark, data_dir, flt))


def filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.filter_cube(ingested_sales(spark, data_dir))


def conformed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return spelling.conformed_sales(ingested_sales(spark, data_dir))


# ---------------------------------------------------------------- store-day comparisons

def store_days(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return sd.store_days(filtered_sales(spark, data_dir, flt))


def weather_effect(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return sd.weather_effect(filtered_sales(spark, data_dir, flt))


def campaign_effect(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return sd.campaign_effect(filtered_sales(spark, data_dir, flt))


def campaign_uplift(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return sd.campaign_uplift(filtered_sales(spark, data_dir, flt))


def demand_drivers(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return demand.demand_drivers(filtered_sales(spark, data_dir, flt))


def store_day_demand(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return store_forecast.store_day_demand(filtered_sales(spark, data_dir, flt))


def holiday_effect(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return sd.holiday_effect(filtered_sales(spark, data_dir, flt))


def discount_effect(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return sd.discount_effect(filtered_sales(spark, data_dir, flt))


def storeday_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return sd.storeday_weighted(ingested_sales(spark, data_dir))


def storeday_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return sd.storeday_group_means(sd.storeday_weighted(ingested_sales(spark, data_dir)))


def member_tier(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return tiers.member_tier(filtered_sales(spark, data_dir, flt))


def member_tier_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiers.member_tier_strict(sd.storeday_weighted(ingested_sales(spark, data_dir)))


def approx_member_tier_cuts(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return tiers.approx_member_tier_cuts(filtered_sales(spark, data_dir, flt))


def welch_tests(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return welch.welch_tests(sd.store_days(filtered_sales(spark, data_dir, flt)))


# ---------------------------------------------------------------- baskets, anomalies, models

def basket_rules(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return basket.basket_rules(filtered_sales(spark, data_dir, flt))


def basket_all_pairs(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return basket.all_pairs(filtered_sales(spark, data_dir, flt)).drop("baskets")


def basket_rules_by_city(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return basket.basket_rules(filtered_sales(spark, data_dir, flt), by=["city"])


def basket_rules_by_month(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """Top pairs for every month at once: baskets, counts and N per month."""
    return basket.basket_rules(filtered_sales(spark, data_dir, flt), by=["month"])


def bundle_rules(spark: SparkSession, data_dir: str, min_support: float = 0.001) -> DataFrame:
    return basket.bundle_rules(ingested_sales(spark, data_dir), min_support)


def revenue_bridge(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return bridge.revenue_bridge(filtered_sales(spark, data_dir, flt))


def lift_extremes(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return basket.lift_extremes(filtered_sales(spark, data_dir, flt))


def anomaly_days(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return anomaly.anomaly_days(filtered_sales(spark, data_dir, flt))


def anomaly_by_city(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return anomaly.anomaly_days(filtered_sales(spark, data_dir, flt), by=["city"])


def anomaly_stats(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return anomaly.anomaly_stats(filtered_sales(spark, data_dir, flt))


def forecast(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return fc.forecast(filtered_sales(spark, data_dir, flt))


def forecast_by_city(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return fc.forecast(filtered_sales(spark, data_dir, flt), by=["city"])


def forecast_backtest(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return fc.backtest(filtered_sales(spark, data_dir, flt), by=["city"])


def forecast_history(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return fc.forecast_history(filtered_sales(spark, data_dir, flt))


def seasonal_peak(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return fc.seasonal_peak(filtered_sales(spark, data_dir, flt))


def price_elasticity(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return el.price_elasticity(filtered_sales(spark, data_dir, flt))


def price_change_effect(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return el.price_change_effect(filtered_sales(spark, data_dir, flt))


def elasticity_scatter(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return el.elasticity_scatter(filtered_sales(spark, data_dir, flt))


# ---------------------------------------------------------------- findings

def _store_day_rows(spark: SparkSession, data_dir: str, flt: SalesFilter) -> DataFrame:
    return sd.store_days(filtered_sales(spark, data_dir, flt))


def insight_region(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return insights.region(filtered_sales(spark, data_dir, flt))


def insight_hero_product(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return insights.hero_product(filtered_sales(spark, data_dir, flt))


def insight_season(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return insights.season(filtered_sales(spark, data_dir, flt))


def insight_discount_lift(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return insights.discount_lift(_store_day_rows(spark, data_dir, flt))


def insight_weather(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return insights.weather(_store_day_rows(spark, data_dir, flt))


def insight_holiday(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return insights.holiday(_store_day_rows(spark, data_dir, flt))


def insight_member_correlation(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return insights.member_correlation(_store_day_rows(spark, data_dir, flt))


def insight_growth_gap(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return insights.growth_gap(filtered_sales(spark, data_dir, flt))


def insight_discount_slope(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return insights.discount_slope(_store_day_rows(spark, data_dir, flt))


def insight_tier_means(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return insights.tier_means(_store_day_rows(spark, data_dir, flt))


def insight_best_pair(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    return insights.best_pair(filtered_sales(spark, data_dir, flt))


def insights_report(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """All findings for one filter setting.

    Store-day rows are cached for the run; rules on sales lines read only their
    own columns of the table. The report is written to the checkpoint folder
    and the cache is released before returning.
    """
    sales = filtered_sales(spark, data_dir, flt)
    store_day_rows = sd.store_days(sales).persist()
    try:
        return insights.insights_report(sales, store_day_rows).checkpoint(eager=True)
    finally:
        store_day_rows.unpersist()


# ---------------------------------------------------------------- whole page

def dashboard_outputs(sales: DataFrame, all_sales: DataFrame, map_sales: DataFrame,
                      members: DataFrame, coords: DataFrame, scores: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard output for one filter setting, by name.

    ``sales`` is the filtered sales rows, ``all_sales`` the unfiltered ones
    (the filter choices ignore the filter) and ``map_sales`` the rows
    filtered by category and month only (the map keeps every city). ``scores`` are
    the members' churn scores; the model behind the importances is fitted here.
    """
    store_day_rows = sd.store_days(sales)
    return {
        "summary": totals.summary(sales),
        "meta_distinct": totals.meta_distinct(all_sales),
        "monthly_trend": totals.monthly_trend(sales),
        "product_rank": totals.product_rank(sales),
        "product_rank_by_metric": totals.product_rank_by_metric(sales),
        "city_rank": totals.city_rank(sales),
        "season_totals": totals.season_totals(sales),
        "category_share": totals.category_share(sales),
        "city_product_matrix": totals.city_product_matrix(sales),
        "product_detail": totals.product_detail(sales),
        "product_monthly": totals.product_monthly(sales),
        "map_points": totals.map_points(map_sales, coords),
        "metrics": totals.metrics(sales, members),
        "weather_effect": sd.weather_effect(sales),
        "campaign_effect": sd.campaign_effect(sales),
        "holiday_effect": sd.holiday_effect(sales),
        "discount_effect": sd.discount_effect(sales),
        "member_tier": tiers.member_tier(sales),
        "basket_rules": basket.basket_rules(sales),
        "anomaly_days": anomaly.anomaly_days(sales),
        "anomaly_stats": anomaly.anomaly_stats(sales),
        "welch_tests": welch.welch_tests(store_day_rows),
        "price_elasticity": el.price_elasticity(sales),
        "elasticity_scatter": el.elasticity_scatter(sales),
        "forecast": fc.forecast(sales),
        "forecast_history": fc.forecast_history(sales),
        "seasonal_peak": fc.seasonal_peak(sales),
        "insights": insights.insights_report(sales, store_day_rows),
        "rfm_summary": rfm.rfm_summary(members),
        "churn_cv_metrics": churn.cv_metrics(scores),
        "churn_importance": churn.importance(members),
        "churn_baseline": churn.baseline(members),
    }


def dashboard_snapshot(spark: SparkSession, data_dir: str, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """All dashboard outputs in one result: (output, row) with each row as JSON.

    Every output reads only its own columns of the ingested sales table. The
    result is written once, to the checkpoint folder.
    """
    all_sales = ingested_sales(spark, data_dir)
    outputs = dashboard_outputs(
        apply_filter(all_sales, flt), all_sales, apply_filter(all_sales, flt.only("category", "month")),
        load_members(spark, data_dir), read_city_coords(spark, data_dir), churn_scores(spark, data_dir),
    )
    out = None
    for name, df in outputs.items():
        part = df.select(F.lit(name).alias("output"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out.checkpoint(eager=True)
