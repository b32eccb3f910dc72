"""Inventory planning queries for the coming year: order timing, quantities and risks."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.functions.measures import INVENTORIES
from stocktide.operators import models, planning, trends
from stocktide.operators.slices import SELECT_ALL, Selection
from stocktide.plans.buying import PLAN_YEAR, replan, selected_years
from stocktide.queries.starting_points import (
    read_raw,
    read_sales_by_year,
    create_seeded_warehouse,
)
from stocktide.sources.inputs import DataFolder, read_input
from stocktide.sources.tables import PAYLOADS, RAW_OBSERVATIONS


def order_window(
    spark: SparkSession,
    data_dir: DataFolder,
    plan_year: int = PLAN_YEAR,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Compute the order window for delivery before peak demand, given a 6-8 week lead time."""
    return planning.order_window(
        _read_selected_years(spark, data_dir, selection), plan_year
    )


def stock_risk(
    spark: SparkSession, data_dir: DataFolder, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Identify months at risk of stockout or overstock when stocking for a typical month."""
    return planning.stock_risk(_read_selected_years(spark, data_dir, selection))


def months_of_supply(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute months of supply and flag where reported inventory outpaces or lags sales."""
    return planning.months_of_supply(
        read_sales_by_year(spark, data_dir),
        read_sales_by_year(spark, data_dir, INVENTORIES),
    )


def calendar_fit(
    spark: SparkSession, data_dir: DataFolder, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Check which categories match the action calendar's peak and markdown months."""
    return planning.calendar_fit(_read_selected_years(spark, data_dir, selection))


def negative_yoy_alert(
    spark: SparkSession, data_dir: DataFolder, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Find months where a category has had two or more consecutive year-over-year declines."""
    return trends.negative_yoy_streaks(_read_selected_years(spark, data_dir, selection))


def inventory_plan(
    spark: SparkSession,
    data_dir: DataFolder,
    plan_year: int = PLAN_YEAR,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Build a monthly buying plan from seasonality, recent demand, risk, action and lead time."""
    return planning.inventory_plan(
        _read_selected_years(spark, data_dir, selection), plan_year
    )


def inventory_replan(
    spark: SparkSession,
    data_dir: DataFolder,
    plan_year: int = PLAN_YEAR,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Reload the feed and compare the updated buying plan with the previous one."""
    warehouse = create_seeded_warehouse(spark, data_dir, RAW_OBSERVATIONS)
    payloads = read_input(spark, data_dir, PAYLOADS)
    return replan(warehouse, payloads, plan_year, selection).plan_changes


def demand_forecast(
    spark: SparkSession,
    data_dir: DataFolder,
    plan_year: int = PLAN_YEAR,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Forecast monthly demand for the plan year, and for the previous year as a backtest."""
    return models.demand_forecast(
        _read_selected_years(spark, data_dir, selection), [plan_year - 1, plan_year]
    )


def forecast_accuracy(
    spark: SparkSession,
    data_dir: DataFolder,
    plan_year: int = PLAN_YEAR,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Measure forecast accuracy per category by backtesting the three years before `plan_year`."""
    backtest_years = range(plan_year - 3, plan_year)
    return models.forecast_accuracy(
        models.demand_forecast(
            _read_selected_years(spark, data_dir, selection), backtest_years
        )
    )


def _read_selected_years(
    spark: SparkSession, data_dir: DataFolder, selection: Selection
) -> DataFrame:
    return selected_years(read_raw(spark, data_dir), selection)
