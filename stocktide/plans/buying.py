"""Reload the feed and rebuild the buying plan from the updated warehouse data."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators import feed, models, planning
from stocktide.operators.series import sales_by_year
from stocktide.operators.slices import SELECT_ALL, Selection, in_categories
from stocktide.plans.landing import reload_areas
from stocktide.scaling.threads import run_concurrently
from stocktide.sources.scratch import materialize
from stocktide.sources.tables import (
    DEMAND_FORECAST,
    INVENTORY_PLAN,
    ORDER_WINDOW,
    RAW_OBSERVATIONS,
)
from stocktide.sources.warehouse import Warehouse

PLAN_YEAR = 2026


@dataclass(frozen=True)
class ReplanResult:
    """The three stored planning tables and the diff against the pre-reload plan."""

    inventory_plan: DataFrame
    order_window: DataFrame
    demand_forecast: DataFrame
    plan_changes: DataFrame


def selected_years(raw: DataFrame, selection: Selection) -> DataFrame:
    """Return `sales_by_year` filtered to the selected categories and years."""
    yearly_sales = sales_by_year(raw.filter(in_categories(selection.category_codes)))
    return yearly_sales.filter(
        F.col("year").between(selection.year_min, selection.year_max)
    )


def replan(
    warehouse: Warehouse,
    payloads: DataFrame,
    plan_year: int = PLAN_YEAR,
    selection: Selection = SELECT_ALL,
) -> ReplanResult:
    """Reload newly fetched areas and publish the raw and planning tables in one transaction.

    The plan, order windows and forecast pick up revised values and new months, and drop withdrawn
    ones. The forecast includes the year before the plan year as a backtest.
    """
    with warehouse.publish() as txn:
        old_yearly_sales = selected_years(txn.read(RAW_OBSERVATIONS), selection)
        load_result = reload_areas(txn, payloads)
        yearly_sales = materialize(
            selected_years(txn.read(RAW_OBSERVATIONS), selection)
        )
        tables = {
            INVENTORY_PLAN: planning.inventory_plan(yearly_sales, plan_year),
            ORDER_WINDOW: planning.order_window(yearly_sales, plan_year),
            DEMAND_FORECAST: models.demand_forecast(
                yearly_sales, [plan_year - 1, plan_year]
            ),
        }
        writes = (partial(txn.replace, *table) for table in tables.items())
        plan, order_windows, forecast = run_concurrently(txn.spark, *writes)
    reloaded = load_result.responses.filter(F.col("status") == feed.STATUS_OK)
    old_plan = planning.inventory_plan(old_yearly_sales, plan_year)
    return ReplanResult(
        plan, order_windows, forecast, planning.plan_changes(old_plan, plan, reloaded)
    )
