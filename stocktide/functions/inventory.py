"""Inventory planning rules: monthly actions, order dates and stock risk classification."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktide.functions.arithmetic import TOLERANCE

# Apparel action calendar. Unlisted months use the default action.
MARKDOWN_WINDOW = "Markdown Window"
BUILD_INVENTORY = "Build Inventory"
PEAK_SEASON = "Peak Season"
ACTION_MONTHS = {
    MARKDOWN_WINDOW: (1, 2),
    BUILD_INVENTORY: (8, 9, 10),
    PEAK_SEASON: (11, 12),
}
DEFAULT_ACTION = "Normal"

# Lead time in weeks from purchase order to warehouse receipt.
MIN_LEAD_WEEKS = 6
MAX_LEAD_WEEKS = 8

# How far the seasonal index may deviate from 1 before a month is flagged as a stock risk.
RISK_BAND = 0.1


def inventory_action(
    month: Column, rules: Mapping[str, Sequence[int]] = ACTION_MONTHS
) -> Column:
    """Return the first action in `rules` that lists the month, or the default action."""
    cases = [F.when(month.isin(*months), action) for action, months in rules.items()]
    return F.coalesce(*cases, F.lit(DEFAULT_ACTION))


def month_start(year: int, month: Column) -> Column:
    """Return the first day of the month in the given year."""
    return F.make_date(F.lit(year), month, F.lit(1))


def order_date(need_by_date: Column, lead_weeks: int) -> Column:
    """Return the date to place an order so that stock arrives by `need_by_date`."""
    return F.date_sub(need_by_date, 7 * lead_weeks)


def classify_stock_risk(seasonal_index: Column, band: float = RISK_BAND) -> Column:
    """Return 'understock' above the band, 'overstock' below, or 'balanced' within (inclusive)."""
    return (
        F.when(seasonal_index > 1 + band + TOLERANCE, "understock")
        .when(seasonal_index < 1 - band - TOLERANCE, "overstock")
        .otherwise("balanced")
    )
