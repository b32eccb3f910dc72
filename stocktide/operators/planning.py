"""Inventory planning based on the seasonal patterns in `sales_by_year`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.arithmetic import growth, ratio
from stocktide.functions.inventory import (
    MAX_LEAD_WEEKS,
    MARKDOWN_WINDOW,
    PEAK_SEASON,
    RISK_BAND,
    MIN_LEAD_WEEKS,
    inventory_action,
    month_start,
    order_date,
    classify_stock_risk,
)
from stocktide.operators.seasonality import (
    explode_monthly_profiles,
    monthly_profiles,
    peak_month,
)
from stocktide.operators.series import (
    SERIES_KEY,
    explode_months,
    monthly_sales,
    shift_years,
    row_period,
    monthly_array,
)
from stocktide.operators.trends import (
    TRAILING_LAGS,
    YOY_LAGS,
    is_downturn,
    trailing_average,
)
from stocktide.scaling.joins import lookup_join


def order_window(
    years: DataFrame,
    plan_year: int,
    min_lead_weeks: int = MIN_LEAD_WEEKS,
    max_lead_weeks: int = MAX_LEAD_WEEKS,
) -> DataFrame:
    """Return the order date range for stock to arrive before each series' peak month begins."""
    peak = F.col("peak_month")
    peak_start = F.col("peak_start")
    return (
        monthly_profiles(years)
        .withColumn("peak_month", peak_month(F.col("means")))
        .withColumn("peak_start", month_start(plan_year, peak))
        .select(
            *SERIES_KEY,
            peak,
            F.get("means", peak - 1).alias("peak_avg"),
            peak_start,
            order_date(peak_start, max_lead_weeks).alias("order_from"),
            order_date(peak_start, min_lead_weeks).alias("order_by"),
        )
    )


def stock_risk(years: DataFrame, band: float = RISK_BAND) -> DataFrame:
    """Return months where stocking for average sales means under- or overstock, with the gap."""
    return (
        explode_monthly_profiles(monthly_profiles(years))
        .select(
            *SERIES_KEY,
            "month",
            "seasonal_index",
            classify_stock_risk(F.col("seasonal_index"), band).alias("risk"),
            (F.col("avg_sales") - F.col("typical")).alias("gap_millions"),
        )
        .filter(F.col("risk") != "balanced")
    )


def inventory_plan(
    years: DataFrame,
    plan_year: int,
    lead_weeks: int = MIN_LEAD_WEEKS,
    band: float = RISK_BAND,
) -> DataFrame:
    """Build a purchasing plan per series and month.

    `planned_sales` is the latest trailing twelve-month average, `baseline`, multiplied by the
    seasonal index. `pull_receipts` flags series whose latest month is in a downturn.
    """
    month = F.col("month")
    index = F.col("seasonal_index")
    trailing_avg = F.col("trailing")
    month_with_trailing_avg = F.when(trailing_avg.isNotNull(), F.col("month_index"))
    series_stats = (
        monthly_sales(years, sorted({*TRAILING_LAGS, *YOY_LAGS}))
        .withColumn("trailing", trailing_average())
        .groupBy(*SERIES_KEY)
        .agg(
            monthly_array("avg(if(month = {month}, sales_millions, null))").alias(
                "means"
            ),
            F.avg("sales_millions").alias("typical"),
            F.max_by(trailing_avg, month_with_trailing_avg).alias("baseline"),
            F.max_by(is_downturn(), "month_index").alias("pull_receipts"),
        )
    )
    return (
        explode_months(series_stats.filter(F.col("typical") > 0), "means", "avg_sales")
        .withColumn("seasonal_index", F.col("avg_sales") / F.col("typical"))
        .select(
            *SERIES_KEY,
            month,
            index,
            "baseline",
            (F.col("baseline") * index).alias("planned_sales"),
            classify_stock_risk(index, band).alias("risk"),
            inventory_action(month).alias("action"),
            order_date(month_start(plan_year, month), lead_weeks).alias("order_by"),
            "pull_receipts",
        )
    )


def plan_changes(
    old_plan: DataFrame, new_plan: DataFrame, reloaded_areas: DataFrame
) -> DataFrame:
    """Diff two `inventory_plan` outputs, returning all rows with new values and old decisions.

    `change` is 'added' or 'removed' for rows in only one plan. Otherwise it is 'replanned' in
    `reloaded_areas`, even if no values changed, and 'kept' elsewhere.
    """
    join_keys = [*SERIES_KEY, "month"]
    decision_cols = ("planned_sales", "risk", "pull_receipts")
    previous = old_plan.select(
        *join_keys, *(F.col(name).alias(f"old_{name}") for name in decision_cols)
    )
    reloaded = reloaded_areas.select(
        "geo_level", F.lit(True).alias("is_reloaded")
    ).distinct()
    # `risk` is never null in a plan, so a null means the row is missing from that side of the join.
    change = (
        F.when(F.isnull("old_risk"), "added")
        .when(F.isnull("risk"), "removed")
        .when(F.col("is_reloaded"), "replanned")
        .otherwise("kept")
    )
    joined = lookup_join(
        new_plan.join(previous, join_keys, "full"), reloaded, ["geo_level"]
    )
    return joined.withColumn("change", change).drop("is_reloaded")


def months_of_supply(
    years: DataFrame, inventory_years: DataFrame, band: float = RISK_BAND
) -> DataFrame:
    """Compute months of supply as each month's inventory divided by its sales.

    Supply is itself seasonal, so `risk` compares it with the same month a year earlier: 'overstock'
    if it increased by more than `band`, and 'understock' if it decreased by more than `band`.
    """
    stock = inventory_years.withColumnRenamed("sales", "stock")
    month_offset = F.col("month") - 1
    supply = F.col("months_of_supply")
    yoy_change = growth(supply, F.col("last_year_supply"))
    supply_by_year = (
        years.join(stock, [*SERIES_KEY, "year"])
        .withColumn("supply", F.zip_with("stock", "sales", ratio))
        .withColumn("last_year", shift_years(-1, "supply"))
    )
    return (
        explode_months(supply_by_year, "supply", "months_of_supply")
        .select(
            *SERIES_KEY,
            row_period(),
            F.get("stock", month_offset).alias("inventory_millions"),
            F.get("sales", month_offset).alias("sales_millions"),
            supply,
            F.get("last_year", month_offset).alias("last_year_supply"),
        )
        .withColumn(
            "risk",
            F.when(yoy_change.isNotNull(), classify_stock_risk(1 - yoy_change, band)),
        )
    )


def calendar_fit(years: DataFrame) -> DataFrame:
    """Count the areas per category whose peak and trough months match the action calendar.

    The action calendar is designed for apparel; a category that rarely matches needs its own. Only
    series with a mean for all twelve months are included.
    """
    peak = peak_month(F.col("means"))
    trough = peak_month(monthly_array("-means[{slot}]"))
    return (
        monthly_profiles(years)
        .filter(F.array_min("counts") > 0)
        .select("category_code", peak.alias("peak"), trough.alias("trough"))
        .groupBy("category_code")
        .agg(
            F.count("*").alias("areas"),
            F.count_if(inventory_action(F.col("peak")) == PEAK_SEASON).alias(
                "peak_fits"
            ),
            F.count_if(inventory_action(F.col("trough")) == MARKDOWN_WINDOW).alias(
                "trough_fits"
            ),
            peak_month(monthly_array("count_if(peak = {month})")).alias("usual_peak"),
            peak_month(monthly_array("count_if(trough = {month})")).alias(
                "usual_trough"
            ),
        )
    )
