"""Dashboard queries for all areas. Most accept a `selection` to filter by category and year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.measures import SALES
from stocktide.operators import kpis, slices
from stocktide.operators.dimensions import dim_category
from stocktide.operators.facts import fact_sales
from stocktide.operators.requests import compute_request_kpis
from stocktide.operators.series import SERIES_KEY
from stocktide.operators.slices import DEFAULT_SELECTION, Selection
from stocktide.plans.dashboard import dashboard, requested_rows
from stocktide.plans.marts import build_marts, refresh_marts
from stocktide.queries.starting_points import (
    read_raw,
    read_staged,
    create_seeded_warehouse,
)
from stocktide.sources.inputs import DataFolder, read_input, get_release_with_table
from stocktide.sources.tables import (
    FACT_SALES,
    MART_INPUT,
    PAYLOADS,
    RAW_OBSERVATIONS,
    REQUESTS,
)
from stocktide.sources.warehouse import Snapshot


def action_calendar(
    spark: SparkSession, data_dir: DataFolder, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the average demand and recommended inventory action for each calendar month."""
    return kpis.action_calendar(_monthly_totals(spark, data_dir, selection)).drop(
        "row_count"
    )


def dashboard_report(
    spark: SparkSession,
    data_dir: DataFolder,
    categories: Sequence[str] | None = None,
    year_min: int = slices.FIRST_YEAR,
    year_max: int = slices.LAST_YEAR,
) -> DataFrame:
    """Return headline KPIs per area from the marts, using its default filters unless overridden."""
    release = _current_marts(data_dir)
    if not release:
        warehouse = create_seeded_warehouse(spark, data_dir, RAW_OBSERVATIONS)
        build_marts(warehouse, strict_periods=False)
        release = warehouse.current()
    return dashboard(release, categories, year_min, year_max).headlines


def dashboard_request_batch(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute headline KPIs for each filter request submitted by analysts."""
    return compute_request_kpis(
        read_input(spark, data_dir, REQUESTS), read_staged(spark, data_dir)
    )


def dashboard_refresh_export(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Refresh the marts from the latest API responses and return the rows for each request."""
    warehouse = create_seeded_warehouse(spark, data_dir, RAW_OBSERVATIONS)
    refresh_marts(
        warehouse, read_input(spark, data_dir, PAYLOADS), strict_periods=False
    )
    return requested_rows(warehouse.current(), read_input(spark, data_dir, REQUESTS))


def category_list(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return all categories in the category picker's display order."""
    return slices.category_list(dim_category(read_staged(spark, data_dir)))


def default_selection(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """List each area's categories by name, flagging those selected by default."""
    return slices.default_selection(read_staged(spark, data_dir))


def sales_slice(
    spark: SparkSession, data_dir: DataFolder, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the selected sales rows with dates, names and growth rates, in display order."""
    return slices.sort_for_display(_slice_with_growth(spark, data_dir, selection))


def monthly_trend(
    spark: SparkSession, data_dir: DataFolder, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return average sales by year and month, for overlaying years on one chart."""
    selected_sales = slices.sales_slice(read_staged(spark, data_dir), selection)
    return kpis.monthly_trend(
        kpis.monthly_totals(selected_sales, [*kpis.AREA_KEY, "year"])
    )


def seasonal_profile(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return average sales by calendar month, computed separately for each category."""
    sales = read_staged(spark, data_dir).filter(
        SALES.matches() & F.isnotnull("category_code")
    )
    return kpis.seasonal_profile(
        kpis.monthly_totals(slices.filter_years(sales), SERIES_KEY), SERIES_KEY
    )


def dec_jan_drop(
    spark: SparkSession, data_dir: DataFolder, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return average December and January demand and the drop between them."""
    return kpis.dec_jan_drop(_monthly_totals(spark, data_dir, selection))


def q4_uplift(
    spark: SparkSession, data_dir: DataFolder, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Compute the uplift in Q4 demand over the full-year average."""
    return kpis.q4_uplift(_monthly_totals(spark, data_dir, selection))


def peak_trough(
    spark: SparkSession, data_dir: DataFolder, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the calendar months with the highest and lowest average demand."""
    return kpis.peak_trough(_monthly_totals(spark, data_dir, selection))


def kpi_labels(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Format each area's headline KPIs as report labels, using its default filters."""
    staged = read_staged(spark, data_dir)
    totals = kpis.monthly_totals(
        slices.filter_years(staged.filter(SALES.matches()), strict=False), SERIES_KEY
    )
    return kpis.kpi_labels(
        kpis.headline_kpis(slices.filter_to_default_selection(totals, staged))
    )


def latest_kpis(
    spark: SparkSession, data_dir: DataFolder, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the latest month's sales and growth for each selected category."""
    return kpis.latest_kpis(_slice_with_growth(spark, data_dir, selection))


def yoy_series(
    spark: SparkSession, data_dir: DataFolder, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the year-over-year growth series for each selected category."""
    return kpis.yoy_series(_slice_with_growth(spark, data_dir, selection))


def _monthly_totals(
    spark: SparkSession, data_dir: DataFolder, selection: Selection
) -> DataFrame:
    return kpis.monthly_totals(
        slices.sales_slice(read_staged(spark, data_dir), selection)
    )


def _slice_with_growth(
    spark: SparkSession, data_dir: DataFolder, selection: Selection
) -> DataFrame:
    """Return the selected sales rows with growth rates.

    Growth is computed before the year filter, which would drop the first year's baseline periods.
    """
    if release := _current_marts(data_dir):
        return slices.sales_slice(
            release.read(FACT_SALES, partition=SALES.code), selection
        )
    history = slices.filter_series(read_raw(spark, data_dir), selection.category_codes)
    return slices.sales_slice(fact_sales(history), selection)


def _current_marts(data_dir: DataFolder) -> Snapshot | None:
    """Return the folder's release if its marts were built from its current raw table, else None."""
    release = get_release_with_table(data_dir, FACT_SALES)
    return (
        release
        if release and release.same_files(MART_INPUT, RAW_OBSERVATIONS)
        else None
    )
