"""Query the published marts for dashboard tables and ad hoc SQL."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.measures import SALES
from stocktide.operators import kpis, slices
from stocktide.operators.requests import export_requests
from stocktide.plans.marts import register_staging_view, staging
from stocktide.scaling.joins import fits_broadcast, prefilter
from stocktide.sources.scratch import materialize
from stocktide.sources.tables import (
    DIM_CATEGORY,
    DIM_DATE,
    FACT_SALES,
    WAREHOUSE_TABLES,
)
from stocktide.sources.warehouse import Snapshot

_TOTALS_KEY = (*kpis.AREA_KEY, "category_code", "year")


@dataclass(frozen=True)
class Dashboard:
    """Headline KPIs, data for the three tabs and the underlying sales rows for every area."""

    headlines: DataFrame
    monthly_trend: DataFrame
    seasonal_profile: DataFrame
    action_calendar: DataFrame
    sales_slice: DataFrame


def dashboard(
    release: Snapshot,
    categories: Sequence[str] | None = None,
    year_min: int = slices.FIRST_YEAR,
    year_max: int = slices.LAST_YEAR,
) -> Dashboard:
    """Build the dashboard for the given category codes or names and an inclusive year range.

    If `categories` is None, each area uses its default selection. An empty selection or slice
    produces empty tables. The four summaries share a single scan of the fact table.
    """
    # The joins determine the result, but only filters on fact columns are pushed down to the scan.
    fact = release.read(FACT_SALES, partition=SALES.code)
    category_dim = release.read(DIM_CATEGORY)
    fact = fact.filter(slices.year_pushdown_predicate(year_min, year_max))
    if categories is not None:
        fact = fact.filter(
            slices.in_categories(slices.candidate_category_codes(categories))
        )
        category_dim = slices.resolve_categories(category_dim, categories)
    date_dim = release.read(DIM_DATE).filter(F.col("year").between(year_min, year_max))
    sales_slice = slices.star_slice(fact, date_dim, category_dim)
    if categories is None:
        selected_series = slices.default_series(release.read(FACT_SALES))
        totals = _selected_totals(sales_slice, selected_series)
        sales_slice = sales_slice.join(
            selected_series, selected_series.columns, "left_semi"
        )
    else:
        totals = kpis.monthly_totals(sales_slice, _TOTALS_KEY)
    totals = materialize(totals)
    return Dashboard(
        headlines=kpis.headline_kpis(totals),
        monthly_trend=kpis.monthly_trend(totals),
        seasonal_profile=kpis.seasonal_profile(totals),
        action_calendar=kpis.action_calendar(totals),
        sales_slice=slices.sort_for_display(sales_slice.select(*slices.SLICE_COLUMNS)),
    )


def requested_rows(release: Snapshot, requests: DataFrame) -> DataFrame:
    """Return the stored sales rows and growth metrics matching each dashboard request."""
    fact = release.read(FACT_SALES, partition=SALES.code)
    sales = slices.star_slice(fact, release.read(DIM_DATE), release.read(DIM_CATEGORY))
    return export_requests(requests, sales)


def run_sql(
    release: Snapshot, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL on the snapshot's tables and `staging`, binding `parameters` to `:name` markers."""
    for table in WAREHOUSE_TABLES:
        release.read(table).createOrReplaceTempView(table.name)
    register_staging_view(staging(release))
    return release.spark.sql(sql, args=dict(parameters or {}))


def _selected_totals(sales_slice: DataFrame, selected_series: DataFrame) -> DataFrame:
    """Compute monthly totals for the selected series.

    There are nearly as many groups as input rows, so filter before aggregating to save task memory.
    """
    if fits_broadcast(selected_series):
        filtered_sales = sales_slice.join(
            F.broadcast(selected_series), selected_series.columns, "left_semi"
        )
        return kpis.monthly_totals(filtered_sales, _TOTALS_KEY)
    candidate_totals = kpis.monthly_totals(
        prefilter(sales_slice, selected_series), _TOTALS_KEY
    )
    return candidate_totals.join(selected_series, selected_series.columns, "left_semi")
