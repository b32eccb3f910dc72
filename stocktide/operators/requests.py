"""Batch processing of logged dashboard filter requests in a single job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.measures import SALES
from stocktide.functions.periods import calendar_columns
from stocktide.operators import kpis
from stocktide.operators.series import SERIES_KEY
from stocktide.operators.slices import (
    DEFAULT_SELECTION,
    SLICE_COLUMNS,
    Selection,
    sort_for_display,
)
from stocktide.scaling.joins import fan_out_join, lookup_join, prefilter
from stocktide.sources.scratch import materialize

_FILTER_COLUMNS = ("geo_level", "category_codes", "year_min", "year_max")


def normalize_requests(
    requests: DataFrame, defaults: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Fill null filters with defaults and canonicalize codes so equivalent selections are equal."""
    codes = F.coalesce("category_codes", F.lit(list(defaults.category_codes)))
    return requests.withColumns(
        {
            "category_codes": F.sort_array(F.array_distinct(F.array_compact(codes))),
            "year_min": F.coalesce("year_min", F.lit(defaults.year_min)),
            "year_max": F.coalesce("year_max", F.lit(defaults.year_max)),
        }
    )


def compute_request_kpis(
    requests: DataFrame, staged: DataFrame, defaults: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the headline KPIs for each request, with a `status` explaining any empty result.

    KPIs are computed once per distinct filter set, from monthly totals rather than observations,
    so frequently requested filters and high-volume areas cost no more than any others.
    """
    normalized = normalize_requests(requests, defaults)
    filter_sets = normalized.select(*_FILTER_COLUMNS).distinct()
    # Materialize the IDs: they are nondeterministic and could change if a task is recomputed.
    filter_sets_with_id = materialize(
        filter_sets.withColumn("setting_id", F.monotonically_increasing_id())
    )
    request_mapping = lookup_join(
        normalized, filter_sets_with_id, _FILTER_COLUMNS
    ).select("request_id", "setting_id", F.size("category_codes").alias("categories"))
    status = (
        F.when(F.col("categories") == 0, "no_categories")
        .when(F.col("row_count").isNull(), "no_data")
        .otherwise("ok")
    )
    return lookup_join(
        request_mapping, _kpis_by_setting(filter_sets_with_id, staged), ["setting_id"]
    ).select(
        "request_id",
        status.alias("status"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        "avg_sales",
        "dec_jan_pct",
        "q4_uplift",
        "peak_month",
        "trough_month",
    )


def export_requests(
    requests: DataFrame, sales: DataFrame, defaults: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return each request's rows in display order, given a slice of all categories and years."""
    requested_series = normalize_requests(requests, defaults).select(
        "request_id",
        "geo_level",
        "year_min",
        "year_max",
        F.explode("category_codes").alias("category_code"),
    )
    matched = fan_out_join(
        requested_series, sales, SERIES_KEY, F.col("request_id")
    ).filter(_in_requested_years())
    exported = matched.select("request_id", *SLICE_COLUMNS)
    return sort_for_display(
        exported, by="request_id", row_count=_max_matching_rows(requested_series, sales)
    )


def _kpis_by_setting(filter_sets: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute headline KPIs per filter set. Totals carry only `setting_id`, not the filter columns."""
    requested_series = filter_sets.withColumn(
        "category_code", F.explode("category_codes")
    )
    sales = prefilter(
        staged.filter(SALES.matches()), requested_series.select(*SERIES_KEY).distinct()
    )
    with_calendar = sales.withColumns(calendar_columns(F.col("period"), strict=False))
    totals = kpis.monthly_totals(with_calendar, [*SERIES_KEY, "year"])
    matched = fan_out_join(
        requested_series, totals, SERIES_KEY, F.col("setting_id"), prefiltered=True
    )
    monthly = kpis.roll_up(matched.filter(_in_requested_years()), ["setting_id"])
    # Each filter set now has one row per month, which is cheaper to shuffle than partial aggregates.
    # An explicit partition count stops these narrow rows from being coalesced into a few large sorts.
    num_partitions = int(
        filter_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return kpis.headline_kpis(
        monthly.repartition(num_partitions, "setting_id"), ["setting_id"]
    )


def _max_matching_rows(requested_series: DataFrame, sales: DataFrame) -> int:
    """Return an upper bound on the export's row count by ignoring the year filters."""
    request_counts = requested_series.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("askers")
    )
    series_counts = (
        sales.groupBy(*SERIES_KEY).count().join(request_counts, list(SERIES_KEY))
    )
    return series_counts.agg(F.sum(F.col("askers") * F.col("count"))).first()[0] or 0


def _in_requested_years() -> Column:
    return F.col("year").between(F.col("year_min"), F.col("year_max"))
