"""Dashboard KPIs.

A sales slice is first aggregated to `monthly_totals`, from which all averages are computed. The
selected categories are averaged together, never summed, because one may contain another.

`by` lists the grouping columns. An empty `by` aggregates all rows as a single group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions import labels
from stocktide.functions.arithmetic import difference_with_tolerance
from stocktide.functions.inventory import ACTION_MONTHS, inventory_action
from stocktide.functions.periods import HOLIDAY_QUARTER

AREA_KEY = ("geo_level",)


def monthly_totals(sales_slice: DataFrame, by: Sequence[str] = AREA_KEY) -> DataFrame:
    """Compute monthly counts and sales sums. These are additive, so they can be rolled up later."""
    return sales_slice.groupBy(*by, "month").agg(
        F.count("*").alias("row_count"),
        F.count("sales_millions").alias("figures"),
        F.sum("sales_millions").alias("total_sales"),
    )


def roll_up(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate `monthly_totals` to a coarser grain and add each month's `avg_sales`."""
    sums = [F.sum(name).alias(name) for name in ("row_count", "figures", "total_sales")]
    return totals.groupBy(*by, "month").agg(*sums, _average().alias("avg_sales"))


def seasonal_profile(totals: DataFrame, by: Sequence[str] = AREA_KEY) -> DataFrame:
    """Return average sales per calendar month across all years."""
    month_name = labels.month_name(F.col("month")).alias("month_name")
    return roll_up(totals, by).select(
        *by, "month", month_name, "row_count", "avg_sales"
    )


def monthly_trend(totals: DataFrame, by: Sequence[str] = AREA_KEY) -> DataFrame:
    """Return average sales per year and valid month (1-12). `totals` must include `year`."""
    valid_months = totals.filter(F.col("month").between(1, 12))
    return seasonal_profile(valid_months, [*by, "year"]).drop("row_count")


def action_calendar(
    totals: DataFrame,
    by: Sequence[str] = AREA_KEY,
    rules: Mapping[str, Sequence[int]] = ACTION_MONTHS,
) -> DataFrame:
    """Return the `seasonal_profile` with the inventory action for each month."""
    action = inventory_action(F.col("month"), rules)
    return seasonal_profile(totals, by).withColumn("action", action)


def headline_kpis(totals: DataFrame, by: Sequence[str] = AREA_KEY) -> DataFrame:
    """Return the dashboard card KPIs, one row per group. An empty slice returns no rows."""
    return _aggregate_kpis(totals, by).select(
        *by,
        "row_count",
        F.col("full_avg").alias("avg_sales"),
        "dec_avg",
        "jan_avg",
        "dec_jan_pct",
        "q4_uplift",
        "peak_month",
        "trough_month",
    )


def dec_jan_drop(totals: DataFrame, by: Sequence[str] = AREA_KEY) -> DataFrame:
    """Return December and January averages as two labelled rows, for groups with both months."""
    return (
        _aggregate_kpis(totals, by)
        .filter("has_dec_and_jan")
        .withColumnsRenamed({"dec_avg": "December", "jan_avg": "January"})
        .withColumnRenamed("dec_jan_pct", "drop_pct")
        .unpivot([*by, "drop_pct"], ["December", "January"], "month_label", "avg_sales")
        .select(*by, "month_label", "avg_sales", "drop_pct")
    )


def q4_uplift(totals: DataFrame, by: Sequence[str] = AREA_KEY) -> DataFrame:
    """Return the uplift of average Q4 sales over the full-year average, which includes Q4."""
    return _aggregate_kpis(totals, by).select(*by, "q4_avg", "full_avg", "q4_uplift")


def peak_trough(totals: DataFrame, by: Sequence[str] = AREA_KEY) -> DataFrame:
    """Return the months with the highest and lowest average sales; ties go to the earlier month."""
    columns = ("peak_month", "peak_avg", "trough_month", "trough_avg")
    return _aggregate_kpis(totals, by).select(*by, *columns).dropna(subset="peak_month")


def kpi_labels(kpis: DataFrame, by: Sequence[str] = AREA_KEY) -> DataFrame:
    """Format `headline_kpis` as display strings."""
    return kpis.select(
        *by,
        labels.money_label(F.col("dec_avg")).alias("dec_label"),
        labels.money_label(F.col("jan_avg")).alias("jan_label"),
        labels.percent_label(F.col("dec_jan_pct")).alias("drop_label"),
        labels.signed_percent_label(F.col("q4_uplift")).alias("uplift_label"),
        labels.month_label(F.col("peak_month")).alias("peak_label"),
        labels.month_label(F.col("trough_month")).alias("trough_label"),
    )


def latest_kpis(sales_slice: DataFrame, by: Sequence[str] = AREA_KEY) -> DataFrame:
    """Return the latest row per category. Nulls are not forward-filled from earlier months."""
    row = F.struct(
        "period", "sales_millions", "month_over_month_pct", "year_over_year_pct"
    )
    latest = sales_slice.groupBy(*by, "category_name").agg(F.max(row).alias("latest"))
    return latest.select(*by, "category_name", "latest.*")


def yoy_series(sales_slice: DataFrame, by: Sequence[str] = AREA_KEY) -> DataFrame:
    """Return each category's year-over-year growth series, excluding nulls."""
    series = sales_slice.select(*by, "category_name", "period", "year_over_year_pct")
    return series.dropna(subset="year_over_year_pct")


def _average(*months: int) -> Column:
    """Average the underlying rows in the given months (default: all). Not a mean of means."""
    is_included = F.col("month").isin(*months) if months else F.lit(True)
    total, count = (
        F.sum(F.when(is_included, F.col(name))) for name in ("total_sales", "figures")
    )
    return F.try_divide(total, count)


def _aggregate_kpis(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute all headline KPIs in one aggregation. Spark prunes those the caller doesn't select."""
    month, mean = F.col("month"), F.col("avg_sales")
    has_dec_and_jan = F.bool_or(month == 12) & F.bool_or(month == 1)
    # The month is parsed from two characters, so this collects at most about 100 values per group.
    means = F.collect_list(F.when(mean.isNotNull(), F.struct(month, mean)))
    summary = (
        roll_up(totals, by)
        .groupBy(*by)
        .agg(
            F.sum("row_count").alias("row_count"),
            _average().alias("full_avg"),
            _average(*HOLIDAY_QUARTER).alias("q4_avg"),
            has_dec_and_jan.alias("has_dec_and_jan"),
            F.when(has_dec_and_jan, _average(12)).alias("dec_avg"),
            F.when(has_dec_and_jan, _average(1)).alias("jan_avg"),
            means.alias("means"),
            F.max(mean).alias("peak_avg"),
            F.min(mean).alias("trough_avg"),
        )
    )

    def diff(value: Column, base_col: str) -> Column:
        return difference_with_tolerance(
            value, F.col(base_col), terms=F.col("row_count")
        )

    def find_first_month(target_col: str) -> Column:
        return F.array_min(
            F.filter("means", lambda x: diff(x.avg_sales, target_col) == 0).month
        )

    uplift = diff(F.col("q4_avg"), "full_avg") / F.col("full_avg")
    return summary.filter(F.col("row_count") > 0).withColumns(
        {
            "peak_month": find_first_month("peak_avg"),
            "trough_month": find_first_month("trough_avg"),
            "dec_jan_pct": F.try_divide(diff(F.col("jan_avg"), "dec_avg"), "dec_avg"),
            "q4_uplift": F.when(F.col("full_avg") > 0, uplift).otherwise(0.0),
        }
    )
