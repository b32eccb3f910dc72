"""Cleaned sales time series, the input to all calendar-aligned analyses.

`sales_by_year` reduces raw observations to one row per series and year. Its `sales` array has 12
elements, starting with January, with null for missing months. The result has about a tenth as many
rows as the input, and one row per series and year regardless of duplicate deliveries, so per-series
window partitions are always small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.cells import figure, is_published
from stocktide.functions.measures import SALES, Measure
from stocktide.functions.periods import (
    MONTHS,
    month_index,
    period_label,
    period_year,
    parse_valid_month,
)

SERIES_KEY = ("geo_level", "category_code")


def sales_observations(raw: DataFrame, measure: Measure = SALES) -> DataFrame:
    """Parse the published observations of a measure, retaining duplicates and corrections.

    `month` is null for an invalid period and `sales_millions` for an unparseable cell. Downstream
    aggregation ignores these rows, and filtering them here would parse every cell twice.
    """
    cell = F.col("cell_value")
    period = F.col("time_slot_id")
    return raw.filter(
        measure.matches() & F.isnotnull("category_code") & is_published(cell)
    ).select(
        *SERIES_KEY,
        period_year(period).alias("year"),
        parse_valid_month(period).alias("month"),
        figure(cell).alias("sales_millions"),
        "_loaded_at",
    )


def deduplicate_and_pack_years(observations: DataFrame) -> DataFrame:
    """Pack `sales_observations` into yearly arrays, keeping the latest value for each month.

    Ties go to the largest value, and `loaded_at` holds each month's load time. Resolving ties first
    and load time second keeps both steps hash aggregations with partial aggregation before the
    shuffle; a single step would require a sort.
    """
    sales_by_load = (
        observations.groupBy(*SERIES_KEY, "year", "_loaded_at")
        .agg(
            monthly_array("max(sales_millions) filter (where month = {month})").alias(
                "sales"
            )
        )
        .filter(F.array_max("sales").isNotNull())
    )
    not_null_filter = "filter (where sales[{slot}] is not null)"
    return sales_by_load.groupBy(*SERIES_KEY, "year").agg(
        monthly_array("max_by(sales[{slot}], _loaded_at) " + not_null_filter).alias(
            "sales"
        ),
        monthly_array("max(_loaded_at) " + not_null_filter).alias("loaded_at"),
    )


def sales_by_year(raw: DataFrame, measure: Measure = SALES) -> DataFrame:
    """Return one row per area, category and year, with the measure's monthly values in `sales`."""
    return deduplicate_and_pack_years(sales_observations(raw, measure)).drop(
        "loaded_at"
    )


def upsert_observations(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert observations into `deduplicate_and_pack_years` output. They may arrive out of order."""
    existing = explode_months(stored).withColumn(
        "_loaded_at", F.get("loaded_at", F.col("month") - 1)
    )
    return deduplicate_and_pack_years(
        updates.unionByName(existing.select(*updates.columns))
    )


def monthly_array(template: str) -> Column:
    """Build a 12-element array from a SQL template using `{month}` (1-based) or `{slot}` (0-based)."""
    elements = ", ".join(
        template.format(month=month, slot=month - 1) for month in MONTHS
    )
    return F.expr(f"array({elements})")


def is_complete(array_col: str = "sales") -> Column:
    """Return whether all 12 months are non-null."""
    return F.expr(
        " and ".join(f"{array_col}[{month - 1}] is not null" for month in MONTHS)
    )


def shift_years(offset: int, array_col: str = "sales") -> Column:
    """Return the series' array `offset` years later (earlier if negative), or all nulls if absent."""
    window = (
        Window.partitionBy(*SERIES_KEY).orderBy("year").rangeBetween(offset, offset)
    )
    return F.coalesce(
        F.first(array_col).over(window), monthly_array("cast(null as double)")
    )


def trailing_sales(num_years: int) -> Column:
    """Concatenate `num_years` of monthly sales into one array, ending with the current row's year."""
    return F.concat(
        *(shift_years(offset) for offset in range(1 - num_years, 0)), F.col("sales")
    )


def explode_months(
    df: DataFrame, array_col: str = "sales", value_col: str = "sales_millions"
) -> DataFrame:
    """Explode a monthly array into one row per non-null value, with its `month` and all input columns."""
    return (
        df.select("*", F.posexplode_outer(array_col).alias("month", value_col))
        .filter(F.col(value_col).isNotNull())
        .withColumn("month", F.col("month") + 1)
    )


def row_period() -> Column:
    """Return the `period` label of an `explode_months` row."""
    return period_label(month_index(F.col("year"), F.col("month"))).alias("period")


def monthly_sales(yearly_sales: DataFrame, lags: Sequence[int] = ()) -> DataFrame:
    """Return one row per month with non-null sales, including its `month_index` and `period`.

    Each entry in `lags` adds the sales from that many calendar months earlier; see `lagged_sales`.
    """
    lookback_years = -(-max(lags, default=0) // 12)
    history_index = F.col("month") + (12 * lookback_years - 1)
    period_index = month_index(F.col("year"), F.col("month"))
    return explode_months(
        yearly_sales.withColumn("history", trailing_sales(lookback_years + 1))
    ).select(
        *SERIES_KEY,
        "year",
        "month",
        period_index.alias("month_index"),
        period_label(period_index).alias("period"),
        "sales_millions",
        *(
            F.get("history", history_index - lag).alias(f"sales_{lag}_ago")
            for lag in lags
        ),
    )


def lagged_sales(lag: int) -> Column:
    """Return the `monthly_sales` column for sales `lag` months earlier; null where missing."""
    return F.col(f"sales_{lag}_ago" if lag else "sales_millions")
