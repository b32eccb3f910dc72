"""The sales fact table: every staged row with its month-over-month and year-over-year growth.

The published table computes growth with *row-based* lags, so a missing or duplicate period shifts
the baseline. `fact_sales_by_calendar` lags by calendar month instead, and `growth_alignment_audit`
reports the affected series.

All three take raw observations and stage them internally, so they can measure series sizes up front
from the raw key columns alone, without reading cell values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from stocktide.functions.arithmetic import growth
from stocktide.functions.periods import real_month_index
from stocktide.operators.staging import stage_observations
from stocktide.scaling.joins import lookup_join
from stocktide.scaling.windows import Groups, Sections, top_n_per_group
from stocktide.sources.scratch import materialize

SERIES_KEY = ("geo_level", "category_code", "data_type_code", "seasonally_adj")

# Under this key adjusted and unadjusted rows share a series and are compared with one another.
# It exists to reproduce figures that were published that way.
MIXED_VARIANTS_KEY = ("geo_level", "category_code", "data_type_code")

# Lag offset for each growth column.
GROWTH_LAGS = {"month_over_month_pct": 1, "year_over_year_pct": 12}


def fact_sales(
    raw: DataFrame, series_key: Sequence[str] = SERIES_KEY, sections: Sections = None
) -> DataFrame:
    """Build the sales fact table, computing growth from 1-row and 12-row lags within each series.

    Extra columns in `series_key`, such as a store or a brand, are passed through to the result.
    `sections` adds partition columns derived only from the series key. They come first in the
    window sort, so a write partitioned by them does not need to sort the rows again.
    """
    staged = _stage_for_fact(raw, series_key)
    series = Groups.measure(raw, series_key)
    lagged = _with_lag_columns(staged, series, ["sales_millions"], sections)
    return _select_fact_columns(lagged, series_key, sections)


def fact_sales_by_calendar(
    raw: DataFrame, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Build the sales fact table, computing growth from lags of 1 and 12 calendar months.

    A month's baseline is its most recently loaded non-null value. Ties go to the largest value.
    """
    staged = _stage_for_fact(raw, series_key)
    series = Groups.measure(raw, series_key)
    is_valid = F.col("sales_millions").isNotNull() & F.col("month_index").isNotNull()
    indexed = _with_month_index(staged).withColumn(
        "figure", F.when(is_valid, F.struct("_loaded_at", "sales_millions"))
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        latest = F.max("figure")
        return {
            _lag_column_name("sales_millions", n): latest.over(
                window.rangeBetween(-n, -n)
            ).sales_millions
            for n in GROWTH_LAGS.values()
        }

    def with_lags(df: DataFrame) -> DataFrame:
        return series.with_window(df, ["month_index"], build_lag_columns)

    def with_preaggregated_lags(df: DataFrame) -> DataFrame:
        join_key = [*series_key, "month_index"]
        monthly_sales = df.groupBy(*join_key).agg(F.max("figure").alias("figure"))
        return lookup_join(
            df, materialize(with_lags(monthly_sales).drop("figure")), join_key
        )

    return _select_fact_columns(
        series.apply(indexed, with_lags, with_preaggregated_lags), series_key
    )


def growth_alignment_audit(raw: DataFrame) -> DataFrame:
    """Return the series in which `fact_sales` compares periods that are not 1 or 12 months apart."""
    staged = _stage_for_fact(raw, SERIES_KEY)
    series = Groups.measure(raw, SERIES_KEY)
    lagged = _with_lag_columns(
        _with_month_index(staged), series, ["sales_millions", "month_index"]
    )

    def count_misaligned(offset: int) -> Column:
        months_apart = F.col("month_index") - F.col(
            _lag_column_name("month_index", offset)
        )
        return F.count_if(
            _growth(offset).isNotNull() & ~months_apart.eqNullSafe(offset)
        )

    return (
        lagged.groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("row_count"),
            count_misaligned(GROWTH_LAGS["month_over_month_pct"]).alias(
                "mom_misaligned"
            ),
            count_misaligned(GROWTH_LAGS["year_over_year_pct"]).alias("yoy_misaligned"),
        )
        .filter(F.col("mom_misaligned") + F.col("yoy_misaligned") > 0)
    )


def is_series_of(category_code: str, data_type_code: str) -> Column:
    """Return a predicate matching raw, staged or fact rows with this category and measure."""
    return (F.col("category_code") == category_code) & (
        F.col("data_type_code") == data_type_code
    )


def recent_periods(
    fact: DataFrame, category_code: str, data_type_code: str, limit: int = 5
) -> DataFrame:
    """Return each region's latest rows for one category and measure, to spot-check a build."""
    output_columns = (
        "period",
        "seasonally_adj",
        "sales_millions",
        "month_over_month_pct",
    )
    recency_order = [
        F.desc("period"),
        F.asc_nulls_last("seasonally_adj"),
        F.desc("sales_millions"),
        F.desc("month_over_month_pct"),
    ]
    filtered = fact.filter(is_series_of(category_code, data_type_code))
    latest = top_n_per_group(filtered, ["region_code"], recency_order, limit)
    return latest.select("region_code", "position", *output_columns)


def _lag_column_name(column: str, offset: int) -> str:
    return f"{column}_{offset}_back"


def _growth(offset: int) -> Column:
    return growth(
        F.col("sales_millions"), F.col(_lag_column_name("sales_millions", offset))
    )


def _extra_keys(series_key: Sequence[str]) -> list[str]:
    return [column for column in series_key if column not in SERIES_KEY]


def _stage_for_fact(raw: DataFrame, series_key: Sequence[str]) -> DataFrame:
    return stage_observations(raw, keep=_extra_keys(series_key)).drop("error_data")


def _with_month_index(staged: DataFrame) -> DataFrame:
    return staged.withColumn("month_index", real_month_index(F.col("period")))


def _with_lag_columns(
    staged: DataFrame, series: Groups, columns: Sequence[str], sections: Sections = None
) -> DataFrame:
    """Add row-based lag columns. Tied rows are interchangeable, so input order does not matter."""
    order_by = [
        F.asc_nulls_last(column)
        for column in ("period", "seasonally_adj", "_loaded_at", "sales_millions")
        if column not in series.keys
    ]
    lags = {
        _lag_column_name(column, offset): (column, offset)
        for column in columns
        for offset in GROWTH_LAGS.values()
    }
    return series.with_lags(staged, order_by, lags, sections)


def _select_fact_columns(
    lagged: DataFrame, series_key: Sequence[str], sections: Sections = None
) -> DataFrame:
    return lagged.select(
        "period",
        "category_code",
        "data_type_code",
        "seasonally_adj",
        F.col("geo_level").alias("region_code"),
        *_extra_keys(series_key),
        "sales_millions",
        *(_growth(offset).alias(name) for name, offset in GROWTH_LAGS.items()),
        *(sections or ()),
    )
