"""Dashboard data slices: unadjusted sales filtered to the selected categories and years."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.labels import CATEGORY_NAMES, category_name
from stocktide.functions.measures import SALES
from stocktide.functions.periods import calendar_columns, period_year
from stocktide.scaling.windows import sort_rows
from stocktide.sources.scratch import materialize

# The dashboard's default categories and years.
CLOTHING_CODES = ("448", "4481")
FIRST_YEAR = 2019
LAST_YEAR = 2024

SLICE_COLUMNS = (
    "geo_level",
    "period",
    "year",
    "month",
    "quarter",
    "season",
    "category_name",
    "sales_millions",
    "month_over_month_pct",
    "year_over_year_pct",
)


@dataclass(frozen=True)
class Selection:
    """Category codes (None for all) and an inclusive year range, never interpolated into SQL."""

    category_codes: Sequence[str] | None = CLOTHING_CODES
    year_min: int = FIRST_YEAR
    year_max: int = LAST_YEAR


DEFAULT_SELECTION = Selection()
SELECT_ALL = Selection(None, 0, 9999)


def in_categories(category_codes: Sequence[str] | None) -> Column:
    """Build a predicate that matches the given category codes; None matches every row."""
    if category_codes is None:
        return F.lit(True)
    return F.col("category_code").isin(list(category_codes))


def filter_series(df: DataFrame, category_codes: Sequence[str] | None) -> DataFrame:
    """Filter to the categories' unadjusted sales, keeping all years to preserve growth baselines."""
    return df.filter(SALES.matches() & in_categories(category_codes))


def filter_years(
    df: DataFrame,
    year_min: int = FIRST_YEAR,
    year_max: int = LAST_YEAR,
    strict: bool = True,
) -> DataFrame:
    """Filter to periods within the inclusive year range and add their `calendar_columns`.

    If `strict` is False, rows with unparseable periods are dropped instead of failing the job.
    """
    calendar = calendar_columns(F.col("period"), strict)
    year = period_year(F.col("period")) if strict else calendar["year"]
    return df.filter(year.between(year_min, year_max)).withColumns(calendar)


def year_pushdown_predicate(year_min: int, year_max: int) -> Column:
    """Build a string range predicate on `period` that can be pushed down to the scan.

    Only four-digit years sort correctly as strings, so other ranges match every row.
    """
    if not 1000 <= year_min <= year_max < 9999:
        return F.lit(True)
    return (F.col("period") >= str(year_min)) & (F.col("period") < str(year_max + 1))


def sales_slice(
    df: DataFrame, selection: Selection = DEFAULT_SELECTION, keep: Sequence[str] = ()
) -> DataFrame:
    """Build a slice from staged or fact rows. Only fact rows provide the two growth columns.

    `keep` lists additional columns to report by, such as store or brand.
    """
    series = filter_series(df, selection.category_codes)
    filtered = filter_years(series, selection.year_min, selection.year_max)
    return _select_slice_columns(
        filtered.withColumn("category_name", category_name(F.col("category_code"))),
        keep,
    )


def star_slice(fact: DataFrame, dates: DataFrame, categories: DataFrame) -> DataFrame:
    """Build a slice by joining the stored fact to the given dimension rows, keeping `category_code`."""
    joined = (
        fact.filter(SALES.matches())
        .join(dates, "period")
        .join(categories, "category_code")
    )
    return _select_slice_columns(joined, keep=["category_code"])


def sort_for_display(
    df: DataFrame, by: str = "geo_level", row_count: int = 0
) -> DataFrame:
    """Sort a slice on the `by` column, then period, then category name.

    Metrics are the last sort keys, so a hot key with many corrections can be split across tasks.
    An estimated `row_count` sizes those tasks by rows instead of by compressed bytes.
    """
    metric_cols = [name for name in SLICE_COLUMNS[-3:] if name in df.columns]
    return sort_rows(df, [by, "period", "category_name", *metric_cols], row_count)


def category_list(categories: DataFrame) -> DataFrame:
    """Sort the category dimension for the category picker, by name (nulls last) and then code."""
    return categories.orderBy(F.asc_nulls_last("category_name"), "category_code")


def candidate_category_codes(names_or_codes: Sequence[str]) -> list[str]:
    """Return all category codes that the given display names or codes could refer to."""
    return [
        *names_or_codes,
        *(code for code, name in CATEGORY_NAMES.items() if name in names_or_codes),
    ]


def resolve_categories(
    categories: DataFrame, names_or_codes: Sequence[str]
) -> DataFrame:
    """Filter the category dimension to the given display names or codes."""
    names_or_codes = list(names_or_codes)
    return categories.filter(
        F.col("category_name").isin(names_or_codes)
        | F.col("category_code").isin(names_or_codes)
    )


def default_selection(df: DataFrame) -> DataFrame:
    """Rank each area's categories by name and flag those that are `selected` by default.

    The defaults are the area's clothing categories, or its first two categories if it has none.
    The windows process one row per area and code, regardless of the number of observations.
    """
    area_window = Window.partitionBy("geo_level")
    is_clothing = F.col("category_name").isin(
        [CATEGORY_NAMES[code] for code in CLOTHING_CODES]
    )
    has_clothing = F.bool_or(is_clothing).over(area_window)
    is_selected = F.when(has_clothing, is_clothing).otherwise(F.col("position") <= 2)
    return (
        df.withColumnRenamed("region_code", "geo_level")
        .select("geo_level", "category_code")
        .dropna(subset="category_code")
        .distinct()
        .withColumn("category_name", category_name(F.col("category_code")))
        .withColumn(
            "position",
            F.row_number().over(area_window.orderBy("category_name", "category_code")),
        )
        .withColumn("selected", is_selected)
    )


def default_series(df: DataFrame) -> DataFrame:
    """Return the series keys chosen by `default_selection`, materialized so their size is known."""
    selected = default_selection(df).filter("selected")
    return materialize(selected.select("geo_level", "category_code"))


def filter_to_default_selection(
    totals: DataFrame, observations: DataFrame
) -> DataFrame:
    """Filter totals by area and category to the `default_selection` of the staged or fact rows.

    Joining pre-aggregated totals avoids skew from high-volume series. If the selection is small,
    Spark pushes the semi join below the aggregation.
    """
    selected = default_series(observations)
    return totals.join(selected, selected.columns, "left_semi")


def _select_slice_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    renamed = df.withColumnRenamed("region_code", "geo_level")
    available_cols = set(renamed.columns)
    return renamed.select(
        *(name for name in SLICE_COLUMNS if name in available_cols), *keep
    )
