"""Comparisons across areas and categories. Every function takes the output of `sales_by_year`.

Categories are nested, so sales are only summed within a category to avoid double counting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.arithmetic import (
    array_count_non_null,
    array_sum,
    growth,
    ratio,
)
from stocktide.operators.dimensions import NATION_CODE, NATION_NAME
from stocktide.operators.series import (
    SERIES_KEY,
    explode_months,
    is_complete,
    shift_years,
    row_period,
    monthly_array,
)
from stocktide.scaling.joins import lookup_join
from stocktide.scaling.windows import Groups
from stocktide.sources.scratch import materialize

NO_REGION = "Unassigned"

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def regional_rollup(years: DataFrame, areas: DataFrame) -> DataFrame:
    """Roll up monthly sales of the markets in `areas` to regional and national totals."""
    regions = areas.withColumn("region", F.coalesce("parent_region", F.lit(NO_REGION)))
    national_keys = ["category_code", "year"]
    regional_keys = ["category_code", "year", "region"]
    totals = (
        _filter_markets(years)
        .join(regions, "geo_level")
        .groupingSets([regional_keys, national_keys], *regional_keys)
        .agg(
            monthly_array("sum(sales[{slot}])").alias("totals"),
            monthly_array("count(sales[{slot}])").alias("counts"),
        )
    )
    return explode_months(totals, "totals", "total_sales").select(
        F.when(F.isnull("region"), "national").otherwise("region").alias("level"),
        F.coalesce("region", F.lit(NATION_NAME)).alias("region_name"),
        "category_code",
        row_period(),
        "total_sales",
        F.get("counts", F.col("month") - 1).alias("areas"),
    )


def area_ranking(years: DataFrame) -> DataFrame:
    """Rank markets with a complete year by sales per category and year, and compute their shares."""
    group_keys = ["category_code", "year"]
    sales = F.col("annual_sales")
    annual = materialize(
        _filter_markets(years)
        .filter(is_complete())
        .select(
            *group_keys, "geo_level", array_sum(F.col("sales")).alias("annual_sales")
        )
        .filter(sales > 0)
    )
    ranked = Groups.measure(annual, group_keys).with_running_sums(
        annual,
        [sales.desc(), "geo_level"],
        {"position": F.lit(1), "sales_so_far": sales},
    )
    totals = annual.groupBy(*group_keys).agg(F.sum(sales).alias("league_sales"))
    return lookup_join(ranked, totals, group_keys).select(
        *annual.columns,
        "position",
        (sales / F.col("league_sales")).alias("share"),
        (F.col("sales_so_far") / F.col("league_sales")).alias("cumulative_share"),
    )


def area_vs_national(years: DataFrame) -> DataFrame:
    """Compare market and national YoY growth to distinguish local from category-wide declines."""
    national = _with_growth(years.filter(F.col("geo_level") == NATION_CODE)).select(
        "category_code", "year", F.col("growth").alias("national_growth")
    )
    joined = lookup_join(
        _with_growth(_filter_markets(years)), national, ["category_code", "year"]
    )
    local_yoy = F.col("yoy_pct")
    national_yoy = F.get("national_growth", F.col("month") - 1)
    signal = (
        F.when(national_yoy.isNull(), "no_benchmark")
        .when((local_yoy < 0) & (national_yoy < 0), "category_off")
        .when(local_yoy < 0, "local_weakness")
        .when(national_yoy < 0, "local_strength")
        .otherwise("healthy")
    )
    return explode_months(joined, "growth", "yoy_pct").select(
        *SERIES_KEY,
        row_period(),
        local_yoy,
        national_yoy.alias("national_yoy_pct"),
        signal.alias("signal"),
    )


def growth_percentiles(years: DataFrame) -> DataFrame:
    """Return approximate percentiles of the markets' monthly YoY growth, by category and year."""
    percentiles = F.percentile_approx("yoy_pct", [0.1, 0.5, 0.9], _PERCENTILE_ACCURACY)
    return (
        explode_months(_with_growth(_filter_markets(years)), "growth", "yoy_pct")
        .groupBy("category_code", "year")
        .agg(
            F.count("*").alias("observations"),
            *(
                percentiles[i].alias(name)
                for i, name in enumerate(("p10", "p50", "p90"))
            ),
        )
    )


def subcategory_share(years: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return each category's yearly share of parent sales, over months where both are non-null."""
    years = materialize(years)
    parents = years.withColumnsRenamed(
        {"category_code": "parent_code", "sales": "parent"}
    )

    def mask_unmatched(values_col: str, other_col: str) -> Column:
        return F.zip_with(values_col, other_col, lambda x, y: F.when(y.isNotNull(), x))

    return (
        years.join(
            materialize(hierarchy.select("category_code", "parent_code")),
            "category_code",
        )
        .join(parents, ["geo_level", "parent_code", "year"])
        .select(
            *SERIES_KEY,
            "year",
            "parent_code",
            array_count_non_null(mask_unmatched("sales", "parent")).alias("months"),
            array_sum(mask_unmatched("sales", "parent")).alias("child_sales"),
            array_sum(mask_unmatched("parent", "sales")).alias("parent_sales"),
        )
        .filter(F.col("months") > 0)
        .withColumn("share", ratio(F.col("child_sales"), F.col("parent_sales")))
    )


def _filter_markets(years: DataFrame) -> DataFrame:
    return years.filter(F.col("geo_level") != NATION_CODE)


def _with_growth(years: DataFrame) -> DataFrame:
    """Add `growth`, an array of twelve monthly year-over-year growth rates."""
    return years.withColumn("last_year", shift_years(-1)).withColumn(
        "growth", F.zip_with("sales", "last_year", growth)
    )
