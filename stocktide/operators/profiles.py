"""Data profiling: row counts and value ranges for checking a load or a build."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.cells import figure
from stocktide.functions.periods import parse_valid_month
from stocktide.operators.facts import SERIES_KEY
from stocktide.scaling.windows import Groups
from stocktide.sources.scratch import materialize

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each table, including empty tables."""
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def rows_per_area(df: DataFrame, area_col: str = "geo_level") -> DataFrame:
    """Count rows by `area_col`, returning `geo_level` and `row_count`."""
    return df.groupBy(F.col(area_col).alias("geo_level")).agg(
        F.count("*").alias("row_count")
    )


def period_ranges(raw: DataFrame) -> DataFrame:
    """Return each area's raw row count and its first and last period in lexicographic order."""
    # String min/max requires a sort, so pre-aggregate the rows by period.
    by_period = raw.groupBy("geo_level", "time_slot_id").count()
    return by_period.groupBy("geo_level").agg(*_period_range_aggs())


def raw_profile(raw: DataFrame) -> DataFrame:
    """Return `period_ranges` with each area's distinct category count."""
    area = F.col("geo_level")
    period = F.col("time_slot_id")
    category = F.col("category_code")
    # Grouping sets count the rows by period and list the categories in a single scan.
    return (
        raw.groupingSets([[area, period], [area, category]], area, period, category)
        .agg((F.count("*") * F.grouping(category)).alias("count"))
        .groupBy(area)
        .agg(*_period_range_aggs(), F.count(category).alias("categories"))
    )


def measure_frequency(raw: DataFrame) -> DataFrame:
    """Rank measures by raw row count. A corrupt load can contain any number of distinct codes."""
    counts = materialize(
        raw.groupBy("data_type_code").agg(F.count("*").alias("row_count"))
    )
    ranked = Groups.measure(counts, keys=[]).with_running_sums(
        counts,
        [F.desc("row_count"), F.asc_nulls_last("data_type_code")],
        {"position": F.lit(1)},
    )
    return ranked.select(F.col("position").cast("int"), *counts.columns)


def dimension_profile(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dimension's row count and key range. The key must be the first column."""
    profiles = [
        df.agg(
            F.lit(name).alias("dimension"),
            F.count("*").alias("row_count"),
            F.min(df.columns[0]).alias("min_key"),
            F.max(df.columns[0]).alias("max_key"),
        )
        for name, df in dimensions.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def growth_coverage(fact: DataFrame) -> DataFrame:
    """Count each region's fact rows and the non-null values of each growth metric."""
    return fact.groupBy("region_code").agg(
        F.count("*").alias("total_rows"),
        F.count("month_over_month_pct").alias("rows_with_mom"),
        F.count("year_over_year_pct").alias("rows_with_yoy"),
    )


def reporting_coverage(raw: DataFrame) -> DataFrame:
    """Estimate the distinct areas and series with a numeric value per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    period = F.col("time_slot_id")
    sketches = (
        raw.filter(
            parse_valid_month(period).isNotNull()
            & figure(F.col("cell_value")).isNotNull()
        )
        .groupBy(period)
        .agg(
            F.count("*").alias("row_count"),
            _hll_sketch("geo_level").alias("areas"),
            _hll_sketch(*SERIES_KEY).alias("series"),
        )
    )
    return (
        sketches.withColumn(
            "span", F.explode(F.array(period, period.substr(1, 4), F.lit("all")))
        )
        .groupBy("span")
        .agg(
            F.sum("row_count").alias("row_count"),
            _estimate_distinct_count("areas").alias("approx_areas"),
            _estimate_distinct_count("series").alias("approx_series"),
        )
    )


def _period_range_aggs() -> list[Column]:
    return [
        F.sum("count").alias("row_count"),
        F.min("time_slot_id").alias("first_period"),
        F.max("time_slot_id").alias("last_period"),
    ]


def _hll_sketch(*columns: str) -> Column:
    # xxhash64 skips nulls, so add null flags to distinguish (null, 'a') from ('a', null).
    return F.hll_sketch_agg(
        F.xxhash64(*columns, *map(F.isnull, columns)), _HLL_LG_CONFIG_K
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    # An unmerged sketch's estimate depends on input order. Merging the sketch with itself
    # makes the estimate depend only on the set of values.
    merged = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))
