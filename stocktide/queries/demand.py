"""Seasonality, trend and cross-market comparison queries for sales series."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.functions.measures import ADJUSTED_SALES, SALES_CHANGE
from stocktide.operators import (
    expectations,
    markets,
    models,
    seasonality,
    shapes,
    trends,
)
from stocktide.operators.dimensions import category_hierarchy
from stocktide.queries.starting_points import read_raw, read_sales_by_year, read_staged
from stocktide.sources.inputs import DataFolder, read_input
from stocktide.sources.tables import AREAS


def seasonal_index(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute the ratio of each calendar month's demand to that of a typical month."""
    return seasonality.seasonal_index(read_sales_by_year(spark, data_dir))


def steepest_drop(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find the largest drop in demand between consecutive calendar months."""
    return seasonality.steepest_drop(read_sales_by_year(spark, data_dir))


def quarterly_sales(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Aggregate sales by quarter and flag incomplete quarters."""
    return seasonality.quarterly_sales(read_sales_by_year(spark, data_dir))


def season_over_season(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compare each season's average demand with the same season of the previous year."""
    return seasonality.season_over_season(read_sales_by_year(spark, data_dir))


def holiday_season_review(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the holiday uplift, December's lead and the December-to-January drop by year."""
    return seasonality.holiday_season_review(read_sales_by_year(spark, data_dir))


def implied_seasonal_factors(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Derive the publisher's seasonal factors as a cross-check on the seasonal index."""
    return seasonality.implied_seasonal_factors(
        read_sales_by_year(spark, data_dir),
        read_sales_by_year(spark, data_dir, ADJUSTED_SALES),
    )


def balanced_seasonal_factors(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Estimate seasonal factors without bias from suppressed months in strong or weak years."""
    return models.balanced_seasonal_factors(read_sales_by_year(spark, data_dir))


def seasonal_shape_clusters(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Cluster all series into six groups by seasonal profile."""
    return shapes.shape_clusters(read_sales_by_year(spark, data_dir))


def seasonal_trend_fit(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Estimate seasonally adjusted annual growth and goodness of fit for each series."""
    return models.trend_fit(read_sales_by_year(spark, data_dir))


def rolling_12m(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute the trailing 12-month average, which smooths out seasonality."""
    return trends.rolling_average(read_sales_by_year(spark, data_dir))


def yoy_acceleration(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Report whether year-over-year growth is accelerating or decelerating."""
    return trends.yoy_acceleration(read_sales_by_year(spark, data_dir))


def demand_volatility(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute demand volatility for each series."""
    return trends.demand_volatility(read_sales_by_year(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find gaps in each series and report how much of each gap is due to suppression."""
    return trends.series_gaps(read_raw(spark, data_dir))


def gap_estimates(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Impute suppressed or missing months from the year's sales level and typical seasonality."""
    return expectations.gap_estimates(read_sales_by_year(spark, data_dir))


def sales_outliers(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find sales values that are outliers for their year and season and would distort averages."""
    return expectations.sales_outliers(read_sales_by_year(spark, data_dir))


def published_change_audit(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find months where computed growth differs from the published percent change."""
    return expectations.published_change_audit(
        read_sales_by_year(spark, data_dir),
        read_sales_by_year(spark, data_dir, SALES_CHANGE),
    )


def regional_rollup(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Roll up market sales to regional and national totals by category and month."""
    areas = read_input(spark, data_dir, AREAS)
    return markets.regional_rollup(read_sales_by_year(spark, data_dir), areas)


def area_ranking(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Rank markets by annual sales within each category to help prioritize inventory."""
    return markets.area_ranking(read_sales_by_year(spark, data_dir))


def area_vs_national(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compare market and national growth to distinguish local from category-wide declines."""
    return markets.area_vs_national(read_sales_by_year(spark, data_dir))


def approx_growth_percentiles(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Approximate year-over-year growth percentiles across markets by category and year."""
    return markets.growth_percentiles(read_sales_by_year(spark, data_dir))


def subcategory_share(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute each subcategory's share of its parent category's annual sales."""
    hierarchy = category_hierarchy(read_staged(spark, data_dir))
    return markets.subcategory_share(read_sales_by_year(spark, data_dir), hierarchy)
