"""Queries for the staging layer, the star schema and its build jobs."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.operators import dimensions, facts, staging
from stocktide.plans import marts, monthly
from stocktide.queries.starting_points import (
    read_raw,
    read_staged,
    create_seeded_warehouse,
)
from stocktide.sources.inputs import DataFolder, read_input
from stocktide.sources.tables import (
    AREAS,
    FACT_SALES,
    PAGE_HISTORY,
    PAYLOADS,
    RAW_OBSERVATIONS,
)


def stage_observations(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Register and return the `staging` view of typed observations.

    Suppressed cells and rows with a missing period are excluded.
    """
    return marts.register_staging_view(read_staged(spark, data_dir))


def staging_losses(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count the raw rows per category that staging retains, drops or fails to parse."""
    return staging.staging_losses(read_raw(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Derive each staged period's year, month, quarter and season. Fails on unparseable periods."""
    return dimensions.dim_date(read_staged(spark, data_dir))


def dim_category(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each staged category code with its display name."""
    return dimensions.dim_category(read_staged(spark, data_dir))


def dim_region(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Build the region dimension, covering the national level and the market areas."""
    return dimensions.dim_region(read_input(spark, data_dir, AREAS))


def category_hierarchy(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each category with its parent, root category, depth and path."""
    return dimensions.category_hierarchy(read_staged(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each staged row with its growth at lags of 1 and 12 rows within its series."""
    return facts.fact_sales(read_raw(spark, data_dir))


def fact_sales_mixed_variants(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Build the fact table, mixing adjusted and unadjusted rows per series for migration parity."""
    return facts.fact_sales(read_raw(spark, data_dir), facts.MIXED_VARIANTS_KEY)


def fact_sales_calendar(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Build the fact table with calendar-aligned month-over-month and year-over-year growth."""
    return facts.fact_sales_by_calendar(read_raw(spark, data_dir))


def mart_build(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Build and store the star schema from the raw table, then return the joined tables."""
    warehouse = create_seeded_warehouse(spark, data_dir, RAW_OBSERVATIONS)
    marts.build_marts(warehouse, read_input(spark, data_dir, AREAS))
    return marts.read_star(warehouse.current())


def mart_incremental_refresh(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Merge newly fetched areas into the fact table. The returned table matches a full rebuild."""
    warehouse = create_seeded_warehouse(spark, data_dir, RAW_OBSERVATIONS)
    marts.build_marts(warehouse, strict_periods=False)
    marts.refresh_marts(
        warehouse, read_input(spark, data_dir, PAYLOADS), strict_periods=False
    )
    return warehouse.read(FACT_SALES)


def monthly_refresh(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Run the full monthly job and report each table's size and test results."""
    warehouse = create_seeded_warehouse(spark, data_dir, RAW_OBSERVATIONS, PAGE_HISTORY)
    return monthly.monthly_refresh(warehouse, data_dir).report
