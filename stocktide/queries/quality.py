"""Data quality checks and profiles for the marts.

These queries are meant to inspect dirty data, so they do not fail on invalid periods.
"""

from pyspark.sql import DataFrame, SparkSession

from stocktide.functions.measures import SALES
from stocktide.operators import checks, dimensions, facts, profiles
from stocktide.operators.slices import CLOTHING_CODES
from stocktide.operators.staging import stage_observations
from stocktide.plans import quality
from stocktide.plans.landing import load_feed
from stocktide.plans.marts import REQUIRED_COLUMNS, build_marts
from stocktide.queries.starting_points import (
    read_raw,
    read_staged,
    create_seeded_warehouse,
)
from stocktide.scaling.threads import run_concurrently
from stocktide.sources.inputs import DataFolder, read_input
from stocktide.sources.tables import (
    AREAS,
    DIM_CATEGORY,
    DIM_DATE,
    DIM_REGION,
    PAYLOADS,
    RAW_OBSERVATIONS,
)
from stocktide.sources.warehouse import Warehouse


def mart_quality_report(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Build the marts and report failures for each of the 14 declared data quality tests."""
    warehouse = create_seeded_warehouse(spark, data_dir, RAW_OBSERVATIONS)
    build_marts(warehouse, read_input(spark, data_dir, AREAS), strict_periods=False)
    return quality.check_marts(warehouse).report


def check_not_null(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return staged rows with a null in a required column, along with the raw cell value."""
    staged = stage_observations(read_raw(spark, data_dir), keep=["cell_value"])
    return checks.find_null_rows(staged, REQUIRED_COLUMNS).select(
        "column_name", *facts.SERIES_KEY, "period", "cell_value", "_loaded_at"
    )


def check_unique_grain(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find duplicate staged cells, distinguishing exact duplicates from conflicting values."""
    return checks.find_duplicate_cells(read_staged(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find fact table foreign keys with no matching dimension row.

    The check runs on the staged rows, which have the same keys as the fact table.
    """
    fact_keys = read_staged(spark, data_dir).withColumnRenamed(
        "geo_level", "region_code"
    )
    dims_by_key = {
        df.columns[0]: df for df in _build_dimensions(spark, data_dir).values()
    }
    return checks.find_orphan_keys(fact_keys, dims_by_key)


def check_row_counts(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Reconcile row counts per area: response to landing, staging to fact, and fact to star."""
    landing_warehouse = Warehouse.temporary(spark)
    mart_warehouse = create_seeded_warehouse(spark, data_dir, RAW_OBSERVATIONS)
    run_concurrently(
        spark,
        lambda: load_feed(landing_warehouse, read_input(spark, data_dir, PAYLOADS)),
        lambda: build_marts(mart_warehouse, strict_periods=False),
    )
    return quality.reconcile_landing(landing_warehouse.current()).unionByName(
        quality.reconcile_marts(mart_warehouse.current())
    )


def dimension_profile(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the row count and key range of each dimension."""
    return profiles.dimension_profile(_build_dimensions(spark, data_dir))


def growth_coverage(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count the fact rows per area with a non-null value for each growth metric."""
    return profiles.growth_coverage(facts.fact_sales(read_raw(spark, data_dir)))


def growth_alignment_audit(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find series whose growth lags are misaligned by gaps, duplicates or invalid periods."""
    return facts.growth_alignment_audit(read_raw(spark, data_dir))


def recent_periods(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the five latest clothing sales rows per area, for spot-checking a build."""
    series_codes = CLOTHING_CODES[0], SALES.code
    series = read_raw(spark, data_dir).filter(facts.is_series_of(*series_codes))
    return facts.recent_periods(facts.fact_sales(series), *series_codes)


def _build_dimensions(
    spark: SparkSession, data_dir: DataFolder
) -> dict[str, DataFrame]:
    staged = read_staged(spark, data_dir)
    return {
        DIM_DATE.name: dimensions.dim_date(staged, strict=False),
        DIM_CATEGORY.name: dimensions.dim_category(staged),
        DIM_REGION.name: dimensions.dim_region(read_input(spark, data_dir, AREAS)),
    }
