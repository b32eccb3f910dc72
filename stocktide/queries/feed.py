"""Queries for API responses and the raw table they are loaded into."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.operators import feed, profiles
from stocktide.plans import landing
from stocktide.queries.starting_points import read_raw, create_seeded_warehouse
from stocktide.sources.inputs import DataFolder, read_input
from stocktide.sources.scratch import materialize
from stocktide.sources.tables import (
    OBSERVATIONS,
    PAYLOADS,
    RAW_OBSERVATIONS,
    SCRAPED_PAGES,
)
from stocktide.sources.warehouse import Warehouse


def payload_validation(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Validate each API response and report the reason for any rejection."""
    return feed.validate_responses(read_input(spark, data_dir, PAYLOADS))


def payload_decode(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Decode all valid responses, including superseded ones, into records with named fields."""
    return feed.decode_records(read_input(spark, data_dir, PAYLOADS))


def feed_header_drift(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Report schema drift for each API header: missing, extra and duplicate fields."""
    return feed.header_drift(read_input(spark, data_dir, PAYLOADS))


def feed_revisions(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the values added, revised or removed by each new fetch of an area."""
    return feed.revisions(read_input(spark, data_dir, PAYLOADS))


def revision_profile(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Summarize sales revisions by observation age to show when values stabilize."""
    return feed.revision_profile(read_input(spark, data_dir, PAYLOADS))


def feed_freshness(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Report which areas have a stale snapshot because newer responses were rejected."""
    statuses = feed.response_statuses(read_input(spark, data_dir, PAYLOADS))
    return feed.freshness(materialize(statuses))


def feed_load(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Load each area's latest valid response into a new raw table and return the table."""
    warehouse = Warehouse.temporary(spark)
    landing.load_feed(warehouse, read_input(spark, data_dir, PAYLOADS))
    return warehouse.read(RAW_OBSERVATIONS).drop("_loaded_at")


def landing_reload(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Reload the raw table and report the outcome per area. Invalid responses delete no rows."""
    warehouse = create_seeded_warehouse(spark, data_dir, RAW_OBSERVATIONS)
    previous_snapshot = warehouse.current()
    load_result = landing.reload_feed(warehouse, read_input(spark, data_dir, PAYLOADS))
    return landing.area_report(load_result, previous_snapshot, warehouse.current())


def landing_counts(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the row count and a non-empty flag for both raw tables."""
    raw_tables = (OBSERVATIONS, SCRAPED_PAGES)
    dfs_by_name = {
        table.name: read_input(spark, data_dir, table) for table in raw_tables
    }
    return profiles.table_row_counts(dfs_by_name).withColumn(
        "has_rows", F.col("row_count") > 0
    )


def raw_profile(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the row count, period range and category count of each area's raw data."""
    return profiles.raw_profile(read_raw(spark, data_dir))


def measure_frequency(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """List the measures in the raw table, most frequent first."""
    return profiles.measure_frequency(read_raw(spark, data_dir))


def approx_reporting_coverage(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Approximate distinct area and series counts by month and year to detect partial loads."""
    return profiles.reporting_coverage(read_raw(spark, data_dir))
