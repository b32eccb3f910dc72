"""Streaming queries that start from empty tables, process all input and return the sink table."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.sources.inputs import DataFolder, read_input, stream_input
from stocktide.sources.tables import (
    ACTION_CALENDAR,
    AREAS,
    CORPUS,
    DOWNTURN_ALERTS,
    FACT_SALES,
    FETCHES,
    OBSERVATIONS,
    PAGE_HISTORY,
    PAYLOADS,
    SCRAPED_PAGES,
    TARGETS,
)
from stocktide.sources.warehouse import Warehouse
from stocktide.streaming.pages import follow_fetches, follow_history
from stocktide.streaming.sales import (
    follow_action_calendar,
    follow_downturns,
    follow_snapshots,
)


def stream_snapshot_refresh(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Update the fact table from a stream of API responses."""
    warehouse = Warehouse.temporary(spark)
    payloads = stream_input(spark, data_dir, PAYLOADS)
    follow_snapshots(warehouse, payloads, read_input(spark, data_dir, AREAS))
    return warehouse.read(FACT_SALES)


def stream_page_append(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Append each incoming fetch to the page history exactly once."""
    warehouse = Warehouse.temporary(spark)
    fetches = stream_input(spark, data_dir, FETCHES)
    follow_fetches(warehouse, fetches, read_input(spark, data_dir, TARGETS))
    return warehouse.read(PAGE_HISTORY).drop("_loaded_at")


def stream_corpus_current(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Update the corpus from a stream of page history rows."""
    warehouse = Warehouse.temporary(spark)
    follow_history(warehouse, stream_input(spark, data_dir, SCRAPED_PAGES))
    return warehouse.read(CORPUS)


def stream_action_calendar(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Update each area's action calendar from a stream of observations."""
    warehouse = Warehouse.temporary(spark)
    follow_action_calendar(warehouse, stream_input(spark, data_dir, OBSERVATIONS))
    return warehouse.read(ACTION_CALENDAR)


def stream_downturn_alerts(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Alert on two months of year-over-year decline per series, accounting for late corrections."""
    warehouse = Warehouse.temporary(spark)
    follow_downturns(warehouse, stream_input(spark, data_dir, OBSERVATIONS))
    return warehouse.read(DOWNTURN_ALERTS)
