"""Monthly job: reload the feed, load pages, rebuild the marts and run data quality checks."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.clock import utc_now
from stocktide.operators.profiles import table_row_counts
from stocktide.plans.landing import reload_feed
from stocktide.plans.marts import build_marts
from stocktide.plans.pages import load_pages
from stocktide.plans.quality import QualityResult, check_built_marts, dimension_models
from stocktide.sources.inputs import read_input
from stocktide.sources.tables import (
    AREAS,
    CORPUS,
    FETCHES,
    MART_COUNTS,
    PAGE_HISTORY,
    PAYLOADS,
    RAW_OBSERVATIONS,
    REFRESH_LOG,
    TARGETS,
)
from stocktide.sources.warehouse import Snapshot, Warehouse


def monthly_refresh(warehouse: Warehouse, data_dir: str) -> QualityResult:
    """Run all four stages over the inputs in `data_dir`, and report on every table.

    An error aborts the remaining stages. Each stage skips data it has already loaded, so an aborted
    job can be rerun. Failed checks mark the run as failed but do not roll it back.
    """
    read = partial(read_input, warehouse.spark, data_dir)
    reload_feed(warehouse, read(PAYLOADS))
    load_pages(warehouse, read(FETCHES), read(TARGETS))
    build_marts(warehouse, read(AREAS))
    quality_result = check_built_marts(warehouse)
    run_metadata = {
        "run_passed": F.lit(quality_result.passed),
        "finished_at": utc_now(),
    }
    with warehouse.publish() as txn:
        log_entries = txn.add(
            REFRESH_LOG,
            _table_report(txn, quality_result.report).withColumns(run_metadata),
        )
    return QualityResult(log_entries.drop(*run_metadata), quality_result.passed)


def _table_report(snapshot: Snapshot, quality_report: DataFrame) -> DataFrame:
    landing_tables = {
        table.name: snapshot.read(table)
        for table in (RAW_OBSERVATIONS, PAGE_HISTORY, CORPUS)
    }
    check_summary = quality_report.groupBy(F.col("model").alias("table_name")).agg(
        F.count("*").alias("checks_run"),
        F.count_if(~F.col("passed")).alias("checks_failed"),
        F.sum("failures").alias("failures"),
    )
    # Each staging and fact row is counted once under its period, so the sum is the row count.
    mart_row_counts = (
        snapshot.read(MART_COUNTS)
        .filter(F.col("column_name") == "period")
        .groupBy(F.col("model").alias("table_name"))
        .agg(F.sum("row_count").alias("row_count"))
    )
    row_counts = table_row_counts(
        landing_tables | dimension_models(snapshot)
    ).unionByName(mart_row_counts)
    return row_counts.join(check_summary, "table_name", "full").fillna(0)
