"""Data quality checks on published tables. Keys are checked post-build, not enforced on write."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.checks import (
    reconcile_counts,
    build_report_from_counts,
    compute_value_counts,
)
from stocktide.operators.profiles import rows_per_area
from stocktide.plans.marts import MART_CHECKS, STAGING_VIEW, staging
from stocktide.sources.tables import (
    CHECKED_COUNTS,
    DIM_CATEGORY,
    DIM_DATE,
    DIM_REGION,
    FACT_SALES,
    LOADED_SNAPSHOTS,
    MART_COUNTS,
    MART_INPUT,
    QUALITY_REPORT,
    RAW_OBSERVATIONS,
)
from stocktide.sources.warehouse import Transaction, Snapshot, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityResult:
    """A stored quality report and whether all of its checks passed."""

    report: DataFrame
    passed: bool


def dimension_models(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return the three dimension tables, keyed by name."""
    return {
        table.name: snapshot.read(table)
        for table in (DIM_DATE, DIM_CATEGORY, DIM_REGION)
    }


def mart_models(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return the staging model and the four mart tables, keyed by name."""
    large_models = {
        STAGING_VIEW: staging(snapshot),
        FACT_SALES.name: snapshot.read(FACT_SALES),
    }
    return large_models | dimension_models(snapshot)


def check_marts(warehouse: Warehouse) -> QualityResult:
    """Run all declared checks with a full scan of the models, and store the report."""
    with warehouse.publish() as txn:
        _write_report(txn, compute_value_counts(mart_models(txn), MART_CHECKS))
    return _read_quality_result(txn)


def check_built_marts(warehouse: Warehouse) -> QualityResult:
    """Run the mart checks from build-time value counts, without scanning the raw or fact table.

    Reuses the report if it covers the current counts. Falls back to `check_marts` for stale marts.
    """
    if not warehouse.current().same_files(MART_INPUT, RAW_OBSERVATIONS):
        return check_marts(warehouse)
    with warehouse.publish() as txn:
        if not txn.same_files(CHECKED_COUNTS, MART_COUNTS):
            counts = compute_value_counts(dimension_models(txn), MART_CHECKS)
            _write_report(
                txn, counts.union(txn.read(MART_COUNTS).select(*counts.columns))
            )
    return _read_quality_result(txn)


def reconcile_landing(snapshot: Snapshot) -> DataFrame:
    """Reconcile each loaded area's raw row count with the record count of its response."""
    loaded_snapshots = snapshot.read(LOADED_SNAPSHOTS)
    fetched_counts = loaded_snapshots.select(
        "geo_level", F.col("records").alias("row_count")
    )
    landed_counts = rows_per_area(snapshot.read(RAW_OBSERVATIONS)).join(
        fetched_counts, "geo_level", "left_semi"
    )
    return reconcile_counts("landed_equals_fetched", fetched_counts, landed_counts)


def reconcile_marts(snapshot: Snapshot) -> DataFrame:
    """Reconcile per-area row counts across staging, the fact table and its dimension joins."""
    fact = snapshot.read(FACT_SALES)
    joined = fact.join(snapshot.read(DIM_DATE), "period").join(
        snapshot.read(DIM_CATEGORY), "category_code"
    )
    staging_counts = rows_per_area(staging(snapshot))
    fact_counts, star_counts = (
        rows_per_area(df, "region_code") for df in (fact, joined)
    )
    return reconcile_counts(
        "fact_equals_staging", staging_counts, fact_counts
    ).unionByName(reconcile_counts("star_equals_fact", fact_counts, star_counts))


def _write_report(txn: Transaction, counts: DataFrame) -> None:
    txn.replace(QUALITY_REPORT, build_report_from_counts(counts, MART_CHECKS))
    txn.link(CHECKED_COUNTS, MART_COUNTS)


def _read_quality_result(snapshot: Snapshot) -> QualityResult:
    report = snapshot.read(QUALITY_REPORT)
    failed_checks = report.filter(~F.col("passed")).collect()
    for check in failed_checks:
        log.warning(
            "%(model)s.%(column_name)s fails %(check_name)s %(failures)d times",
            check.asDict(),
        )
    return QualityResult(report, passed=not failed_checks)
