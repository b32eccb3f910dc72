"""Load API responses into the raw table.

The API returns an area's full history on every fetch, including any revised values. Loads
therefore overwrite an area's rows instead of appending to them.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.clock import utc_now
from stocktide.operators import feed
from stocktide.operators.profiles import period_ranges, rows_per_area
from stocktide.sources.tables import LOADED_SNAPSHOTS, RAW_OBSERVATIONS, RESPONSE_LOG
from stocktide.sources.warehouse import Transaction, Snapshot, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedLoadResult:
    """Result of a feed load: response statuses, selected snapshots and rows written."""

    responses: DataFrame
    snapshots: DataFrame
    rows: DataFrame
    rows_loaded: int
    refused: Mapping[str, int]


def load_feed(warehouse: Warehouse, payloads: DataFrame) -> FeedLoadResult:
    """Overwrite the entire raw table with the latest valid response for each area.

    If no response is valid, the table is left unchanged and `rows_loaded` is 0.
    """
    with warehouse.publish() as txn:
        responses = txn.add(RESPONSE_LOG, feed.response_statuses(payloads))
        latest_snapshots = feed.latest_snapshots(responses)
        # With empty input, `add` leaves the table unchanged, whereas `replace` would truncate it.
        write = txn.add if latest_snapshots.isEmpty() else txn.replace
        snapshots = write(LOADED_SNAPSHOTS, latest_snapshots)
        rows = write(RAW_OBSERVATIONS, _build_landing_rows(payloads, snapshots))
    return _summarize_load(responses, snapshots, rows)


def reload_feed(warehouse: Warehouse, payloads: DataFrame) -> FeedLoadResult:
    """Overwrite each area that has a newer valid response, leaving other areas unchanged."""
    with warehouse.publish() as txn:
        return reload_areas(txn, payloads)


def reload_areas(txn: Transaction, payloads: DataFrame) -> FeedLoadResult:
    """Run the `reload_feed` logic within an existing transaction."""
    responses = txn.add(RESPONSE_LOG, feed.response_statuses(payloads))
    newer_snapshots = feed.filter_newer_snapshots(
        feed.latest_snapshots(responses), txn.read(LOADED_SNAPSHOTS)
    )
    snapshots = txn.add(LOADED_SNAPSHOTS, newer_snapshots)
    if snapshots.isEmpty():
        return _summarize_load(
            responses, snapshots, txn.read(RAW_OBSERVATIONS).limit(0)
        )
    rows = txn.add(RAW_OBSERVATIONS, _build_landing_rows(payloads, snapshots))
    return _summarize_load(responses, snapshots, rows)


def area_report(
    load_result: FeedLoadResult, before: Snapshot, after: Snapshot
) -> DataFrame:
    """Report each area's reload outcome, with raw table row counts before and after the reload.

    The `action` is 'replaced' or 'added' for a loaded area. Otherwise it is 'current' if a valid
    response was no newer than the stored one, 'refused' if all were invalid, else 'untouched'.
    """
    counts_before = rows_per_area(before.read(RAW_OBSERVATIONS))
    stats_after = period_ranges(after.read(RAW_OBSERVATIONS))
    fetched_areas = load_result.responses.groupBy("geo_level").agg(
        F.bool_or(F.col("status") == feed.STATUS_OK).alias("any_usable")
    )
    is_loaded = F.col("payload_id").isNotNull()
    action = (
        F.when(is_loaded & (F.col("rows_before") > 0), "replaced")
        .when(is_loaded, "added")
        .when(F.col("any_usable"), "current")
        .when(~F.col("any_usable"), "refused")
        .otherwise("untouched")
    )
    return (
        stats_after.withColumnRenamed("row_count", "rows_after")
        .join(
            counts_before.withColumnRenamed("row_count", "rows_before"),
            "geo_level",
            "left",
        )
        .join(
            fetched_areas.join(load_result.snapshots, "geo_level", "left"),
            "geo_level",
            "full",
        )
        .fillna(0, ["rows_before", "rows_after"])
        .withColumn("action", action)
        .select(
            "geo_level",
            "action",
            "payload_id",
            "rows_before",
            "rows_after",
            "last_period",
        )
    )


def _build_landing_rows(payloads: DataFrame, snapshots: DataFrame) -> DataFrame:
    return feed.snapshot_records(payloads, snapshots).withColumn(
        "_loaded_at", utc_now()
    )


def _summarize_load(
    responses: DataFrame, snapshots: DataFrame, rows: DataFrame
) -> FeedLoadResult:
    rejected_counts = (
        responses.filter(F.col("status") != feed.STATUS_OK).groupBy("status").count()
    )
    load_result = FeedLoadResult(
        responses, snapshots, rows, rows.count(), dict(rejected_counts.collect())
    )
    log.info("Loaded %d rows", load_result.rows_loaded)
    for status, count in sorted(load_result.refused.items()):
        log.warning("Refused %d responses as %s", count, status)
    return load_result
