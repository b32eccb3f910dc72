"""Streaming jobs for API responses and raw observations. See `run_stream` for `interval`."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.periods import period_month, period_year
from stocktide.operators import kpis, series
from stocktide.operators.slices import DEFAULT_SELECTION, Selection, filter_series
from stocktide.operators.staging import stage_observations
from stocktide.operators.trends import downturn_alerts
from stocktide.plans.marts import refresh_marts
from stocktide.plans.quality import check_built_marts
from stocktide.scaling.joins import broadcast_if_small
from stocktide.sources.scratch import materialize
from stocktide.sources.tables import (
    ACTION_CALENDAR,
    DOWNTURN_ALERTS,
    SALES_YEARS,
    UNDATED_ROWS,
)
from stocktide.sources.warehouse import Warehouse
from stocktide.streaming.runner import run_stream

log = logging.getLogger(__name__)


def follow_snapshots(
    warehouse: Warehouse,
    payloads: DataFrame,
    areas: DataFrame,
    interval: str | None = None,
) -> None:
    """Update the raw table, the marts and their quality report as responses arrive.

    A response is applied only if it is valid and newer than the one loaded for its area. An
    unparseable period does not fail the stream, since its batch would then fail on every restart.
    """

    def write_batch(batch_df: DataFrame) -> None:
        refresh_marts(warehouse, batch_df, areas, strict_periods=False)
        check_built_marts(warehouse)

    run_stream(warehouse, "snapshots", payloads, write_batch, interval)


def follow_action_calendar(
    warehouse: Warehouse,
    observations: DataFrame,
    selection: Selection = DEFAULT_SELECTION,
    interval: str | None = None,
) -> None:
    """Update each area's action calendar as observations arrive.

    The state store holds a sum and two counts per area and month. Each micro-batch publishes full
    values, not deltas, for the months it changed. Selected rows with an unparseable month are
    skipped without failing the stream; they are logged and counted in `undated_rows`.
    """

    def write_batch(batch_df: DataFrame) -> None:
        updates_df = materialize(batch_df)
        undated_df = updates_df.filter(F.isnull("month"))
        with warehouse.publish() as txn:
            txn.add(
                ACTION_CALENDAR, kpis.action_calendar(updates_df.dropna(subset="month"))
            )
            if area_count := undated_df.count():
                txn.add(UNDATED_ROWS, undated_df)
                log.warning(
                    "Set aside rows with an unreadable period in %d areas", area_count
                )

    period = F.col("period")
    totals_df = kpis.monthly_totals(
        filter_series(stage_observations(observations), selection.category_codes)
        .filter(period_year(period).between(selection.year_min, selection.year_max))
        .withColumn("month", period_month(period))
    )
    run_stream(warehouse, "action_calendar", totals_df, write_batch, interval)


def follow_downturns(
    warehouse: Warehouse, observations: DataFrame, interval: str | None = None
) -> None:
    """Maintain a downturn alert for each series. A late correction can raise or clear an alert.

    The deduplicated sales values are stored in a table and committed together with the alerts.
    Each micro-batch reads and rewrites only the series it contains.
    """

    def write_batch(batch_df: DataFrame) -> None:
        with warehouse.publish() as txn:
            existing_df = txn.read(SALES_YEARS)
            if txn.holds(SALES_YEARS):
                affected_keys = broadcast_if_small(
                    batch_df.select(*series.SERIES_KEY).distinct()
                )
                existing_df = existing_df.join(
                    affected_keys, list(series.SERIES_KEY), "left_semi"
                )
            yearly_sales_df = txn.add(
                SALES_YEARS, series.upsert_observations(existing_df, batch_df)
            )
            txn.add(DOWNTURN_ALERTS, downturn_alerts(yearly_sales_df))

    run_stream(
        warehouse,
        "downturns",
        series.sales_observations(observations),
        write_batch,
        interval,
    )
