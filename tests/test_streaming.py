"""Tests that each stream converges to its SQL definition despite out-of-order data and replays."""

from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stocktide.cli import STREAMS
from stocktide.plans.quality import check_marts
from stocktide.queries.catalog import defining_sql
from stocktide.sources import tables
from stocktide.sources.files import FileSystem
from stocktide.sources.inputs import input_path, read_input, stream_input
from stocktide.sources.warehouse import Snapshot
from stocktide.streaming.sales import (
    follow_action_calendar,
    follow_downturns,
    follow_snapshots,
)
from tests.building import (
    NO_BROADCAST_CONF,
    cell,
    timestamp_for_day,
    make_df,
    append_input_file,
    make_monthly_observations,
    settings,
    make_sales_payload,
    values,
)
from tests.comparing import assert_same_rows, connect


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["broadcasts", "shuffles"])
def with_and_without_broadcasts(spark, request):
    with settings(spark, request.param):
        yield


def inject_failure_after_publish(patch):
    """Simulate the worst-case failure: a batch is published but not yet checkpointed by Spark."""
    original_rename = FileSystem.rename_if_free

    def publish_then_fail(*args):
        original_rename(*args)
        raise InterruptedError("stopped by the test")

    patch.setattr(FileSystem, "rename_if_free", publish_then_fail)


@pytest.mark.parametrize(
    ("stream", "definition", "stored"),
    [
        ("snapshots", "stream_snapshot_refresh", tables.FACT_SALES),
        ("fetches", "stream_page_append", tables.PAGE_HISTORY),
        ("history", "stream_corpus_current", tables.CORPUS),
        ("calendar", "stream_action_calendar", tables.ACTION_CALENDAR),
        ("downturns", "stream_downturn_alerts", tables.DOWNTURN_ALERTS),
    ],
)
@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_stream_matches_sql_after_out_of_order_batches_and_replay(
    spark, warehouse, odd_data, tmp_path, monkeypatch, stream, definition, stored
):
    stream_job, source_table, static_tables = STREAMS[stream]
    rows = pq.read_table(input_path(odd_data, source_table)).to_pylist()
    Random(1).shuffle(rows)
    append_input_file(tmp_path, source_table, rows[0::3])
    stream_df = stream_input(spark, str(tmp_path), source_table, files_per_batch=1)
    run_stream = partial(
        stream_job,
        warehouse,
        stream_df,
        *(read_input(spark, odd_data, table) for table in static_tables)
    )

    run_stream()
    append_input_file(tmp_path, source_table, rows[1::3])
    append_input_file(tmp_path, source_table, rows[2::3])
    with monkeypatch.context() as patch:
        inject_failure_after_publish(patch)
        with pytest.raises(StreamingQueryException, match="by the test"):
            run_stream()
    run_stream()

    expected = connect(odd_data).sql(defining_sql(definition)).to_arrow_table()
    assert_same_rows(warehouse.read(stored).select(*expected.column_names), expected)


def test_late_corrections_trigger_and_clear_alert(spark, warehouse, tmp_path):
    def ingest_and_get_alerts(rows):
        append_input_file(tmp_path, tables.OBSERVATIONS, rows)
        follow_downturns(
            warehouse, stream_input(spark, str(tmp_path), tables.OBSERVATIONS)
        )
        return values(warehouse.read(tables.DOWNTURN_ALERTS), "period", "alert")

    assert ingest_and_get_alerts(make_monthly_observations([10] * 24 + [9])) == [
        ("2025-01", False)
    ]
    assert ingest_and_get_alerts(
        [cell(11, "2023-12", _loaded_at=timestamp_for_day(2))]
    ) == [("2025-01", True)]
    assert ingest_and_get_alerts(
        [cell(1, "2023-12", _loaded_at=timestamp_for_day(1))]
    ) == [("2025-01", True)]
    assert ingest_and_get_alerts(
        [cell(1, "2023-12", _loaded_at=timestamp_for_day(3))]
    ) == [("2025-01", False)]


def test_quality_checks_run_after_each_snapshot(spark, warehouse, tmp_path):
    def ingest_and_get_failed_models(payload):
        append_input_file(tmp_path, tables.PAYLOADS, [payload])
        stream_df = stream_input(spark, str(tmp_path), tables.PAYLOADS)
        follow_snapshots(warehouse, stream_df, make_df(tables.AREAS, []))
        return values(
            warehouse.read(tables.QUALITY_REPORT).filter("NOT passed"), "model"
        )

    assert ingest_and_get_failed_models(make_sales_payload(1, "US", ["n/a"])) == [
        "fact_sales",
        "staging",
    ]
    assert ingest_and_get_failed_models(make_sales_payload(2, "US", [5])) == []


def test_incremental_quality_report_matches_full_check_without_scanning_stored_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_stream(*payloads):
        if payloads:
            append_input_file(tmp_path, tables.PAYLOADS, payloads)
        stream_df = stream_input(spark, str(tmp_path), tables.PAYLOADS)
        follow_snapshots(warehouse, stream_df, make_df(tables.AREAS, []))
        return warehouse.current().folders

    def read_with_scan_guard(snapshot, table, partition=None):
        df = original_read(snapshot, table, partition)
        is_large_table = table in (tables.RAW_OBSERVATIONS, tables.FACT_SALES)
        return (
            df.filter(F.raise_error("scanned").cast("boolean"))
            if is_large_table
            else df
        )

    original_read = Snapshot.read
    invalid_payload = make_sales_payload(3, "east", ["n/a", 2, "?"], category=None)
    run_stream(
        make_sales_payload(1, "US", [1, "n/a"]), make_sales_payload(2, "east", [1])
    )
    with monkeypatch.context() as read_patch:
        read_patch.setattr(Snapshot, "read", read_with_scan_guard)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="by the"
        ):
            inject_failure_after_publish(patch)
            run_stream(invalid_payload)
        dirs_before = run_stream()
        dirs_after = run_stream(invalid_payload, make_sales_payload(4, "US", []))
    assert [name for name in dirs_after if dirs_after[name] != dirs_before[name]] == [
        tables.RESPONSE_LOG.name
    ]
    report_df = warehouse.read(tables.QUALITY_REPORT)
    assert_same_rows(report_df, check_marts(warehouse).report)
    assert sum(values(report_df, "failures")) == 13


def test_calendar_stream_skips_and_reports_unparseable_periods(
    spark, warehouse, tmp_path, caplog
):
    for rows in ([cell(4), cell(9, "2020-Q2")], [cell(6), cell(9, "2021-Q1")]):
        append_input_file(tmp_path, tables.OBSERVATIONS, rows)
        follow_action_calendar(
            warehouse, stream_input(spark, str(tmp_path), tables.OBSERVATIONS)
        )
    assert values(warehouse.read(tables.ACTION_CALENDAR), "month", "avg_sales") == [
        (1, 5)
    ]
    assert values(warehouse.read(tables.UNDATED_ROWS)) == [("US", 2)]
    assert "unreadable period" in caplog.text
