"""Tests that each data quality check passes on clean marts and detects the defect it targets."""

import pytest
from pyspark.sql import functions as F

from stocktide.operators import checks
from stocktide.operators.staging import stage_observations
from stocktide.plans import quality
from stocktide.plans.landing import load_feed
from stocktide.plans.marts import MART_CHECKS, REQUIRED_COLUMNS, build_marts
from stocktide.scaling.joins import BROADCAST_BYTES_SETTING
from stocktide.sources.scratch import materialize
from stocktide.sources.tables import (
    DIM_DATE,
    FACT_SALES,
    OBSERVATIONS,
    PAYLOADS,
    QUALITY_REPORT,
    RAW_OBSERVATIONS,
)
from tests.building import (
    cell,
    timestamp_for_day,
    make_df,
    collect_by_key,
    make_monthly_observations,
    settings,
    collect_shuffle_metrics,
    make_sales_payload,
    values,
)


@pytest.fixture
def built(warehouse):
    load_feed(warehouse, make_df(PAYLOADS, [make_sales_payload(1, "US", [1, 2, 3])]))
    build_marts(warehouse)
    return warehouse


def test_clean_marts_pass_all_checks_and_are_unchanged(built):
    folders_before = built.current().folders
    result = quality.check_marts(built)
    assert result.passed
    assert values(built.read(QUALITY_REPORT), "failures", "passed") == [(0, True)] * 14
    assert folders_before.items() <= built.current().folders.items()


def test_each_check_fails_on_invalid_rows(built):
    def inject_invalid_rows(name, df):
        extra_row_df = df.orderBy(*df.columns).limit(1)
        null_row_df = extra_row_df.select(
            *(F.lit(None).cast(dtype).alias(column) for column, dtype in df.dtypes)
        )
        if name == FACT_SALES.name:
            extra_row_df = extra_row_df.withColumns(
                {"period": F.lit("1900-01"), "category_code": F.lit("")}
            )
        return df.unionByName(extra_row_df).unionByName(null_row_df)

    models = {
        name: inject_invalid_rows(name, df)
        for name, df in quality.mart_models(built.current()).items()
    }
    report_df = checks.quality_report(models, MART_CHECKS)
    assert values(report_df, "failures", "passed") == [(1, False)] * 14


def test_reconciliation_counts_source_and_target_independently(built):
    with built.publish() as draft:
        draft.replace(RAW_OBSERVATIONS, draft.read(RAW_OBSERVATIONS).limit(2))
        draft.replace(DIM_DATE, draft.read(DIM_DATE).limit(0))
    release = built.current()
    counts_df = quality.reconcile_landing(release).unionByName(
        quality.reconcile_marts(release)
    )
    assert collect_by_key(
        counts_df, "check_name", "expected_rows", "actual_rows", "passed"
    ) == {
        "landed_equals_fetched": (3, 2, False),
        "fact_equals_staging": (2, 3, False),
        "star_equals_fact": (3, 0, False),
    }
    assert not quality.check_marts(built).passed


def test_find_null_rows_reports_one_row_per_null_column(spark):
    rows = [
        cell("z", category_code=None),
        cell(1, category_code=""),
        cell("(S)", category_code=None),
    ]
    null_rows_df = checks.find_null_rows(
        stage_observations(make_df(OBSERVATIONS, rows)), REQUIRED_COLUMNS
    )
    assert values(null_rows_df, "column_name") == ["category_code", "sales_millions"]


def test_distinguishes_identical_and_conflicting_duplicates(spark):
    identical_rows = [cell("12"), cell("12.0")]
    conflicting_rows = [
        cell(1, "2024-02"),
        cell(3, "2024-02", _loaded_at=timestamp_for_day(1)),
        cell("z", "2024-02"),
    ]
    raw_df = make_df(
        OBSERVATIONS, [*identical_rows, *conflicting_rows, cell(1, "2024-03")]
    )
    duplicates_df = checks.find_duplicate_cells(stage_observations(raw_df))
    assert collect_by_key(
        duplicates_df, "period", "row_count", "loads", "distinct_values", "max_sales"
    ) == {
        "2024-01": (2, 1, 1, 12.0),
        "2024-02": (3, 2, 2, 3.0),
    }


def test_duplicate_check_keeps_malformed_periods_distinct_and_ignores_null_keys(spark):
    # The malformed periods are synthetic test data.
    periods = [
        "",
        "2024",
        "2024-00",
        "2024-01",
        "2024-1",
        "2024-13",
        "2024-Q1",
        "2024/01",
    ]
    unique_rows = [cell(1, period, geo_level="east") for period in periods]
    duplicated_rows = [cell("z", period) for period in periods] + [
        cell(1, category_code=None),
        cell(1, None),
    ]
    duplicates_df = checks.find_duplicate_cells(
        stage_observations(make_df(OBSERVATIONS, unique_rows + duplicated_rows * 2))
    )
    assert values(
        duplicates_df,
        "geo_level",
        "period",
        "row_count",
        "distinct_values",
        "min_sales",
    ) == [("US", period, 2, 0, None) for period in periods]


@pytest.mark.parametrize("limit", ["100000", "64"])
def test_duplicate_check_does_not_shuffle_unique_cells_individually(
    spark, monkeypatch, limit
):
    rows = [
        row
        for area in range(100)
        for row in make_monthly_observations(range(1, 25), geo_level=f"M{area}")
    ]
    staged_df = stage_observations(make_df(OBSERVATIONS, rows + rows[:5]))
    shuffle_metrics = []

    def spy_on_materialize(candidates_df):
        shuffle_metrics.extend(collect_shuffle_metrics(candidates_df))
        return materialize(candidates_df)

    monkeypatch.setattr(checks, "materialize", spy_on_materialize)
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_BYTES_SETTING: limit,
    }
    with settings(spark, broadcast_conf):
        duplicates_df = checks.find_duplicate_cells(staged_df)
        shuffle_metrics.extend(collect_shuffle_metrics(duplicates_df))
        assert [row.row_count for row in duplicates_df.collect()] == [2] * 5
    assert 0 < sum(count for _, count in shuffle_metrics) < len(rows) / 3
