"""Tests that floating-point error does not affect tie-breaking or signs at any magnitude."""

import pytest

from stocktide.queries import dashboard, planning
from stocktide.sources.tables import OBSERVATIONS, REQUESTS
from tests.building import (
    collect_by_key,
    append_input_file,
    make_monthly_observations,
    values,
)

LEVELS = ("0.1", "100.1", "3000000.7", "16777217.1", "987654321.3", "1000000000000.1")
FALLING = "barely falling"


@pytest.fixture(scope="module")
def flat_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("flat")
    rows = []
    for level in LEVELS:
        # Vary the number of years with data across calendar months.
        monthly_sales = [
            level if n // 12 <= (5 * n) % 12 % 6 else "(S)" for n in range(72)
        ]
        rows += make_monthly_observations(monthly_sales, 2019, geo_level=level)
    rows += make_monthly_observations(
        [1e9 - 0.01] + [1e9] * 11, geo_level=FALLING, category_code="4481"
    )
    append_input_file(data_dir, OBSERVATIONS, rows)
    append_input_file(
        data_dir,
        REQUESTS,
        [{"request_id": n, "geo_level": area} for n, area in enumerate(LEVELS)],
    )
    return str(data_dir)


@pytest.mark.parametrize("query", [dashboard.peak_trough, dashboard.dashboard_report])
def test_constant_series_breaks_peak_and_trough_ties_to_january(
    spark, flat_data, query
):
    actual = collect_by_key(
        query(spark, flat_data), "geo_level", "peak_month", "trough_month"
    )
    assert actual == dict.fromkeys(LEVELS, (1, 1)) | {FALLING: (2, 1)}


def test_kpi_labels_show_minus_sign_only_for_real_decline(spark, flat_data):
    actual = collect_by_key(
        dashboard.kpi_labels(spark, flat_data),
        "geo_level",
        "drop_label",
        "uplift_label",
    )
    assert actual == dict.fromkeys(LEVELS, ("0%", "+0.0%")) | {
        FALLING: ("-0%", "+0.0%")
    }


def test_dashboard_requests_report_no_change_for_constant_series(spark, flat_data):
    results_df = dashboard.dashboard_request_batch(spark, flat_data)
    metrics = values(
        results_df, "peak_month", "trough_month", "dec_jan_pct", "q4_uplift"
    )
    assert metrics == [(1, 1, 0, 0)] * len(LEVELS)


def test_planning_uses_january_peak_for_constant_series(spark, flat_data):
    peak_months = collect_by_key(
        planning.order_window(spark, flat_data), "geo_level", "peak_month"
    )
    assert peak_months == dict.fromkeys(LEVELS, 1) | {FALLING: 2}
    fit_df = planning.calendar_fit(spark, flat_data)
    assert collect_by_key(fit_df, "category_code", "peak_fits", "trough_fits")[
        "448"
    ] == (0, len(LEVELS))
