"""Tests for dashboard selections, sales slices and KPIs."""

import pytest
from pyspark.sql import functions as F

from stocktide.functions import labels
from stocktide.operators import kpis, slices
from stocktide.operators.facts import fact_sales
from stocktide.operators.requests import compute_request_kpis
from stocktide.operators.slices import Selection
from stocktide.operators.staging import stage_observations
from stocktide.plans.dashboard import dashboard, run_sql
from stocktide.plans.marts import build_marts
from stocktide.queries.dashboard import sales_slice
from stocktide.scaling import joins
from stocktide.sources.tables import OBSERVATIONS, RAW_OBSERVATIONS, REQUESTS, Table
from stocktide.sources.warehouse import Warehouse
from tests.building import (
    SEASONAL_MONTHLY_SALES,
    cell,
    make_df,
    collect_by_key,
    make_monthly_observations,
    settings,
    collect_shuffle_metrics,
    values,
)
from tests.comparing import assert_same_rows

TWO_YEAR_SALES = SEASONAL_MONTHLY_SALES + [
    1.5 * value for value in SEASONAL_MONTHLY_SALES
]

# Synthetic SQL injection payload that would bypass a filter if interpolated into a query.
SQL_INJECTION_CODE = "x') OR ('1' = '1"


def make_staged_df(rows):
    return stage_observations(make_df(OBSERVATIONS, rows))


def compute_month_totals(rows, by=kpis.AREA_KEY):
    return kpis.monthly_totals(slices.sales_slice(make_staged_df(rows)), by)


@pytest.fixture(scope="module")
def release(spark):
    rows = make_monthly_observations(TWO_YEAR_SALES) + make_monthly_observations(
        [7, 9], category_code="4482"
    )
    warehouse = Warehouse.temporary(spark)
    with warehouse.publish() as draft:
        draft.replace(RAW_OBSERVATIONS, make_df(OBSERVATIONS, rows))
    build_marts(warehouse)
    return warehouse.current()


def test_action_calendar_applies_default_rules(spark):
    calendar_df = kpis.action_calendar(
        compute_month_totals(
            [*make_monthly_observations(TWO_YEAR_SALES), cell(5, "2024-13")]
        )
    )
    assert values(calendar_df, "month", "month_name", "avg_sales", "action") == [
        (1, "Jan", 50.0, "Markdown Window"),
        (2, "Feb", 75.0, "Markdown Window"),
        (3, "Mar", 112.5, "Normal"),
        (4, "Apr", 112.5, "Normal"),
        (5, "May", 112.5, "Normal"),
        (6, "Jun", 112.5, "Normal"),
        (7, "Jul", 112.5, "Normal"),
        (8, "Aug", 112.5, "Build Inventory"),
        (9, "Sep", 112.5, "Build Inventory"),
        (10, "Oct", 125.0, "Build Inventory"),
        (11, "Nov", 162.5, "Peak Season"),
        (12, "Dec", 300.0, "Peak Season"),
        (13, None, 5.0, "Normal"),
    ]


def test_action_calendar_accepts_custom_rules(spark):
    calendar_df = kpis.action_calendar(
        compute_month_totals(make_monthly_observations([1, 2])),
        rules={"Launch Swim": [2]},
    )
    assert collect_by_key(calendar_df, "month", "action") == {
        1: "Normal",
        2: "Launch Swim",
    }


def test_headline_kpis_handle_typical_and_edge_cases(spark):
    sales_by_area = {
        "holiday": TWO_YEAR_SALES,
        "no fourth quarter": [1, 3],
        "all zero": [0] * 12,
        "no values": ["z"] * 12,
    }
    rows = [
        row
        for area, sales in sales_by_area.items()
        for row in make_monthly_observations(sales, geo_level=area)
    ]
    columns = (
        "avg_sales",
        "jan_avg",
        "dec_jan_pct",
        "q4_uplift",
        "peak_month",
        "trough_month",
    )
    assert collect_by_key(
        kpis.headline_kpis(compute_month_totals(rows)), "geo_level", *columns
    ) == {
        "holiday": pytest.approx((125, 50, -5 / 6, 17 / 30, 12, 1)),
        "no fourth quarter": (2, None, None, None, 2, 1),
        "all zero": (0, 0, None, 0, 1, 1),
        "no values": (None, None, None, 0, None, None),
    }


def test_equal_means_tie_despite_floating_point_noise(spark):
    constant_rows = [
        cell(0.1),
        *[cell(0.1, "2024-02")] * 3,
        *[cell(0.1, "2024-03")] * 6,
    ]
    assert values(
        kpis.peak_trough(compute_month_totals(constant_rows)),
        "peak_month",
        "trough_month",
    ) == [(1, 1)]


def test_empty_grouping_key_averages_across_categories_and_areas(spark):
    rows = [cell(10), cell(20, category_code="4481"), cell(60, geo_level="east")]
    assert values(
        kpis.headline_kpis(compute_month_totals(rows, by=()), by=()), "avg_sales"
    ) == [30]
    assert kpis.headline_kpis(compute_month_totals([], by=()), by=()).isEmpty()


def test_year_filter_preserves_yoy_baseline(spark):
    fact_df = fact_sales(
        make_df(OBSERVATIONS, make_monthly_observations(TWO_YEAR_SALES))
    )
    sliced_df = slices.sales_slice(fact_df, Selection(year_min=2024))
    assert values(kpis.yoy_series(sliced_df), "year_over_year_pct") == [0.5] * 12


def test_latest_kpis_preserve_nulls_in_latest_row(spark):
    fact_df = fact_sales(make_df(OBSERVATIONS, make_monthly_observations([1, 2, "z"])))
    latest_df = kpis.latest_kpis(slices.sales_slice(fact_df))
    assert values(latest_df, "period", "sales_millions", "month_over_month_pct") == [
        ("2023-03", None, None)
    ]


def test_sales_slice_is_sorted_in_display_order(spark, tiny_data):
    rows = (
        sales_slice(spark, tiny_data)
        .select("geo_level", "period", "category_name")
        .collect()
    )
    assert rows and rows == sorted(rows)


def test_area_without_clothing_defaults_to_first_two_categories_by_name(spark):
    codes_by_area = {"US": ["441", "4481"], "east": ["441", "444", "9"]}
    rows = [
        cell(1, geo_level=area, category_code=code)
        for area in codes_by_area
        for code in codes_by_area[area]
    ]
    selected_df = slices.default_selection(make_staged_df(rows)).filter("selected")
    assert values(selected_df, "geo_level", "category_code") == [
        ("US", "4481"),
        ("east", "444"),
        ("east", "9"),
    ]


@pytest.mark.parametrize(
    ("label", "expected"),
    [
        (
            labels.money_label,
            {1234.4: "$1,234M", 2.5: "$2M", 3.5: "$4M", -0.2: "$-0M", None: None},
        ),
        (
            labels.percent_label,
            {-0.536: "-54%", 0.125: "12%", 12.0: "1200%", -0.0: "0%", -1e-3: "-0%"},
        ),
        (
            labels.signed_percent_label,
            {0.245: "+24.5%", 0.0: "+0.0%", -0.0001: "-0.0%"},
        ),
    ],
)
def test_label_formatting(spark, label, expected):
    numbers_df = make_df(Table("figures", "x double"), [{"x": x} for x in expected])
    assert (
        collect_by_key(numbers_df.withColumn("label", label(F.col("x"))), "x", "label")
        == expected
    )


def test_each_request_returns_kpis_or_empty_result_status(spark):
    request_filters = [
        {},
        {"category_codes": ["448", None, "448"], "year_max": 2023},
        {"category_codes": [None]},
        {"category_codes": [SQL_INJECTION_CODE]},
        {"year_min": 2024, "year_max": 2023},
        {"geo_level": None},
    ]
    requests = [
        {"request_id": n, "geo_level": "US"} | filters
        for n, filters in enumerate(request_filters)
    ]
    result_df = compute_request_kpis(
        make_df(REQUESTS, requests),
        make_staged_df(make_monthly_observations(TWO_YEAR_SALES)),
    )
    assert collect_by_key(
        result_df, "request_id", "status", "row_count", "avg_sales"
    ) == {
        0: ("ok", 24, 125),
        1: ("ok", 12, 100),
        2: ("no_categories", 0, None),
        3: ("no_data", 0, None),
        4: ("no_data", 0, None),
        5: ("no_data", 0, None),
    }


def test_request_kpis_handle_skewed_keys_duplicates_and_nulls(spark, monkeypatch):
    monkeypatch.setattr(joins, "_ASKERS_PER_TASK", 1)
    requests = [
        {"request_id": 1, "geo_level": "US"},
        {"request_id": 1, "geo_level": "US"},
        {"request_id": 1, "geo_level": "US", "year_max": 2023},
        {"request_id": 2, "geo_level": "east"},
        {"request_id": 3, "geo_level": None},
        {"request_id": 4, "geo_level": None, "category_codes": []},
        {"request_id": None, "geo_level": "US", "year_min": 2024},
    ]
    east_rows = [cell(8, "2024-13", geo_level="east")] * 2 + [
        cell("z", geo_level="east")
    ]
    staged_df = make_staged_df(
        [
            *make_monthly_observations(TWO_YEAR_SALES),
            *east_rows,
            cell(1, geo_level=None),
        ]
    )
    result_df = compute_request_kpis(make_df(REQUESTS, requests), staged_df)
    assert values(
        result_df, "request_id", "status", "row_count", "avg_sales", "peak_month"
    ) == [
        (None, "ok", 12, 150, 12),
        (1, "ok", 12, 100, 12),
        (1, "ok", 24, 125, 12),
        (1, "ok", 24, 125, 12),
        (2, "ok", 3, 8, 13),
        (3, "no_data", 0, None, None),
        (4, "no_categories", 0, None, None),
    ]


def test_totals_are_shuffled_twice_without_request_filter_columns(spark):
    areas = [f"M{area}" for area in range(1000)]
    requests = [{"request_id": n, "geo_level": area} for n, area in enumerate(areas)]
    rows = [
        row
        for area in areas
        for row in make_monthly_observations(TWO_YEAR_SALES, geo_level=area)
    ]
    # The full list of requested series exceeds this broadcast threshold.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        shuffle_metrics = collect_shuffle_metrics(
            compute_request_kpis(make_df(REQUESTS, requests), make_staged_df(rows))
        )
    assert [count for _, count in shuffle_metrics].count(len(rows)) == 2
    assert all(
        count <= len(requests)
        for columns, count in shuffle_metrics
        if "category_codes" in columns
    )


def test_dashboard_from_marts_matches_kpis_from_raw_rows(release):
    tabs = dashboard(release)
    totals_df = compute_month_totals(
        make_monthly_observations(TWO_YEAR_SALES), by=["geo_level", "year"]
    )
    assert_same_rows(tabs.headlines, kpis.headline_kpis(totals_df))
    assert_same_rows(tabs.monthly_trend, kpis.monthly_trend(totals_df))
    assert_same_rows(tabs.seasonal_profile, kpis.seasonal_profile(totals_df))
    assert_same_rows(tabs.action_calendar, kpis.action_calendar(totals_df))


def test_dashboard_filters_by_category_and_year(release):
    assert values(dashboard(release, ["Shoe Stores"]).headlines, "avg_sales") == [8]
    assert values(dashboard(release, ["448"], 2024, 2024).headlines, "avg_sales") == [
        150
    ]


@pytest.mark.parametrize(
    "filters", [([],), ([SQL_INJECTION_CODE],), (None, 1990, 1991)]
)
def test_empty_selection_or_slice_returns_empty_tables(release, filters):
    assert all(df.isEmpty() for df in vars(dashboard(release, *filters)).values())


def test_run_sql_binds_parameters(release):
    sql = """
        SELECT count(*) FROM fact_sales JOIN staging USING (period, category_code)
        WHERE category_code = :code
    """
    assert values(run_sql(release, sql, {"code": "4482"})) == [2]
    assert values(run_sql(release, sql, {"code": SQL_INJECTION_CODE})) == [0]
