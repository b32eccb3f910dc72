"""Test seasonality, trends, market comparisons and inventory plans against hand-computed values."""

from datetime import date

import pytest

from stocktide.functions.measures import INVENTORIES
from stocktide.operators import markets, planning, seasonality, trends
from stocktide.operators.dimensions import category_hierarchy
from stocktide.operators.series import sales_by_year
from stocktide.sources.tables import AREAS, OBSERVATIONS
from tests.building import (
    SEASONAL_MONTHLY_SALES,
    cell,
    timestamp_for_day,
    make_df,
    collect_by_key,
    make_monthly_observations,
    values,
)

TWO_YEAR_SALES = SEASONAL_MONTHLY_SALES + [
    1.5 * value for value in SEASONAL_MONTHLY_SALES
]


def years(rows):
    return sales_by_year(make_df(OBSERVATIONS, rows))


def test_deduplication_keeps_latest_parseable_value_and_breaks_ties_by_max(spark):
    january_rows = [
        cell(900),
        cell(5, _loaded_at=timestamp_for_day(1)),
        cell(7, _loaded_at=timestamp_for_day(1)),
    ]
    ignored_rows = [
        cell("(S)", _loaded_at=timestamp_for_day(2)),
        cell(1, "2024-13"),
        cell(1, "2024-03", seasonally_adj="yes"),
    ]
    result_df = years([*january_rows, cell("Z", "2024-02"), *ignored_rows])
    assert values(result_df, "year", "sales") == [(2024, [7, 0] + [None] * 10)]


def test_seasonal_index_uses_overall_mean_not_mean_of_monthly_means(spark):
    index_df = seasonality.seasonal_index(
        years([cell(10, "2023-01"), cell(10), cell(40, "2024-02")])
    )
    assert collect_by_key(index_df, "month", "years", "seasonal_index") == {
        1: (2, 0.5),
        2: (1, 2.0),
    }


def test_steepest_drop_wraps_around_year_end_and_does_not_span_gaps(spark):
    rows = (
        make_monthly_observations(TWO_YEAR_SALES)
        + make_monthly_observations([100, "(S)", 10, 9], geo_level="gap")
        + make_monthly_observations([90, 30, 10], geo_level="tie")
        + make_monthly_observations([5] * 12, geo_level="flat")
    )
    assert collect_by_key(
        seasonality.steepest_drop(years(rows)), "geo_level", "from_month", "to_month"
    ) == {
        "US": (12, 1),
        "gap": (3, 4),
        "tie": (1, 2),
    }


def test_december_belongs_to_next_years_winter(spark):
    winter_df = seasonality.season_over_season(
        years(make_monthly_observations(TWO_YEAR_SALES))
    ).filter("season = 'Winter'")
    assert collect_by_key(
        winter_df, "season_year", "months_present", "avg_sales", "prior_avg"
    ) == {
        2023: (2, 50, None),
        2024: (3, 130, 50),
        2025: (1, 360, 130),
    }


def test_holiday_review_pairs_december_with_following_january(spark):
    review_df = seasonality.holiday_season_review(
        years(make_monthly_observations(TWO_YEAR_SALES[:-1]))
    )
    columns = ("q4_uplift", "december_index", "next_january_pct", "peak_month")
    assert collect_by_key(review_df, "year", *columns) == {
        2023: pytest.approx((17 / 30, 2.4, -0.75, 12))
    }


def test_rolling_average_requires_twelve_consecutive_months(spark):
    rolling_df = trends.rolling_average(
        years(make_monthly_observations([*SEASONAL_MONTHLY_SALES, 160, "(S)", 1]))
    )
    assert collect_by_key(
        rolling_df.filter("period > '2023-10'"),
        "period",
        "months_present",
        "rolling_avg",
    ) == {
        "2023-11": (11, None),
        "2023-12": (12, 100),
        "2024-01": (12, 110),
        "2024-03": (11, None),
    }


def test_yoy_growth_is_not_computed_across_missing_year(spark):
    assert trends.yoy_acceleration(
        years(
            make_monthly_observations([1] * 12, 2021)
            + make_monthly_observations([2] * 12, 2023)
        )
    ).isEmpty()


def test_negative_streak_resets_on_zero_growth_or_gap_but_not_year_boundary(spark):
    second_year = [9, 9, 9, 10, 9, "(S)", 9, 11, 11, 11, 11, 9]
    streaks_df = trends.negative_yoy_streaks(
        years(make_monthly_observations([10] * 12 + second_year + [8]))
    )
    assert collect_by_key(streaks_df, "period", "streak_start", "streak_months") == {
        "2024-02": ("2024-01", 2),
        "2024-03": ("2024-01", 3),
        "2025-01": ("2024-12", 2),
    }


def test_series_gaps_reports_interior_gaps_and_counts_suppressed_months(spark):
    rows = make_monthly_observations(["(S)", 1, "(S)", "z", None, 0, 5, "(D)"]) + [
        cell("(NA)", "2023-03")
    ]
    gaps_df = trends.series_gaps(make_df(OBSERVATIONS, rows))
    assert values(gaps_df, "gap_start", "gap_end", "months", "suppressed_months") == [
        ("2023-03", "2023-05", 3, 1)
    ]


def test_order_window_for_december_peak_is_in_october(spark):
    order_window_df = planning.order_window(
        years(
            make_monthly_observations(TWO_YEAR_SALES)
            + make_monthly_observations([5, 5], geo_level="flat")
        ),
        2026,
    )
    assert collect_by_key(order_window_df, "geo_level", "order_from", "order_by") == {
        "US": (date(2026, 10, 6), date(2026, 10, 20)),
        "flat": (date(2025, 11, 6), date(2025, 11, 20)),
    }


def test_stock_risk_excludes_index_exactly_at_threshold(spark):
    risk_df = planning.stock_risk(years(make_monthly_observations([90, 110, 89, 111])))
    assert collect_by_key(risk_df, "month", "risk", "gap_millions") == {
        3: ("overstock", -11),
        4: ("understock", 11),
    }


def test_inventory_plan_scales_latest_full_year_and_flags_downturn(spark):
    halved_sales = [value / 2 for value in SEASONAL_MONTHLY_SALES]
    rows = make_monthly_observations(TWO_YEAR_SALES) + make_monthly_observations(
        SEASONAL_MONTHLY_SALES + halved_sales, geo_level="east"
    )
    december_df = planning.inventory_plan(years(rows), 2026).filter("month = 12")
    assert collect_by_key(
        december_df, "geo_level", "baseline", "planned_sales", "risk", "pull_receipts"
    ) == {
        "US": (150, pytest.approx(360), "understock", False),
        "east": (50, pytest.approx(120), "understock", True),
    }


def test_regional_rollup_sums_to_national_total_excluding_us_row(spark):
    sales = {"US": 999, "a": 1, "b": 2, "c": 4, "unlisted": 8}
    regions = {"US": "Coast", "a": "Coast", "b": "Coast", "c": None}
    rollup_df = markets.regional_rollup(
        years([cell(value, geo_level=area) for area, value in sales.items()]),
        make_df(
            AREAS,
            [
                {"geo_level": area, "parent_region": region}
                for area, region in regions.items()
            ],
        ),
    )
    assert collect_by_key(
        rollup_df, "region_name", "level", "total_sales", "areas"
    ) == {
        "Coast": ("region", 3, 2),
        "Unassigned": ("region", 4, 1),
        "United States": ("national", 7, 3),
    }


def test_area_ranking_includes_only_markets_with_complete_year(spark):
    sales = {
        "US": [9] * 12,
        "b": [1] * 12,
        "a": [1] * 12,
        "c": [2] * 12,
        "partial": [9] * 11,
    }
    rows = [
        row
        for area, area_sales in sales.items()
        for row in make_monthly_observations(area_sales, geo_level=area)
    ]
    assert collect_by_key(
        markets.area_ranking(years(rows)), "geo_level", "position", "cumulative_share"
    ) == {
        "c": (1, 0.5),
        "a": (2, 0.75),
        "b": (3, 1.0),
    }


def test_area_vs_national_distinguishes_local_from_category_weakness(spark):
    rows = make_monthly_observations(
        [5] * 12 + [4, 4, 5, 6]
    ) + make_monthly_observations([5] * 12 + [4, 5, 4, 6, 6], geo_level="east")
    signals = collect_by_key(markets.area_vs_national(years(rows)), "period", "signal")
    assert [*signals.values()] == [
        "category_off",
        "local_strength",
        "local_weakness",
        "healthy",
        "no_benchmark",
    ]


def test_subcategory_share_uses_only_months_common_to_child_and_parent(spark):
    raw_df = make_df(
        OBSERVATIONS,
        make_monthly_observations([10, 30, "(S)", 99])
        + make_monthly_observations([4, 6, 99], category_code="4481"),
    )
    shares_df = markets.subcategory_share(
        sales_by_year(raw_df), category_hierarchy(raw_df)
    )
    assert values(shares_df, "category_code", "parent_code", "months", "share") == [
        ("4481", "448", 2, 0.25)
    ]


def test_months_of_supply_risk_compares_with_same_month_of_prior_year(spark):
    sales_rows = make_monthly_observations(
        [10, 10, 10, 0] + [None] * 8 + [5, 20, 10, 10]
    )
    inventory_rows = make_monthly_observations(
        [20] * 14 + [22, 20], data_type_code="IM"
    )
    inventory_df = sales_by_year(make_df(OBSERVATIONS, inventory_rows), INVENTORIES)
    supply_df = planning.months_of_supply(years(sales_rows), inventory_df).filter(
        "period > '2023-02'"
    )
    assert collect_by_key(supply_df, "period", "months_of_supply", "risk") == {
        "2023-03": (2, None),
        "2024-01": (4, "overstock"),
        "2024-02": (1, "understock"),
        "2024-03": (2.2, "balanced"),
        "2024-04": (2, None),
    }


def test_calendar_fits_holiday_peak_but_not_summer_peak(spark):
    summer_peak_sales = SEASONAL_MONTHLY_SALES[6:] + SEASONAL_MONTHLY_SALES[:6]
    rows = make_monthly_observations(
        SEASONAL_MONTHLY_SALES
    ) + make_monthly_observations(SEASONAL_MONTHLY_SALES[:11], geo_level="incomplete")
    rows += make_monthly_observations(
        summer_peak_sales, geo_level="coast"
    ) + make_monthly_observations(summer_peak_sales, geo_level="lakes")
    assert values(planning.calendar_fit(years(rows))) == [("448", 3, 1, 1, 6, 7)]
