"""Tests for the staging, dimension and fact models against hand-calculated results."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stocktide.operators import dimensions, facts
from stocktide.operators.slices import sales_slice
from stocktide.operators.staging import stage_observations, staging_losses
from stocktide.sources.tables import AREAS, OBSERVATIONS
from tests.building import (
    SEASONAL_MONTHLY_SALES,
    cell,
    timestamp_for_day,
    make_df,
    collect_by_key,
    make_monthly_observations,
    settings,
    values,
)
from tests.comparing import assert_same_rows

SALES_WITH_GAPS = [100, 125, "(S)", 250, 0, -10, 50, "n/a", 80]


def make_observations_df(rows):
    return make_df(OBSERVATIONS, rows)


def make_staged_df(rows):
    return stage_observations(make_observations_df(rows))


def collect_monthly_growth(fact_df):
    return [
        row[-1]
        for row in values(fact_df, "period", "seasonally_adj", "month_over_month_pct")
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_staging_casts_numbers_and_keeps_invalid_values_as_null(spark, ansi):
    valid_cases = {
        "100": 100.0,
        "-0.5": -0.5,
        "1e3": 1000.0,
        " 12 ": 12.0,
        "Z": 0.0,
        "16777217": 16777217,
    }
    # The malformed cells are synthetic test data.
    invalid_cases = dict.fromkeys(
        ["z", "(Z)", "(s)", " (S)", "1,234", "", "12d", "NaN", "Infinity", "1\n"]
    )
    raw_df = make_df(OBSERVATIONS, map(cell, valid_cases | invalid_cases))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        staged_df = stage_observations(raw_df, keep=["cell_value"])
        assert (
            collect_by_key(staged_df, "cell_value", "sales_millions")
            == valid_cases | invalid_cases
        )


def test_staging_accounts_for_all_dropped_rows(spark):
    rows = [
        *map(cell, [None, "(NA)", "(S)", "(D)", "(X)", "z", 1]),
        cell(1, None),
        cell("z", "0"),
    ]
    assert make_staged_df(rows).count() == 2
    assert collect_by_key(
        staging_losses(make_df(OBSERVATIONS, rows)), "outcome", "row_count"
    ) == {
        "null_cell": 1,
        "suppressed": 4,
        "no_period": 2,
        "unreadable": 1,
        "kept": 1,
    }


def test_periods_are_parsed_by_position_without_validation(spark):
    expected = {
        "2023-12": (2023, 12, 4, "Winter"),
        "2024-03": (2024, 3, 1, "Spring"),
        "2024-06": (2024, 6, 2, "Summer"),
        "2024-09": (2024, 9, 3, "Fall"),
        "2024-13": (2024, 13, 5, "Fall"),
        "2024-00": (2024, 0, 0, "Fall"),
        "2024-7": (2024, -7, -2, "Fall"),
    }
    dates_df = dimensions.dim_date(
        make_staged_df([cell(1, period) for period in [*expected] * 2])
    )
    assert (
        collect_by_key(dates_df, "period", "year", "month", "quarter", "season")
        == expected
    )


def test_unparseable_period_raises_only_for_staged_rows(spark):
    with pytest.raises(PySparkException, match="Unreadable period: 2024-Q1"):
        dimensions.dim_date(make_staged_df([cell(1, "2024-Q1")])).collect()
    assert dimensions.dim_date(make_staged_df([cell("(X)", "2024-Q1")])).collect() == []
    lenient_df = dimensions.dim_date(make_staged_df([cell(1, "2024-Q1")]), strict=False)
    assert values(lenient_df) == [("2024-Q1", None, None, None, None)]


def test_unlabelled_category_name_falls_back_to_code(spark):
    staged_df = make_staged_df(
        [cell(1, category_code=code) for code in ("4482", "44x72", None)]
    )
    assert values(dimensions.dim_category(staged_df)) == [
        (None, None),
        ("4482", "Shoe Stores"),
        ("44x72", "44x72"),
    ]
    relabelled_df = dimensions.dim_category(staged_df, {"44x72": 'Ours: "é"'})
    assert values(relabelled_df, "category_name") == [None, "4482", 'Ours: "é"']


def test_dim_region_has_exactly_one_national_row(spark):
    areas_df = make_df(
        AREAS, [{"geo_level": "US", "area_name": "Listed"}, {"geo_level": "east"}]
    )
    assert values(dimensions.dim_region(areas_df)) == [
        ("US", "United States", "National"),
        ("east", None, "Market"),
    ]


def test_category_hierarchy_skips_prefixes_missing_from_staging(spark):
    staged_df = make_staged_df(
        [cell(1, category_code=code) for code in ("44", "4481", "44811", "722", "")]
    )
    assert values(dimensions.category_hierarchy(staged_df)) == [
        ("44", None, "44", 0, "44", False),
        ("4481", "44", "44", 1, "44>4481", False),
        ("44811", "4481", "44", 2, "44>4481>44811", True),
        ("722", None, "722", 0, "722", True),
    ]


def test_row_based_growth_spans_missing_months(spark):
    growth = collect_monthly_growth(
        facts.fact_sales(
            make_observations_df(make_monthly_observations(SALES_WITH_GAPS))
        )
    )
    assert growth == [None, 0.25, 1.0, -1.0, None, None, None, None]


def test_calendar_based_growth_is_null_after_missing_month(spark):
    growth = collect_monthly_growth(
        facts.fact_sales_by_calendar(
            make_observations_df(make_monthly_observations(SALES_WITH_GAPS))
        )
    )
    assert growth == [None, 0.25, None, -1.0, None, None, None, None]


def test_calendar_based_growth_uses_latest_valid_value_as_baseline(spark):
    january_rows = [
        cell(500),
        cell(80, _loaded_at=timestamp_for_day(1)),
        cell(100, _loaded_at=timestamp_for_day(1)),
    ]
    rows = [
        *january_rows,
        cell("n/a", _loaded_at=timestamp_for_day(2)),
        cell(150, "2024-02"),
    ]
    assert (
        collect_monthly_growth(
            facts.fact_sales_by_calendar(make_observations_df(rows))
        )[-1]
        == 0.5
    )


def test_row_and_calendar_based_growth_match_without_gaps(spark):
    observations_df = make_observations_df(
        make_monthly_observations(
            SEASONAL_MONTHLY_SALES + [1.5 * value for value in SEASONAL_MONTHLY_SALES]
        )
    )
    assert_same_rows(
        facts.fact_sales(observations_df), facts.fact_sales_by_calendar(observations_df)
    )
    assert (
        values(facts.fact_sales(observations_df), "year_over_year_pct")
        == [None] * 12 + [0.5] * 12
    )
    assert facts.growth_alignment_audit(observations_df).isEmpty()


def test_alignment_audit_counts_growth_spanning_gaps(spark):
    audit_df = facts.growth_alignment_audit(
        make_observations_df(make_monthly_observations(SALES_WITH_GAPS))
    )
    assert values(audit_df, "row_count", "mom_misaligned", "yoy_misaligned") == [
        (8, 1, 0)
    ]


def test_seasonal_adjustment_variants_are_separate_series_by_default(spark):
    observations_df = make_observations_df(
        make_monthly_observations([100, 150])
        + make_monthly_observations([200, 225], seasonally_adj="yes")
    )
    assert collect_monthly_growth(facts.fact_sales(observations_df)) == [
        None,
        None,
        0.5,
        0.125,
    ]
    mixed_df = facts.fact_sales(observations_df, facts.MIXED_VARIANTS_KEY)
    assert collect_monthly_growth(mixed_df) == [None, 1.0, -0.25, 0.5]


def test_extra_key_column_partitions_series_and_is_preserved(spark):
    raw_df = make_df(
        OBSERVATIONS,
        make_monthly_observations([10, 20], error_data="a")
        + make_monthly_observations([10, 5], error_data="b"),
    )
    observations_df = raw_df.withColumn("store", F.col("error_data"))
    fact_df = facts.fact_sales(observations_df, [*facts.SERIES_KEY, "store"]).filter(
        "period = '2023-02'"
    )
    assert collect_by_key(fact_df, "store", "month_over_month_pct") == {
        "a": 1.0,
        "b": -0.5,
    }
    assert collect_by_key(
        sales_slice(fact_df, keep=["store"]), "store", "sales_millions"
    ) == {"a": 20, "b": 5}
