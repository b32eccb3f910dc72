"""Test outlier detection, gap imputation and the audit of published percent changes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktide.functions.measures import SALES, SALES_CHANGE
from stocktide.operators import expectations
from stocktide.operators.series import SERIES_KEY, monthly_sales, sales_by_year
from stocktide.sources.inputs import read_input
from stocktide.sources.tables import OBSERVATIONS
from tests.building import (
    SEASONAL_MONTHLY_SALES,
    make_df,
    collect_by_key,
    make_monthly_observations,
    values,
)

# Four years of monthly sales starting in 2023, with a downturn in the second year.
UNEVEN_YEARLY_SALES = [
    value * level for level in (1, 0.2, 2, 3) for value in SEASONAL_MONTHLY_SALES
]


def years(rows, measure=SALES):
    return sales_by_year(make_df(OBSERVATIONS, rows), measure)


def override_values(sales, overrides):
    return [overrides.get(index, value) for index, value in enumerate(sales)]


def test_outliers_include_bad_values_but_not_seasonal_peaks_or_downturns(spark):
    outliers_df = expectations.sales_outliers(
        years(
            make_monthly_observations(
                override_values(UNEVEN_YEARLY_SALES, {0: 400, 28: "Z"})
            )
        )
    )
    assert collect_by_key(outliers_df, "period", "direction") == {
        "2023-01": "high",
        "2025-05": "low",
    }
    assert values(outliers_df, "expected_sales") == pytest.approx([40, 180])


def test_outlier_detection_requires_more_than_two_years(spark):
    sales = override_values(UNEVEN_YEARLY_SALES[:24], {0: 4000})
    assert expectations.sales_outliers(
        years(make_monthly_observations(sales))
    ).isEmpty()


def test_imputes_only_interior_in_season_gaps(spark):
    sales_with_gaps = override_values(
        UNEVEN_YEARLY_SALES, {0: "(S)", 22: "(D)", 25: "n/a", 47: None}
    )
    summer_only_sales = ([None] * 5 + [7, 9, 8] + [None] * 4) * 4
    estimates_df = expectations.gap_estimates(
        years(
            make_monthly_observations(sales_with_gaps)
            + make_monthly_observations(summer_only_sales, geo_level="pier")
        )
    )
    assert collect_by_key(estimates_df, "period", "expected_sales") == pytest.approx(
        {"2024-11": 26, "2025-02": 120}
    )


def test_gap_estimates_beat_seasonal_naive_baseline_on_held_out_months(
    spark, small_data
):
    raw_df = read_input(spark, small_data, OBSERVATIONS)
    is_held_out = F.col("time_slot_id").isin("2022-12", "2023-04", "2024-08")
    estimates_df = expectations.gap_estimates(sales_by_year(raw_df.where(~is_held_out)))
    actuals_df = (
        monthly_sales(sales_by_year(raw_df), lags=[12])
        .where("sales_millions > 0")
        .dropna()
    )
    holdout_pdf = estimates_df.join(actuals_df, [*SERIES_KEY, "period"]).toPandas()
    estimate_error, baseline_error = (
        np.median(np.abs(holdout_pdf[prediction_col] / holdout_pdf.sales_millions - 1))
        for prediction_col in ("expected_sales", "sales_12_ago")
    )
    assert len(holdout_pdf) > 1000 and estimate_error < 0.8 * baseline_error


def test_published_change_audit_tolerates_only_rounding_differences(spark):
    sales_rows = make_monthly_observations([None] * 11 + [300, 100, 150, "(S)", 80])
    published_rows = make_monthly_observations(
        [-66.7, 49.9, 1, 1], 2024, data_type_code="PCSM"
    )
    audit_df = expectations.published_change_audit(
        years(sales_rows), years(published_rows, SALES_CHANGE)
    )
    assert collect_by_key(audit_df, "period", "computed_pct", "published_pct") == {
        "2024-02": (0.5, 0.499)
    }
