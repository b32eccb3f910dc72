"""Test models and approximate aggregates against brute force, known values and held-out years."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stocktide.operators import models, profiles, shapes
from stocktide.operators.series import SERIES_KEY, sales_by_year
from stocktide.queries import demand, planning
from stocktide.queries.catalog import defining_sql
from stocktide.queries.starting_points import read_sales_by_year
from stocktide.sources.inputs import read_input
from stocktide.sources.tables import OBSERVATIONS
from tests.building import (
    SEASONAL_MONTHLY_SALES,
    make_df,
    collect_by_key,
    make_monthly_observations,
    values,
)
from tests.comparing import assert_same_rows, connect

KEY = list(SERIES_KEY)


def years(rows):
    return sales_by_year(make_df(OBSERVATIONS, rows))


def make_growing_sales(growth_factor, num_years):
    return [
        value * growth_factor**year
        for year in range(num_years)
        for value in SEASONAL_MONTHLY_SALES
    ]


@pytest.fixture(params=["small_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def monthly(data_dir):
    return connect(data_dir).sql(defining_sql("monthly_sales")).df()


def test_trend_fit_recovers_exact_growth_across_gaps(spark):
    sales = make_growing_sales(1.1, 3)
    sales[4], sales[17] = "(S)", 0
    fit_df = models.trend_fit(
        years(
            make_monthly_observations(sales)
            + make_monthly_observations([1] * 23, geo_level="too short")
        )
    )
    assert values(fit_df, "months", "annual_growth_factor", "error_factor") == [
        pytest.approx((34, 1.1, 1))
    ]


def test_missing_month_in_high_sales_year_does_not_bias_factors(spark):
    factors_df = models.balanced_seasonal_factors(
        years(make_monthly_observations(make_growing_sales(10, 2)[:-1]))
    )
    actual = collect_by_key(factors_df, "month", "seasonal_factor")
    assert [*actual.values()] == pytest.approx(
        [value / 100 for value in SEASONAL_MONTHLY_SALES], rel=1e-9
    )


def test_factors_converge_when_only_complete_year_has_low_sales(spark):
    first_half = [1e6 * value for value in SEASONAL_MONTHLY_SALES[:6]] + [None] * 6
    second_half = [None] * 6 + [3e6 * value for value in SEASONAL_MONTHLY_SALES[6:]]
    factors_df = models.balanced_seasonal_factors(
        years(
            make_monthly_observations(SEASONAL_MONTHLY_SALES + first_half + second_half)
        )
    )
    actual = collect_by_key(factors_df, "month", "seasonal_factor")
    assert [*actual.values()] == pytest.approx(
        [value / 100 for value in SEASONAL_MONTHLY_SALES], rel=1e-7
    )


def test_balanced_factors_reproduce_yearly_and_monthly_totals(spark, data_dir, monthly):
    factors_pdf = demand.balanced_seasonal_factors(spark, data_dir).toPandas()
    positive_sales_pdf = monthly[monthly.sales > 0]
    full_years = (
        positive_sales_pdf.groupby([*KEY, "year"]).size().loc[lambda size: size == 12]
    )
    assert factors_pdf.groupby(KEY).size().to_dict() == {
        key[:2]: 12 for key in full_years.index
    }
    assert np.allclose(factors_pdf.groupby(KEY).seasonal_factor.mean(), 1)

    joined_pdf = positive_sales_pdf.merge(factors_pdf, on=[*KEY, "month"])
    by_year = joined_pdf.groupby([*KEY, "year"])
    level = by_year.sales.transform("sum") / by_year.seasonal_factor.transform("sum")
    by_month = joined_pdf.assign(modelled=level * joined_pdf.seasonal_factor).groupby(
        [*KEY, "month"]
    )
    assert np.allclose(by_month.modelled.sum(), by_month.sales.sum(), rtol=1e-9)
    assert (by_month.size() == by_month.years.first()).all()


def test_forecast_extrapolates_trend_and_ignores_outlier(spark):
    sales = make_growing_sales(1.1, 4)
    sales[40] *= 50
    forecast = collect_by_key(
        models.demand_forecast(years(make_monthly_observations(sales, 2021)), [2025]),
        "period",
        "forecast",
    )
    assert [*forecast.values()] == pytest.approx(make_growing_sales(1.1, 5)[48:])


def test_earliest_year_can_affect_forecast(spark):
    def get_july_forecast(first_july_sales):
        july_sales = [first_july_sales, 30, 10, 30, 10, 30, 10]
        sales = [
            value if month == 6 else 20 for value in july_sales for month in range(12)
        ]
        forecast_df = models.demand_forecast(
            years(make_monthly_observations(sales, 2019)), [2026], yearly_weight=1
        )
        return collect_by_key(forecast_df, "period", "forecast")["2026-07"]

    assert (get_july_forecast(5), get_july_forecast(50)) == (10, 30)


def test_steep_trend_is_not_clamped(spark):
    forecast_df = models.demand_forecast(
        years(make_monthly_observations(make_growing_sales(3, 3))), [2026]
    )
    assert [
        *collect_by_key(forecast_df, "period", "forecast").values()
    ] == pytest.approx(make_growing_sales(3, 4)[36:])


def test_fits_warn_when_iteration_limit_is_reached(
    spark, tiny_data, monkeypatch, caplog
):
    monkeypatch.setattr(models, "_MAX_FIT_STEPS", 1)
    unbalanced_sales = pa.array([[SEASONAL_MONTHLY_SALES, [900.0] * 3 + [None] * 9]])
    with pytest.warns(UserWarning, match="did not converge"):
        models._fit_month_factors.func(unbalanced_sales)
    monkeypatch.setattr(shapes, "_MAX_ITERATIONS", 1)
    shapes.shape_clusters(read_sales_by_year(spark, tiny_data))
    assert "still moving" in caplog.text


def test_forecasts_cover_exactly_the_series_with_enough_history(
    spark, data_dir, monthly
):
    forecast_pdf = planning.demand_forecast(spark, data_dir).toPandas()
    expected = {}
    for key, series_pdf in monthly.groupby(KEY):
        sales = dict(zip(series_pdf.period, series_pdf.sales, strict=True))
        for year in (2025, 2026):
            if (series_pdf.year < year).sum() >= 24 and (
                series_pdf.year == year - 1
            ).sum() == 12:
                for month in range(1, 13):
                    period = f"{year}-{month:02d}"
                    prior_year_period = f"{year - 1}-{month:02d}"
                    expected[*key, period] = {
                        "actual": sales.get(period),
                        "last_year": sales[prior_year_period],
                    }
    result_pdf = forecast_pdf.set_index([*KEY, "period"])[
        ["actual", "last_year"]
    ].replace({np.nan: None})
    assert expected and result_pdf.to_dict("index") == expected
    assert (
        np.isfinite(forecast_pdf.forecast).all() and (forecast_pdf.forecast >= 0).all()
    )


def test_forecast_beats_seasonal_naive_baseline_on_held_out_year(spark, small_data):
    holdout_pdf = (
        planning.demand_forecast(spark, small_data).where("actual > 0").toPandas()
    )
    errors = (
        holdout_pdf[["forecast", "last_year"]]
        .div(holdout_pdf.actual, axis=0)
        .sub(1)
        .abs()
        .median()
    )
    assert errors.forecast <= 0.8 * errors.last_year


def test_forecast_has_no_data_leakage_from_target_year(spark, tiny_data):
    history_df = read_sales_by_year(spark, tiny_data)
    assert_same_rows(
        models.demand_forecast(history_df, [2025]).drop("actual"),
        models.demand_forecast(history_df.where("year < 2025"), [2025]).drop("actual"),
    )


def test_forecast_accuracy_weights_errors_by_sales(spark):
    forecast_df = models.demand_forecast(
        years(make_monthly_observations([16] * 12 + [20] * 12 + [20, 30, 0])), [2025]
    )
    columns = ("months", "forecast_error", "last_year_error", "bias", "months_better")
    assert collect_by_key(models.forecast_accuracy(forecast_df), "year", *columns) == {
        2025: pytest.approx((2, 0.2, 0.2, 0, 1), abs=1e-9)
    }


def test_shapes_are_assigned_to_nearest_centroid(spark, data_dir, monthly):
    means = monthly.pivot_table("sales", KEY, "month").loc[
        lambda pdf: (pdf > 0).all(axis=1)
    ]
    points = means.div(means.mean(axis=1), axis=0)
    clusters_pdf = (
        demand.seasonal_shape_clusters(spark, data_dir)
        .toPandas()
        .set_index(KEY)
        .sort_index()
    )
    assert clusters_pdf.index.equals(points.index) and set(clusters_pdf.cluster) <= set(
        range(6)
    )

    centroids = points.groupby(clusters_pdf.cluster).mean()
    assigned_distances = np.linalg.norm(
        points.to_numpy() - centroids.loc[clusters_pdf.cluster].to_numpy(), axis=1
    )
    min_distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert np.allclose(clusters_pdf.distance, assigned_distances)
    assert np.mean(assigned_distances <= min_distances + 1e-12) >= 0.99


def test_clusters_explain_most_variance_regardless_of_partitioning(spark, small_data):
    history_df = read_sales_by_year(spark, small_data)
    clusters_df = shapes.shape_clusters(history_df)
    points = np.array(values(shapes.seasonal_shapes(history_df), "shape"))
    total_sum_of_squares = points.var(axis=0).sum() * len(points)
    assert (
        np.square(values(clusters_df, "distance")).sum() <= 0.3 * total_sum_of_squares
    )
    assert_same_rows(shapes.shape_clusters(history_df.repartition(5)), clusters_df)


def test_equal_shapes_share_a_cluster(spark):
    scaled_sales = [value * 3 for value in SEASONAL_MONTHLY_SALES]
    rows = (
        make_monthly_observations(SEASONAL_MONTHLY_SALES)
        + make_monthly_observations(scaled_sales, geo_level="east")
        + make_monthly_observations([4] * 12, geo_level="flat")
    )
    cluster_by_area = collect_by_key(
        shapes.shape_clusters(years(rows)), "geo_level", "cluster"
    )
    assert cluster_by_area["US"] == cluster_by_area["east"] != cluster_by_area["flat"]


def test_growth_percentile_rank_error_is_within_one_percent(spark, data_dir, monthly):
    markets_pdf = monthly[monthly.geo_level != "US"].dropna(subset="yoy_pct")
    growth_by_group = {
        key: np.sort(group.yoy_pct)
        for key, group in markets_pdf.groupby(["category_code", "year"])
    }
    estimates = demand.approx_growth_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(growth_by_group)
    for row in estimates:
        growth_rates = growth_by_group[row.category_code, row.year]
        assert row.observations == len(growth_rates) and row.p10 <= row.p50 <= row.p90
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            low, high = np.quantile(
                growth_rates, [quantile - 0.01, quantile + 0.01], method="inverted_cdf"
            )
            assert (
                low - 1e-9 * (1 + abs(low)) <= estimate <= high + 1e-9 * (1 + abs(high))
            )


def test_reporting_coverage_is_within_five_percent(spark, data_dir):
    exact_counts = connect(data_dir).sql(f"""
        SELECT span, count(*), count(DISTINCT geo_level),
            count(DISTINCT [geo_level, category_code, data_type_code, seasonally_adj])
        FROM (
            SELECT *, unnest([period, period[:4], 'all']) AS span
            FROM ({defining_sql("staged_rows")}) WHERE outcome = 'kept' AND month_index IS NOT NULL
        ) GROUP BY span
    """)
    coverage_df = profiles.reporting_coverage(read_input(spark, data_dir, OBSERVATIONS))
    assert collect_by_key(
        coverage_df, "span", "row_count", "approx_areas", "approx_series"
    ) == {
        span: (
            row_count,
            pytest.approx(area_count, rel=0.05),
            pytest.approx(series_count, rel=0.05),
        )
        for span, row_count, area_count, series_count in exact_counts.fetchall()
    }


def test_coverage_estimates_ignore_duplicates_and_row_order(spark):
    area_col = F.explode(F.sequence(F.lit(1), F.lit(30_000)).cast("array<string>"))
    raw_df = make_df(OBSERVATIONS, make_monthly_observations([1])).withColumn(
        "geo_level", area_col
    )
    duplicated_df = raw_df.unionByName(raw_df).repartition(7)
    coverage_df, duplicated_coverage_df = (
        profiles.reporting_coverage(df).drop("row_count")
        for df in (raw_df, duplicated_df)
    )
    assert_same_rows(coverage_df, duplicated_coverage_df)
    assert values(coverage_df, "approx_areas") == pytest.approx([30_000] * 3, rel=0.03)
