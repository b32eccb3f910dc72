"""Lightweight statistical models, fitted to all series in `sales_by_year` at once."""

import sys
import warnings
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from stocktide.functions.arithmetic import array_count_non_null, weighted_median
from stocktide.functions.periods import month_index, period_label, period_year
from stocktide.operators.series import (
    SERIES_KEY,
    explode_months,
    is_complete,
    shift_years,
    monthly_array,
)

MIN_MONTHS = 24
# Exponential decay for forecasts: the weight of each year relative to the following year.
YEARLY_DECAY = 0.8

# Newton's method converges quadratically: the remaining error is about the last step squared.
_FIT_TOLERANCE = 1e-7
_MAX_FIT_STEPS = 200
_RIDGE = 1e-14


def trend_fit(years: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Estimate seasonally adjusted annual growth by least-squares regression of log sales on time.

    With a fixed effect per calendar month, the slope comes from the within-month sums of squares,
    so two aggregations fit every series. An `error_factor` of 1 is a perfect fit.
    """
    log_sales = F.ln("sales_millions")
    time = F.col("year")
    monthly_stats = (
        explode_months(years.repartition(*SERIES_KEY))
        .filter(F.col("sales_millions") > 0)
        .groupBy(*SERIES_KEY, "month")
        .agg(
            F.count("*").alias("figures"),
            F.regr_sxx(log_sales, time).alias("sxx"),
            F.regr_sxy(log_sales, time).alias("sxy"),
            F.regr_syy(log_sales, time).alias("syy"),
        )
    )
    slope = F.try_divide(F.sum("sxy"), F.sum("sxx"))
    squared_residuals = F.greatest(F.sum("syy") - slope * F.sum("sxy"), F.lit(0.0))
    return (
        monthly_stats.groupBy(*SERIES_KEY)
        .agg(
            F.sum("figures").cast("int").alias("months"),
            F.exp(slope).alias("annual_growth_factor"),
            F.exp(F.sqrt(squared_residuals / F.sum("figures"))).alias("error_factor"),
        )
        .filter(F.col("months") >= min_months)
    )


def balanced_seasonal_factors(years: DataFrame) -> DataFrame:
    """Estimate seasonal factors that are not biased by months missing from strong or weak years.

    Positive sales are modelled as a yearly level times a monthly factor. A series needs at least
    one complete year, which links all twelve months and makes the solution unique.
    """
    positive = years.withColumn(
        "sales", monthly_array("if(sales[{slot}] > 0, sales[{slot}], null)")
    )
    series = (
        positive.filter(array_count_non_null(F.col("sales")) > 0)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list("sales")).alias("all_years"),
            monthly_array("int(count(sales[{slot}]))").alias("counts"),
            F.bool_or(is_complete()).alias("has_complete_year"),
        )
        .filter("has_complete_year")
    )
    fitted = series.withColumn("factors", _fit_month_factors("all_years"))
    return explode_months(fitted, "factors", "seasonal_factor").select(
        *SERIES_KEY,
        "month",
        F.get("counts", F.col("month") - 1).alias("years"),
        "seasonal_factor",
    )


@F.arrow_udf(ArrayType(DoubleType()))
def _fit_month_factors(all_years: pa.Array) -> pa.Array:
    """Fit a batch of series with damped Newton steps on the log factors until monthly totals match.

    Iterative proportional fitting has the same solution, but converges very slowly when the months
    are linked only by a year with low sales.
    """

    def fit(batch: np.ndarray) -> np.ndarray:
        """Fit seasonal factors to an array of shape (series, year, month)."""
        is_observed = ~np.isnan(batch)
        sales = np.nan_to_num(batch)
        year_totals, month_totals = (sales.sum(axis, keepdims=True) for axis in (2, 1))
        factors = month_totals / (is_observed * year_totals).sum(1, keepdims=True)
        unconverged = np.ones((len(batch), 1, 1), dtype=bool)
        for _ in range(_MAX_FIT_STEPS):
            shares = is_observed * factors
            shares /= shares.sum(2, keepdims=True)
            coupling = shares.swapaxes(1, 2) @ (shares * year_totals)
            fitted_totals = coupling.sum(2, keepdims=True)
            # Totals are invariant to scaling all factors; the constant removes that singularity.
            jacobian = (1 + _RIDGE) * np.eye(12) + 1 / 12 - coupling / fitted_totals
            step = np.linalg.solve(
                jacobian, month_totals.swapaxes(1, 2) / fitted_totals - 1
            )
            step_range = np.maximum(np.ptp(step, 1, keepdims=True), _FIT_TOLERANCE)
            factors *= np.exp(
                unconverged * step.swapaxes(1, 2) * np.log1p(step_range) / step_range
            )
            unconverged &= step_range > _FIT_TOLERANCE
            if not unconverged.any():
                break
        else:
            warnings.warn(
                f"The fit of {unconverged.sum()} series did not converge.", stacklevel=2
            )
        return factors[:, 0] / factors.mean(2)

    year_rows = (
        all_years.flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, 12)
    )
    lengths = all_years.value_lengths().to_numpy()
    fitted = np.empty((len(lengths), 12))
    for length in np.unique(lengths):
        mask = lengths == length
        fitted[mask] = fit(year_rows[np.repeat(mask, lengths)].reshape(-1, length, 12))
    offsets = np.arange(0, fitted.size + 1, 12, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, fitted.ravel())


def demand_forecast(
    years: DataFrame, target_years: Sequence[int], yearly_weight: float = YEARLY_DECAY
) -> DataFrame:
    """Forecast twelve months of sales per series and target year, using all earlier years.

    The trend is the median same-month annual growth (after Hirsch, Slack and Smith, 1982). Each
    year is extrapolated along that trend, and a month's forecast is the median of the results,
    making it robust to outliers and anomalous years. Both medians weight recent years more heavily.
    A series needs `MIN_MONTHS` observations and a complete prior year. Use `actual` to backtest.
    """
    history_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    origins = (
        years.withColumns(
            {
                "months_so_far": F.sum(array_count_non_null(F.col("sales"))).over(
                    history_window
                ),
                "history": F.collect_list(F.struct("year", "sales")).over(
                    history_window
                ),
                "actuals": shift_years(1),
            }
        )
        .filter((F.col("year") + 1).isin(list(target_years)))
        .filter(is_complete() & (F.col("months_so_far") >= MIN_MONTHS))
        .withColumn("trend", _yearly_log_growth(F.col("history"), yearly_weight))
    )
    month_offset = F.col("month") - 1

    def extrapolate(entry: Column) -> Column:
        sales = entry.sales[month_offset]
        years_ahead = F.col("year") + 1 - entry.year
        projected = F.when(sales <= 0, 0.0).otherwise(
            sales * F.exp(F.col("trend") * years_ahead)
        )
        return _recency_weighted_value(projected, entry, yearly_weight)

    forecast = weighted_median(F.transform("history", extrapolate))
    return explode_months(origins, "sales", "last_year").select(
        *SERIES_KEY,
        period_label(month_index(F.col("year") + 1, F.col("month"))).alias("period"),
        F.least(forecast, F.lit(sys.float_info.max)).alias("forecast"),
        F.get("actuals", month_offset).alias("actual"),
        "last_year",
    )


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Evaluate `demand_forecast` per category and year against a seasonal naive baseline.

    The error metric is WAPE: the sum of absolute errors divided by the sum of actual sales.
    """
    actual = F.col("actual")
    error = F.abs(F.col("forecast") - actual)
    naive_error = F.abs(F.col("last_year") - actual)
    return (
        forecasts.filter(actual > 0)
        .groupBy("category_code", period_year(F.col("period")).alias("year"))
        .agg(
            F.count("*").alias("months"),
            (F.sum(error) / F.sum(actual)).alias("forecast_error"),
            (F.sum(naive_error) / F.sum(actual)).alias("last_year_error"),
            (F.sum("forecast") / F.sum(actual) - 1).alias("bias"),
            F.count_if(error < naive_error).alias("months_better"),
        )
    )


def _yearly_log_growth(history: Column, yearly_weight: float) -> Column:
    """Return the weighted median of same-month annual log growth rates, or 0 if there are none.

    Each year is compared with the next year in `history` and with the latest year.
    """

    def compute_rates(start: Column, end: Column) -> Column:
        def compute_rate(start_sales: Column, end_sales: Column) -> Column:
            annual_rate = (F.ln(end_sales) - F.ln(start_sales)) / (
                end.year - start.year
            )
            return _recency_weighted_value(annual_rate, start, yearly_weight)

        return F.zip_with(start.sales, end.sales, compute_rate)

    latest = F.element_at(history, -1)
    rates_by_year = F.transform(
        F.slice(history, 1, F.size(history) - 1),
        lambda x, i: F.concat(
            compute_rates(x, history[i + 1]), compute_rates(x, latest)
        ),
    )
    return F.coalesce(weighted_median(F.flatten(rates_by_year)), F.lit(0.0))


def _recency_weighted_value(
    value: Column, entry: Column, yearly_weight: float
) -> Column:
    weight = F.pow(yearly_weight, F.col("year") - entry.year)
    return F.struct(value.alias("value"), weight.alias("weight"))
