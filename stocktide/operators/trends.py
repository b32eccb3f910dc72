"""Demand trend metrics. Lags are calendar-based and never skip over a missing month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.arithmetic import growth, ratio
from stocktide.functions.cells import is_suppressed
from stocktide.functions.measures import SALES
from stocktide.functions.periods import period_label, real_month_index
from stocktide.operators.series import (
    SERIES_KEY,
    monthly_sales,
    lagged_sales,
    sales_by_year,
)

# The lags that `monthly_sales` must supply for `trailing_average`, and for `yoy(0)` and `yoy(1)`.
TRAILING_LAGS = tuple(range(1, 12))
YOY_LAGS = (1, 12, 13)


def yoy(lag: int = 0) -> Column:
    """Return year-over-year growth as of `lag` months before the current row."""
    return growth(lagged_sales(lag), lagged_sales(lag + 12))


def is_downturn() -> Column:
    """Return whether YoY growth is negative in both the current and the previous month."""
    return F.coalesce((yoy() < 0) & (yoy(1) < 0), F.lit(False))


def trailing_average() -> Column:
    """Return the 12-month mean ending at the current row, or null if any month is missing."""
    return sum(lagged_sales(lag) for lag in (0, *TRAILING_LAGS)) / 12


def rolling_average(yearly_sales: DataFrame) -> DataFrame:
    """Compute the trailing 12-month mean for each month, which smooths out seasonality."""
    months_present = sum(
        lagged_sales(lag).isNotNull().cast("int") for lag in (0, *TRAILING_LAGS)
    )
    return monthly_sales(yearly_sales, TRAILING_LAGS).select(
        *SERIES_KEY,
        "period",
        "sales_millions",
        months_present.alias("months_present"),
        trailing_average().alias("rolling_avg"),
    )


def yoy_acceleration(yearly_sales: DataFrame) -> DataFrame:
    """Compute the difference between each month's YoY growth and the previous month's."""
    return (
        monthly_sales(yearly_sales, YOY_LAGS)
        .select(
            *SERIES_KEY, "period", yoy().alias("yoy_pct"), yoy(1).alias("prior_yoy_pct")
        )
        .dropna(subset="yoy_pct")
        .withColumn("acceleration", F.col("yoy_pct") - F.col("prior_yoy_pct"))
    )


def negative_yoy_streaks(yearly_sales: DataFrame, min_months: int = 2) -> DataFrame:
    """Return months where YoY growth has been negative for at least `min_months` in a row."""
    month_index = F.col("month_index")
    streak_start = F.max(F.when(~is_downturn(), month_index)).over(
        Window.partitionBy(*SERIES_KEY).orderBy(month_index)
    )
    return (
        monthly_sales(yearly_sales, YOY_LAGS)
        .filter(yoy() < 0)
        .withColumn("start", streak_start)
        .select(
            *SERIES_KEY,
            "period",
            yoy().alias("yoy_pct"),
            period_label(F.col("start")).alias("streak_start"),
            (month_index - F.col("start") + 1).alias("streak_months"),
        )
        .filter(F.col("streak_months") >= min_months)
    )


def downturn_alerts(yearly_sales: DataFrame) -> DataFrame:
    """Return each series' latest month, flagged if it and the prior month both declined YoY."""
    return (
        monthly_sales(yearly_sales, YOY_LAGS)
        .groupBy(*SERIES_KEY)
        .agg(
            period_label(F.max("month_index")).alias("period"),
            F.max_by(yoy(), "month_index").alias("yoy_pct"),
            F.max_by(yoy(1), "month_index").alias("prior_yoy_pct"),
            F.max_by(is_downturn(), "month_index").alias("alert"),
        )
    )


def demand_volatility(yearly_sales: DataFrame) -> DataFrame:
    """Compute the sales coefficient of variation and MoM growth standard deviation per series."""
    sales = F.col("sales_millions")
    return (
        monthly_sales(yearly_sales, lags=[1])
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("months"),
            F.avg(sales).alias("avg_sales"),
            ratio(F.stddev_samp(sales), F.avg(sales)).alias("sales_cv"),
            F.stddev_samp(growth(sales, lagged_sales(1))).alias("mom_stddev"),
        )
    )


def series_gaps(raw: DataFrame) -> DataFrame:
    """Find runs of missing months within each series, and count the suppressed months in each."""
    month_index = F.col("month_index")
    previous_index = F.lag(month_index).over(
        Window.partitionBy(*SERIES_KEY).orderBy(month_index)
    )
    missing_months = (
        monthly_sales(sales_by_year(raw).repartition(*SERIES_KEY))
        .select(
            *SERIES_KEY,
            (previous_index + 1).alias("first"),
            (month_index - 1).alias("last"),
        )
        .filter(F.col("first") <= F.col("last"))
        .withColumn("month_index", F.explode(F.sequence("first", "last")))
    )
    suppressed = (
        raw.filter(SALES.matches() & is_suppressed(F.col("cell_value")))
        .select(
            *SERIES_KEY, real_month_index(F.col("time_slot_id")).alias("month_index")
        )
        .distinct()
        .withColumn("suppressed", F.lit(True))
    )
    return (
        missing_months.join(suppressed, [*SERIES_KEY, "month_index"], "left")
        .groupBy(
            *SERIES_KEY,
            period_label(F.col("first")).alias("gap_start"),
            period_label(F.col("last")).alias("gap_end"),
        )
        .agg(
            F.count("*").cast("int").alias("months"),
            F.count("suppressed").cast("int").alias("suppressed_months"),
        )
    )
