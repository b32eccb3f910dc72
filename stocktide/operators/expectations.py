"""Expected monthly sales, used to detect outliers and impute missing values.

Expected sales are the yearly level times the series' seasonal index for the month. Both are
medians, as in Tukey's median polish, so they are robust to the outliers being detected. Every
function takes the output of `sales_by_year`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.arithmetic import TOLERANCE, array_median, growth, ratio
from stocktide.functions.periods import month_index, period_label
from stocktide.operators.series import (
    SERIES_KEY,
    explode_months,
    trailing_sales,
    row_period,
    monthly_array,
)

# Minimum sample size for a median to be robust to a single outlier.
MIN_OBSERVATIONS = 3
OUTLIER_FACTOR = 3.0

# Published percent changes are rounded to a tenth of a percent.
PUBLISHED_PRECISION = 0.0005


def expected_sales(yearly_sales: DataFrame) -> DataFrame:
    """Add `expected`, a 12-month array with nulls where there are too few positive observations.

    Also adds `first_month` and `last_month`, the month indices of the series' first and last values.
    """
    sales = F.col("sales")
    month_indices = monthly_array(
        "if(sales[{slot}] is not null, year * 12 + {slot}, null)"
    )
    series = (
        yearly_sales.withColumn("level", _median(sales))
        .withColumn("shares", monthly_array("sales[{slot}] / level"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.collect_list(F.struct("year", "sales", "shares")).alias("years"),
            F.min(F.array_min(month_indices)).alias("first_month"),
            F.max(F.array_max(month_indices)).alias("last_month"),
        )
    )
    seasonal_indices = F.transform(
        F.sequence(F.lit(0), F.lit(11)),
        lambda month_offset: _median(
            F.transform("years", lambda year: year.shares[month_offset])
        ),
    )
    return (
        series.withColumn("usual", seasonal_indices)
        .select(*SERIES_KEY, "first_month", "last_month", "usual", F.inline("years"))
        .withColumn("level", _median(F.zip_with(sales, "usual", ratio)))
        .withColumn("expected", monthly_array("usual[{slot}] * level"))
        .drop("shares", "usual", "level")
    )


def sales_outliers(
    yearly_sales: DataFrame, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Return months whose actual-to-expected sales ratio is above `factor` or below 1/`factor`."""
    sales_ratio = F.col("multiple")
    direction = F.when(sales_ratio > factor + TOLERANCE, "high").when(
        sales_ratio < 1 / factor - TOLERANCE, "low"
    )
    return (
        _expected_months(yearly_sales)
        .select(*SERIES_KEY, "period", "sales_millions", "expected_sales")
        .withColumn("multiple", ratio(F.col("sales_millions"), F.col("expected_sales")))
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )


def gap_estimates(yearly_sales: DataFrame) -> DataFrame:
    """Impute expected sales for missing months between a series' first and last observations.

    Months in which the series rarely has sales, such as January for a summer shop, get no estimate.
    """
    in_range = F.col("month_index").between(F.col("first_month"), F.col("last_month"))
    gaps = _expected_months(yearly_sales).filter(F.isnull("sales_millions") & in_range)
    return gaps.select(*SERIES_KEY, "period", "expected_sales")


def published_change_audit(
    yearly_sales: DataFrame, published_changes: DataFrame
) -> DataFrame:
    """Return months whose computed growth differs from the published change, both as fractions.

    A mismatch means that one of the two sales values is wrong, or was revised after the change was
    published.
    """
    offset = F.col("month") - 1
    published = published_changes.select(
        *SERIES_KEY, "year", F.col("sales").alias("percents")
    )
    joined = yearly_sales.withColumn("history", trailing_sales(2)).join(
        published, [*SERIES_KEY, "year"]
    )
    difference = F.abs(F.col("computed_pct") - F.col("published_pct"))
    return (
        explode_months(joined, "percents", "percent")
        .select(
            *SERIES_KEY,
            row_period(),
            growth(F.get("sales", offset), F.get("history", offset + 11)).alias(
                "computed_pct"
            ),
            (F.col("percent") / 100).alias("published_pct"),
        )
        .filter(difference > PUBLISHED_PRECISION + TOLERANCE)
    )


def _expected_months(yearly_sales: DataFrame) -> DataFrame:
    index = month_index(F.col("year"), F.col("month"))
    return explode_months(
        expected_sales(yearly_sales), "expected", "expected_sales"
    ).withColumns(
        {
            "month_index": index,
            "period": period_label(index),
            "sales_millions": F.get("sales", F.col("month") - 1),
        }
    )


def _median(values: Column) -> Column:
    return array_median(F.filter(values, lambda value: value > 0), MIN_OBSERVATIONS)
