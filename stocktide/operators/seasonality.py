"""Seasonal demand analysis over the output of `sales_by_year`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.arithmetic import (
    TOLERANCE,
    array_sum,
    difference_with_tolerance,
    growth,
    ratio,
)
from stocktide.functions.arrays import let
from stocktide.functions.periods import (
    HOLIDAY_QUARTER,
    month_to_quarter,
    month_to_season,
)
from stocktide.operators.series import (
    SERIES_KEY,
    explode_months,
    is_complete,
    shift_years,
    monthly_array,
)


def monthly_profiles(yearly_sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate across years into one row per series, including any `extra_aggs`.

    `means` and `counts` have one element per calendar month. `typical` is the mean of all values,
    which differs from the mean of `means` when months are missing.
    """
    profiles = yearly_sales.groupBy(*SERIES_KEY).agg(
        monthly_array("sum(sales[{slot}])").alias("totals"),
        monthly_array("int(count(sales[{slot}]))").alias("counts"),
        *extra_aggs,
    )
    return profiles.withColumns(
        {
            "means": F.zip_with(
                "totals", "counts", lambda total, n: F.try_divide(total, n)
            ),
            "typical": array_sum(F.col("totals")) / array_sum(F.col("counts")),
        }
    )


def explode_monthly_profiles(profiles: DataFrame) -> DataFrame:
    """Explode `monthly_profiles` into monthly rows with `years`, `avg_sales` and `seasonal_index`."""
    return explode_months(profiles, "means", "avg_sales").withColumns(
        {
            "years": F.get("counts", F.col("month") - 1),
            "seasonal_index": ratio(F.col("avg_sales"), F.col("typical")),
        }
    )


def peak_month(monthly_values: Column) -> Column:
    """Return the month with the highest value in a 12-element array; ties go to the earliest."""

    def gaps_from_max(values: Column) -> Column:
        max_value = F.array_max(values)
        return let(
            max_value,
            lambda peak: F.transform(
                values, lambda x: difference_with_tolerance(peak, x)
            ),
        )

    return F.array_position(let(monthly_values, gaps_from_max), 0.0).cast("int")


def seasonal_index(yearly_sales: DataFrame) -> DataFrame:
    """Divide each calendar month's mean by the series mean; null unless the latter is positive."""
    return explode_monthly_profiles(monthly_profiles(yearly_sales)).select(
        *SERIES_KEY, "month", "years", "avg_sales", "seasonal_index"
    )


def steepest_drop(yearly_sales: DataFrame) -> DataFrame:
    """Find the largest relative drop between consecutive monthly means, including December to January."""
    means = F.col("means")
    next_means = F.concat(F.slice(means, 2, 11), F.slice(means, 1, 1))
    min_change = F.array_min("changes")
    is_min_change = F.transform(
        "changes", lambda change: change <= min_change + TOLERANCE
    )
    from_month = F.col("from_month")
    return (
        monthly_profiles(yearly_sales)
        .withColumn("changes", F.zip_with(next_means, means, growth))
        .filter(min_change < -TOLERANCE)
        .withColumn("from_month", F.array_position(is_min_change, True).cast("int"))
        .select(
            *SERIES_KEY,
            from_month,
            (from_month % 12 + 1).alias("to_month"),
            F.get(means, from_month - 1).alias("from_avg"),
            F.get(means, from_month % 12).alias("to_avg"),
            F.get("changes", from_month - 1).alias("drop_pct"),
        )
    )


def quarterly_sales(yearly_sales: DataFrame) -> DataFrame:
    """Sum sales by quarter. Missing months are not imputed; `months_present` reports coverage."""
    return (
        explode_months(yearly_sales)
        .groupBy(*SERIES_KEY, "year", month_to_quarter(F.col("month")).alias("quarter"))
        .agg(
            F.sum("sales_millions").alias("total_sales"),
            F.count("*").cast("int").alias("months_present"),
        )
    )


def season_over_season(yearly_sales: DataFrame) -> DataFrame:
    """Compare each season's mean year over year. December belongs to the next year's winter."""
    month = F.col("month")
    season_year = F.col("year") + (month == 12).cast("int")
    prior_year_window = (
        Window.partitionBy(*SERIES_KEY, "season")
        .orderBy("season_year")
        .rangeBetween(-1, -1)
    )
    # Repartition before exploding so that one shuffle serves both the aggregation and the window.
    return (
        explode_months(yearly_sales.repartition(*SERIES_KEY))
        .groupBy(
            *SERIES_KEY,
            season_year.alias("season_year"),
            month_to_season(month).alias("season"),
        )
        .agg(
            F.count("*").cast("int").alias("months_present"),
            F.avg("sales_millions").alias("avg_sales"),
        )
        .withColumn("prior_avg", F.first("avg_sales").over(prior_year_window))
        .withColumn("change_pct", growth(F.col("avg_sales"), F.col("prior_avg")))
    )


def holiday_season_review(yearly_sales: DataFrame) -> DataFrame:
    """Compute the Q4 uplift, December index and December-to-January change for each complete year."""
    sales = F.col("sales")
    annual_avg = F.col("annual_avg")
    holiday_avg = sum(sales[month - 1] for month in HOLIDAY_QUARTER) / len(
        HOLIDAY_QUARTER
    )
    december = sales[11]
    return (
        yearly_sales.withColumns(
            {"next_january": shift_years(1)[0], "annual_avg": array_sum(sales) / 12}
        )
        .filter(is_complete() & (annual_avg > 0))
        .select(
            *SERIES_KEY,
            "year",
            annual_avg,
            growth(holiday_avg, annual_avg).alias("q4_uplift"),
            ratio(december, annual_avg).alias("december_index"),
            growth(F.col("next_january"), december).alias("next_january_pct"),
            peak_month(sales).alias("peak_month"),
        )
    )


def implied_seasonal_factors(
    yearly_sales: DataFrame, adjusted_yearly_sales: DataFrame
) -> DataFrame:
    """Return the publisher's implied factors (unadjusted / adjusted sales) with `seasonal_index`."""
    adjusted = adjusted_yearly_sales.withColumnRenamed("sales", "adjusted")
    joined = yearly_sales.join(adjusted, [*SERIES_KEY, "year"], "left").withColumn(
        "ratios", F.zip_with("sales", "adjusted", ratio)
    )
    profiles = monthly_profiles(
        joined,
        monthly_array("avg(ratios[{slot}])").alias("factors"),
        monthly_array("int(count(ratios[{slot}]))").alias("ratio_counts"),
    )
    array_index = F.col("month") - 1
    return explode_months(profiles, "factors", "implied_factor").select(
        *SERIES_KEY,
        "month",
        F.get("ratio_counts", array_index).alias("years"),
        "implied_factor",
        ratio(F.get("means", array_index), F.col("typical")).alias("seasonal_index"),
    )
