"""Parse the feed's `YYYY-MM` period strings.

The marts parse periods by position without validating them, so '2024-13' appears as month 13.
Calendar arithmetic uses only valid months, numbered consecutively by `month_index`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktide.functions.literals import nested_literal

# The feed's sentinel value for a missing period.
MISSING_PERIOD = "0"

# Retail seasons by month. Any other month number maps to the default season.
SEASON_MONTHS = {"Winter": (12, 1, 2), "Spring": (3, 4, 5), "Summer": (6, 7, 8)}
DEFAULT_SEASON = "Fall"

MONTHS = range(1, 13)
HOLIDAY_QUARTER = (10, 11, 12)


def has_period(period: Column) -> Column:
    """Check whether a period is present, without validating its format."""
    return period.isNotNull() & (period != MISSING_PERIOD)


def period_year(period: Column) -> Column:
    """Parse the first four characters as an integer; null on failure."""
    return F.substring(period, 1, 4).try_cast("int")


def period_month(period: Column) -> Column:
    """Parse the last two characters as an integer; null on failure. '2024-7' yields -7."""
    return F.substring(period, -2, 2).try_cast("int")


def parse_valid_month(period: Column) -> Column:
    """Return the month (1 to 12) if the period is exactly `YYYY-01` to `YYYY-12`, else null."""
    # Four characters that parse to 1000 or more must be digits, so most periods skip the regex.
    has_year = (period_year(period) >= 1000) | period.rlike(r"\A[0-9]{4}")
    month_by_suffix = nested_literal(
        {f"-{month:02d}": month for month in MONTHS}, "map<string, int>"
    )
    return F.when(
        has_year, F.try_element_at(month_by_suffix, F.substring(period, 5, 4))
    )


def month_to_quarter(month: Column) -> Column:
    """Return the quarter for a month number, computed as `ceil(month / 3)`."""
    return F.ceil(month / 3).cast("int")


def month_to_season(month: Column) -> Column:
    """Return the retail season for a month number."""
    cases = [
        F.when(month.isin(*months), season) for season, months in SEASON_MONTHS.items()
    ]
    return F.coalesce(*cases, F.lit(DEFAULT_SEASON))


def calendar_columns(period: Column, strict: bool = True) -> dict[str, Column]:
    """Derive the `year`, `month`, `quarter` and `season` columns from a period.

    A period with a non-integer year or month, such as '2024-Q1', fails the job. With
    `strict=False`, all four columns are null instead.
    """
    year = period_year(period)
    month = period_month(period)
    parts = {
        "year": year,
        "month": month,
        "quarter": month_to_quarter(month),
        "season": month_to_season(month),
    }
    is_parseable = year.isNotNull() & month.isNotNull()
    on_error = (
        F.raise_error(F.concat(F.lit("Unreadable period: "), period))
        if strict
        else None
    )
    return {
        name: F.when(is_parseable, part).otherwise(on_error)
        for name, part in parts.items()
    }


def month_index(year: Column, month: Column) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return year * 12 + month - 1


def real_month_index(period: Column) -> Column:
    """Return the `month_index` of a period, or null if it is not a valid month."""
    return month_index(period_year(period), parse_valid_month(period))


def period_label(index: Column) -> Column:
    """Format a `month_index` as `YYYY-MM`."""
    year = F.lpad(F.floor(index / 12).cast("string"), 4, "0")
    month = F.lpad((index % 12 + 1).cast("string"), 2, "0")
    return F.concat(year, F.lit("-"), month)
