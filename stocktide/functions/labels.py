"""Display names for codes and months, and number formatting for reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktide.functions.literals import map_lookup

# Industry codes of the retail feed and their display names.
CATEGORY_NAMES = {
    "44": "Retail Trade",
    "441": "Motor Vehicle and Parts Dealers",
    "442": "Furniture and Home Furnishings Stores",
    "443": "Electronics and Appliance Stores",
    "444": "Building Material and Garden Equipment",
    "445": "Food and Beverage Stores",
    "446": "Health and Personal Care Stores",
    "447": "Gasoline Stations",
    "448": "Clothing and Clothing Accessories Stores",
    "4481": "Clothing Stores",
    "4482": "Shoe Stores",
    "4483": "Jewelry, Luggage, and Leather Goods Stores",
    "44X72": "Retail Trade and Food Services",
    "451": "Sporting Goods, Hobby, Book, and Music Stores",
    "452": "General Merchandise Stores",
    "4521": "Department Stores",
    "4529": "Other General Merchandise Stores",
    "453": "Miscellaneous Store Retailers",
    "454": "Nonstore Retailers",
    "722": "Food Services and Drinking Places",
}

# Month abbreviations used in reports, and the placeholder for a missing month.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
MISSING_MONTH_LABEL = "—"


def category_name(code: Column, names: Mapping[str, str] = CATEGORY_NAMES) -> Column:
    """Return the category's display name, falling back to its code."""
    return F.coalesce(map_lookup(names, code), code)


def month_name(month: Column) -> Column:
    """Return 'Jan' to 'Dec' for months 1 to 12, or null for any other number."""
    return F.get(F.lit(list(MONTH_NAMES)), month - 1)


def month_label(month: Column) -> Column:
    """Return `month_name`, replacing null with a dash."""
    return F.coalesce(month_name(month), F.lit(MISSING_MONTH_LABEL))


def money_label(millions: Column) -> Column:
    """Format an amount as whole millions, e.g. '$1,234M' or '$-12M'."""
    return F.concat(F.lit("$"), _format_signed(millions, "#,##0"), F.lit("M"))


def percent_label(fraction: Column) -> Column:
    """Format a fraction as a whole percentage, e.g. '-54%' or '3%'."""
    return F.concat(_format_signed(fraction * 100, "0"), F.lit("%"))


def signed_percent_label(fraction: Column) -> Column:
    """Format a fraction as a signed percentage with one decimal place, e.g. '+24.5%'."""
    return F.concat(_format_signed(fraction * 100, "0.0", plus="+"), F.lit("%"))


def _format_signed(number: Column, pattern: str, plus: str = "") -> Column:
    """Format with half-even rounding. Negative numbers keep their sign even if they round to 0."""
    digits = F.call_function("format_number", F.abs(number), F.lit(pattern))
    return F.concat(F.when(number < 0, "-").otherwise(plus), digits)
