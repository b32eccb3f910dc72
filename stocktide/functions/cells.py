"""Parse the feed's raw cell text into numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The publisher's codes for suppressed values and for values too small to report.
SUPPRESSION_CODES = ("(NA)", "(S)", "(D)", "(X)")
ZERO_CODE = "Z"

# A cast alone would also accept 'NaN', 'Infinity', '12d' and hexadecimal numbers.
_DECIMAL_NUMBER = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)? *+\z"
)


def is_suppressed(cell: Column) -> Column:
    """Check whether the cell is a suppression code (case- and whitespace-sensitive)."""
    return cell.isin(*SUPPRESSION_CODES)


def is_published(cell: Column) -> Column:
    """Check that the cell is neither null nor suppressed. It may still fail to parse."""
    return cell.isNotNull() & ~is_suppressed(cell)


def figure(cell: Column) -> Column:
    """Parse a decimal number or the zero code as a double; return null for anything else."""
    # Fast path: if the cell starts with 1-9 and ends with a digit, the cast accepts only decimal
    # numbers. Most cells can therefore skip the regex, which is more expensive than the cast.
    is_safe_to_cast = (
        (cell >= "1") & (cell < ":") & F.substring(cell, -1, 1).between("0", "9")
    )
    is_number = is_safe_to_cast | cell.rlike(_DECIMAL_NUMBER)
    return F.when(is_number, cell.try_cast("double")).when(cell == ZERO_CODE, 0.0)
