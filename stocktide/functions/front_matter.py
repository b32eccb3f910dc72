"""Parse front matter, the metadata block between two `---` lines at the top of a wiki page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRONT_MATTER_PATTERN = r"(?smd)\A---[ \t\r]*+\n(.*?)^---[ \t\r]*+$"
_TRAILING_WHITESPACE = r"(?<![ \t\r])[ \t\r]++(?=\n)"


def has_front_matter(body: Column) -> Column:
    """Check whether the page starts with a `---` delimiter and has a matching closing one."""
    return body.rlike(_FRONT_MATTER_PATTERN)


def extract_front_matter(body: Column) -> Column:
    """Return the front matter lines without trailing whitespace, or an empty string if absent."""
    return F.regexp_replace(
        F.regexp_extract(body, _FRONT_MATTER_PATTERN, 1), _TRAILING_WHITESPACE, ""
    )


def strip_front_matter(body: Column) -> Column:
    """Remove the front matter from the page."""
    return F.regexp_replace(body, _FRONT_MATTER_PATTERN, "")


def extract_text_field(front_matter: Column, name: str) -> Column:
    """Return the value of the first `name:` line in the front matter; null if absent or empty."""
    return F.nullif(
        F.regexp_extract(front_matter, rf"(?md)^\Q{name}\E: *(.*)", 1), F.lit("")
    )


def extract_date_field(front_matter: Column, name: str) -> Column:
    """Parse a front matter field as a date; null if it is not a valid `YYYY-MM-DD`."""
    iso_date = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return F.regexp_extract(
        extract_text_field(front_matter, name), iso_date, 0
    ).try_cast("date")


def extract_list_field(front_matter: Column, name: str) -> Column:
    """Return the `- item` values directly after the first `name:` line, in order; empty if none."""
    items = F.regexp_extract(front_matter, rf"(?md)^\Q{name}\E:\n((?: *+- .*+\n)*+)", 1)
    return F.regexp_extract_all(items, F.lit(r"(?md)^ *- +(.*)"), 1)
