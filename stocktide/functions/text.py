"""URL and markdown helpers. Line patterns use the `d` flag so that only line feeds end a line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktide.functions.arrays import let

# Rules for deriving a page's file name from its URL.
URL_SCHEME = "https?://"
SLUG_SEPARATORS = "[^a-zA-Z0-9]+"
SLUG_LENGTH = 100
PAGE_SUFFIX = ".md"

# Phrases that indicate a "page not found" error.
ERROR_PHRASES = ("not found", "nothing found")

WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def slug(url: Column) -> Column:
    """Convert a URL to the slug its page is stored under. Different URLs can collide."""
    sanitized = F.regexp_replace(
        F.regexp_replace(url, URL_SCHEME, ""), SLUG_SEPARATORS, "_"
    )
    return F.substring(F.btrim(sanitized, F.lit("_")), 1, SLUG_LENGTH)


def file_name(page_slug: Column) -> Column:
    """Return the file name that the index and wiki use to cite a page."""
    return F.concat(page_slug, F.lit(PAGE_SUFFIX))


def extract_host(url: Column) -> Column:
    """Return the URL's lowercased host, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, "://([^/?#:]*)", 1)), F.lit(""))


def digest(text: Column) -> Column:
    """Return a binary SHA-256 hash, so pages can be compared without shuffling their full text."""
    return F.unhex(F.sha2(text, 256))


def is_error_page(text: Column) -> Column:
    """Check whether the text contains an error phrase (ASCII case-insensitive)."""
    return text.rlike("(?i)" + "|".join(ERROR_PHRASES))


def extract_first_heading(markdown: Column) -> Column:
    """Return the trimmed text of the first heading line, or null if there is none."""
    line = F.regexp_substr(markdown, F.lit(r"(?md)^#{1,6} .*"))
    return F.btrim(F.regexp_replace(line, r"\A#+", ""), F.lit(" \t\r"))


def extract_words(text: Column) -> Column:
    """Extract runs of letters and decimal digits, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), 0)


def terms(text: Column) -> Column:
    """Return the distinct lowercased words from `extract_words`."""
    return F.array_distinct(
        F.transform(extract_words(text), lambda word: F.lower(word))
    )


def has_words(text: Column) -> Column:
    """Check whether the text contains at least one letter or decimal digit."""
    return text.rlike(WORD_CHARACTER)


def to_plain_text(markdown: Column) -> Column:
    """Strip link targets and bold markers from markdown, leaving the visible text."""
    labels_only = F.regexp_replace(markdown, r"!?\[([^\[\]]*+)\]\([^()]*+\)", "$1")
    return F.replace(labels_only, F.lit("**"))


def split_sentences(markdown: Column) -> Column:
    """Split all of a page's plain text into sentences. `is_prose` is false for headings/tables."""
    start_pattern = rf"""(?:{WORD_CHARACTER}|["'($]|[-+](?=[0-9]))"""
    sentence_pattern = rf"(?d){start_pattern}.*?(?:[.!?](?=\s)|(?<=[^\s|])(?=[\s|]*+$))"

    def split_line(line: Column) -> Column:
        def extract_sentences(is_prose: Column) -> Column:
            return F.transform(
                F.regexp_extract_all(line, F.lit(sentence_pattern), 0),
                lambda sentence: F.struct(
                    sentence.alias("sentence"), is_prose.alias("is_prose")
                ),
            )

        return let(~line.rlike(r"\A[ \t]*+(?:#|\||---|```)"), extract_sentences)

    return F.flatten(F.transform(F.split(to_plain_text(markdown), "\n"), split_line))
