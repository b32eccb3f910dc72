"""Generate one-line page summaries for the knowledge base index.

Each summary is the page's lead text followed by the top TF-IDF keywords from its full text.
Summaries are extractive: they use only words that appear on the page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions import front_matter, text
from stocktide.scaling.joins import lookup_join
from stocktide.scaling.windows import top_n_per_group
from stocktide.sources.scratch import materialize

MAX_SUMMARY_CHARS = 200
MAX_KEYWORDS = 5
MAX_WORD_CHARS = 30

_PAGE_KEY = ["section", "file_name"]
_DASH = " — "
# The second alternative consumes the rest of the line after an unclosed link URL to avoid rescanning.
_LINK_URL_PATTERN = r"\]\([^)\n]*+\)|(\]\([^\n]*+)"
_OVERLONG_WORD_PATTERN = f"{text.WORD_CHARACTER}{{{MAX_WORD_CHARS + 1},}}"
_NOISE_PATTERN = (
    r"(?:[\p{Z}\p{C}\[\]|#*_`<>\\]|!(?=\[)|" + _OVERLONG_WORD_PATTERN + ")++"
)


def page_summaries(corpus: DataFrame, wiki: DataFrame) -> DataFrame:
    """Build a `summary` of at most `MAX_SUMMARY_CHARS` characters for each corpus and wiki page.

    Front matter and link URLs are excluded, and pages with no words get an empty string. The corpus
    is scanned twice, so it should be a materialized table.
    """
    raw_pages = corpus.select(
        F.lit("raw"), text.file_name(F.col("slug")), "url", "content"
    )
    body = front_matter.strip_front_matter(F.col("body"))
    pages = (
        raw_pages.union(wiki.select(F.lit("wiki"), "wiki_path", F.lit(None), body))
        .toDF(*_PAGE_KEY, "url", "content")
        .withColumn("content", F.regexp_replace("content", _LINK_URL_PATTERN, " $1"))
    )
    max_lead_chars = MAX_SUMMARY_CHARS - len(_DASH) - F.length("keywords")
    summary = F.concat_ws(
        _DASH,
        F.nullif(_truncate_words(F.col("opening"), max_lead_chars), F.lit("")),
        "keywords",
    )
    return (
        pages.select(
            *_PAGE_KEY, "url", _extract_lead(F.col("content")).alias("opening")
        )
        .join(_extract_keywords(pages), _PAGE_KEY, "left")
        .select(
            *_PAGE_KEY,
            "url",
            F.when(F.isnull("keywords"), "").otherwise(summary).alias("summary"),
        )
    )


def _extract_keywords(pages: DataFrame) -> DataFrame:
    """Return each page's top keywords in descending TF-IDF order, using the page's own casing."""
    term_counts = materialize(
        pages.select(
            *_PAGE_KEY,
            F.explode_outer(text.extract_words(F.col("content"))).alias("word"),
        )
        .groupBy(*_PAGE_KEY, "word")
        .count()
        .filter(F.length(F.lower("word")) <= MAX_WORD_CHARS)
        .groupBy(*_PAGE_KEY, F.lower("word").alias("term"))
        .agg(F.sum("count").alias("uses"), F.max("word").alias("spelling"))
    )
    idf_by_term = term_counts.groupBy("term").agg(
        F.ln(pages.count() / F.count("*")).alias("idf")
    )
    sort_order = [(F.col("uses") * F.col("idf")).desc(), "term"]
    top_terms = top_n_per_group(
        lookup_join(term_counts, idf_by_term, ["term"]),
        _PAGE_KEY,
        sort_order,
        MAX_KEYWORDS,
    )
    ranked_keywords = F.sort_array(
        F.collect_list(F.struct("position", "spelling"))
    ).spelling
    return top_terms.groupBy(*_PAGE_KEY).agg(
        F.array_join(ranked_keywords, ", ").alias("keywords")
    )


def _extract_lead(content: Column) -> Column:
    """Extract the first heading and first prose sentence as a single line without markup."""
    sentence_pattern = r"(?md)^[ \t]*+(?:[-*+>] +)*+[*\[]*+(\p{L}.*?(?:[.!?](?=\s)|$))"
    parts = (
        text.extract_first_heading(content),
        F.regexp_extract(content, sentence_pattern, 1),
    )
    cleaned_parts = (
        F.nullif(F.trim(F.regexp_replace(part, _NOISE_PATTERN, " ")), F.lit(""))
        for part in parts
    )
    return F.left(F.concat_ws(": ", *cleaned_parts), F.lit(MAX_SUMMARY_CHARS))


def _truncate_words(line: Column, max_chars: Column) -> Column:
    """Truncate a line longer than `max_chars` at a word boundary and append an ellipsis."""
    whole_words = F.regexp_extract(F.left(line, max_chars), r"\A(.*) ", 1)
    truncated = F.when(whole_words != "", F.concat(whole_words, F.lit("…"))).otherwise(
        ""
    )
    return F.when(F.length(line) <= max_chars, line).otherwise(truncated)
