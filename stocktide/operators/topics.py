"""Regenerate draft wiki topic pages from the corpus.

Drafts are extractive: each section quotes and cites one page, so an editor can verify it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions import front_matter, text
from stocktide.operators import search
from stocktide.operators.corpus import prepare_documents
from stocktide.operators.wiki import MIN_SOURCES
from stocktide.scaling.joins import lookup_join
from stocktide.scaling.windows import top_n_per_group
from stocktide.sources.scratch import materialize

SENTENCES_PER_SOURCE = 2

_MIN_SENTENCE_WORDS = 4
# Sentinel term added to every sentence, so a page that matches no title term is still quoted.
_ANY_TERM = ""
_SOURCE_KEY = ("wiki_path", "source_no", "document")


def generate_topic_pages(
    wiki: DataFrame, corpus: DataFrame, min_sources: int = MIN_SOURCES
) -> DataFrame:
    """Generate a draft of each wiki topic from the current text of at least `min_sources` pages.

    Existing citations are kept if still valid. If too few remain, the best matches for a title
    term are added, with suspected error pages used only as a last resort.
    Topics that still have too few sources are skipped; `draft_topic_pages` reports them.
    `body` is a complete wiki page, dated by its latest source, and `summary` is its index entry.
    The corpus is scanned three times, so it should be a stored table.
    """
    documents = prepare_documents(corpus)
    pages = materialize(_extract_page_metadata(documents))
    topics = materialize(_extract_topics(wiki))
    title_terms = topics.select(
        "wiki_path", F.explode(text.terms(F.col("title"))).alias("term")
    )
    weights = search.term_weights(documents, title_terms)
    sources = materialize(
        _select_sources(topics, title_terms, pages, weights, min_sources)
    )
    summary_candidate = F.struct(
        "fluency", "relevance", -F.col("source_no"), "sentence"
    )
    sections = (
        _extract_quotes(sources, title_terms, documents, weights)
        .groupBy(*_SOURCE_KEY)
        .agg(
            F.array_join(
                _collect_sorted("sentence_no", "sentence").sentence, " "
            ).alias("quote"),
            F.max(summary_candidate).alias("lead"),
        )
        .join(pages, "document")
    )
    # Sections per topic are bounded by the larger of its citation count and `min_sources`.
    drafts = (
        sections.groupBy("wiki_path")
        .agg(
            _collect_sorted("source_no", "document", "heading", "url", "quote").alias(
                "sections"
            ),
            F.regexp_replace(F.max("lead").sentence, r"\s+", " ").alias("summary"),
            F.max("scraped_at").cast("date").alias("updated"),
        )
        .filter(F.size("sections") >= min_sources)
        .withColumn("sources", F.col("sections.document"))
    )
    return drafts.join(topics, "wiki_path").select(
        "wiki_path",
        "title",
        "summary",
        "sources",
        "updated",
        _page_body().alias("body"),
    )


def _extract_page_metadata(documents: DataFrame) -> DataFrame:
    content = F.col("content")
    heading = F.coalesce(
        F.nullif(text.extract_first_heading(content), F.lit("")), "url"
    )
    return documents.withColumns(
        {"heading": heading, "digest": text.digest(content)}
    ).drop(content)


def _extract_topics(wiki: DataFrame) -> DataFrame:
    """Extract each wiki page's citations and title (fallback: first heading, then file name)."""
    fields = F.col("fields")
    title = F.coalesce(
        front_matter.extract_text_field(fields, "title"),
        F.nullif(text.extract_first_heading(F.col("body")), F.lit("")),
        F.regexp_replace("wiki_path", r"\A.*/|\.md\z", ""),
    )
    return wiki.withColumn(
        "fields", front_matter.extract_front_matter(F.col("body"))
    ).select(
        "wiki_path",
        title.alias("title"),
        front_matter.extract_list_field(fields, "sources").alias("cited"),
    )


def _select_sources(
    topics: DataFrame,
    title_terms: DataFrame,
    pages: DataFrame,
    weights: DataFrame,
    min_sources: int,
) -> DataFrame:
    """Select each topic's source documents, deduplicated by content and ranked by `source_no`.

    A page's score is its maximum weight for any title term. The top N pages for a title are
    therefore always among the top N per term, which avoids joining topics to every page.
    """
    unique_documents = pages.groupBy("digest").agg(F.min("document").alias("document"))
    scores = weights.join(unique_documents, "document", "left_semi").withColumn(
        "fit", F.round("weight", search.SCORE_DECIMALS)
    )
    top_matches = top_n_per_group(
        scores, ["term"], [F.desc("fit"), "document"], min_sources
    )
    suggested = lookup_join(title_terms, top_matches, ["term"], "inner").select(
        "wiki_path", "document", F.lit(False).alias("is_cited"), "fit"
    )
    cited = topics.select("wiki_path", F.explode("cited"), F.lit(True), F.lit(0.0))
    candidates = suggested.union(cited).join(pages, "document").repartition("wiki_path")
    rank_order = ["is_suspect", F.desc("is_cited"), F.desc("fit"), "document"]
    source_no = F.row_number().over(
        Window.partitionBy("wiki_path").orderBy(*rank_order)
    )
    return (
        top_n_per_group(candidates, ["wiki_path", "digest"], rank_order, 1)
        .withColumn("source_no", source_no)
        .filter(
            (F.col("is_cited") & ~F.col("is_suspect"))
            | (F.col("source_no") <= min_sources)
        )
        .select(*_SOURCE_KEY)
    )


def _extract_quotes(
    sources: DataFrame, title_terms: DataFrame, documents: DataFrame, weights: DataFrame
) -> DataFrame:
    """Extract each source's first full sentences that contain its highest-IDF title term.

    Falls back to headings and table rows when there is too little prose. Each page is split into
    sentences only once, regardless of how many topics cite it.
    """
    matched_terms = sources.join(title_terms, "wiki_path").join(
        weights, ["document", "term"]
    )
    fallback = sources.select(*_SOURCE_KEY, F.lit(_ANY_TERM), F.lit(0.0))
    query_terms = materialize(
        matched_terms.select(*_SOURCE_KEY, "term", "idf").union(fallback)
    )
    # The terms come from the page itself, so the collected set is bounded by the page size.
    terms_by_document = query_terms.groupBy("document").agg(
        F.collect_set("term").alias("wanted")
    )
    indexed_sentence = F.posexplode_outer(text.split_sentences(F.col("content"))).alias(
        "sentence_no", "found"
    )
    sentence_terms = F.array_append(F.array_intersect("terms", "wanted"), _ANY_TERM)
    is_full_sentence = F.size("terms") >= _MIN_SENTENCE_WORDS
    sentences = (
        documents.join(terms_by_document, "document")
        .select("document", "wanted", indexed_sentence)
        .select("document", "wanted", "sentence_no", "found.*")
        .withColumn("terms", text.terms(F.col("sentence")))
        .withColumn(
            "fluency", 2 * F.col("is_prose").cast("int") + is_full_sentence.cast("int")
        )
        .withColumn("term", F.explode(sentence_terms))
    )
    top_sentences = top_n_per_group(
        sentences,
        ["document", "term"],
        [F.desc("fluency"), "sentence_no"],
        SENTENCES_PER_SOURCE,
    )
    candidates = (
        lookup_join(query_terms, top_sentences, ["document", "term"], "inner")
        .repartition("wiki_path")
        .groupBy(*_SOURCE_KEY, "sentence_no", "sentence", "fluency")
        .agg(F.max("idf").alias("relevance"))
    )
    rank_order = [F.desc("fluency"), F.desc("relevance"), "sentence_no"]
    return top_n_per_group(candidates, _SOURCE_KEY, rank_order, SENTENCES_PER_SOURCE)


def _collect_sorted(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))


def _page_body() -> Column:
    def format_section(source: Column) -> Column:
        template = "## %s\n\n%s\n\nSource: [%s](%s)\n"
        return F.format_string(
            template, source.heading, source.quote, source.document, source.url
        )

    return F.format_string(
        "---\ntitle: %s\nsources:\n  - %s\nupdated: %s\n---\n\n# %s\n\n%s\n\n%s",
        "title",
        F.array_join("sources", "\n  - "),
        F.col("updated").cast("string"),
        "title",
        "summary",
        F.array_join(F.transform("sections", format_section), "\n"),
    )
