"""Knowledge base queries: indexing, wiki citations, search and question answering."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.operators import wiki
from stocktide.operators.answers import answer_questions
from stocktide.operators.corpus import page_versions
from stocktide.operators.search import search_corpus
from stocktide.plans.pages import (
    build_knowledge_base,
    draft_topic_pages,
    merge_corpus,
    summarize_knowledge_base,
)
from stocktide.queries.starting_points import read_corpus, create_seeded_warehouse
from stocktide.sources.inputs import DataFolder, read_input
from stocktide.sources.scratch import materialize
from stocktide.sources.tables import PAGE_HISTORY, QUESTIONS, SCRAPED_PAGES, WIKI_PAGES
from stocktide.sources.warehouse import Warehouse


def knowledge_base_build(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Build, store and return the index of all corpus and wiki pages."""
    warehouse = create_seeded_warehouse(spark, data_dir, PAGE_HISTORY)
    return build_knowledge_base(warehouse, read_input(spark, data_dir, WIKI_PAGES))


def knowledge_index_summaries(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Build, store and return the index with a one-line summary of each corpus and wiki page."""
    warehouse = Warehouse.temporary(spark)
    merge_corpus(warehouse, read_input(spark, data_dir, SCRAPED_PAGES))
    return summarize_knowledge_base(warehouse, read_input(spark, data_dir, WIKI_PAGES))


def wiki_front_matter(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Parse the title, update date and cited sources from each wiki page's front matter."""
    return wiki.parse_front_matter(read_input(spark, data_dir, WIKI_PAGES))


def citation_check(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Check whether each wiki page cites at least three pages that exist in the corpus."""
    wiki_pages = read_input(spark, data_dir, WIKI_PAGES)
    return wiki.citation_check(wiki_pages, read_corpus(spark, data_dir))


def wiki_source_audit(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Flag citations for review when the cited page is missing, is an error page or has changed."""
    return wiki.source_audit(
        read_input(spark, data_dir, WIKI_PAGES),
        read_corpus(spark, data_dir),
        page_versions(read_input(spark, data_dir, SCRAPED_PAGES)),
    )


def corpus_search(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the five most relevant corpus pages for each analyst question."""
    return search_corpus(
        read_corpus(spark, data_dir), read_input(spark, data_dir, QUESTIONS)
    )


def question_answering(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Answer each analyst question with cited excerpts from the wiki and the corpus."""
    return answer_questions(
        read_input(spark, data_dir, QUESTIONS),
        materialize(read_corpus(spark, data_dir)),
        read_input(spark, data_dir, WIKI_PAGES),
    )


def wiki_synthesis(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Store and return a draft and summary per wiki topic, quoting at least three corpus pages."""
    warehouse = Warehouse.temporary(spark)
    merge_corpus(warehouse, read_input(spark, data_dir, SCRAPED_PAGES))
    return draft_topic_pages(warehouse, read_input(spark, data_dir, WIKI_PAGES))
