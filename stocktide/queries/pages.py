"""Queries for scraped page ingestion, page history and the current corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.text import slug
from stocktide.operators import corpus, products, scraping
from stocktide.plans.pages import load_html_pages, load_pages, merge_corpus
from stocktide.queries.starting_points import read_corpus, create_seeded_warehouse
from stocktide.sources.inputs import DataFolder, read_input
from stocktide.sources.tables import (
    CORPUS,
    FETCHES,
    HTML_PAGES,
    PAGE_HISTORY,
    SCRAPED_PAGES,
    TARGETS,
)
from stocktide.sources.warehouse import Warehouse


def pages_to_markdown(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Convert fetched HTML to Markdown, keeping the main content and stripping boilerplate."""
    return scraping.pages_to_markdown(read_input(spark, data_dir, HTML_PAGES))


def page_slugs(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each target URL's slug and the number of URLs that collide on it."""
    return scraping.target_slugs(read_input(spark, data_dir, TARGETS))


def page_load_status(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Classify each fetch of a target as failed, empty or loadable."""
    return scraping.fetch_outcomes(*_read_fetches_and_targets(spark, data_dir))


def page_load_summary(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count attempted and loaded pages by run and source, with failure reasons."""
    return scraping.load_summary(*_read_fetches_and_targets(spark, data_dir))


def target_manifest(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """List each target's latest page and later unsuccessful fetches to show what to refetch."""
    return scraping.target_manifest(
        read_input(spark, data_dir, TARGETS),
        page_load_status(spark, data_dir),
        read_input(spark, data_dir, SCRAPED_PAGES),
    )


def page_scrape_load(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Append newly fetched pages to the page history table and return it."""
    warehouse = create_seeded_warehouse(spark, data_dir, PAGE_HISTORY)
    load_pages(warehouse, *_read_fetches_and_targets(spark, data_dir))
    history = warehouse.read(PAGE_HISTORY)
    return history.select(*corpus.PAGE_COLUMNS, slug(F.col("url")).alias("slug"))


def html_page_load(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Build the corpus table from fetched HTML only, for sites that no scraper converts."""
    warehouse = Warehouse.temporary(spark)
    load_html_pages(warehouse, read_input(spark, data_dir, HTML_PAGES))
    return warehouse.read(CORPUS).drop("scraped_at")


def corpus_current(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the latest page for each slug."""
    return read_corpus(spark, data_dir)


def corpus_upsert(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Upsert newly fetched pages into the corpus and return it with each page's change status."""
    warehouse = Warehouse.temporary(spark)
    merge_corpus(warehouse, read_input(spark, data_dir, SCRAPED_PAGES))
    previous_corpus = warehouse.read(CORPUS)
    fetches = read_input(spark, data_dir, FETCHES)
    merge_corpus(
        warehouse, scraping.loadable_pages(fetches, page_load_status(spark, data_dir))
    )
    return corpus.classify_corpus_changes(previous_corpus, warehouse.read(CORPUS))


def pages_by_source(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the stored page count and first scrape time for each source."""
    return corpus.count_pages_by_source(read_input(spark, data_dir, SCRAPED_PAGES))


def corpus_coverage(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Check whether the corpus has at least 15 pages from at least three sites."""
    return corpus.check_coverage(read_input(spark, data_dir, SCRAPED_PAGES))


def page_quality_flags(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Flag unusually short pages, error pages and duplicates in the corpus."""
    return corpus.flag_page_quality(read_corpus(spark, data_dir))


def page_versions(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each page's versions with their validity intervals."""
    return corpus.page_versions(read_input(spark, data_dir, SCRAPED_PAGES))


def product_catalog(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Extract products from shop pages in the corpus, with the latest name and price of each."""
    return products.product_catalog(read_corpus(spark, data_dir))


def _read_fetches_and_targets(
    spark: SparkSession, data_dir: DataFolder
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, FETCHES), read_input(spark, data_dir, TARGETS)
