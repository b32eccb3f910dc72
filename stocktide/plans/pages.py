"""Load scraped pages into the page history and corpus, and publish the knowledge base."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stocktide.functions.clock import utc_now
from stocktide.operators import corpus, scraping
from stocktide.operators.summaries import page_summaries
from stocktide.operators.topics import generate_topic_pages
from stocktide.operators.wiki import knowledge_index
from stocktide.sources.scratch import materialize
from stocktide.sources.tables import (
    CORPUS,
    FETCH_LOG,
    HTML_LOADS,
    INDEX_SUMMARIES,
    KNOWLEDGE_INDEX,
    PAGE_HISTORY,
    TOPIC_PAGES,
    PENDING_TOPICS,
)
from stocktide.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PageLoadResult:
    """Fetch outcome counts for a load. `loaded - appended` pages were already stored."""

    attempted: int
    failed: int
    empty: int
    loaded: int
    appended: int


def load_pages(
    warehouse: Warehouse, fetches: DataFrame, targets: DataFrame
) -> PageLoadResult:
    """Append the pages fetched for `targets` to the page history and refresh the corpus.

    Failed and empty fetches are skipped and recorded in the fetch log. Fetches are deduplicated
    against the history by `fetch_id`, so a new fetch of an unchanged page is still appended.
    """
    with warehouse.publish() as txn:
        outcomes = txn.add(FETCH_LOG, scraping.fetch_outcomes(fetches, targets))
        stats = _count_outcomes(outcomes)
        # The range filter lets Parquet skip history row groups that cannot contain these fetches.
        in_range = F.col("fetch_id").between(stats.first_id, stats.last_id)
        new_outcomes = outcomes.join(
            txn.read(PAGE_HISTORY).filter(in_range), "fetch_id", "left_anti"
        )
        pages = scraping.loadable_pages(fetches, new_outcomes)
        appended = txn.add(PAGE_HISTORY, pages.withColumn("_loaded_at", utc_now()))
        _merge_into_corpus(
            txn, appended if txn.holds(CORPUS) else txn.read(PAGE_HISTORY)
        )
    load_result = PageLoadResult(
        stats.attempted, stats.failed, stats.empty, stats.loaded, appended.count()
    )
    log.info(
        "Loaded %d of %d pages; %d failed and %d were empty",
        load_result.loaded,
        load_result.attempted,
        load_result.failed,
        load_result.empty,
    )
    return load_result


def load_html_pages(
    warehouse: Warehouse, pages: DataFrame, targets: DataFrame | None = None
) -> PageLoadResult:
    """Convert fetched HTML to markdown once, stamp it with the load time and run `load_pages`.

    If `targets` is None, every page is treated as a target named after its site. Resubmitting the
    pages of the latest load retries that load without appending duplicates.
    """
    load_no, started_at = _get_or_create_html_load(warehouse, pages)
    fetches = materialize(scraping.html_fetches(pages, load_no, started_at))
    resolved_targets = (
        scraping.targets_from_pages(fetches) if targets is None else targets
    )
    return load_pages(warehouse, fetches, resolved_targets)


def merge_corpus(warehouse: Warehouse, pages: DataFrame) -> None:
    """Upsert the latest page per slug into the corpus, ignoring older and duplicate pages."""
    with warehouse.publish() as txn:
        _merge_into_corpus(txn, pages)


def build_knowledge_base(warehouse: Warehouse, wiki: DataFrame) -> DataFrame:
    """Rebuild the corpus from the full history, index it with the wiki, and return the index."""
    with warehouse.publish() as txn:
        pages = txn.replace(CORPUS, corpus.get_latest_pages(txn.read(PAGE_HISTORY)))
        return txn.replace(KNOWLEDGE_INDEX, knowledge_index(pages, wiki))


def summarize_knowledge_base(warehouse: Warehouse, wiki: DataFrame) -> DataFrame:
    """Rebuild and return the index of one-line summaries for the stored corpus and the wiki."""
    with warehouse.publish() as txn:
        return txn.replace(INDEX_SUMMARIES, page_summaries(txn.read(CORPUS), wiki))


def draft_topic_pages(warehouse: Warehouse, wiki: DataFrame) -> DataFrame:
    """Write a new draft of each wiki topic from the stored corpus, and return the drafts.

    Topics with too few sources in the corpus are logged and written to `PENDING_TOPICS`.
    """
    with warehouse.publish() as txn:
        drafts = txn.replace(TOPIC_PAGES, generate_topic_pages(wiki, txn.read(CORPUS)))
        pending_topics = txn.replace(
            PENDING_TOPICS, wiki.join(drafts, "wiki_path", "left_anti")
        )
    if count := pending_topics.count():
        log.warning(
            "Found too few sources for %d topics; see %s", count, PENDING_TOPICS.name
        )
    return drafts


def _get_or_create_html_load(
    warehouse: Warehouse, pages: DataFrame
) -> tuple[int, Column]:
    """Return the load number and start time, reusing the latest load if its digest matches."""
    hash_sum = F.sum(F.xxhash64("page_id", "url", "html").cast("decimal(28)"))
    (digest,) = pages.agg(F.concat_ws(":", F.count("*"), hash_sum)).first()
    with warehouse.publish() as txn:

        def get_latest_load() -> Row | None:
            loads = txn.read(HTML_LOADS).withColumn(
                "time", F.col("started_at").cast("string")
            )
            return loads.orderBy(F.desc("load_no")).first()

        load = get_latest_load()
        if load is None or load.digest != digest:
            next_load_no = F.lit(load.load_no + 1 if load else 1)
            load_metadata = {
                "load_no": next_load_no,
                "digest": F.lit(digest),
                "started_at": utc_now(),
            }
            txn.add(
                HTML_LOADS,
                txn.spark.range(1, numPartitions=1).withColumns(load_metadata),
            )
            load = get_latest_load()
    return load.load_no, F.lit(load.time).cast("timestamp_ntz")


def _count_outcomes(outcomes: DataFrame) -> Row:
    return outcomes.agg(
        F.count("*").alias("attempted"),
        *(
            F.count_if(F.col("outcome") == name).alias(name)
            for name in scraping.OUTCOMES
        ),
        F.min("fetch_id").alias("first_id"),
        F.max("fetch_id").alias("last_id"),
    ).first()


def _merge_into_corpus(txn: Transaction, pages: DataFrame) -> None:
    updates = corpus.get_latest_pages(pages)
    if txn.holds(CORPUS):
        updates = corpus.select_pages_to_upsert(txn.read(CORPUS), updates)
    txn.add(CORPUS, updates)
