"""Operators for the append-only page history and the corpus (the latest page per slug)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions import text
from stocktide.operators.checks import find_duplicate_keys
from stocktide.scaling.joins import lookup_join, prefilter
from stocktide.scaling.windows import Groups
from stocktide.sources.scratch import materialize

MIN_PAGES = 15
MIN_SITES = 3
SHORT_PAGE_CHARS = 500

PAGE_COLUMNS = ("url", "source_name", "content", "scraped_at")


def get_latest_pages(history: DataFrame) -> DataFrame:
    """Return the latest page for each slug. A newer error page replaces a valid one."""
    return (
        history.groupBy(text.slug(F.col("url")).alias("slug"))
        .agg(F.max(_recency_sort_key()).alias("page"))
        .select("slug", *(f"page.{name}" for name in PAGE_COLUMNS))
    )


def select_pages_to_upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming corpus rows that are new or supersede the existing row for their slug.

    Timestamp and URL resolve nearly every conflict, so existing content is read only if both tie.
    """
    sort_key = F.struct("scraped_at", "url")
    existing_key = F.col("rival")
    existing_metadata = existing.select("slug", sort_key.alias("rival"))
    joined = incoming.join(existing_metadata, "slug", "left")
    candidates = materialize(
        joined.filter(existing_key.isNull() | (sort_key >= existing_key))
    )
    ties = candidates.filter(sort_key == existing_key).drop(existing_key)
    bounds = ties.agg(
        F.min("scraped_at").cast("string"), F.max("scraped_at").cast("string")
    ).first()
    in_range = F.col("scraped_at").between(
        *(F.lit(ts).cast("timestamp_ntz") for ts in bounds)
    )
    pruned_existing = prefilter(existing.filter(in_range), ties.select("slug"))
    joined_ties = ties.join(
        pruned_existing.select("slug", _recency_sort_key().alias("rival")), "slug"
    )
    new_or_newer = candidates.filter(~sort_key.eqNullSafe(existing_key)).drop(
        existing_key
    )
    return new_or_newer.unionByName(
        joined_ties.filter(_recency_sort_key() > existing_key).drop(existing_key)
    )


def classify_corpus_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each page of the merged corpus as 'inserted', 'updated', 'refreshed' or 'kept'."""
    digest = text.digest(F.col("content"))
    metadata = F.struct("scraped_at", "url", "source_name")
    previous = before.select(
        "slug", digest.alias("old_content"), metadata.alias("old_origin")
    )
    change_type = (
        F.when(F.col("old_origin").isNull(), "inserted")
        .when(F.col("old_content") != digest, "updated")
        .when(F.col("old_origin") != metadata, "refreshed")
        .otherwise("kept")
    )
    return after.join(previous, "slug", "left").select(
        "slug", *PAGE_COLUMNS, change_type.alias("change")
    )


def count_pages_by_source(history: DataFrame) -> DataFrame:
    """Return the page count and first scrape time for each source in the history."""
    return history.groupBy("source_name").agg(
        F.count("*").alias("pages"), F.min("scraped_at").alias("first_scraped")
    )


def check_coverage(
    history: DataFrame, min_pages: int = MIN_PAGES, min_sites: int = MIN_SITES
) -> DataFrame:
    """Check that the corpus meets the minimum page and site counts, without reading content."""
    latest_pages = history.groupBy(text.slug(F.col("url"))).agg(
        F.max(F.struct("scraped_at", "url")).alias("page")
    )
    return latest_pages.agg(
        F.count("*").alias("pages"),
        F.count_distinct(text.extract_host(F.col("page.url"))).alias("sites"),
    ).withColumn(
        "passed", (F.col("pages") >= min_pages) & (F.col("sites") >= min_sites)
    )


def flag_page_quality(
    corpus: DataFrame, min_chars: int = SHORT_PAGE_CHARS
) -> DataFrame:
    """Flag suspiciously short pages, error pages and pages with duplicate content."""
    content = F.col("content")
    pages = materialize(
        corpus.select(
            "slug",
            "url",
            F.length(content).alias("chars"),
            (F.length(content) < min_chars).alias("is_short"),
            text.is_error_page(content).alias("is_error_page"),
            text.digest(content).alias("digest"),
        )
    )
    counts = pages.groupBy("digest").agg(F.count("*").alias("copies"))
    flagged = lookup_join(pages, counts, ["digest"]).withColumn(
        "is_duplicate", F.col("copies") > 1
    )
    return flagged.drop("digest")


def prepare_documents(corpus: DataFrame) -> DataFrame:
    """Return the pages containing at least one word, with the file name as the `document` ID.

    Pages containing an error phrase are flagged `is_suspect`. Real articles use such phrases too,
    so these pages are ranked lower rather than dropped.
    """
    content = F.col("content")
    return corpus.filter(text.has_words(text.to_plain_text(content))).select(
        text.file_name(F.col("slug")).alias("document"),
        "url",
        "scraped_at",
        content,
        text.is_error_page(content).alias("is_suspect"),
    )


def page_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history by merging each URL's consecutive scrapes with the same content.

    Reverting to earlier content starts a new version. `valid_to` is null for the current version.
    """
    digest = F.col("digest")
    is_start = F.col("starts_version")
    url_groups = Groups.measure(history, ["url"])
    scrapes = _deduplicate_scrapes(history)
    flagged = url_groups.with_lags(
        scrapes, ["scraped_at"], {"previous": ("digest", 1)}
    ).withColumn("starts_version", ~digest.eqNullSafe(F.col("previous")))
    numbered = url_groups.with_running_sums(
        flagged, ["scraped_at"], {"number": is_start.cast("int")}
    )
    # Also emit each version's first scrape under the previous version, to set its `valid_to`.
    scrape_version = F.col("number").cast("int")
    version = F.col("version")
    in_version = version == scrape_version
    return (
        numbered.withColumn(
            "version",
            F.explode(
                F.sequence(scrape_version - is_start.cast("int"), scrape_version)
            ),
        )
        .filter(version > 0)
        .groupBy("url", "version")
        .agg(
            F.min("scraped_at").alias("valid_from"),
            F.max(F.when(~in_version, F.col("scraped_at"))).alias("valid_to"),
            F.count_if(in_version).alias("scrapes"),
            F.max(F.when(in_version, F.col("chars"))).alias("chars"),
        )
    )


def _deduplicate_scrapes(history: DataFrame) -> DataFrame:
    """Return one row per URL and scrape time, with the `digest` and `chars` of `max(content)`.

    Content is shuffled only for the rare scrapes with conflicting rows; the rest are deduplicated
    by digest.
    """
    scrape_key = ["url", "scraped_at"]

    def summarize_content(content: Column) -> list[Column]:
        return [text.digest(content).alias("digest"), F.length(content).alias("chars")]

    digests = materialize(
        history.select(*scrape_key, *summarize_content(F.col("content"))).distinct()
    )
    conflict_keys = materialize(find_duplicate_keys(digests, scrape_key))
    conflicts = history.join(conflict_keys, scrape_key, "left_semi").groupBy(
        *scrape_key
    )
    return digests.join(conflict_keys, scrape_key, "left_anti").union(
        conflicts.agg(*summarize_content(F.max("content")))
    )


def _recency_sort_key() -> Column:
    """Return a sort key on scrape time. The other fields break ties deterministically."""
    return F.struct("scraped_at", "url", "content", "source_name")
