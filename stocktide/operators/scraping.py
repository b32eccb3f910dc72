"""Transform scraper responses into pages ready for storage.

A fetch may be delivered more than once; rows with the same `fetch_id` are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions import html, text
from stocktide.scaling.joins import lookup_join

OUTCOMES = FAILED, EMPTY, LOADED = "failed", "empty", "loaded"
UNKNOWN_SITE = "unknown site"


def deduplicate_targets(targets: DataFrame) -> DataFrame:
    """Deduplicate targets by URL, keeping the lexicographically smallest source name."""
    return targets.groupBy("url").agg(F.min("source_name").alias("source_name"))


def targets_from_pages(pages: DataFrame) -> DataFrame:
    """Derive a target list for pages that lack one, using each URL's host as its source name."""
    source_name = F.coalesce(text.extract_host(F.col("url")), F.lit(UNKNOWN_SITE))
    return pages.select("url", source_name.alias("source_name"))


def target_slugs(targets: DataFrame) -> DataFrame:
    """Return each URL's slug and the number of URLs sharing it. Colliding URLs overwrite each other."""
    slugs = targets.select("url").distinct().withColumn("slug", text.slug(F.col("url")))
    return lookup_join(
        slugs, slugs.groupBy("slug").agg(F.count("*").alias("urls_sharing")), ["slug"]
    )


def fetch_outcomes(fetches: DataFrame, targets: DataFrame) -> DataFrame:
    """Return deduplicated target fetches with their `outcome` and, if loaded, length in `chars`."""
    outcomes = fetches.select(
        "fetch_id",
        "run_date",
        "url",
        "fetched_at",
        _outcome().alias("outcome"),
        F.when(_outcome() == LOADED, F.length(_page_content())).alias("chars"),
    )
    return lookup_join(
        outcomes.distinct(), deduplicate_targets(targets), ["url"], "inner"
    )


def loadable_pages(fetches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the unmodified page for each successful, non-empty fetch in `fetch_outcomes`.

    Target filtering and source lookup use the narrow outcome rows, so pages are shuffled only once.
    """
    pages = fetches.filter(_outcome() == LOADED).select(
        "fetch_id", _page_content().alias("content")
    )
    return outcomes.join(pages.dropDuplicates(["fetch_id"]), "fetch_id").select(
        "fetch_id",
        "url",
        "source_name",
        "content",
        F.col("fetched_at").alias("scraped_at"),
    )


def target_manifest(
    targets: DataFrame, outcomes: DataFrame, history: DataFrame
) -> DataFrame:
    """Return each target's last successful scrape time and its failed or empty fetch count since.

    `state` is 'current' if that count is zero, 'failing' if it is positive, 'never_loaded' if every
    attempt was unsuccessful, and 'never_fetched' if there have been no attempts.
    """
    is_loaded = F.col("outcome") == LOADED
    latest_scrapes = (
        history.select("url", "scraped_at")
        .union(outcomes.filter(is_loaded).select("url", "fetched_at"))
        .groupBy("url")
        .agg(F.max("scraped_at").alias("last_scraped"))
    )
    has_page = F.isnotnull("last_scraped")
    has_failures = F.col("misses_since") > 0
    failure_counts = (
        lookup_join(outcomes.filter(~is_loaded), latest_scrapes, ["url"])
        .filter(~has_page | (F.col("fetched_at") > F.col("last_scraped")))
        .groupBy("url")
        .agg(F.count("*").alias("misses_since"))
    )
    state = (
        F.when(has_page & has_failures, "failing")
        .when(has_page, "current")
        .when(has_failures, "never_loaded")
        .otherwise("never_fetched")
    )
    return (
        deduplicate_targets(targets)
        .join(latest_scrapes, "url", "left")
        .join(failure_counts, "url", "left")
        .fillna(0)
        .withColumn("state", state)
    )


def load_summary(fetches: DataFrame, targets: DataFrame) -> DataFrame:
    """Summarize fetch attempts and outcomes by run and source, including sources a run skipped."""
    attempt_stats = (
        fetch_outcomes(fetches, targets)
        .groupBy("run_date", "source_name")
        .agg(
            F.count_distinct("url").alias("fetched"),
            F.count("*").alias("attempts"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in OUTCOMES
            ),
            F.sum("chars").alias("chars_loaded"),
        )
    )
    # The collected set stays small: there is at most one run date per day.
    run_dates = fetches.agg(F.collect_set("run_date")).scalar()
    expected = (
        deduplicate_targets(targets)
        .groupBy("source_name")
        .agg(F.count("*").alias("targets"))
        .withColumn("run_dates", run_dates)
        .withColumn("run_date", F.explode("run_dates"))
    )
    return (
        expected.join(attempt_stats, ["run_date", "source_name"], "left")
        .fillna(0)
        .select(
            "run_date",
            "source_name",
            "targets",
            (F.col("targets") - F.col("fetched")).alias("not_fetched"),
            "attempts",
            *OUTCOMES,
            "chars_loaded",
        )
    )


def pages_to_markdown(pages: DataFrame) -> DataFrame:
    """Replace each page's `html` with the `heading` and `markdown` of its article."""
    article = F.col("article")
    rendered = {
        "heading": html.extract_first_heading(article),
        "markdown": html.to_markdown(article),
    }
    articles = pages.withColumn("article", html.extract_article(F.col("html")))
    return articles.withColumns(rendered).drop("html", "article")


def html_fetches(pages: DataFrame, load_number: int, fetched_at: Column) -> DataFrame:
    """Convert HTML pages to fetch records so they can be loaded without a scraping service.

    `fetch_id` hashes the page and load number, so rerunning a load is idempotent, while the same
    content in a later load is a new fetch. A page without a URL counts as failed.
    """
    return pages.select(
        F.xxhash64(F.lit(load_number), "page_id", "url", "html").alias("fetch_id"),
        fetched_at.cast("date").alias("run_date"),
        "url",
        fetched_at.alias("fetched_at"),
        html.to_markdown(html.extract_article(F.col("html"))).alias("markdown"),
        F.lit(None).cast("string").alias("content"),
        F.when(F.isnull("url"), "no address").alias("error"),
    )


def _page_content() -> Column:
    """Return the first non-empty value of `markdown` and `content`. Whitespace counts as content."""
    return F.coalesce(F.nullif("markdown", F.lit("")), F.nullif("content", F.lit("")))


def _outcome() -> Column:
    return (
        F.when(F.isnotnull("error"), FAILED)
        .when(_page_content().isNull(), EMPTY)
        .otherwise(LOADED)
    )
