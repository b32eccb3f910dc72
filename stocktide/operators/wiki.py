"""Parse, audit and index wiki topic pages, whose front matter cites corpus pages by file name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions import front_matter, text
from stocktide.scaling.joins import lookup_join

MIN_SOURCES = 3


def parse_front_matter(wiki: DataFrame) -> DataFrame:
    """Parse each wiki page's title, update date and sources (keeping order and duplicates)."""
    fields = F.col("fields")
    return wiki.withColumn(
        "fields", front_matter.extract_front_matter(F.col("body"))
    ).select(
        "wiki_path",
        front_matter.has_front_matter(F.col("body")).alias("has_front_matter"),
        front_matter.extract_text_field(fields, "title").alias("title"),
        front_matter.extract_date_field(fields, "updated").alias("updated"),
        front_matter.extract_list_field(fields, "sources").alias("sources"),
    )


def extract_citations(wiki: DataFrame) -> DataFrame:
    """Return one row per wiki page and distinct cited `source_file`."""
    source_file = F.explode(F.array_distinct("sources")).alias("source_file")
    return parse_front_matter(wiki).select("wiki_path", "updated", source_file)


def citation_check(
    wiki: DataFrame, corpus: DataFrame, min_sources: int = MIN_SOURCES
) -> DataFrame:
    """Check that each wiki page cites at least `min_sources` corpus pages by exact file name."""
    corpus_files = corpus.select(
        text.file_name(F.col("slug")).alias("source_file"), "slug"
    )
    counts = (
        lookup_join(extract_citations(wiki), corpus_files, ["source_file"])
        .groupBy("wiki_path")
        .agg(
            F.count("*").cast("int").alias("cited"),
            F.count("slug").cast("int").alias("found"),
        )
    )
    return (
        wiki.select("wiki_path")
        .join(counts, "wiki_path", "left")
        .fillna(0)
        .withColumn("missing", F.col("cited") - F.col("found"))
        .withColumn("passed", F.col("found") >= min_sources)
    )


def source_audit(wiki: DataFrame, corpus: DataFrame, versions: DataFrame) -> DataFrame:
    """Classify each citation as 'missing', 'error_page', 'undated', 'stale' or 'current'.

    A citation is stale if the source's content changed after the wiki page's `updated` date.
    """
    current_versions = versions.filter(F.col("valid_to").isNull()).select(
        "url", F.col("valid_from").alias("changed_at")
    )
    pages = corpus.select(
        text.file_name(F.col("slug")).alias("source_file"),
        "url",
        text.is_error_page(F.col("content")).alias("is_error_page"),
    ).join(current_versions, "url")
    status = (
        F.when(F.col("url").isNull(), "missing")
        .when(F.col("is_error_page"), "error_page")
        .when(F.col("updated").isNull(), "undated")
        .when(F.col("changed_at").cast("date") > F.col("updated"), "stale")
        .otherwise("current")
    )
    return lookup_join(extract_citations(wiki), pages, ["source_file"]).select(
        "wiki_path", "source_file", "url", "changed_at", status.alias("status")
    )


def knowledge_index(corpus: DataFrame, wiki: DataFrame) -> DataFrame:
    """Return one row per corpus or wiki page, with its first heading and character count."""
    raw_pages = corpus.select(
        F.lit("raw").alias("section"),
        text.file_name(F.col("slug")).alias("file_name"),
        "url",
        "source_name",
        "content",
    )
    wiki_pages = wiki.select(
        F.lit("wiki").alias("section"),
        F.col("wiki_path").alias("file_name"),
        F.col("body").alias("content"),
    )
    return (
        raw_pages.unionByName(wiki_pages, allowMissingColumns=True)
        .withColumn("heading", text.extract_first_heading(F.col("content")))
        .withColumn("chars", F.length("content"))
        .drop("content")
    )
