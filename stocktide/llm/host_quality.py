"""Quality rules judged by host: a site whose pages mostly fail them loses its other pages too.

A host's failure rate is shrunk towards that of a typical host by a beta prior fitted to all hosts,
so that two bad pages do not condemn a small site. Everything here is a native expression.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.arrays import let
from stocktide.llm.support.columns import WORD, split_words
from stocktide.llm.support.shuffles import salted_join, settle

SYMBOLS = r"[#*$%&|<>]"

# The least and the most documents that the prior may be worth.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """The first three settings reject a document. The next two only count against its host."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def evaluate_document_quality(
    docs: DataFrame, host_column: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Each document's `rule_results`, its host's shrunk failure rate, and whether it is `kept`.

    `host_column` holds URLs or plain names. A null or empty text has no words and fails; a long one
    is counted whole. A document without a host is judged by its own text alone. A value that is
    exactly at a limit passes. Every row counts and is returned, whether repeated or without an id.
    Other columns are ignored; no rows give no rows.
    """
    results = settle(apply_quality_rules(docs, host_column, rules))
    hosts = evaluate_host_quality(results, rules).drop("host_failures")
    kept = ~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False))
    return salted_join(
        results, hosts, "host", "host_docs", F.col("doc_id"), "left"
    ).select(*results.columns, "host_failure_rate", kept.alias("kept"))


def apply_quality_rules(
    docs: DataFrame, host_column: str, rules: QualityRules
) -> DataFrame:
    """The counts behind the rules, `base_failed` for a rejecting rule and `any_failed` for any."""
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    lines = F.col("lines")
    counted = docs.select(
        "doc_id",
        normalize_host(F.col(host_column)).alias("host"),
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("symbols"),
    ).select(
        "doc_id",
        "host",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.col("symbols").cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines)))
        .cast("long")
        .alias("n_dup_lines"),
        _count_repeated_ngram_words(words, rules.repeat_window)
        .cast("long")
        .alias("n_repeat_words"),
    )

    def exceeds(part: str, percent: int, whole: str) -> Column:
        return 100 * F.col(part) > percent * F.col(whole)

    too_short = F.col("n_words") < rules.min_words
    repetitive = exceeds("n_repeat_words", rules.max_repeat_percent, "n_words")
    symbolic = exceeds("n_symbols", rules.max_symbols_per_100_words, "n_words")
    echoing = exceeds("n_dup_lines", rules.max_dup_line_percent, "n_lines")
    return counted.withColumn("base_failed", too_short | repetitive).withColumn(
        "any_failed", F.col("base_failed") | symbolic | echoing
    )


def evaluate_host_quality(
    results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per host of `rule_results`, with its counts, shrunk failure rate and verdict."""
    hosts = settle(
        results.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("host_docs"),
            F.count_if("any_failed").alias("host_failures"),
        )
    )
    mean, strength = estimate_beta_prior(hosts)
    rate = (F.col("host_failures") + mean * strength) / (F.col("host_docs") + strength)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def estimate_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The prior's mean and its worth in documents, by the moments of the beta-binomial.

    Each host counts once, so that a giant does not set the standard for all. Chance alone spreads
    the rates of small hosts, and only the variance beyond that shows real differences.
    """
    rate = F.col("host_failures") / F.col("host_docs")
    mean, variance, inverse_size = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("host_docs"))
    ).first()
    if mean is None:
        return 0.0, MIN_PRIOR_STRENGTH
    real_variance = variance - mean * (1 - mean) * inverse_size
    if real_variance <= 1e-12:
        return mean, MAX_PRIOR_STRENGTH
    strength = (mean * (1 - mean) - variance) / real_variance
    return mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)


def normalize_host(origin: Column) -> Column:
    """The domain of a URL, or else the name itself, in lower case and without `www.`."""
    name = F.lower(F.trim(origin))
    domain = F.regexp_extract(
        name, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[.*?\]|[^/?#:]+)", 1
    )
    host = F.regexp_replace(
        F.coalesce(F.nullif(domain, F.lit("")), name), r"^www\.", ""
    )
    return F.nullif(host, F.lit(""))


def _count_repeated_ngram_words(words: Column, width: int) -> Column:
    """How many words lie in a window that occurs more than once in their text."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            before, after = (F.get(ordered, i + step)["window"] for step in (-1, 1))
            return (entry["window"] == before) | (entry["window"] == after)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        fresh = F.transform(
            starts, lambda at, i: F.least(at - F.get(starts, i - 1), F.lit(width))
        )
        return F.aggregate(fresh, F.lit(0), lambda total, more: total + more)

    def count(windows: Column) -> Column:
        entries = F.transform(
            windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
        )
        has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        starts = let(F.sort_array(entries), repeated_starts)
        return F.when(has_repeats, let(starts, covered)).otherwise(0)

    def window(first: Column, i: Column) -> Column:
        return F.concat_ws(" ", first, *(words[i + n] for n in range(1, width)))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    return let(F.transform(first_words, window), count)
