"""Toxicity scoring with a learned lexicon and fuzzy matching for misspellings.

Each word that matches a term (see `lexicon`) contributes evidence, weighted by the reliability of
that term at that edit distance times the probability that its context is abuse rather than
quotation (see `abuse_context`). A text's only match is often a false positive, so its weight is
capped at the reliability learned for single matches. Logistic calibration converts the total
evidence into a probability.

The terms, their reliabilities, the allowlist of similar harmless words and the calibration are all
learned from labelled documents, so the model supports any language that the labels cover.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.abuse_context import (
    estimate_abuse_probability,
    lower_case,
    extract_distinct_chunks,
    tokenize,
)
from stocktide.llm.lexicon import STEM_MARKER, FuzzyLexicon, Match
from stocktide.llm.support.sampling import bounded_sample
from stocktide.llm.support.shuffles import settle
from stocktide.llm.support.workers import apply_arrow_udf, get_cached_model
from stocktide.llm.term_learning import (
    INFORMATIVE_USE_COUNT,
    TrainingConfig,
    learn_terms,
    rebalance_sample,
)

THRESHOLD = 0.3

# Prior reliability of a match at edit distance 0, 1 and 2.
PRIOR_RELIABILITY = (0.9, 0.7, 0.5)
# Stems also match harmless words, so the prior is lower when a stem is a text's only match.
PRIOR_LONE_STEM_RELIABILITY = 0.45
# Prior intercept and slope of the logistic calibration over log(1 + evidence).
PRIOR_CALIBRATION = (-3.0, 7.0)

_MAX_ALLOWLIST_SIZE = 100_000
_MAX_CLEARED, _MAX_CLEARED_BYTES = 300_000, 32
_MATCH_TYPE = pa.struct({"word": pa.string(), "term": pa.string(), "edits": pa.int32()})


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its learned parameters. Only `terms` is required for a usable model."""

    terms: tuple[str, ...]
    reliability: Mapping[Match, float] = field(default_factory=dict)
    lone_reliability: Mapping[Match, float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset()
    curve: tuple[float, float] = PRIOR_CALIBRATION

    def matches(self, text: bytes, negative_cache: set[bytes]) -> dict[str, Match]:
        """Return lexicon matches for the text's distinct words, excluding allowlisted words.

        `negative_cache` is shared across texts and records chunks from `extract_distinct_chunks`
        that contain no match. Most chunks recur, so this avoids tokenizing and matching them again.
        """
        chunks = extract_distinct_chunks(text) - negative_cache
        match_word = get_cached_model(FuzzyLexicon, self.terms).match
        words = set(tokenize(b" ".join(chunks))) - self.harmless
        matches = {word: match for word in words if (match := match_word(word))}
        if not matches and len(negative_cache) < _MAX_CLEARED:
            negative_cache.update(
                chunk for chunk in chunks if len(chunk) <= _MAX_CLEARED_BYTES
            )
        return matches

    def evidence(self, text: bytes, negative_cache: set[bytes]) -> float:
        """Return the total weight of all `matches` in the text."""
        if not (matches := self.matches(text, negative_cache)):
            return 0.0
        # Context never crosses a line boundary, so only lines with a match are needed.
        lines = [
            line for line in text.split(b"\n") if self.matches(line, negative_cache)
        ]
        tokens = tokenize(b"\n".join(lines))
        weighted_counts = defaultdict(float)
        for position, token in enumerate(tokens):
            if token in matches:
                weighted_counts[token] += estimate_abuse_probability(tokens, position)
        get_reliability = self._trust if len(matches) > 1 else self._lone_trust
        return sum(
            get_reliability(matches[word]) * min(n, INFORMATIVE_USE_COUNT)
            for word, n in weighted_counts.items()
        )

    def _trust(self, match: Match) -> float:
        return self.reliability.get(match, PRIOR_RELIABILITY[match.edits])

    def _lone_trust(self, match: Match) -> float:
        prior = PRIOR_LONE_STEM_RELIABILITY if match.term.endswith(STEM_MARKER) else 1.0
        return min(self._trust(match), self.lone_reliability.get(match, prior))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that the text is toxic.

    Null or empty text scores the same as text with no matches, and long text is not truncated. The
    score depends only on the text, so ids, duplicate rows, other columns and empty input need no
    special handling.
    """
    intercept, slope = model.curve
    return 1 / (1 + F.exp(-intercept - slope * F.log1p(_compute_evidence(text, model))))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score strictly below `threshold`, preserving all columns."""
    return docs.filter(toxicity_score(F.col("text"), model) < threshold)


def train_toxicity_model(
    docs: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a bounded sample of documents, with `toxic` labels (1 or 0) from `labels_df`.

    Rows with a null id, label or text are ignored. If an id has several texts, the maximum is used.
    Duplicate texts count once, as toxic if any copy is toxic. Without labels, the model has only
    the known terms and the prior calibration.
    """
    valid_labels_df = labels_df.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sample_df = settle(
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(bounded_sample(valid_labels_df, config.max_docs)), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.max("toxic").alias("toxic"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample_df, config = rebalance_sample(sample_df, config)
    known_terms = map(lower_case, config.known_terms)
    model = ToxicityModel(
        tuple(sorted({*known_terms, *learn_terms(sample_df, config)}))
    )
    model = _fit_reliabilities(model, sample_df)
    return replace(model, curve=_fit_calibration(model, sample_df))


def _fit_reliabilities(model: ToxicityModel, sample_df: DataFrame) -> ToxicityModel:
    """Learn the allowlist of harmless words and how well the other matches predict the label."""
    negative_cache = set()

    def find_matches(texts: pa.Array) -> pa.Array:
        doc_matches = (
            model.matches(text.as_py(), negative_cache).items() for text in texts
        )
        hits = [
            [(word, match.term, match.edits) for word, match in items]
            for items in doc_matches
        ]
        return pa.array(hits, pa.list_(_MATCH_TYPE))

    return_type = "array<struct<word: string, term: string, edits: int>>"
    hits = apply_arrow_udf(find_matches, return_type, F.col("text").cast("binary"))
    matches_df = settle(sample_df.select("toxic", "clean", hits.alias("hits")))
    label_counts = F.count_if("toxic").alias("bad"), F.sum("clean").alias("good")
    allowlist_df = (
        matches_df.select("toxic", "clean", F.inline("hits"))
        .filter(F.col("word") != F.col("term"))
        .groupBy("word")
        .agg(*label_counts)
        .filter((F.col("good") >= 2) & (F.col("good") > F.col("bad")))
        .orderBy(F.desc("good"), "word")
    )
    allowlist = frozenset(row.word for row in allowlist_df.take(_MAX_ALLOWLIST_SIZE))

    def drop_allowlisted(doc_hits: pa.Array) -> pa.Array:
        filtered = [
            [hit for hit in row.as_py() if hit["word"] not in allowlist]
            for row in doc_hits
        ]
        return pa.array(filtered, pa.list_(_MATCH_TYPE))

    # With a plain `inline`, Spark would evaluate the UDF again to filter out empty arrays. That
    # starts a second Python worker per core, which then stays in executor memory.
    counts_df = (
        matches_df.withColumn(
            "hits", apply_arrow_udf(drop_allowlisted, return_type, F.col("hits"))
        )
        .select(
            "toxic",
            "clean",
            (F.size("hits") == 1).alias("is_lone"),
            F.inline_outer("hits"),
        )
        .filter(F.col("term").isNotNull())
        .groupBy("is_lone", "edits", "term")
        .agg(*label_counts)
    )
    reliability, lone_reliability = {}, {}
    for is_lone, edits, term, toxic_count, clean_count in counts_df.collect():
        # Matches that are wrong at least as often as they are right get little or no weight.
        weight = max(
            0.0,
            (toxic_count - clean_count + PRIOR_RELIABILITY[edits])
            / (toxic_count + clean_count + 1),
        )
        (lone_reliability if is_lone else reliability)[Match(edits, term)] = weight
    return replace(
        model,
        reliability=reliability,
        lone_reliability=lone_reliability,
        harmless=allowlist,
    )


def _fit_calibration(model: ToxicityModel, sample_df: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of the label on evidence, regularized to `PRIOR_CALIBRATION`."""
    log_evidence = F.round(F.log1p(_compute_evidence(F.col("text"), model)), 2).alias(
        "level"
    )
    counts_df = (
        sample_df.select(log_evidence, "toxic")
        .groupBy("level")
        .agg(F.count_if("toxic"), F.count("*"))
    )
    bins, toxic_counts, total_counts = (
        np.array(sorted(counts_df.collect()), float).reshape(-1, 3).T
    )
    features = np.stack([np.ones_like(bins), bins])
    coefs = np.array(PRIOR_CALIBRATION)
    # A fixed bound on the Hessian ensures every step reduces the loss, even on separable labels.
    inv_hessian = np.linalg.inv((features * total_counts / 4) @ features.T + np.eye(2))
    while True:
        probs = (1 + np.tanh(coefs @ features / 2)) / 2
        delta = inv_hessian @ (
            features @ (toxic_counts - total_counts * probs)
            - (coefs - PRIOR_CALIBRATION)
        )
        coefs += delta
        if np.abs(delta).max() < 1e-6:
            return float(coefs[0]), float(coefs[1])


def _compute_evidence(text: Column, model: ToxicityModel) -> Column:
    negative_cache = set()

    def compute_batch_evidence(texts: pa.Array) -> pa.Array:
        weights = [
            model.evidence(content.as_py() or b"", negative_cache) for content in texts
        ]
        return pa.array(weights, pa.float64())

    return apply_arrow_udf(compute_batch_evidence, "double", text.cast("binary"))
