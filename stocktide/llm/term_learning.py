"""Learn words and stems that indicate toxicity from a bounded sample of `text` and `toxic`.

Spark counts every term in the sample. Only the candidates with the highest support are then
compared, to separate abusive terms from words that merely co-occur with them.
"""

import heapq
import math
from collections import Counter, defaultdict
from dataclasses import dataclass, replace
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.abuse_context import tokenize
from stocktide.llm.lexicon import STEM_MARKER
from stocktide.llm.support.shuffles import settle
from stocktide.llm.support.workers import apply_arrow_udf

# Labelled datasets often oversample toxic text; the thresholds assume at most this toxic rate.
BASELINE_TOXIC_RATE = 0.15
STEM_LENGTHS = (4, 5, 7)
MAX_TERM_LENGTH = 30
# Only the first two occurrences of a term in a document add evidence.
INFORMATIVE_USE_COUNT = 2

_SUPPORT_PER_DOCUMENT = 3
_MAX_COOCCURRENCE_RATE = 0.75
_MAX_CANDIDATES = 20_000
_COUNTS = pa.map_(pa.string(), pa.int32())

# (term, weighted count in clean documents, one document hash per counted toxic occurrence)
_Candidates = list[tuple[str, int, list[int]]]


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for learning up to `max_terms` terms from at most `max_docs` labelled documents.

    A term needs `min_support` occurrences in toxic documents, making up at least `min_precision` of
    all its occurrences. Both requirements get stricter if the toxic rate exceeds the baseline.
    `known_terms` are included in the lexicon regardless of the labels.
    """

    max_docs: int = 30_000
    max_terms: int = 2000
    min_support: int = 5
    min_precision: float = 0.75
    known_terms: tuple[str, ...] = ()


def rebalance_sample(
    sample_df: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, TrainingConfig]:
    """Adjust the sample and config for a toxic rate above the baseline.

    Adds `clean`, a document's weight as a negative example (0 if toxic), and scales `min_support`
    so that a term stays equally unlikely to reach it by chance.
    """
    size = F.octet_length("text")
    toxic = F.col("toxic")
    toxic_bytes, total_bytes = sample_df.agg(
        F.sum(F.when(toxic, size)), F.sum(size)
    ).first()
    baseline_rate = BASELINE_TOXIC_RATE
    toxic_rate = max(baseline_rate, (toxic_bytes or 0) / ((total_bytes or 0) + 1))
    clean_weight = toxic_rate / (1 - toxic_rate) * (1 - baseline_rate) / baseline_rate
    min_support = round(config.min_support * math.log(baseline_rate, toxic_rate))
    weighted_df = sample_df.withColumn(
        "clean", F.when(toxic, 0).otherwise(round(clean_weight))
    )
    return weighted_df, replace(config, min_support=min_support)


def learn_terms(sample_df: DataFrame, config: TrainingConfig) -> list[str]:
    """Learn the lexicon from a sample prepared by `rebalance_sample`.

    A stem's precision counts every word with that prefix, since abusive text tends to contain many
    words sharing a stem while clean text contains one by chance. Its support is capped per
    document, so a stem must appear in several documents.
    """

    def count_terms(text: bytes) -> Counter:
        words = {
            word for word in set(tokenize(text)) if 1 < len(word) <= MAX_TERM_LENGTH
        }
        return Counter(chain(words, *map(_generate_stems, words)))

    def count_batch_terms(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([count_terms(text.as_py())], _COUNTS) for text in texts]
        )

    text, toxic, clean_weight, n_words = map(F.col, ("text", "toxic", "clean", "words"))
    terms = F.explode(
        apply_arrow_udf(count_batch_terms, "map<string, int>", text.cast("binary"))
    )
    doc_hash = F.xxhash64(text).alias("document")
    term_counts_df = sample_df.select(
        doc_hash, toxic, clean_weight, terms.alias("term", "words")
    )
    support = F.least(n_words, F.lit(_SUPPORT_PER_DOCUMENT))
    toxic_count = F.sum(F.when(toxic, n_words))
    clean_count = F.sum(clean_weight * n_words)
    candidates_df = settle(
        term_counts_df.groupBy("term")
        .agg(
            F.sum(F.when(toxic, support)).alias("support"),
            F.sum(clean_weight * F.least(n_words, F.lit(INFORMATIVE_USE_COUNT))).alias(
                "against"
            ),
            (toxic_count / (toxic_count + clean_count)).alias("precision"),
        )
        .filter(F.col("support") >= config.min_support)
        .filter(F.col("precision") >= config.min_precision)
        .orderBy(F.desc(F.col("support") - F.col("against")), "term")
        .limit(_MAX_CANDIDATES)
    )
    coverage_df = (
        term_counts_df.filter(toxic)
        .join(F.broadcast(candidates_df), "term")
        .groupBy("term", "against")
        .agg(F.flatten(F.collect_list(F.array_repeat("document", support))))
    )
    candidates = _drop_redundant_stems(coverage_df.collect())
    core_terms = _greedy_cover(candidates, config)
    return [*core_terms, *_select_additional_words(candidates, core_terms, config)][
        : config.max_terms
    ]


def _drop_redundant_stems(candidates: _Candidates) -> _Candidates:
    """Drop stems that get at least two thirds of their support from a single word.

    Such a stem would only add matches for words that happen to share the prefix.
    """
    max_word_support = Counter()
    for term, _, occurrences in candidates:
        if not term.endswith(STEM_MARKER):
            for stem in _generate_stems(term):
                max_word_support[stem] = max(max_word_support[stem], len(occurrences))
    return [row for row in candidates if 3 * max_word_support[row[0]] < 2 * len(row[2])]


def _greedy_cover(candidates: _Candidates, config: TrainingConfig) -> list[str]:
    """Greedily select terms by their marginal gain in coverage of toxic documents.

    Rare words on a heavily duplicated toxic page look abusive by count, but add no coverage once
    the page's abusive terms are selected. Ties go to the longest term.
    """
    coverage, selected = Counter(), []
    heap = [
        (cost - len(occurrences), _negative_term_length(term), term, cost, occurrences)
        for term, cost, occurrences in candidates
    ]
    heapq.heapify(heap)
    while heap and len(selected) < config.max_terms:
        neg_cached_gain, neg_length, term, cost, occurrences = heapq.heappop(heap)
        new_coverage = {
            doc: min(n, INFORMATIVE_USE_COUNT - coverage[doc])
            for doc, n in Counter(occurrences).items()
        }
        gain = sum(new_coverage.values()) - cost
        if 2 * gain < config.min_support:
            continue
        if gain < -neg_cached_gain:
            heapq.heappush(heap, (-gain, neg_length, term, cost, occurrences))
        else:
            selected.append(term)
            coverage.update(new_coverage)
    return selected


def _select_additional_words(
    candidates: _Candidates, core_terms: list[str], config: TrainingConfig
) -> list[str]:
    """Return words that the greedy cover skipped but that occur in diverse toxic contexts.

    Words starting with a core stem are also included, as only whole words allow many edits.
    """
    selected = set(core_terms)
    terms_by_doc = defaultdict(frozenset)
    for term, _, occurrences in candidates:
        if term in selected:
            terms_by_doc.update(
                {doc: terms_by_doc[doc] | {term} for doc in occurrences}
            )
    stems = tuple(
        term.removesuffix(STEM_MARKER)
        for term in core_terms
        if term.endswith(STEM_MARKER)
    )
    return sorted(
        term
        for term, _, occurrences in candidates
        if term not in selected and not term.endswith(STEM_MARKER)
        if term.startswith(stems)
        or _has_diverse_contexts([terms_by_doc[doc] for doc in occurrences], config)
    )


def _has_diverse_contexts(
    contexts: list[frozenset[str]], config: TrainingConfig
) -> bool:
    """Check whether a word's contexts vary more than near-duplicates of a few pages would.

    A context is the set of core terms in a document. Contexts with Jaccard similarity above 0.5 to
    the most common one are excluded so they cannot dominate. If they are the majority, the rest
    may be heavily edited duplicates too and must be about twice as diverse.
    """
    most_common = max(
        Counter(contexts).items(), key=lambda item: (item[1], sorted(item[0]))
    )[0]
    dissimilar = [
        terms
        for terms in contexts
        if 2 * len(terms & most_common) <= len(terms | most_common)
    ]
    sum_squared_counts = sum(count**2 for count in Counter(dissimilar).values())
    max_cooccurrence = max(
        Counter(term for terms in dissimilar for term in terms).values(), default=0
    )
    is_mostly_duplicates = 2 * len(dissimilar) < len(contexts)
    min_diversity = (
        2 * config.min_support if is_mostly_duplicates else config.min_support - 1
    )
    is_diverse = len(dissimilar) ** 2 > min_diversity * sum_squared_counts
    return is_diverse and max_cooccurrence <= _MAX_COOCCURRENCE_RATE * len(dissimilar)


def _generate_stems(word: str) -> list[str]:
    return [
        word[:length] + STEM_MARKER for length in STEM_LENGTHS if length < len(word)
    ]


def _negative_term_length(term: str) -> int:
    return -len(term.removesuffix(STEM_MARKER))
