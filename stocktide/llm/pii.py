"""Detect and mask PII using weak supervision, with no labeled data.

Detectors generate candidate spans, and regex, gazetteer and context labelers vote on them
(`pii_labelers`). Spark counts each combination of votes and features across the corpus, giving a
table of bounded size. Expectation-maximization estimates each labeler's reliability from these
counts, and the resulting soft labels train the span classifier (`weak_supervision`). Text is only
ever processed by native Spark expressions.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.arrays import let, array_scan
from stocktide.llm.pii_labelers import (
    DETECTORS,
    LABELERS,
    NUM_NEIGHBOUR_BUCKETS,
    NUM_SHAPE_BUCKETS,
    find_candidate_spans,
)
from stocktide.llm.support.columns import with_text
from stocktide.llm.weak_supervision import LabelModel, fit_classifier, fit_label_model

_BLOCK_CHARS = 1024


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds weights for detectors, their shape and neighbour buckets, and labeler votes."""

    label_model: LabelModel
    by_detector: np.ndarray
    by_shape: np.ndarray
    by_neighbour: np.ndarray
    by_vote: np.ndarray

    def log_odds(self, candidate: Column) -> Column:
        """Return the log odds that a candidate from `find_candidate_spans` is PII."""
        detector = candidate["detector"]
        feature_score = (
            _weights_literal(self.by_detector)[detector]
            + _weights_literal(self.by_shape)[
                detector * NUM_SHAPE_BUCKETS + candidate["shape"]
            ]
            + _weights_literal(self.by_neighbour)[
                detector * NUM_NEIGHBOUR_BUCKETS + candidate["neighbour"]
            ]
        )
        vote_scores = (
            F.when(candidate["votes"][labeler], vote_weight).otherwise(abstain_weight)
            for labeler, (abstain_weight, vote_weight) in enumerate(
                self.by_vote.tolist()
            )
        )
        return sum(vote_scores, feature_score)


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train on the votes for all candidates in `text`, falling back to the priors if none exist.

    Each example is included twice, with and without its votes. The classifier therefore also learns
    which shape and neighbour features indicate PII, and can score spans where all labelers abstain.
    """
    # inline_outer avoids an implicit filter on empty arrays, which would scan each text again.
    candidates_df = docs.select(F.inline_outer(find_candidate_spans(F.col("text"))))
    count_rows = (
        candidates_df.groupBy("detector", "shape", "neighbour", "votes")
        .count()
        .collect()
    )
    examples = sorted(
        (*span_features, count, *votes)
        for *span_features, votes, count in count_rows
        if votes
    )
    table = np.array(examples, np.int64).reshape(-1, 4 + len(LABELERS))
    (detector, shape, neighbour, counts), votes = table[:, :4].T, table[:, 4:]

    signs = np.array(list(LABELERS.values()))
    model = fit_label_model(detector, votes, counts, signs, len(DETECTORS))
    span_features = [
        detector,
        detector * NUM_SHAPE_BUCKETS + shape,
        detector * NUM_NEIGHBOUR_BUCKETS + neighbour,
    ]
    features = [np.tile(feature, 2) for feature in span_features]
    features += [np.append(vote, np.full_like(vote, -1)) for vote in votes.T]
    zero_priors = [
        np.zeros(len(DETECTORS) * num_buckets)
        for num_buckets in (NUM_SHAPE_BUCKETS, NUM_NEIGHBOUR_BUCKETS)
    ]
    priors = [model.group_weights, *zero_priors, *model.vote_weights]
    soft_labels = np.tile(model.chances(detector, votes), 2)
    weights = fit_classifier(features, priors, soft_labels, np.tile(counts / 2, 2))
    return SpanClassifier(model, *weights[:3], np.array(weights[3:]))


def detect_pii_spans(text: Column, classifier: SpanClassifier) -> Column:
    """Return the PII spans in `text` as structs of `kind`, `start`, `end` and `certain`.

    Offsets are zero-based code points, and `end` is exclusive. Well-formed email and IP addresses,
    card numbers and international phone numbers are `certain` and always reported, even if they
    overlap. Any other span must be accepted by the classifier and is dropped if an earlier span
    contains it. Spans are sorted by start, then by the order of their kinds in `DETECTORS`.

    Null or empty text has no spans, and long text is not truncated. For a given classifier the
    result depends only on the text, so IDs, duplicate rows, extra columns and empty tables need no
    special handling.
    """
    kinds = F.lit([detector.kind for detector in DETECTORS])

    def is_pii(candidate: Column) -> Column:
        return candidate["certain"] | (classifier.log_odds(candidate) > 0)

    def drop_contained_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
            )

        return let(_cumulative_max_end(spans), filter_spans)

    def to_output_struct(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "end", "certain"))
        return F.struct(kinds[span["detector"]].alias("kind"), *fields)

    accepted = F.sort_array(F.filter(find_candidate_spans(text), is_pii))
    return F.transform(let(accepted, drop_contained_spans), to_output_struct)


def mask_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`, keeping all columns.

    Overlapping spans are merged and use the first span's kind. Text with no spans, including null
    text, is left unchanged.
    """
    text = F.col("text")

    def mask_spans(spans: Column, max_ends: Column, blocks: Column) -> Column:
        def build_masked_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            prefix = _substring_from_blocks(blocks, max_ends[i], span["start"])
            return F.when(span["start"] >= max_ends[i], F.concat(prefix, placeholder))

        suffix = _substring_from_blocks(blocks, max_ends[F.size(spans)], F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, build_masked_segment), ""), suffix
        )

    def mask_if_needed(spans: Column) -> Column:
        blocks_expr = F.regexp_extract_all(
            text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0
        )
        masked = let(
            _cumulative_max_end(spans),
            lambda max_ends: let(
                blocks_expr, lambda blocks: mask_spans(spans, max_ends, blocks)
            ),
        )
        return F.when(F.size(spans) > 0, masked).otherwise(text)

    return with_text(docs, let(detect_pii_spans(text, classifier), mask_if_needed))


def _cumulative_max_end(spans: Column) -> Column:
    """Return an array whose element i is the maximum end offset of the first i spans."""
    return F.concat(F.array(F.lit(0)), array_scan(spans["end"], F.greatest))


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from fixed-size blocks to avoid scanning from the start of the text."""
    first_block, last_block = (
        F.floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
    )
    block_text = F.array_join(
        F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return F.substring(block_text, start % _BLOCK_CHARS + 1, end - start)


def _weights_literal(weights: np.ndarray) -> Column:
    return F.from_json(F.lit(str(weights.round(6).tolist())), "array<double>")
