"""Pack documents into fixed-length training sequences, preserving document order.

The corpus is treated as a single token stream, and split points are chosen by dynamic programming.
A sequence's cost is its padding plus a penalty for the split that ends it: zero at a document
boundary, small at a sentence boundary and large mid-sentence.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.support.encoding import Vocabulary, unpack_token_ids
from stocktide.llm.support.token_runs import SHARD_BYTES, TokenRun, map_token_runs
from stocktide.llm.support.workers import Batches, from_buffer

SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)

_SEQUENCES_PER_SHARD = 2**32
_FALLBACK_CUTS_PER_SEQUENCE = 32
_ENDS_SENTENCE = re.compile(r"(\n|[。！？]|[.!?…][\"')\]]* )\Z")
_MAY_END_SENTENCE = re.compile(r"[.!?…][\"')\]]*\Z")


@dataclass(frozen=True)
class SplitPenalties:
    """The cost of each kind of split within a document, measured in padding tokens."""

    between_sentences: int = 24
    inside_sentence: int = 192


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    penalties: SplitPenalties = SplitPenalties(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences of up to `sequence_length` tokens, with one row per segment.

    `start` and `length` locate the segment within its document's `doc_tokens` tokens, which end
    with `end_id`. `offset` is its position in the sequence, and `ids` holds its packed token IDs.
    `sequence_id` increases with `doc_id`, with gaps between shards. Splits are optimal within each
    run of a few million tokens and do not depend on input partitioning.

    Null or empty text produces only `end_id`, and long text spans as many sequences as needed. Rows
    are not deduplicated; equal IDs are ordered by text, and null IDs sort first. Ties between splits
    go to the latest position. Other columns are ignored, and empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")

    def pack_runs(runs: Iterator[TokenRun], vocabulary: Vocabulary) -> Batches:
        detector = _SentenceBoundaryDetector(vocabulary.spellings)
        num_sequences = 0
        for run in runs:
            positions, costs = _find_candidate_splits(
                run, detector.find(run.ids), sequence_length, penalties
            )
            splits = np.array(
                find_optimal_splits(positions.tolist(), costs.tolist(), sequence_length)
            )
            yield _build_segment_batch(
                run, splits, run.shard * _SEQUENCES_PER_SHARD + num_sequences
            )
            num_sequences += len(splits) - 1

    return map_token_runs(
        docs, pack_runs, SEGMENT_SCHEMA, tokenizer_path, end_id, shard_bytes
    )


def build_padded_sequences(
    segments_df: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate segments, returning each sequence's padded `input_ids` and segment lengths."""
    unpacked_df = segments_df.select(
        "sequence_id", "offset", unpack_token_ids(F.col("ids")).alias("ids")
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    ids = F.flatten("parts")
    padding = F.array_repeat(F.lit(pad_id).cast("long"), sequence_length - F.size(ids))
    return (
        unpacked_df.groupBy("sequence_id")
        .agg(sorted_segments.alias("parts"))
        .select(
            "sequence_id",
            F.concat(ids, padding).alias("input_ids"),
            F.transform("parts", lambda segment: F.size(segment)).alias(
                "piece_lengths"
            ),
        )
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Return the splits from the first position to the last that minimize padding plus penalties.

    Positions must be ascending and at most `max_length` apart. Reaching position j from i costs
    `cost[i] + positions[i] + max_length - positions[j] + penalties[j]`, so the best i is the one in
    range that minimizes `cost[i] + positions[i]`. A monotonic queue tracks this sliding minimum.
    """
    queue = deque([(positions[0], positions[0], 0)])
    predecessors = [0] * len(positions)
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - max_length:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        total_cost = min_cost + max_length + penalties[index]
        while queue and queue[-1][0] >= total_cost:
            queue.pop()
        queue.append((total_cost, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


class _SentenceBoundaryDetector:
    """Detects line breaks and sentence-ending punctuation from token IDs, without decoding them."""

    def __init__(self, token_texts: Sequence[str]) -> None:
        self._ends = np.array(
            [bool(_ENDS_SENTENCE.search(text)) for text in token_texts]
        )
        self._may_end = np.array(
            [bool(_MAY_END_SENTENCE.search(text)) for text in token_texts]
        )
        self._starts_blank = np.array([text[:1].isspace() for text in token_texts])

    def find(self, ids: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero((self._ends | self._may_end)[ids[:-1]])
        return (
            candidates[
                self._ends[ids[candidates]] | self._starts_blank[ids[candidates + 1]]
            ]
            + 1
        )


def _find_candidate_splits(
    run: TokenRun, sentence_ends: np.ndarray, max_length: int, penalties: SplitPenalties
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and penalties for all boundaries and evenly spaced splits in long sentences."""
    boundaries = np.sort(np.concatenate([run.offsets, sentence_ends]))
    step = max(1, max_length // _FALLBACK_CUTS_PER_SEQUENCE)
    fallbacks = [
        np.arange(boundaries[i] + step, boundaries[i + 1], step)
        for i in np.flatnonzero(np.diff(boundaries) > step)
    ]
    candidates = np.concatenate([run.offsets, sentence_ends, *fallbacks])
    costs = np.full(len(candidates), penalties.inside_sentence)
    costs[: len(boundaries)] = penalties.between_sentences
    costs[: len(run.offsets)] = 0
    positions, first_idx = np.unique(candidates, return_index=True)
    return positions, costs[first_idx]


def _build_segment_batch(
    run: TokenRun, splits: np.ndarray, first_sequence_id: int
) -> pa.RecordBatch:
    boundaries = np.union1d(run.offsets, splits)
    starts = boundaries[:-1]
    doc_idx = np.searchsorted(run.offsets, starts, side="right") - 1
    sequence_idx = np.searchsorted(splits, starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": run.doc_ids.take(doc_idx),
            "start": starts - run.offsets[doc_idx],
            "length": np.diff(boundaries),
            "ids": from_buffer(run.ids, boundaries),
            "doc_tokens": np.diff(run.offsets)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - splits[sequence_idx],
        }
    )
