"""Remove substrings duplicated from earlier documents, using a compacted De Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1, and a document is
a walk along these edges.

1. Identical windows have the same anchor (minimizer): the minimum hash of their shorter
   sub-windows. Only windows whose anchor occurs in multiple documents can be duplicates, so only
   those are shuffled as edges.
2. Edges are counted, and each shared edge keeps its coordinates in its earliest document.
3. A join links each shared edge to the next wherever no walk enters or leaves between them. The
   unmatched edges are the endpoints of the nonbranching paths.
4. A walk through a path's first edge covers the whole path, so joining on first edges finds all
   spans.
5. Each span's words are verified against those at the path's source coordinates. On a hash
   collision, the affected documents are searched again with a new hash seed.

A coordinate is a `doc_id` and a position (`place`). The position is a word index plus the text's
`origin`, a hash in the upper 32 bits that distinguishes different texts with the same id.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stocktide.llm.support.columns import temp_column_name, with_text, split_words
from stocktide.llm.support.shuffles import salted_join, settle
from stocktide.llm.support.workers import (
    Batches,
    apply_arrow_udf,
    map_batches,
    iter_rows,
    iter_slices,
)

WINDOW_WORDS = 50

_TEXT_KEY = ["doc_id", "origin"]
_WORD_BITS = 32
_NO_EDGE = 0
_DEDUP_RESULT_TYPE = pa.struct(
    [("text", pa.binary()), ("n_words", pa.int64()), ("n_removed", pa.int64())]
)


def remove_duplicate_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each document's `doc_id`, deduplicated `text`, original `n_words` and `n_removed`.

    A word is removed if it is in a window that also occurs in an input document with a smaller id.
    Whitespace after a retained word is preserved, unless all the following words are removed.

    Null, empty and short texts are unchanged, and long texts are searched in full. Rows with the
    same id are all returned and are not deduplicated against each other. Rows with a null id are
    unchanged and do not affect other rows. Other columns are ignored, and empty input gives empty
    output.
    """
    deduped, result_col = _with_dedup_result(
        docs.select("doc_id", "text"), window_words
    )
    return deduped.select("doc_id", f"{result_col}.*").withColumn(
        "text", F.col("text").cast("string")
    )


def deduplicate_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Like `remove_duplicate_spans`, but keep all columns and drop rows that lose every word."""
    deduped, result_col = _with_dedup_result(docs, window_words)
    n_words = F.col(result_col)["n_words"]
    n_removed = F.col(result_col)["n_removed"]
    remaining = deduped.filter((n_removed == 0) | (n_removed < n_words))
    return with_text(remaining, F.col(result_col)["text"].cast("string")).drop(
        result_col
    )


def find_duplicate_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS, hash_bits: int = 64
) -> DataFrame:
    """Return verified spans of `n_words` from word `start`, with `source_id` and `source_start`.

    Spans may overlap. `hash_bits` sets the window hash width for the first pass. A narrower hash
    means more documents are retried after collisions, but never changes which words are covered.
    """
    texts = docs.select(
        "doc_id", _text_origin(F.col("text")).alias("origin"), "text"
    ).dropna()
    hasher = _WindowHasher(window_words, hash_bits, seed=0)
    verified_spans = []
    while True:
        candidates = settle(_find_candidate_texts(texts, hasher))
        edges = _build_edges(candidates, hasher)
        shared_edges = settle(_find_shared_edges(edges))
        paths = settle(
            _with_digests(_compact_paths(shared_edges, window_words), candidates)
        )
        spans = settle(_verify_spans(edges, paths, candidates))
        verified_spans.append(spans.filter("verified").drop("verified"))
        collisions = spans.filter(~F.col("verified"))
        if collisions.isEmpty():
            return reduce(DataFrame.unionByName, verified_spans)
        retry_ids = collisions.select(
            F.explode(F.array("doc_id", "source_id")).alias("doc_id")
        )
        texts = candidates.drop("stretches").join(
            retry_ids.distinct(), "doc_id", "left_semi"
        )
        hasher = _WindowHasher(window_words, 64, hasher.seed + 1)


@dataclass(frozen=True)
class _WindowHasher:
    """Hashes sliding windows as a sum of word hashes, with a random weight for each position."""

    width: int
    bits: int
    seed: int

    def edges(self, words: list[bytes]) -> np.ndarray:
        """Return the hash of each window. Hashes are odd, so they never equal `_NO_EDGE`."""
        return self._of_sequences(words, self.width) >> (64 - self.bits) | 1

    def anchors(self, words: list[bytes]) -> np.ndarray:
        """Return the anchor (minimizer) of each window. Adjacent windows usually share one."""
        covered_words = max(1, 2 * self.width // 5)
        min_hashes = self._of_sequences(words, covered_words)
        max_step = 1
        while covered_words < self.width:
            step = min(max_step, self.width - covered_words)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered_words = covered_words + step
            max_step = max_step + step
        return min_hashes

    @cached_property
    def _weights(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return rng.integers(2**64, size=self.width, dtype=np.uint64) | 1

    def _of_sequences(self, words: list[bytes], length: int) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, words, repeat(self.seed)), np.uint64
        )
        return np.correlate(word_hashes, self._weights[:length]).view(np.int64)


def _find_candidate_texts(texts: DataFrame, hasher: _WindowHasher) -> DataFrame:
    """Return texts that share an anchor across documents, with those window runs as `stretches`."""

    def find_anchor_runs(origin: int, words: list[bytes]) -> tuple[np.ndarray, ...]:
        anchors = hasher.anchors(words)
        starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        return origin + starts, anchors[starts], np.diff(starts, append=len(anchors))

    anchor_runs = settle(
        _flat_map_texts(texts, hasher, find_anchor_runs, "place", "anchor", "windows")
    )
    shared_anchors = settle(
        anchor_runs.groupBy("anchor")
        .agg(
            F.count("*").alias("uses"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    window_run = F.array(_word_index(F.col("place")), "windows")
    runs_by_text = (
        salted_join(anchor_runs, shared_anchors, "anchor", "uses", F.col("doc_id"))
        .groupBy("doc_id", _position_origin(F.col("place")).alias("origin"))
        .agg(F.collect_set(window_run).alias("stretches"))
    )
    return texts.join(runs_by_text, _TEXT_KEY).dropDuplicates(_TEXT_KEY)


def _build_edges(candidates: DataFrame, hasher: _WindowHasher) -> DataFrame:
    """Return one row per candidate window, with its `edge` and the `previous` edge in its walk."""

    def extract_edges(
        origin: int, words: list[bytes], window_runs: list
    ) -> tuple[np.ndarray, ...]:
        edges = hasher.edges(words)
        walk = np.full(len(edges) + 1, _NO_EDGE)
        for start, n_windows in window_runs:
            walk[start + 1 : start + 1 + n_windows] = edges[start : start + n_windows]
        starts = np.flatnonzero(walk[1:] != _NO_EDGE)
        return origin + starts, walk[starts + 1], walk[starts]

    return _flat_map_texts(
        candidates, hasher, extract_edges, "place", "edge", "previous"
    )


def _find_shared_edges(edges: DataFrame) -> DataFrame:
    """Return edges that occur in multiple documents, with their coordinates in the earliest."""
    return (
        edges.groupBy("edge")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("place", "doc_id").alias("place"),
            F.count("*").alias("uses"),
            (F.min("previous") == F.max("previous")).alias("has_one_way_in"),
            F.max("doc_id").alias("last_id"),
        )
        .filter(F.col("doc_id") < F.col("last_id"))
        .drop("last_id")
    )


def _compact_paths(shared_edges: DataFrame, window_words: int) -> DataFrame:
    """Return maximal nonbranching paths: first `edge`, `uses`, source coordinates and `n_words`.

    An edge extends a path if it has a single predecessor with the same occurrence count. The two
    are then adjacent in their source, so a node can be identified by its coordinates. Unlike the
    node's words, coordinates give a join key without skew and sort a path's endpoints in order.
    """
    join_keys = ["doc_id", "place", "through"]
    outgoing = shared_edges.withColumn(
        "through", F.when(F.col("has_one_way_in"), F.col("uses"))
    )
    incoming = shared_edges.select(
        "doc_id",
        (F.col("place") + 1).alias("place"),
        F.col("uses").alias("through"),
        F.lit(True).alias("arrives"),
    )
    is_start = F.col("arrives").isNull()
    is_end = F.col("edge").isNull()
    next_end = F.lead("place").over(
        Window.partitionBy("doc_id").orderBy("place", is_start)
    )
    return (
        outgoing.join(incoming, join_keys, "full")
        .filter(is_start | is_end)
        .withColumn("n_words", next_end - F.col("place") + window_words - 1)
        .filter(is_start)
        .select("edge", "uses", "doc_id", "place", "n_words")
    )


def _verify_spans(
    edges: DataFrame, paths: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return path occurrences in later documents and whether their words match the source."""
    sources = paths.withColumnsRenamed(
        {"doc_id": "source_id", "place": "source_place", "digest": "source_digest"}
    )
    occurrences = salted_join(
        edges.drop("previous"), sources, "edge", "uses", F.col("doc_id")
    )
    later_occurrences = occurrences.filter(F.col("doc_id") > F.col("source_id")).drop(
        "edge", "uses"
    )
    return _with_digests(later_occurrences, candidates).select(
        "doc_id",
        _position_origin(F.col("place")).alias("origin"),
        _word_index(F.col("place")).alias("start"),
        "n_words",
        "source_id",
        _word_index(F.col("source_place")).alias("source_start"),
        (F.col("digest") == F.col("source_digest")).alias("verified"),
    )


def _with_digests(spans: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the SHA-256 `digest` of each span's words. Each text is joined and split only once."""
    spans_by_text = spans.groupBy(
        "doc_id", _position_origin(F.col("place")).alias("origin")
    ).agg(F.collect_list(F.struct(*spans.columns)).alias("spans"))
    slice_start = _word_index(F.col("place")).cast("int") + 1
    span_text = F.array_join(
        F.slice("words", slice_start, F.col("n_words").cast("int")), " "
    )
    return (
        candidates.join(spans_by_text, _TEXT_KEY)
        .select("spans", split_words(F.col("text")).alias("words"))
        .select("words", F.inline("spans"))
        .select(*spans.columns, F.unhex(F.sha2(span_text, 256)).alias("digest"))
    )


def _with_dedup_result(docs: DataFrame, window_words: int) -> tuple[DataFrame, str]:
    """Add a `_DEDUP_RESULT_TYPE` column and return the DataFrame and that column's name."""
    result_col = temp_column_name()
    spans_by_text = (
        find_duplicate_spans(docs, window_words)
        .groupBy(*_TEXT_KEY)
        .agg(F.collect_list(F.array("start", "n_words")).alias("spans"))
        .select(F.struct("*").alias(result_col))
    )

    def remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            (_remove_spans(t.as_py(), s.as_py()) for t, s in zip(texts, spans)),
            _DEDUP_RESULT_TYPE,
        )

    duplicates = F.col(result_col)
    text = F.col("text")
    join_condition = (duplicates["doc_id"] == F.col("doc_id")) & (
        duplicates["origin"] == _text_origin(text)
    )
    return_type = "struct<text: binary, n_words: long, n_removed: long>"
    result = apply_arrow_udf(
        remove_spans_batch, return_type, text.cast("binary"), duplicates["spans"]
    )
    # Explode so that a downstream filter on the result does not evaluate the UDF a second time.
    return (
        docs.join(spans_by_text, join_condition, "left").withColumn(
            result_col, F.explode(F.array(result))
        ),
        result_col,
    )


def _remove_spans(
    text: bytes | None, spans: list[list[int]] | None
) -> tuple[bytes | None, int, int]:
    if not spans:
        return text, len((text or b"").split()), 0
    data = np.frombuffer(text, np.uint8)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_starts = np.flatnonzero(~is_whitespace & np.append(True, is_whitespace[:-1]))
    keep_mask = np.ones(len(word_starts), dtype=bool)
    for start, n_words in spans:
        keep_mask[start : start + n_words] = False
    byte_lengths = np.diff(word_starts[1:], prepend=0, append=len(data))
    remaining = data[np.repeat(keep_mask, byte_lengths)].tobytes()
    return (
        remaining if keep_mask[-1] else remaining.rstrip(),
        len(keep_mask),
        int((~keep_mask).sum()),
    )


def _flat_map_texts(
    texts: DataFrame,
    hasher: _WindowHasher,
    compute_columns: Callable[..., tuple],
    *column_names: str,
) -> DataFrame:
    """Flat-map each text with at least one window to rows of `doc_id` and the named long columns.

    `compute_columns` receives a text's origin, its words and the values of any extra columns.
    """
    column_names = ("doc_id", *column_names)

    def flat_map_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                parts = []
                for doc_id, origin, text, *extra_values in iter_rows(batch[row_slice]):
                    if len(words := text.split()) >= hasher.width:
                        columns = compute_columns(origin, words, *extra_values)
                        parts.append((np.full(len(columns[0]), doc_id), *columns))
                if parts:
                    yield pa.record_batch(
                        [np.concatenate(part) for part in zip(*parts)], column_names
                    )

    binary_texts = texts.withColumn("text", F.col("text").cast("binary"))
    return map_batches(
        binary_texts,
        flat_map_batches,
        ", ".join(f"{name} long" for name in column_names),
    )


def _text_origin(text: Column) -> Column:
    return _position_origin(F.xxhash64(text))


def _position_origin(position: Column) -> Column:
    return position - _word_index(position)


def _word_index(position: Column) -> Column:
    return position.bitwiseAND(2**_WORD_BITS - 1)
