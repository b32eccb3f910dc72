"""Exact top-k inner product search over vector-approximation files (VA-files).

Each file stores the exact vectors and their quantized grid cells, at one byte per component
(Weber, Schek and Blott, 1998). A search scans the cells to bound each distance (the negated score),
then reads exact vectors in ascending order of lower bound until no remaining candidate can enter
the top k.

Files are hash-partitioned into shards (the `shelf` column) and queries into blocks, both of bounded
size. A task searches one shard for one query block and returns at most k rows per query, regardless
of ties.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.llm.support.shuffles import settle
from stocktide.llm.support.workers import Batches, map_batches, ship_package

CELLS = 256
FILE_COMPONENTS = 2**18
FILES_PER_SHELF = 8
BLOCK_COMPONENTS = 2**21

_BOUNDS_PER_SCAN = 2**20
_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def to_fixed_point(embedding: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null or non-finite."""
    doubles = embedding.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def build_index(
    vectors_df: DataFrame, file_components: int = FILE_COMPONENTS
) -> DataFrame:
    """Build an index from `vec_id` and integer `vector` columns, with one VA-file per output row.

    Rows with a null id, vector or component are dropped. Ids are deduplicated by keeping the
    maximum vector. Other columns are ignored. The index is a plain table that can be stored.
    """

    def build_files(batches: Batches) -> Batches:
        for batch in batches:
            n_dims = batch["vector"].value_lengths().to_numpy().max(initial=1)
            rows_per_file = max(1, file_components // n_dims)
            for start in range(0, len(batch), rows_per_file):
                rows = batch.slice(start, rows_per_file)
                file = ApproximationFile.of(
                    rows["vec_id"].to_numpy(), _to_matrix(rows["vector"])
                )
                yield pa.record_batch(
                    {"first_id": file.ids[:1], "file": [file.to_bytes()]}
                )

    return map_batches(
        _clean_vectors(vectors_df, "vec_id"), build_files, "first_id long, file binary"
    )


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Find the top k vectors for each row of `query_id` and `vector`, or all if there are fewer.

    Returns `query_id`, 1-based `rank`, `vec_id` and `score`. A query never matches its own id, and
    ties go to the smaller `vec_id`. Queries are filtered and deduplicated as in `build_index`.
    Shorter vectors are zero-padded, so an empty vector scores 0. The search fails if a score could
    overflow 64 bits. The result is empty if either input is empty.
    """
    index_df = settle(index_df)
    queries_df = settle(_clean_vectors(queries_df, "query_id"))
    n_components = queries_df.agg(F.sum(F.size("vector") + k)).first()[0] or 0
    n_blocks = max(1, math.ceil(n_components / block_components))
    n_shards = max(1, math.ceil(index_df.count() / FILES_PER_SHELF))

    def assign_bucket(n_buckets: int, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _HITS_SCHEMA.empty_table()
        query_ids = block["query_id"].to_numpy()
        queries = _to_matrix(block["vector"].combine_chunks())
        results = [TopKScores(k) for _ in query_ids]
        for serialized in shard["file"]:
            ApproximationFile.from_bytes(serialized.as_py()).search(
                query_ids, queries, results
            )
        columns = [
            np.repeat(query_ids, [len(result.ids) for result in results]),
            np.concatenate([result.ids for result in results]),
            np.concatenate([result.scores for result in results]),
        ]
        return pa.table(columns, schema=_HITS_SCHEMA)

    ship_package(index_df.sparkSession)
    shards_df = index_df.withColumns(
        {
            "shelf": assign_bucket(n_shards, "first_id"),
            "block": explode_buckets(n_blocks),
        }
    )
    blocks_df = queries_df.withColumns(
        {
            "shelf": explode_buckets(n_shards),
            "block": assign_bucket(n_blocks, "query_id"),
        }
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        shards_df.groupBy("shelf", "block")
        .cogroup(blocks_df.groupBy("shelf", "block"))
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


class TopKScores:
    """The running top k exact scores for one query."""

    def __init__(self, k: int) -> None:
        self.k, self.reads = k, 0
        self.ids = self.scores = np.empty(0, np.int64)

    @property
    def bar(self) -> float:
        """The minimum score a vector needs to enter the top k."""
        return float(self.scores[-1]) if len(self.scores) == self.k else -math.inf

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new exact scores into the top k."""
        self.reads += len(ids)
        ids = np.append(self.ids, ids)
        scores = np.append(self.scores, scores)
        top_indices = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[top_indices], scores[top_indices]


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file: component d of vector n lies between `marks[cells[n, d], d]` and the next mark."""

    ids: np.ndarray
    marks: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "ApproximationFile":
        """Build a VA-file with equal-frequency cells in each dimension."""
        quantiles = np.linspace(0, len(ids) - 1, min(CELLS, len(ids)) + 1).astype(int)
        marks = np.sort(vectors, axis=0)[quantiles]
        cells = [
            np.searchsorted(edges, values)
            for edges, values in zip(marks[1:-1].T, vectors.T)
        ]
        return cls(ids, marks, np.array(cells, np.uint8).T, vectors)

    @classmethod
    def from_bytes(cls, data: bytes) -> "ApproximationFile":
        """Deserialize the output of `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the arrays as a NumPy archive."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, results: list[TopKScores]
    ) -> None:
        """Search this file and update each query's top-k result in place."""
        n_dims = self.vectors.shape[1]
        queries = np.pad(
            queries[:, :n_dims], ((0, 0), (0, max(0, n_dims - queries.shape[1])))
        )
        for query_id, query, result, (lower_bounds, upper_bounds) in zip(
            query_ids, queries, results, self._score_bounds(queries)
        ):
            candidates = np.flatnonzero(
                (upper_bounds >= result.bar) & (self.ids != query_id)
            )
            if len(candidates) > result.k:
                kth_lower_bound = np.partition(lower_bounds[candidates], -result.k)[
                    -result.k
                ]
                candidates = candidates[upper_bounds[candidates] >= kth_lower_bound]
            candidates = candidates[np.argsort(-upper_bounds[candidates])]
            batch_size = result.k
            while len(candidates):
                result.offer(
                    self.ids[candidates[:batch_size]],
                    self.vectors[candidates[:batch_size]] @ query,
                )
                candidates = candidates[batch_size:]
                batch_size = 2 * batch_size
                candidates = candidates[upper_bounds[candidates] >= result.bar]

    def _score_bounds(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield lower and upper bounds on every vector's score from its cell."""
        marks = self.marks.astype(float)
        low, high = (
            np.take_along_axis(edges, self.cells, 0)
            for edges in (marks[:-1], marks[1:])
        )
        centres = (low + high).T / 2
        radii = (high - low).T / 2
        n_scans = math.ceil(len(queries) * len(self.ids) / _BOUNDS_PER_SCAN)
        for query_batch in np.array_split(queries.astype(float), n_scans):
            max_abs_scores = np.abs(query_batch) @ np.abs(marks).max(axis=0)
            if (max_abs_scores >= 2.0**63).any():
                raise OverflowError(
                    "Scores may exceed 64 bits; scale the vectors down."
                )
            rounding_error = (
                max_abs_scores[:, None] * (len(centres) + 8) * np.finfo(float).eps
            )
            midpoint = query_batch @ centres
            margin = np.abs(query_batch) @ radii + rounding_error
            yield from zip(midpoint - margin, midpoint + margin)


def _clean_vectors(df: DataFrame, key: str) -> DataFrame:
    has_no_nulls = F.forall("vector", lambda x: x.isNotNull())
    return (
        df.filter(F.col(key).isNotNull() & has_no_nulls)
        .groupBy(F.col(key).cast("long").alias(key))
        .agg(F.max(F.col("vector").cast("array<long>")).alias("vector"))
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
