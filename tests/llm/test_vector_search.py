"""Tests that vector search matches brute-force results while reading few exact vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktide.llm.vector_search import (
    ApproximationFile,
    TopKScores,
    build_index,
    to_fixed_point,
    search,
)
from stocktide.sources.tables import Table
from tests.building import make_df, values
from tests.llm.corpus import add_conflicting_columns

VECTORS = Table("vectors", "vec_id long, vector array<long>")


def vectors(rows):
    df = make_df(
        VECTORS, [{"vec_id": vec_id, "vector": vector} for vec_id, vector in rows]
    )
    return add_conflicting_columns(df, "score", "rank", "block", "shelf", "file")


def run_vector_search(rows, query_rows, k, file_components=2**18, **options):
    index = build_index(vectors(rows), file_components)
    queries_df = vectors(query_rows).withColumnRenamed("vec_id", "query_id")
    return values(search(index, queries_df, k, **options))


def search_brute_force(rows, query_rows, k):
    expected = []
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], start=1)
        expected += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return expected


@pytest.mark.parametrize("spread", [2, 1000, 10**9])
def test_search_matches_brute_force_across_files_and_blocks(spark, spread):
    matrix = np.random.default_rng(spread).integers(-spread, spread, (1500, 6))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist(), start=-20))
    actual = run_vector_search(
        rows, rows[::50], 7, file_components=400, block_components=150
    )
    assert actual == search_brute_force(rows, rows[::50], 7)


def test_skips_invalid_vectors_and_zero_pads_short_vectors(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [0, 1, 9]), (5, [-1, -1])]
    invalid_rows = [(6, None), (7, [1, None]), (None, [9, 9]), (1, [1, 2]), (2, [-3])]
    assert run_vector_search(
        valid_rows + invalid_rows, valid_rows + invalid_rows, 10
    ) == search_brute_force(valid_rows, valid_rows, 10)


def test_returns_no_rows_without_queries_or_candidates(spark):
    rows = [(1, [1])]
    assert (
        run_vector_search([], rows, 3)
        == run_vector_search(rows, [], 3)
        == run_vector_search(rows, rows, 3)
        == []
    )


def test_score_bounds_prune_most_exact_reads():
    matrix = np.random.default_rng(0).normal(0, 128, (4000, 64)).astype(np.int64)
    result = TopKScores(10)
    ApproximationFile.of(np.arange(4000), matrix).search(
        np.array([-1]), matrix[:1], [result]
    )
    assert result.ids.tolist() == np.argsort(-(matrix @ matrix[0]))[:10].tolist()
    assert result.reads < 100


def test_score_exceeding_int64_raises_overflow_error():
    large_vectors = np.full((2, 4), 2**31)
    with pytest.raises(OverflowError):
        ApproximationFile.of(np.arange(2), large_vectors).search(
            np.array([0]), large_vectors[:1], [TopKScores(1)]
        )


def test_fixed_point_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings = [[0.5, -0.0001], [1.0, math.nan], [-math.inf], [None], None]
    df = spark.createDataFrame([(x,) for x in embeddings], "embedding array<float>")
    actual = [
        row[0] for row in df.select(to_fixed_point(F.col("embedding"), 1024)).collect()
    ]
    assert actual == [[512, -1], None, None, None, None]
