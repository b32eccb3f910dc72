"""Test that sequence packing preserves all tokens in order and finds minimum-cost splits."""

import math
from itertools import accumulate, groupby, pairwise
from random import Random

import numpy as np
import pytest

from stocktide.llm.packing import (
    find_optimal_splits,
    pack_documents,
    build_padded_sequences,
)
from stocktide.llm.support.encoding import TOKEN_ID, resolve_tokenizer_path
from tests.building import values
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    encode_with_reference_tokenizer,
    generate_text,
    add_conflicting_columns,
)

TOKENIZER, END = "byte_bpe_50k.json", 50256


def pack(docs_df, seq_len=64, **options):
    return pack_documents(
        docs_df, resolve_tokenizer_path(TOKENIZER), END, seq_len, **options
    )


@pytest.mark.parametrize("seed", range(20))
def test_optimal_split_cost_matches_naive_dynamic_programming(seed):
    rng = Random(seed)
    seq_len = rng.randint(1, 30)
    positions = list(
        accumulate((rng.randint(1, seq_len) for _ in range(60)), initial=0)
    )
    penalties = {position: rng.choice([0, 3, 40]) for position in positions}
    min_costs = {0: 0}
    for end in positions[1:]:
        costs = (
            cost + seq_len - (end - start)
            for start, cost in min_costs.items()
            if end - start <= seq_len
        )
        min_costs[end] = min(costs) + penalties[end]

    splits = find_optimal_splits(positions, list(penalties.values()), seq_len)
    assert (splits[0], splits[-1]) == (0, positions[-1]) and max(
        np.diff(splits)
    ) <= seq_len
    assert (
        sum(seq_len - (b - a) + penalties[b] for a, b in pairwise(splits))
        == min_costs[positions[-1]]
    )


def test_segments_reconstruct_corpus_in_order_across_shards(spark):
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 30_000)]
    texts += [generate_text(rng, rng.randint(1, 90)) for _ in range(150)]
    rows = [*EDGE_CASE_ID_ROWS, *enumerate(texts)]
    docs_df = add_conflicting_columns(
        make_documents_df(rng.sample(rows, len(rows))),
        "shard",
        "ids",
        "start",
        "offset",
    )
    segments = pack(docs_df, shard_bytes=20_000).collect()
    segments.sort(key=lambda segment: (segment.sequence_id, segment.offset))

    reconstructed = []
    for segment in segments:
        if segment.start == 0:
            reconstructed.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.start, 4 * segment.length) == (
            len(reconstructed[-1][2]),
            len(segment.ids),
        )
        reconstructed[-1][2].extend(np.frombuffer(segment.ids, TOKEN_ID).tolist())
    expected = zip(
        rows, encode_with_reference_tokenizer(TOKENIZER, (text for _, text in rows))
    )
    assert reconstructed == [
        (doc_id, len(ids) + 1, [*ids, END]) for (doc_id, _), ids in expected
    ]

    sequences = [
        list(group)
        for _, group in groupby(segments, lambda segment: segment.sequence_id)
    ]
    for sequence in sequences:
        *offsets, total = accumulate(
            (segment.length for segment in sequence), initial=0
        )
        assert [segment.offset for segment in sequence] == offsets and total <= 64
    assert len({segment.sequence_id >> 32 for segment in segments}) > 1


def test_splits_prefer_document_then_sentence_boundaries(spark):
    sentence = "one two three four 4.5 six."
    rows = [(1, sentence), (2, sentence), (3, " ".join([sentence] * 3))]
    assert values(
        pack(make_documents_df(rows), 16), "doc_id", "start", "length", "offset"
    ) == [
        (1, 0, 10, 0),
        (2, 0, 10, 0),
        (3, 0, 9, 0),
        (3, 9, 9, 0),
        (3, 18, 10, 0),
    ]


def test_padding_overhead_is_low_even_without_sentence_boundaries(spark):
    rng = Random(2)
    texts = [generate_text(rng, rng.randint(20, 900)) for _ in range(150)] + [
        "no stop " * 20_000
    ]
    segments_pdf = (
        pack(make_documents_df(enumerate(texts)), 2048).drop("ids").toPandas()
    )
    assert segments_pdf.sequence_id.nunique() <= math.ceil(
        1.02 * segments_pdf.length.sum() / 2048
    )


def test_result_is_independent_of_partitioning(spark):
    docs_df = make_documents_df(
        (doc_id, generate_text(Random(doc_id), 60)) for doc_id in range(120)
    )
    assert_same_rows(
        pack(docs_df, shard_bytes=16_000),
        pack(docs_df.repartition(5), shard_bytes=16_000),
    )


def test_pads_sequences_to_full_length(spark):
    sequences_df = build_padded_sequences(
        pack(make_documents_df([(1, "a"), (2, None)]), 5), 7, 5
    )
    assert values(sequences_df) == [(0, [64, END, END, 7, 7], [2, 1])]


def test_empty_input_returns_no_segments(spark):
    assert pack(make_documents_df([])).collect() == []
