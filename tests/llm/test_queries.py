"""Test corpus queries on sample data against SQL, reference tokenizers and held-out labels."""

from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from stocktide.llm import definitions, queries
from stocktide.llm.support.encoding import pack_ids
from tests.building import collect_by_key, append_input_file, values
from tests.comparing import assert_same_rows, connect
from tests.llm.corpus import DOCUMENTS, LABELS, encode_with_reference_tokenizer
from tests.llm.test_host_quality import COUNTS, counts_of
from tests.llm.test_pii import find_rule_based_spans
from tests.llm.test_simhash import compute_reference_clusters, compute_reference_simhash


@pytest.fixture(scope="module")
def texts(spark, small_data):
    return collect_by_key(queries.read_table(spark, small_data), "doc_id", "text")


@pytest.fixture(scope="module")
def byte_ids(texts):
    return dict(
        zip(texts, encode_with_reference_tokenizer("byte_bpe_50k.json", texts.values()))
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_embeddings, definitions.NEAREST_EMBEDDINGS_SQL),
        (queries.removed_passages, definitions.REMOVED_PASSAGES_SQL),
    ],
    ids=["nearest_embeddings", "removed_passages"],
)
def test_query_matches_reference_sql(spark, small_data, query, sql):
    assert_same_rows(
        query(spark, small_data), connect(small_data).sql(sql).to_arrow_table()
    )


def test_packed_segment_checksums_match_token_ids(spark, small_data, byte_ids):
    segments = queries.packed_sequences(spark, small_data).collect()
    for segment in segments:
        ids = [*byte_ids[segment.doc_id], 1][
            segment.start : segment.start + segment.length
        ]
        assert (
            segment.ids_crc32 == crc32(pack_ids(ids))
            and segment.offset + segment.length <= 2048
        )
    assert sum(segment.length for segment in segments) == sum(
        len(ids) + 1 for ids in byte_ids.values()
    )


def test_bpe_round_trip_digests_match_reference(spark, small_data, texts, byte_ids):
    assert values(queries.bpe_round_trip(spark, small_data)) == [
        (
            doc_id,
            len(ids),
            sha256(pack_ids(ids)).hexdigest(),
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in byte_ids.items()
    ]


def test_stored_tokens_match_reference(spark, small_data, texts):
    encoded = [
        [*ids, 2]
        for ids in encode_with_reference_tokenizer("word_bpe_49k.json", texts.values())
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    checksums = map(crc32, map(pack_ids, encoded))
    expected = list(zip(texts, offsets, map(len, encoded), checksums))
    assert values(queries.stored_tokens(spark, small_data)) == expected


def test_drops_only_failing_documents_from_high_quality_sources(
    spark, small_data, texts
):
    actual = collect_by_key(
        queries.document_quality(spark, small_data), "doc_id", *COUNTS, "kept"
    )
    expected = {doc_id: counts_of(text) for doc_id, text in texts.items()}
    assert actual == {
        doc_id: (*counts, not counts[-1]) for doc_id, counts in expected.items()
    }


def test_near_duplicates_match_reference(spark, small_data, texts):
    fingerprints = {
        doc_id: compute_reference_simhash(text) for doc_id, text in texts.items()
    }
    first_id_by_fingerprint = {
        fingerprint: doc_id for doc_id, fingerprint in reversed(fingerprints.items())
    }
    clusters = compute_reference_clusters(first_id_by_fingerprint, 4)
    assert values(queries.near_duplicates(spark, small_data)) == [
        (
            doc_id,
            f"{fingerprint % 2**64:016x}",
            min(map(first_id_by_fingerprint.get, clusters[fingerprint])),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_pii_spans_match_reference(spark, small_data, texts):
    for row in queries.document_pii(spark, small_data).collect():
        spans = find_rule_based_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kinds = [kind for kind, *_ in spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_identifies_language_of_held_out_documents(spark, small_data):
    true_languages = collect_by_key(
        queries.read_table(spark, small_data), "doc_id", "lang"
    )
    predictions = queries.document_languages(spark, small_data).collect()
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_correct = [
        row.lang_pred == true_languages[row.doc_id]
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_predicts_held_out_toxicity_without_label_leakage(spark, small_data, tmp_path):
    labels = collect_by_key(
        queries.read_table(spark, small_data, "labels"), "doc_id", "toxic"
    )
    held_out = {
        doc_id: toxic
        for doc_id, toxic in labels.items()
        if crc32(b"%d" % doc_id) % 4 == 2
    }
    scores_df = queries.toxicity_scores(spark, small_data)
    predictions = collect_by_key(scores_df.filter("held_out"), "doc_id", "predicted")
    assert not any(
        predictions[doc_id] for doc_id, toxic in held_out.items() if not toxic
    )
    assert sum(predictions[doc_id] for doc_id in held_out) > sum(held_out.values()) / 2

    append_input_file(
        tmp_path,
        DOCUMENTS,
        pq.read_table(f"{small_data}/documents.parquet").to_pylist(),
    )
    corrupted_labels = labels | dict.fromkeys(held_out, 1)
    append_input_file(
        tmp_path,
        LABELS,
        [
            {"doc_id": doc_id, "toxic": toxic}
            for doc_id, toxic in corrupted_labels.items()
        ],
    )
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scores_df)
