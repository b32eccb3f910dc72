"""Test end to end that the packed tokens reflect every pipeline stage.

The toxic text and email addresses are synthetic.
"""

from collections import defaultdict
from random import Random

import corpus_pipeline
from stocktide.llm.support.encoding import pack_ids
from stocktide.llm.support.shuffles import settle
from tests.building import append_input_file, values
from tests.llm.corpus import (
    DOCUMENTS,
    LABELS,
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    encode_with_reference_tokenizer,
    generate_text,
    add_conflicting_columns,
)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(23)
    clean_docs = {doc_id: generate_text(rng, 80) for doc_id in range(100)} | {
        100: generate_text(rng, 5000),
        101: None,
    }
    toxic_docs = {
        doc_id: f"{generate_text(rng, 30)} nitwit dunce" for doc_id in range(200, 230)
    }
    unique_text = generate_text(rng, 200)
    dirty_docs = {
        300: f"{clean_docs[100]} more",
        301: f"{unique_text} {clean_docs[7]}",
        302: "Mail kim@example.org now",
    }
    append_input_file(
        tmp_path,
        DOCUMENTS,
        make_document_rows((clean_docs | toxic_docs | dirty_docs).items()),
    )
    append_input_file(
        tmp_path,
        LABELS,
        [
            {"doc_id": doc_id, "toxic": int(doc_id in toxic_docs)}
            for doc_id in range(225)
        ],
    )

    packed_by_doc = defaultdict(bytes)
    segments_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    for doc_id, _, ids in values(segments_df, "doc_id", "start", "ids"):
        packed_by_doc[doc_id] += ids
    expected = clean_docs | {301: unique_text, 302: "Mail [EMAIL] now"}
    encoded = encode_with_reference_tokenizer("byte_bpe_50k.json", expected.values())
    assert packed_by_doc == {
        doc_id: pack_ids([*ids, 1]) for doc_id, ids in zip(expected, encoded)
    }


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tiny_data):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "same id"),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(rows), "score", "fingerprint", "identity", "spans", "ids"
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.PIPELINE_STAGES
    for _, stage in cleaning_stages:
        input_df = docs_df
        docs_df = settle(stage(spark, docs_df, tiny_data))
        assert docs_df.dtypes == input_df.dtypes and set(
            values(docs_df, "identity")
        ) == {"mine"}
    assert values(docs_df, "doc_id") == [None, 0, 3, 3, 4, 5, 6, 7, 8]
    first_segments_df = packing_stage(spark, docs_df, tiny_data).filter("start = 0")
    assert values(first_segments_df, "doc_id") == values(docs_df, "doc_id")


def test_empty_input_returns_no_sequences(spark, tmp_path):
    for table in (DOCUMENTS, LABELS):
        append_input_file(tmp_path, table, [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
