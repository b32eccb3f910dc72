"""Tests that token files store all token IDs in order and support zero-copy random access."""

from itertools import accumulate, chain
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from stocktide.llm.support.encoding import pack_ids, resolve_tokenizer_path
from stocktide.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    encode_with_reference_tokenizer,
    generate_text,
    add_conflicting_columns,
)

TOKENIZER = "word_bpe_49k.json"


def write(docs_df, output_dir, end_id=2, **options):
    return write_token_files(
        docs_df, str(output_dir), resolve_tokenizer_path(TOKENIZER), end_id, **options
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    rng = Random(3)
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, 70) for _ in range(100)),
    ]
    rows = [*EDGE_CASE_ID_ROWS, *enumerate(texts)]
    docs_df = add_conflicting_columns(
        make_documents_df(rng.sample(rows, len(rows))), "file", "position", "n_tokens"
    )
    manifest = sorted(
        write(docs_df, output_dir, sequence_length=16, shard_bytes=16_000).collect()
    )
    token_ids = [
        [*ids, 2]
        for ids in encode_with_reference_tokenizer(
            TOKENIZER, (text for _, text in rows)
        )
    ]
    return output_dir, manifest, [doc_id for doc_id, _ in rows], token_ids


def test_round_trip_preserves_document_order_and_token_ids(spark, written):
    output_dir, manifest, doc_ids, token_ids = written
    offsets = accumulate(map(len, token_ids), initial=0)
    actual = values(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "n_tokens", "ids"
    )
    assert actual == list(
        zip(offsets, doc_ids, map(len, token_ids), map(pack_ids, token_ids))
    )
    assert len(manifest) > 1


def test_pyarrow_reads_token_files_as_fixed_size_lists(written):
    output_dir, manifest, *_ = written
    table = pa.ipc.open_stream(output_dir / "tokens" / manifest[0].file).read_all()
    assert table.schema.types == [pa.list_(pa.uint16(), 16), pa.list_(pa.bool_(), 16)]
    assert table["input_ids"].num_chunks > 1 and len(table) == manifest[0].n_sequences


def test_sequences_are_zero_copy_views(written):
    output_dir, manifest, _, token_ids = written
    allocated_before, sequences = pa.total_allocated_bytes(), []
    for entry in manifest:
        assert entry.first_sequence == len(sequences)
        token_file = TokenFile(str(output_dir / "tokens" / entry.file))
        sequences += [token_file[index] for index in range(len(token_file))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert not any(tokens.flags.owndata for tokens, _ in sequences)
    unmasked = [tokens[mask.to_pylist()] for tokens, mask in sequences]
    assert np.concatenate(unmasked).tolist() == list(chain(*token_ids))


def test_large_token_id_widens_dtype_and_orphan_file_is_ignored(spark, tmp_path):
    write(make_documents_df([(1, None)]), tmp_path, end_id=70_000)
    # Simulate a truncated file left behind by a failed task.
    (tmp_path / "tokens" / "00000000-000000-lost.arrows").write_bytes(b"\xff\xff")
    assert values(read_token_files(spark, str(tmp_path))) == [
        (1, 0, 1, pack_ids([70_000]))
    ]


def test_empty_input_writes_dataset_that_cannot_be_overwritten(spark, tmp_path):
    assert write(make_documents_df([]), tmp_path).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write(make_documents_df([(1, "more")]), tmp_path)
