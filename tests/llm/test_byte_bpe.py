"""Test that byte-level BPE matches tiktoken's token IDs and decodes to the original bytes."""

import base64
from pathlib import Path
from random import Random

import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stocktide.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    parse_ranks,
    build_sentencepiece_model,
)
from stocktide.llm.support.encoding import (
    unpack_token_ids,
    pack_ids,
    resolve_tokenizer_path,
)
from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_pretokenizer_texts,
    generate_text,
    add_conflicting_columns,
)

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def serialize_token_ranks(tokens):
    return b"".join(
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )


def load_tiktoken_encoding(path, pattern=SPLIT_PATTERN):
    ranks = {
        token: rank for rank, token in enumerate(parse_ranks(Path(path).read_bytes()))
    }
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        ("byte_bpe_50k.tiktoken", SPLIT_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", SPLIT_PATTERN),
        ("byte_bpe_50k.tiktoken", r"\S+\s*|\s+"),
    ],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name, pattern):
    rng = Random(4)
    path = resolve_tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        *generate_pretokenizer_texts(rng, 2000),
    ]
    rows = [(None, "twice"), (None, "twice"), *enumerate(texts)]
    reference_encoding = load_tiktoken_encoding(path, pattern)

    round_trip_col = ByteBpe(spark, path, pattern).round_trip(F.col("text"))
    result_df = add_conflicting_columns(
        make_documents_df(rows), "ids", "decoded"
    ).withColumn("trip", round_trip_col)
    assert values(result_df, "doc_id", "trip.ids", "trip.decoded") == [
        (
            doc_id,
            pack_ids(reference_encoding.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in rows
    ]


def test_pretokenization_matches_tiktoken_for_all_unicode_scripts(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    # An apostrophe is grouped with a preceding symbol, but not with a letter or digit.
    probes = [
        f"{chr(codepoint)}'s"
        for codepoint in range(0x40000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [
        "".join(probes[start : start + 512]) for start in range(0, len(probes), 512)
    ]
    ids_col = ByteBpe(spark, path).encode(F.col("text"))
    result_df = make_documents_df(enumerate(texts)).withColumn("ids", ids_col)
    expected = map(pack_ids, map(load_tiktoken_encoding(path).encode_ordinary, texts))
    assert values(result_df, "doc_id", "ids") == list(enumerate(expected))


def test_ties_merge_leftmost_and_exact_vocabulary_match_bypasses_merges(
    spark, tmp_path
):
    (tmp_path / "ranks").write_bytes(
        serialize_token_ranks([*SINGLE_BYTES, b"aa", b"xyz"])
    )
    bpe = ByteBpe(spark, str(tmp_path / "ranks"))
    ids_col = bpe.encode(F.col("text"))
    result_df = make_documents_df(enumerate(["aaa", "xyz", "xyzx"])).select(
        unpack_token_ids(ids_col), bpe.decode(ids_col)
    )
    assert list(map(tuple, result_df.collect())) == [
        ([256, 97], b"aaa"),
        ([257], b"xyz"),
        (list(b"xyzx"), b"xyzx"),
    ]


def test_handles_null_and_empty_input_and_rejects_unknown_token_id(spark):
    bpe = ByteBpe(spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    single_row_df = spark.range(1)
    assert (
        single_row_df.select(bpe.decode(F.lit(None).cast("binary"))).first()[0] == b""
    )
    with pytest.raises(PythonException, match="out of bounds"):
        single_row_df.select(bpe.decode(F.lit(pack_ids([60_000])))).collect()
    assert make_documents_df([]).select(bpe.encode(F.col("text"))).collect() == []


def test_sentencepiece_scores_equal_negative_ranks():
    model = SentencePieceProcessor(
        model_proto=build_sentencepiece_model([*SINGLE_BYTES, b"ab"])
    )
    assert [model.get_score(rank) for rank in range(257)] == [
        -rank for rank in range(257)
    ]


@pytest.mark.parametrize(
    "content", [serialize_token_ranks(SINGLE_BYTES[1:]), b"YQ== 3"]
)
def test_rejects_incomplete_vocabulary(content):
    with pytest.raises(ValueError):
        parse_ranks(content)
