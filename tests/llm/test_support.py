"""Tests for shared utilities: chunked encoding, sampling, salted joins and connected components."""

import weakref
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stocktide.llm.support import encoding, token_runs, workers
from stocktide.llm.support.components import (
    find_connected_components,
    find_local_components,
)
from stocktide.llm.support.sampling import bounded_sample
from stocktide.llm.support.shuffles import salted_join
from stocktide.llm.toxicity import ToxicityModel
from stocktide.scaling.windows import GROUP_ROWS_SETTING
from tests.building import collect_by_key, settings, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_pretokenizer_texts,
    encode_with_reference_tokenizer,
    generate_text,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_reference_tokenizer_with_small_cache(
    name, monkeypatch
):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_CHUNKS", 1000)
    rng = Random(21)
    vocabulary = encoding.Vocabulary(
        Path(encoding.resolve_tokenizer_path(name)).read_text("utf-8")
    )
    for texts in (
        EDGE_CASE_TEXTS,
        [None],
        [generate_text(rng, 9000)],
        generate_pretokenizer_texts(rng, 5000),
        EDGE_CASE_TEXTS,
    ):
        actual = vocabulary.encode(pa.array(["cut off", *texts])[1:]).to_pylist()
        assert actual == [
            encoding.pack_ids(ids)
            for ids in encode_with_reference_tokenizer(name, texts)
        ]


def test_worker_caches_vocabulary_until_another_model_is_loaded():
    tokenizer_json = Path(
        encoding.resolve_tokenizer_path("byte_bpe_50k.json")
    ).read_text("utf-8")
    vocabulary_ref = weakref.ref(encoding.load_vocabulary(tokenizer_json))
    assert encoding.load_vocabulary(tokenizer_json) is vocabulary_ref()
    assert list(ToxicityModel(("term",)).matches(b"a term", set())) == ["term"]
    assert vocabulary_ref() is None


def test_slices_cover_every_row_once(monkeypatch):
    monkeypatch.setattr(workers, "SLICE_BYTES", 10)
    texts = ["x" * 25, None, "abc", "", "x" * 9, "y"]
    batches = [texts[row_slice] for row_slice in workers.iter_slices(pa.array(texts))]
    assert sum(batches, []) == texts and len(batches) > 1 and all(batches)


@pytest.mark.parametrize(
    ("max_shards", "expected"), [(1000, range(30, 50)), (4, range(2, 6))]
)
def test_partition_by_size_sorts_by_doc_id_and_limits_shard_count(
    spark, monkeypatch, max_shards, expected
):
    monkeypatch.setattr(token_runs, "MAX_SHARDS", max_shards)
    docs_df = make_documents_df((n, "x" * 36) for n in reversed(range(4000)))
    partitioned_df = token_runs.partition_by_size(docs_df, 10_000)
    rows = partitioned_df.select("doc_id", F.spark_partition_id()).collect()
    assert [doc_id for doc_id, _ in rows] == list(range(4000))
    assert len({partition_id for _, partition_id in rows}) in expected


def test_bounded_sample_caps_large_groups_and_preserves_small_groups(spark):
    df = spark.range(50_000).select("id", (F.col("id") < 7).alias("is_rare"))
    sample_df = bounded_sample(df, 100, per=F.col("is_rare"))
    assert collect_by_key(sample_df.groupBy("is_rare").count(), "is_rare", "count") == {
        True: 7,
        False: 100,
    }


def test_salted_join_distributes_skewed_key_without_aqe(spark):
    join_key = F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(-1)
    df = spark.range(9000).withColumn("key", join_key)
    shuffle_join_conf = {
        GROUP_ROWS_SETTING: "50",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = salted_join(
            df, df.groupBy("key").count(), "key", "count", F.col("id")
        )
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 2000


def test_component_root_is_min_node_for_chain_and_star_graphs(spark):
    nodes = Random(22).sample(range(600), 600)
    components = [nodes[:200], nodes[200:202], nodes[202:]]
    edges = [edge for chain in components[:2] for edge in zip(chain, chain[1:])]
    edges += [
        (max(components[2]), node)
        for node in components[2]
        if node != max(components[2])
    ]
    expected = {node: min(component) for component in components for node in component}
    assert dict(enumerate(find_local_components(600, *np.array(edges).T))) == expected

    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges * 2], "node long, root long"
    )
    actual = collect_by_key(find_connected_components(edges_df), "node", "root")
    assert actual == {node: root for node, root in expected.items() if node != root}
