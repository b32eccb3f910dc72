"""Test SimHash fingerprints, BK-tree search and clustering against brute-force references."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stocktide.llm.bk_tree import build_tree, search_tree
from stocktide.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tests.building import collect_by_key, settings, values
from tests.llm.corpus import (
    FORCE_SKEW_CONF,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def to_signed_int64(value):
    return value - 2**64 * (value >> 63)


def compute_reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def compute_reference_clusters(fingerprints, radius):
    clusters = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(clusters, 2):
        if ((a ^ b) % 2**64).bit_count() <= radius and clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


@pytest.mark.parametrize("radius", [0, 4, 20])
def test_bk_tree_radius_search_matches_brute_force(radius):
    rng = Random(radius)
    centres = rng.choices([0, 2**64 - 1], k=400)
    fingerprints = list(
        {flip_random_bits(rng, centre, rng.randint(0, 8)) for centre in centres}
    )
    indexed = np.array(fingerprints[:250], np.uint64)
    queries = np.array(fingerprints[200:], np.uint64)
    actual = search_tree(indexed, np.array(build_tree(indexed)), queries, radius)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius)
    assert sorted(zip(*actual)) == sorted(zip(*expected))


@pytest.mark.parametrize(("shard_size", "changes"), [(1024, {}), (8, FORCE_SKEW_CONF)])
def test_chained_and_dense_clusters_match_brute_force(spark, shard_size, changes):
    rng, chain = Random(8), [0]
    for _ in range(150):
        chain.append(flip_random_bits(rng, chain[-1], rng.choices([4, 5], [30, 1])[0]))
    centre = rng.getrandbits(64)
    dense_cluster = [
        flip_random_bits(rng, centre, rng.randint(0, 6)) for _ in range(300)
    ]
    fingerprints = {to_signed_int64(value) for value in chain + dense_cluster}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    with settings(spark, changes):
        actual = collect_by_key(
            cluster_fingerprints(fingerprints_df, 4, shard_size), "fingerprint", "root"
        )
    assert actual == {
        value: min(cluster)
        for value, cluster in compute_reference_clusters(fingerprints, 4).items()
    }


def test_near_duplicate_groups_match_brute_force(spark):
    rng = Random(9)
    originals = [generate_text(rng, 400) for _ in range(10)]
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\nwords",
        "É",
        "é",
        generate_text(rng, 20_000),
        *originals,
    ]
    texts += [
        f"{text.upper()} {generate_text(rng, n_words)}"
        for text in originals
        for n_words in (0, 1, 3, 9, 200)
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (3, "same id"),
        (None, texts[-1]),
        (None, "no id"),
    ]
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    clusters = compute_reference_clusters(fingerprints, 4)

    def get_min_doc_id(cluster):
        member_ids = (
            doc_id
            for (doc_id, _), value in zip(rows, fingerprints)
            if value in cluster and doc_id is not None
        )
        return min(member_ids, default=None)

    docs_df = add_conflicting_columns(
        make_documents_df(rows), "fingerprint", "least", "root", "component_id"
    )
    assert Counter(values(find_near_duplicate_groups(docs_df))) == Counter(
        (doc_id, value, get_min_doc_id(clusters[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    )
    assert max(map(len, clusters.values())) > 2


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    hashes_match = compute_simhash(F.lit("Ab  É"), 4) == F.xxhash64(F.lit("ab É"))
    assert spark.range(1).select(hashes_match).first()[0]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(Random(10), 3000)
    rows = [(7, f"{text} more"), (2, text), (2, text), (None, text)]
    rows += [(None, "no id"), (5, None), (4, "")]
    docs_df = add_conflicting_columns(
        make_documents_df(rows), "identity", "row", "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id", "text", "identity", "row") == [
        (None, "no id", "mine", "mine"),
        (2, text, "mine", "mine"),
        (4, "", "mine", "mine"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df([])).collect() == []
