"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-tree search.

Fingerprints are deduplicated before searching. Two within Hamming distance r agree on j of any
r + j bit blocks, so they share a bucket for some combination of j blocks (Manku, Jain and Das
Sarma, 2007). Each bucket is split into shards of bounded size, a BK-tree is built per shard, and
each tree is replicated to the shards of its bucket. Replication uses a join, because the trees
together are as large as the corpus's fingerprints and must not be collected on a single node.
"""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stocktide.llm.bk_tree import BITS, build_tree, search_tree
from stocktide.llm.support.components import (
    find_connected_components,
    find_local_components,
)
from stocktide.llm.support.shuffles import salted_join, settle
from stocktide.llm.support.workers import Batches, apply_arrow_udf, map_batches

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHARD_SIZE = 1024


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each document's `fingerprint` and `component_id`, the minimum `doc_id` in its group.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    The search is exact regardless of `shard_size`.

    Null texts and texts without words have fingerprint 0 and are matched normally; long texts are
    not truncated. Every row is returned and grouped by its own text, even if its id is duplicated
    or null; a group with only null ids has a null `component_id`. Other columns are ignored, and
    empty input gives empty output.
    """
    fingerprints = docs.select(
        "doc_id", compute_simhash(F.col("text"), shingle_words).alias("fingerprint")
    )
    grouped = _with_component_min(
        fingerprints, F.col("doc_id"), max_distance, shard_size
    )
    return grouped.select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the minimum id in each group (see `find_near_duplicate_groups`).

    Null ids sort last, and a row hash breaks ties between rows with the same id. Identical rows
    are deduplicated.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("has_no_id"),
        "doc_id",
        F.xxhash64(F.to_json(F.struct("*"))).alias("row_hash"),
    ).alias("identity")
    fingerprints = docs.select(
        row_key, compute_simhash(F.col("text"), shingle_words).alias("fingerprint")
    )
    grouped = _with_component_min(
        fingerprints, F.col("identity"), max_distance, SHARD_SIZE
    )
    canonical_keys = settle(grouped.select(F.col("least").alias("identity")).distinct())
    return (
        docs.select(row_key, F.struct("*").alias("row"))
        .dropDuplicates(["identity"])
        .join(canonical_keys, "identity", "left_semi")
        .select("row.*")
    )


def compute_simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """

    def hash_text(content: bytes) -> int:
        words = content.lower().split()
        shingles = map(
            b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view("<i8").item()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_text(content.as_py() or b"") for content in texts], pa.int64()
        )

    return apply_arrow_udf(hash_batch, "long", text.cast("binary"))


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Label distinct `fingerprint` values with `root`, the minimum of their connected component."""
    masks = _build_bucket_masks(fingerprints.count(), max_distance, shard_size)
    trees = settle(_build_shard_trees(fingerprints, masks, shard_size))
    roots = find_connected_components(
        _find_match_edges(trees, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined = fingerprints.join(roots, "fingerprint", "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _with_component_min(
    fingerprints: DataFrame, sort_key: Column, max_distance: int, shard_size: int
) -> DataFrame:
    """Add a `least` column with the minimum `sort_key` in each row's near-duplicate group."""
    fingerprints = settle(fingerprints)
    distinct_fingerprints = settle(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    clustered = settle(
        cluster_fingerprints(distinct_fingerprints, max_distance, shard_size)
    )
    components = settle(
        clustered.groupBy("root").agg(
            F.min("first").alias("least"), F.count("*").alias("members")
        )
    )
    labelled = salted_join(
        clustered, components, "root", "members", F.col("fingerprint")
    )
    min_by_fingerprint = settle(labelled.select("fingerprint", "copies", "least"))
    return salted_join(
        fingerprints, min_by_fingerprint, "fingerprint", "copies", sort_key
    )


def _build_bucket_masks(
    n_fingerprints: int, max_distance: int, shard_size: int
) -> list[int]:
    """Build bit masks such that fingerprints within `max_distance` agree under at least one.

    Larger inputs get more and wider masks, so that a typical bucket is smaller than one shard.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"The distance must lie between 0 and {BITS // 2 - 1} bits.")
    target_bits = min(math.log2(max(1, 4 * n_fingerprints / shard_size)), BITS / 2)
    blocks_per_mask = max(
        1, math.ceil(max_distance * target_bits / (BITS - target_bits))
    )
    n_blocks = max_distance + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(offset, BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, blocks_per_mask)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shard_trees(
    fingerprints: DataFrame, masks: list[int], shard_size: int
) -> DataFrame:
    """Build a BK-tree (`values`, `parents`) per `bucket` and `shard`; skip singleton buckets."""
    fingerprint = F.col("fingerprint")
    buckets = F.transform(
        F.lit(masks), lambda mask: F.xxhash64(mask, fingerprint.bitwiseAND(mask))
    )
    bucketed = fingerprints.select(fingerprint, F.explode(buckets).alias("bucket"))
    bucket_sizes = settle(
        bucketed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )

    def build_parent_arrays(shards: pa.Array) -> pa.Array:
        return pa.array(
            [build_tree(_to_uint64(shard)) for shard in shards], pa.list_(pa.int32())
        )

    return (
        salted_join(bucketed, bucket_sizes, "bucket", "size", fingerprint)
        .withColumn("shards", F.ceil(F.col("size") / shard_size))
        .groupBy(
            "bucket", "shards", F.pmod(F.xxhash64(fingerprint), "shards").alias("shard")
        )
        .agg(F.sort_array(F.collect_list(fingerprint)).alias("values"))
        .withColumn(
            "parents",
            apply_arrow_udf(build_parent_arrays, "array<int>", F.col("values")),
        )
    )


def _find_match_edges(trees: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that preserve match connectivity, at most one per fingerprint per shard pair."""

    def generate_edges(batches: Batches) -> Batches:
        for batch in batches:
            edges = []
            for values, parents, probes in zip(*batch.columns):
                values = _to_uint64(values)
                probes = _to_uint64(probes)
                probe_idx, node_idx = search_tree(
                    values, parents.values.to_numpy(), probes, max_distance
                )
                if (probes[probe_idx] != values[node_idx]).any():
                    combined = np.append(values, probes).view(np.int64)
                    nodes, inverse = np.unique(combined, return_inverse=True)
                    roots = find_local_components(
                        len(nodes), inverse[node_idx], inverse[len(values) + probe_idx]
                    )
                    edges.append(
                        np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
                    )
            if edges:
                yield pa.record_batch(list(np.hstack(edges)), ["node", "root"])

    target_shards = F.explode(F.sequence("shard", F.col("shards") - 1))
    replicated_trees = trees.select(
        "bucket", "values", "parents", target_shards.alias("shard")
    )
    probes = trees.select("bucket", "shard", F.col("values").alias("probes"))
    shard_pairs = replicated_trees.join(probes, ["bucket", "shard"]).select(
        "values", "parents", "probes"
    )
    return map_batches(
        shard_pairs.hint("rebalance"), generate_edges, "node long, root long"
    )


def _to_uint64(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy().view(np.uint64)
