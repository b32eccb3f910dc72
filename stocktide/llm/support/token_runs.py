"""Tokenizing a corpus in `doc_id` order, in runs of documents that fit one task's memory."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.support.encoding import (
    TOKEN_ID,
    Vocabulary,
    load_vocabulary,
    pack_ids,
)
from stocktide.llm.support.shuffles import settle
from stocktide.llm.support.workers import (
    Batches,
    apply_arrow_udf,
    map_batches,
    iter_slices,
)

SHARD_BYTES = 32 * 1024 * 1024
MAX_SHARDS = 250_000
RUN_TOKENS = 4 * 1024 * 1024

_SAMPLES_PER_SHARD = 16
_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class TokenRun:
    """Consecutive documents of one shard; document n has `ids[offsets[n] : offsets[n + 1]]`."""

    shard: int
    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def map_token_runs(
    docs: DataFrame,
    function: Callable[[Iterator[TokenRun], Vocabulary], Batches],
    schema: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int,
) -> DataFrame:
    """Apply a function to the runs of each shard. Every document's ids end with `end_id`.

    The tokenizer file is read here and broadcast, so the executors need no copy of it.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def process(batches: Batches) -> Batches:
        vocabulary = load_vocabulary(definition.value)
        return function(
            _iter_token_runs(batches, vocabulary, pack_ids([end_id])), vocabulary
        )

    return map_batches(
        partition_by_size(docs.select("doc_id", "text"), shard_bytes), process, schema
    )


def partition_by_size(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """The rows sorted by `doc_id` (null first) and text, in partitions of about `shard_bytes`.

    Range partitioning would balance rows instead of bytes, and draw other bounds in every run.
    Here a document's hash and size decide whether it is drawn, so equal input gives equal shards.
    Only the drawn ids are collected, `_DRAWS_PER_SHARD` for each shard. Their number is bounded,
    because beyond `MAX_SHARDS` the shards grow instead, and then simply hold more runs.
    """
    doc_id = F.col("doc_id").cast("long")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_ROW
    is_drawn = (
        F.pmod(F.xxhash64(doc_id), F.lit(max(1, shard_bytes // _SAMPLES_PER_SHARD)))
        < size
    )
    drawn = settle(docs.filter(doc_id.isNotNull() & is_drawn).select(doc_id).distinct())
    thinning = 1 + drawn.count() // (MAX_SHARDS * _SAMPLES_PER_SHARD)
    kept = drawn.filter(F.hash(doc_id) % thinning == 0).toArrow()
    bounds = np.sort(kept.column(0).to_numpy())[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]

    def shard_of(ids: pa.Array) -> pa.Array:
        filled = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(np.searchsorted(bounds, filled, side="right"), pa.int32())

    return (
        docs.withColumn("shard", apply_arrow_udf(shard_of, "int", doc_id))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("doc_id", "text")
        .drop("shard")
    )


def _iter_token_runs(
    batches: Batches, vocabulary: Vocabulary, end: bytes
) -> Iterator[TokenRun]:
    documents = (
        (doc_id.as_py(), ids.as_py())
        for batch in batches
        for rows in iter_slices(batch["text"])
        for doc_id, ids in zip(
            batch["doc_id"][rows], vocabulary.encode(batch["text"][rows])
        )
    )
    while True:
        doc_ids, packed, offsets = [], bytearray(), [0]
        for doc_id, ids in documents:
            doc_ids.append(doc_id)
            packed += ids + end
            offsets.append(len(packed) // TOKEN_ID.itemsize)
            if offsets[-1] >= RUN_TOKENS:
                break
        if not doc_ids:
            return
        shard, ids = TaskContext.get().partitionId(), np.frombuffer(packed, TOKEN_ID)
        yield TokenRun(shard, pa.array(doc_ids, pa.int64()), ids, np.array(offsets))
