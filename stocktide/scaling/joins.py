"""Join helpers for inputs of unknown size and potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.stocktide.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024

_BYTES_PER_ROW = 32
_ASKERS_PER_TASK = 1000
# Hash tables cannot spill, so use a sort-merge join above this many requests per shuffle partition.
_MAX_HASH_JOIN_REQUESTS = 500_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Check if the estimated size of `rows` is within the broadcast limit. Triggers a Spark job."""
    row_bytes = F.octet_length(F.concat_ws(",", *rows.columns)) + _BYTES_PER_ROW
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= _broadcast_limit(rows)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` is within the broadcast limit, else a rebalance hint.

    Rebalancing adds a separate shuffle, so a skewed key on the other side of the join can be split.
    """
    return F.broadcast(rows) if fits_broadcast(rows) else rows.hint("rebalance")


def prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows with no match in `keys` before a join, without shuffling `rows`.

    If `keys` is too large to broadcast, it is hashed into a Bloom-style bitmap that is broadcast
    instead. This allows some false positives, which the subsequent join removes.
    """
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), keys.columns, "left_semi")
    num_words = _broadcast_limit(keys) // _BYTES_PER_ROW
    if not num_words:
        return rows
    word_index = F.pmod(F.xxhash64(*keys.columns), F.lit(num_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.hash(*keys.columns)
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return rows.join(F.broadcast(bitmap), is_bit_set, "left_semi")


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a table aggregated on the join keys, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a
    shuffle, but an aggregate is already partitioned by its keys and is not reshuffled. Joining on
    a struct of the keys forces that shuffle. The leading hash column keeps the join's sort cheap.
    """
    key_cols = {"_key_hash": F.xxhash64(*keys), "_key": F.struct(*keys)}
    joined = rows.withColumns(key_cols).join(
        table.withColumns(key_cols).drop(*keys), list(key_cols), how
    )
    return joined.drop(*key_cols)


def fan_out_join(
    requests: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    prefiltered: bool = False,
) -> DataFrame:
    """Join each request to all rows with matching keys, salting hot keys by a hash of `salt_by`.

    AQE detects skew from a join's input size, so it misses keys that are skewed only in the output.
    When requests fit in per-task hash tables, a shuffle hash join avoids sorting `rows`.

    By default, `rows` is first joined to all requested keys, which drops unmatched rows but needs
    a shuffle when there are many keys. If `prefiltered` is set, it is joined only to the much
    smaller set of hot keys.
    """
    required_salts = F.ceil(F.count("*") / _ASKERS_PER_TASK).alias("_salts")
    key_stats = materialize(
        requests.groupBy(*keys).agg(required_salts, F.count("*").alias("_askers"))
    )
    salts_per_key, num_salts = key_stats.drop("_askers"), F.col("_salts")
    if prefiltered:
        salts_per_key = materialize(salts_per_key.filter(num_salts > 1))

    def add_salt_count(df: DataFrame) -> DataFrame:
        if prefiltered:
            return df.join(salts_per_key, list(keys), "left").fillna({"_salts": 1})
        return df.join(salts_per_key, list(keys))

    salted_requests = add_salt_count(requests).withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    num_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if (
        key_stats.agg(F.sum("_askers")).first()[0] or 0
    ) <= num_partitions * _MAX_HASH_JOIN_REQUESTS:
        salted_requests = salted_requests.hint("shuffle_hash")
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_rows = add_salt_count(rows).withColumn("_salt", exploded_salts)
    return salted_requests.join(replicated_rows, [*keys, "_salts", "_salt"]).drop(
        "_salts", "_salt"
    )


def _broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
