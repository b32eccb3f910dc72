"""Helpers for materializing intermediate tables and joining on skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.scaling.windows import max_group_rows
from stocktide.sources.scratch import materialize

MAX_SALTED_KEYS = 10_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder and clean up its shuffle files.

    A multi-step job then needs disk space for its largest step rather than for all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_col: str,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a lookup table with one row per join key, salting skewed keys.

    `count_col` is the lookup column holding each key's row count in `df`. Rows with a skewed key
    are distributed across tasks by hashing `salt_by`, and the lookup row is replicated per salt.
    Only the `MAX_SALTED_KEYS` most frequent keys are broadcast; the rest are joined unsalted.
    """
    max_rows = max_group_rows(df.sparkSession)
    skewed_keys_df = F.broadcast(
        lookup_df.filter(F.col(count_col) > max_rows)
        .orderBy(F.desc(count_col), key)
        .limit(MAX_SALTED_KEYS)
        .select(key, F.ceil(F.col(count_col) / max_rows).alias("_salts"))
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    # Null keys never match, so those rows can go to any partition.
    salt = F.when(F.isnull(key), F.xxhash64(salt_by)).otherwise(
        F.pmod(F.xxhash64(salt_by), n_salts)
    )
    salted_df = df.join(skewed_keys_df, key, "left").withColumn("_salt", salt)
    replicated_df = lookup_df.join(skewed_keys_df, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )
