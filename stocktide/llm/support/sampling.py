"""Deterministic training samples of bounded size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_GROUPS = 1000

_HASH_RANGE = 2**52


def bounded_sample(
    df: DataFrame, max_rows: int, per: Column | None = None
) -> DataFrame:
    """Return the `max_rows` distinct rows with the smallest hashes, overall or per value of `per`.

    The sample depends only on row content. A hash filter reduces each group to about twice the
    sample size before the rows are shuffled, regardless of group size.
    """
    hashed_df = df.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(0) if per is None else per).alias("group"),
        F.pmod(F.xxhash64("*"), F.lit(_HASH_RANGE)).alias("draw"),
    )
    sizes = (
        hashed_df.groupBy("group")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_GROUPS + 1)
    )
    if len(sizes) > MAX_GROUPS:
        raise ValueError(f"Cannot sample more than {MAX_GROUPS} groups.")
    if not sizes:
        return df.limit(0)
    hash_thresholds = F.map_from_arrays(
        F.lit([group for group, _ in sizes]),
        F.lit([_HASH_RANGE * (2 * max_rows + 50) / size for _, size in sizes]),
    )
    row_number = F.row_number().over(Window.partitionBy("group").orderBy("draw"))
    return (
        hashed_df.filter(F.col("draw") <= hash_thresholds[F.col("group")])
        .distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= max_rows)
        .select("row.*")
    )
