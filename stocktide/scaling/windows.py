"""Skew-aware lags and running sums over groups that may be too large for one task.

A window function processes each group in a single task. `Groups.measure` detects oversized groups.
Regular groups use a standard window; oversized groups are range-partitioned across many tasks.
Both paths return the same rows, so a wrong size estimate affects performance but never results.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stocktide.scaling.joins import broadcast_if_small, lookup_join
from stocktide.sources.scratch import materialize

GROUP_ROWS_SETTING = "spark.stocktide.maxGroupRows"
DEFAULT_GROUP_ROWS = 200_000
TASK_ROWS_SETTING = "spark.stocktide.rowsPerSortTask"
DEFAULT_TASK_ROWS = 500_000

# Expected sample size for a group at the row limit, enough to estimate its size to within 10%.
_SAMPLED_ROWS_AT_LIMIT = 100
# With more oversized groups than this, all groups are treated as oversized.
_MAX_LISTED_GROUPS = 1000
# Spark's default shuffle bypass-merge threshold. With more partitions, each map task buffers all its
# rows, which uses more memory than sorting up to `_MAX_OVERFILL` times the target rows per task.
_STREAMED_TASKS = 200
_MAX_OVERFILL = 8
# Keys with more wide rows than this are pre-aggregated map-side before being shuffled to one task.
_MAX_WIDE_ROWS = 32

Order = Sequence[Column | str]
Step = Callable[[DataFrame], DataFrame]
WindowColumns = Callable[[WindowSpec], dict[str, Column]]
Sections = dict[str, Column] | None


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def repartition_for_sort(
    df: DataFrame, keys: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Repartition by `keys` into enough partitions to sort `estimated_rows` rows in total.

    AQE sizes partitions by compressed bytes, a poor predictor of sort memory. It does not override
    an explicit partition count, so one is set for all but small inputs.
    """
    num_partitions = _num_sort_partitions(df.sparkSession, estimated_rows)
    if not num_partitions:
        return df.repartition(*keys)
    if len(keys) == 1:
        return df.repartition(num_partitions, *keys)
    # Hash partitioning would put every value of the first key (e.g. area) in every output file, so
    # each task that later aggregates by that key would have to hold state for all of its values.
    return df.repartitionByRange(num_partitions, *keys)


def sort_rows(df: DataFrame, order_by: Order, estimated_rows: int) -> DataFrame:
    """Sort globally, sizing partitions from `estimated_rows` as `repartition_for_sort` does."""
    if num_partitions := _num_sort_partitions(df.sparkSession, estimated_rows):
        df = df.repartitionByRange(num_partitions, *order_by)
    return df.orderBy(*order_by)


def merge_wide_rows(
    df: DataFrame, key: str, merge_fn: Step, estimated_rows: int
) -> DataFrame:
    """Reduce wide rows to one row per key using `merge_fn`.

    `estimated_rows` is the input size expressed as an equivalent number of narrow rows.

    Spark uses sort-based aggregation for strings, starting in the scan tasks, which are sized by
    compressed bytes. Rows are therefore repartitioned before merging. Hot keys are the exception:
    they are pre-aggregated, so their rows pass through `merge_fn` twice.
    """
    if not _num_sort_partitions(df.sparkSession, estimated_rows):
        return merge_fn(df)
    key_counts = df.groupBy(key).count()
    hot_keys = materialize(
        key_counts.filter(F.col("count") > _MAX_WIDE_ROWS).select(key).toDF("_key")
    )
    if not hot_keys.isEmpty():
        hot_key_lookup = broadcast_if_small(hot_keys)
        join_condition = F.col(key).eqNullSafe(F.col("_key"))
        merged_df = merge_fn(df.join(hot_key_lookup, join_condition, "left_semi"))
        df = df.join(hot_key_lookup, join_condition, "left_anti").unionByName(merged_df)
    return merge_fn(repartition_for_sort(df, [key], estimated_rows))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top `n` rows of each group, ranked in a `position` column.

    Spark also applies the per-group limit before the shuffle, so skewed groups are not a problem.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


@dataclass(frozen=True)
class Groups:
    """A grouping by `keys`, with an estimated row count and a predicate for oversized groups."""

    keys: tuple[str, ...]
    max_rows: int
    total_rows: int
    is_oversized: Column | None

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "Groups":
        """Estimate group sizes by sampling the key columns in one pass.

        The result can be reused for any DataFrame derived from `df` that has no more rows per
        group. If `keys` is empty, all rows form one group.
        """
        max_rows = max_group_rows(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_rows)
        group_hash = _group_hash(keys)
        sample_df = df.select(*keys).sample(fraction, seed=0)
        group_counts = sample_df.groupBy(group_hash.alias("group")).count()
        # All regular groups are aggregated into one row with a null key.
        oversized_hash = F.when(F.col("count") > max_rows * fraction, F.col("group"))
        totals = dict(
            group_counts.groupBy(oversized_hash)
            .sum("count")
            .take(_MAX_LISTED_GROUPS + 2)
        )
        oversized_groups = [group for group in totals if group is not None]
        if len(oversized_groups) > _MAX_LISTED_GROUPS:
            return cls(
                tuple(keys), max_rows, round(sample_df.count() / fraction), F.lit(True)
            )
        is_oversized = group_hash.isin(oversized_groups) if oversized_groups else None
        return cls(
            tuple(keys), max_rows, round(sum(totals.values()) / fraction), is_oversized
        )

    def apply(self, df: DataFrame, regular_fn: Step, oversized_fn: Step) -> DataFrame:
        """Transform regular and oversized groups separately and union the results."""
        if self.is_oversized is None:
            return regular_fn(df)
        return regular_fn(df.filter(~self.is_oversized)).unionByName(
            oversized_fn(df.filter(self.is_oversized))
        )

    def with_window(
        self,
        df: DataFrame,
        order_by: Order,
        build_columns: WindowColumns,
        partition_cols: Sections = None,
    ) -> DataFrame:
        """Add columns computed over a standard window. This is the path for regular groups.

        `partition_cols` are extra columns, derived only from the keys, that each task sorts by first.
        """
        sort_prefix = {**(partition_cols or {}), "_group": _group_hash(self.keys)}
        window = Window.partitionBy(*sort_prefix, *self.keys).orderBy(*order_by)
        # Partition by the keys alone so that a later aggregation on them avoids another shuffle.
        partitioned_df = (
            repartition_for_sort(df, self.keys, self.total_rows) if self.keys else df
        )
        return (
            partitioned_df.withColumns(sort_prefix)
            .withColumns(build_columns(window))
            .drop("_group")
        )

    def with_lags(
        self,
        df: DataFrame,
        order_by: Order,
        lags: Mapping[str, tuple[str, int]],
        partition_cols: Sections = None,
    ) -> DataFrame:
        """Add a lag column for each `name: (column, offset)` entry in `lags`.

        See `with_window` for `partition_cols`. Oversized groups get these columns but are not
        sorted by them.
        """

        def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
            return {name: F.lag(*lag).over(window) for name, lag in lags.items()}

        def transform_oversized(subset_df: DataFrame) -> DataFrame:
            # Split each group into overlapping blocks, copying each block's last rows into the next.
            max_offset = max(offset for _, offset in lags.values())
            block_size = max(self.max_rows, max_offset)
            position = F.col("_earlier_rows") + F.col("_row") - F.col("_first_row")
            primary_block = F.floor(position / block_size)
            block_ids = F.sequence(
                primary_block, F.floor((position + max_offset) / block_size)
            )
            return (
                self._in_ranges(subset_df, order_by, {"rows": F.lit(1)})
                .withColumn("_block", F.explode(block_ids))
                .withColumns(
                    build_lag_columns(
                        Window.partitionBy("_block", *self.keys).orderBy("_row")
                    )
                )
                .filter(F.col("_block") == primary_block)
                .select(*subset_df.columns, *lags)
                .withColumns(partition_cols or {})
            )

        return self.apply(
            df,
            lambda subset_df: self.with_window(
                subset_df, order_by, build_lag_columns, partition_cols
            ),
            transform_oversized,
        )

    def with_running_sums(
        self, df: DataFrame, order_by: Order, amounts: Mapping[str, Column]
    ) -> DataFrame:
        """Add an inclusive running sum for each `name: amount` entry. Amounts must not be null."""

        def build_running_sums(window: WindowSpec) -> dict[str, Column]:
            cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
            return {
                name: F.sum(amount).over(cumulative_window)
                for name, amount in amounts.items()
            }

        def transform_oversized(subset_df: DataFrame) -> DataFrame:
            range_sums = build_running_sums(
                Window.partitionBy("_range", *self.keys).orderBy("_row")
            )
            sums = [
                (F.col(f"_earlier_{name}") + range_sums[name]).alias(name)
                for name in amounts
            ]
            return self._in_ranges(subset_df, order_by, amounts).select(
                *subset_df.columns, *sums
            )

        return self.apply(
            df,
            lambda subset_df: self.with_window(subset_df, order_by, build_running_sums),
            transform_oversized,
        )

    def _in_ranges(
        self, df: DataFrame, order_by: Order, amounts: Mapping[str, Column]
    ) -> DataFrame:
        """Range-partition and sort the rows, then join each group's totals from preceding ranges.

        Adds `_range`, `_row` (increasing, and consecutive within a range), `_first_row` (of the
        group in that range) and `_earlier_<name>` for each amount. Both sets of row IDs are
        materialized before use, because a recomputed task could assign different IDs.
        """
        # A unique tiebreaker lets even duplicate rows be spread across several ranges.
        indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        partitioned_df = materialize(
            indexed_df.repartitionByRange(*self.keys, *order_by, "_row")
            .sortWithinPartitions(*self.keys, *order_by)
            .withColumn("_range", F.spark_partition_id())
            .withColumn("_row", F.monotonically_increasing_id())
        )
        subtotals = partitioned_df.groupBy(*self.keys, "_range").agg(
            F.min("_row").alias("_first_row"),
            *(
                F.sum(amount).alias(f"_earlier_{name}")
                for name, amount in amounts.items()
            ),
        )
        preceding_ranges = (
            Window.partitionBy(*self.keys)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset_names = [f"_earlier_{name}" for name in amounts]
        offsets = {
            name: F.coalesce(F.sum(name).over(preceding_ranges), F.lit(0))
            for name in offset_names
        }
        return lookup_join(
            partitioned_df,
            materialize(subtotals.withColumns(offsets)),
            [*self.keys, "_range"],
        )


def _num_sort_partitions(spark: SparkSession, estimated_rows: int) -> int | None:
    """Return the partition count for sorting `estimated_rows` rows, or None if one is enough."""
    num_partitions = math.ceil(
        estimated_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    if num_partitions <= 1:
        return None
    if num_partitions <= _STREAMED_TASKS * _MAX_OVERFILL:
        num_partitions = min(num_partitions, _STREAMED_TASKS)
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def _group_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the keys, which sorts much faster than several string columns.

    The first key determines only the low 32 bits. Groups that differ only in that key, such as one
    category across all areas, stay clustered in output files, so filters can skip Parquet pages.
    """
    high, low = (F.xxhash64(F.lit(0), *key_cols) for key_cols in (keys[1:], keys[:1]))
    return F.shiftleft(high, 32).bitwiseOR(F.shiftrightunsigned(low, 32))
