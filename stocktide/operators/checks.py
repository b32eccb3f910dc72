"""Data quality checks. Each returns the failing rows, so an empty result means it passed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.literals import nested_literal
from stocktide.functions.periods import MONTHS, period_month
from stocktide.operators.facts import SERIES_KEY
from stocktide.scaling.joins import prefilter
from stocktide.sources.scratch import materialize

_CHECK_SCHEMA = "model string, column_name string, check_name string, parent string"


@dataclass(frozen=True)
class ModelChecks:
    """Checks declared on one model. `relationships` maps each foreign key to its parent model."""

    model: str
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    relationships: Mapping[str, str] = field(default_factory=dict)


def find_null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in `columns`, with that column's name in `column_name`."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in columns))
    )
    has_null = reduce(lambda left, right: left | right, map(F.isnull, columns))
    return rows.filter(has_null).select(
        F.explode(null_columns).alias("column_name"), "*"
    )


def find_duplicate_keys(
    rows: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with `row_count` and any `extra_aggs`, ignoring keys with nulls."""
    return (
        rows.dropna(subset=key)
        .groupBy(*key)
        .agg(F.count("*").alias("row_count"), *extra_aggs)
        .filter(F.col("row_count") > 1)
    )


def find_duplicate_cells(staged: DataFrame) -> DataFrame:
    """Return duplicate (series, period) keys in staging. `distinct_values` > 1 means a conflict."""
    # Count by hash first so the expensive distinct counts only run on the few duplicate candidates.
    dated = _with_year_hash_and_month(staged)
    cell_hash = F.xxhash64("year_hash", "month").alias("cell_hash")
    duplicate_hashes = materialize(_find_duplicate_months(dated).select(cell_hash))
    candidates = prefilter(dated.select("*", cell_hash), duplicate_hashes)
    return find_duplicate_keys(
        candidates.join(duplicate_hashes, "cell_hash", "left_semi"),
        [*SERIES_KEY, "period"],
        F.count_distinct("_loaded_at").alias("loads"),
        F.count_distinct("sales_millions").alias("distinct_values"),
        F.min("sales_millions").alias("min_sales"),
        F.max("sales_millions").alias("max_sales"),
    )


def find_orphan_keys(rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return non-null foreign key values missing from the same-named column of their parent.

    The input is scanned once and counted by value, so only distinct values are joined to parents.
    """
    join_key = ["column_name", "missing_key"]
    parent_keys = [
        parent.unpivot([], column, *join_key) for column, parent in parents.items()
    ]
    return (
        rows.unpivot([], list(parents), *join_key)
        .dropna()
        .groupBy(*join_key)
        .agg(F.count("*").alias("row_count"))
        .join(reduce(DataFrame.unionByName, parent_keys), join_key, "left_anti")
    )


def quality_report(
    models: Mapping[str, DataFrame], checks: Sequence[ModelChecks]
) -> DataFrame:
    """Return one row per check with its failure count. All checks run even if some fail."""
    return build_report_from_counts(compute_value_counts(models, checks), checks)


def compute_value_counts(
    models: Mapping[str, DataFrame],
    checks: Sequence[ModelChecks],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows by `column_name` and `value` for all checked columns, scanning each model once.

    In columns checked only for nulls, non-null values are grouped as ''. Counts are additive, so
    they can be stored per partition (defined by `by`) and refreshed incrementally. Models backed
    by the same DataFrame object share one scan.
    """
    columns_by_df = {}
    for model, df in models.items():
        for name, is_compared in _get_checked_columns(model, checks).items():
            columns_by_df.setdefault(df, []).append((model, name, is_compared))
    counts = [_count_values(df, columns, by) for df, columns in columns_by_df.items()]
    return reduce(DataFrame.unionByName, counts)


def build_report_from_counts(
    counts: DataFrame, checks: Sequence[ModelChecks]
) -> DataFrame:
    """Build the `quality_report` from `compute_value_counts` output for all referenced models."""
    column_key = ["model", "column_name"]
    value = F.col("value")
    row_count = F.col("row_count")
    specs = F.inline(
        nested_literal(_flatten_checks(checks), f"array<struct<{_CHECK_SCHEMA}>>")
    )
    checks_df = counts.sparkSession.range(1, numPartitions=1).select(specs)
    totals = materialize(
        counts.groupBy(*column_key, value).agg(F.sum(row_count).alias("row_count"))
    )
    parent_keys = totals.select(
        F.col("model").alias("parent"),
        "column_name",
        value,
        F.lit(True).alias("has_parent"),
    )
    check_name = F.col("check_name")
    failures = (
        F.when(value.isNull(), F.when(check_name == "not_null", row_count))
        .when((check_name == "unique") & (row_count > 1), 1)
        .when((check_name == "relationships") & F.isnull("has_parent"), row_count)
    )
    return (
        totals.join(F.broadcast(checks_df), column_key)
        .join(parent_keys, ["parent", "column_name", "value"], "left")
        .unionByName(checks_df, allowMissingColumns=True)
        .groupBy(*column_key, check_name)
        .agg(F.coalesce(F.sum(failures), F.lit(0)).alias("failures"))
        .withColumn("passed", F.col("failures") == 0)
    )


def reconcile_counts(
    check_name: str, expected: DataFrame, actual: DataFrame
) -> DataFrame:
    """Compare expected and actual `row_count` by `geo_level`. A missing area counts as 0."""
    return (
        expected.withColumnRenamed("row_count", "expected_rows")
        .join(actual.withColumnRenamed("row_count", "actual_rows"), "geo_level", "full")
        .fillna(0, ["expected_rows", "actual_rows"])
        .select(
            F.lit(check_name).alias("check_name"),
            "geo_level",
            "expected_rows",
            "actual_rows",
            (F.col("expected_rows") == F.col("actual_rows")).alias("passed"),
        )
    )


def _with_year_hash_and_month(staged: DataFrame) -> DataFrame:
    """Add `month` and `year_hash`, a hash of the series key and year.

    A period without a valid month is hashed in place of the year and assigned month 1.
    """
    period, month = F.col("period"), F.col("month")
    is_valid = month.between(1, 12)
    year = F.when(is_valid, F.substring(period, 1, 4)).otherwise(period)
    return staged.withColumn("month", period_month(period)).withColumns(
        {
            "year_hash": F.xxhash64(*SERIES_KEY, year),
            "month": F.when(is_valid, month).otherwise(1),
        }
    )


def _find_duplicate_months(dated: DataFrame) -> DataFrame:
    """Return duplicate (`year_hash`, `month`) pairs, shuffling each year's counts as one row."""
    duplicate_months = [
        F.when(F.count_if(F.col("month") == month) > 1, month) for month in MONTHS
    ]
    years = dated.groupBy("year_hash").agg(F.array(*duplicate_months).alias("months"))
    return years.select("year_hash", F.explode("months").alias("month")).dropna()


def _flatten_checks(checks: Sequence[ModelChecks]) -> list[dict[str, str | None]]:
    return [
        {
            "model": model_checks.model,
            "column_name": column,
            "check_name": name,
            "parent": parent,
        }
        for model_checks in checks
        for name, parents in (
            ("not_null", dict.fromkeys(model_checks.not_null)),
            ("unique", dict.fromkeys(model_checks.unique)),
            ("relationships", model_checks.relationships),
        )
        for column, parent in parents.items()
    ]


def _get_checked_columns(model: str, checks: Sequence[ModelChecks]) -> dict[str, bool]:
    """Map each of the model's checked columns to whether any check compares its values."""
    columns = {}
    for check in _flatten_checks(checks):
        if model in (check["model"], check["parent"]):
            name = check["column_name"]
            columns[name] = columns.get(name) or check["check_name"] != "not_null"
    return columns


def _count_values(
    rows: DataFrame, columns: Sequence[tuple[str, str, bool]], by: Sequence[str]
) -> DataFrame:
    """Compute one DataFrame's value counts for each (model, column name, is_compared) tuple."""
    models, names, compare_flags = map(list, zip(*columns, strict=True))
    values = {
        str(i): _checked_value(name, compare_flags[i]) for i, name in enumerate(names)
    }
    projected = rows.select(
        *by, *(value.alias(index) for index, value in values.items())
    )
    if any(compare_flags):
        counts = projected.withColumn("count", F.lit(1))
    else:
        # There are few distinct null patterns, so pre-aggregate before unpivot multiplies the rows.
        counts = projected.groupBy(*by, *values).count()
    index = F.col("number").cast("int")
    model = F.lit(models)[index].alias("model")
    name = F.lit(names)[index].alias("column_name")
    return (
        counts.unpivot([*by, "count"], list(values), "number", "value")
        .groupBy(*by, "number", "value")
        .agg(F.sum("count").alias("row_count"))
        .select(*by, name, "value", "row_count", model)
    )


def _checked_value(name: str, is_compared: bool) -> Column:
    return F.col(name).cast("string") if is_compared else F.when(F.isnotnull(name), "")
