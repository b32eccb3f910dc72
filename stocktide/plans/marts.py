"""Build the star schema from the raw table, in full or incrementally for newly fetched areas."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators import dimensions, facts
from stocktide.operators.checks import ModelChecks, compute_value_counts
from stocktide.operators.staging import stage_observations
from stocktide.plans.landing import FeedLoadResult, reload_areas
from stocktide.scaling.threads import run_concurrently
from stocktide.sources.tables import (
    DIM_CATEGORY,
    DIM_DATE,
    DIM_REGION,
    FACT_SALES,
    MART_COUNTS,
    MART_INPUT,
    RAW_OBSERVATIONS,
    Table,
)
from stocktide.sources.warehouse import (
    Transaction,
    Snapshot,
    Warehouse,
    partition_columns,
)

STAGING_VIEW = "staging"

REQUIRED_COLUMNS = ("period", "category_code", "sales_millions")

MART_CHECKS = (
    ModelChecks(STAGING_VIEW, not_null=REQUIRED_COLUMNS),
    ModelChecks(DIM_DATE.name, not_null=["period"], unique=["period"]),
    ModelChecks(
        DIM_CATEGORY.name, not_null=["category_code"], unique=["category_code"]
    ),
    ModelChecks(DIM_REGION.name, not_null=["region_code"], unique=["region_code"]),
    ModelChecks(
        FACT_SALES.name,
        not_null=REQUIRED_COLUMNS,
        relationships={"period": DIM_DATE.name, "category_code": DIM_CATEGORY.name},
    ),
)


def staging(snapshot: Snapshot) -> DataFrame:
    """Derive the staging model from the raw table. It is never stored, so it cannot go stale."""
    return stage_observations(snapshot.read(RAW_OBSERVATIONS))


def register_staging_view(staged: DataFrame) -> DataFrame:
    """Register the staged rows as a session-scoped temp view and return them."""
    staged.createOrReplaceTempView(STAGING_VIEW)
    return staged


def fact_sales(raw: DataFrame) -> DataFrame:
    """Build the fact table sorted by its partition columns, so the write can reuse the sort."""
    return facts.fact_sales(raw, sections=partition_columns(FACT_SALES))


def build_marts(
    warehouse: Warehouse, areas: DataFrame | None = None, strict_periods: bool = True
) -> None:
    """Rebuild the fact table and its three dimensions, and publish them atomically.

    Without `areas`, the region dimension defaults to the national row only. An unparseable period
    fails the build; if `strict_periods` is False, it gets a date row with null year and month.
    """
    with warehouse.publish() as txn:
        _write_fact(txn.replace, txn.read(RAW_OBSERVATIONS))
        _replace_dimensions(txn, areas, strict_periods)
        txn.link(MART_INPUT, RAW_OBSERVATIONS)
    register_staging_view(staging(txn))


def refresh_marts(
    warehouse: Warehouse,
    payloads: DataFrame,
    areas: DataFrame | None = None,
    strict_periods: bool = True,
) -> FeedLoadResult:
    """Reload areas that have a newer response and refresh the marts in the same transaction.

    Growth is computed per area, so recomputing the reloaded areas is equivalent to a full rebuild.
    Marts that were already out of sync with the raw table are rebuilt in full.
    """
    with warehouse.publish() as txn:
        marts_were_current = txn.same_files(MART_INPUT, RAW_OBSERVATIONS)
        load_result = reload_areas(txn, payloads)
        if not marts_were_current:
            _write_fact(txn.replace, txn.read(RAW_OBSERVATIONS))
        elif load_result.rows_loaded:
            # Pass the keys explicitly, since staging may filter out all rows of a reloaded area.
            reloaded_keys = load_result.snapshots.select(
                F.col("geo_level").alias("region_code")
            )
            _write_fact(partial(txn.add, keys=reloaded_keys), load_result.rows)
        if load_result.rows_loaded or not marts_were_current:
            _replace_dimensions(txn, areas, strict_periods)
        txn.link(MART_INPUT, RAW_OBSERVATIONS)
    register_staging_view(staging(txn))
    return load_result


def read_star(snapshot: Snapshot) -> DataFrame:
    """Join the fact table to its date, category and region attributes, null where unmatched."""
    fact = snapshot.read(FACT_SALES)
    return (
        fact.join(snapshot.read(DIM_DATE), "period", "left")
        .join(snapshot.read(DIM_CATEGORY), "category_code", "left")
        .join(snapshot.read(DIM_REGION), "region_code", "left")
        .select(
            *fact.columns,
            "year",
            "month",
            "quarter",
            "season",
            "category_name",
            "region_name"
        )
    )


def _write_fact(store: Callable[[Table, DataFrame], DataFrame], raw: DataFrame) -> None:
    """Write the fact rows for the areas in `raw`, then store value counts of the written rows."""
    fact = store(FACT_SALES, fact_sales(raw))
    # Fact rows map 1:1 to staged rows with the checked columns unchanged, so one scan counts both.
    models = {FACT_SALES.name: fact, STAGING_VIEW: fact}
    store(MART_COUNTS, compute_value_counts(models, MART_CHECKS, by=MART_COUNTS.key))


def _replace_dimensions(
    txn: Transaction, areas: DataFrame | None, strict_periods: bool
) -> None:
    """Rebuild dimensions without a fact scan, since the stored counts contain every fact key."""
    counts = txn.read(MART_COUNTS).filter(F.col("model") == FACT_SALES.name)

    def get_keys(column: str) -> DataFrame:
        return counts.filter(F.col("column_name") == column).select(
            F.col("value").alias(column)
        )

    models = {
        DIM_DATE: dimensions.dim_date(get_keys("period"), strict_periods),
        DIM_CATEGORY: dimensions.dim_category(get_keys("category_code")),
    }
    if areas is not None:
        models[DIM_REGION] = dimensions.dim_region(areas)
    elif not txn.holds(DIM_REGION):
        models[DIM_REGION] = dimensions.national_region(txn.spark)
    run_concurrently(
        txn.spark, *(partial(txn.replace, *model) for model in models.items())
    )
