"""Parse raw string observations into typed staging rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.cells import figure, is_published, is_suppressed
from stocktide.functions.periods import has_period


def stage_observations(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop rows with suppressed cells or missing periods, and parse the value as `sales_millions`.

    No other cleaning is applied. Duplicates and unparseable cells (as nulls) are retained so that
    data quality checks can detect them. `keep` lists additional raw columns to pass through.
    """
    cell = F.col("cell_value")
    period = F.col("time_slot_id")
    return raw.filter(is_published(cell) & has_period(period)).select(
        "geo_level",
        period.alias("period"),
        "category_code",
        "data_type_code",
        "seasonally_adj",
        "error_data",
        figure(cell).alias("sales_millions"),
        "_loaded_at",
        *keep,
    )


def staging_losses(raw: DataFrame) -> DataFrame:
    """Summarize each category's staging outcomes by row count, distinct areas and share of rows."""
    cell = F.col("cell_value")
    outcome = (
        F.when(cell.isNull(), "null_cell")
        .when(is_suppressed(cell), "suppressed")
        .when(~has_period(F.col("time_slot_id")), "no_period")
        .when(figure(cell).isNull(), "unreadable")
        .otherwise("kept")
    )
    category_row_count = F.sum("row_count").over(Window.partitionBy("category_code"))
    return (
        raw.groupBy("category_code", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("geo_level").alias("areas"),
        )
        .withColumn("share", F.col("row_count") / category_row_count)
    )
