"""Input readers and warehouse setup shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.functions.measures import SALES, Measure
from stocktide.operators.corpus import get_latest_pages
from stocktide.operators.series import sales_by_year
from stocktide.operators.staging import stage_observations
from stocktide.sources.inputs import (
    DataFolder,
    input_path,
    read_input,
    get_release_with_table,
)
from stocktide.sources.tables import (
    INPUT_TABLE_BY_TARGET,
    OBSERVATIONS,
    SCRAPED_PAGES,
    Table,
)
from stocktide.sources.warehouse import Warehouse


def read_raw(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Read the raw observations."""
    return read_input(spark, data_dir, OBSERVATIONS)


def read_staged(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Read the raw observations and apply the staging transformations."""
    return stage_observations(read_raw(spark, data_dir))


def read_sales_by_year(
    spark: SparkSession, data_dir: DataFolder, measure: Measure = SALES
) -> DataFrame:
    """Read the cleaned series for a measure, with one row per series and year."""
    return sales_by_year(read_raw(spark, data_dir), measure)


def read_corpus(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Read the latest scraped page for each slug."""
    return get_latest_pages(read_input(spark, data_dir, SCRAPED_PAGES))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: DataFolder, *tables: Table
) -> Warehouse:
    """Create a temporary warehouse with the given tables seeded from `data_dir`."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.publish() as draft:
        for table in tables:
            release = get_release_with_table(data_dir, table)
            if release:
                draft.adopt(table, *release.folders[table.name])
            else:
                draft.adopt(table, input_path(data_dir, INPUT_TABLE_BY_TARGET[table]))
    return warehouse
