"""Readers for input tables, each a `<name>.parquet` file or directory in the data directory."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.functions.clock import in_utc
from stocktide.sources.tables import INPUT_TABLE_BY_TARGET, Table
from stocktide.sources.warehouse import Snapshot

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class RefreshedFolder:
    """A data directory whose observations and page history are overridden by a warehouse release.

    This lets reports include all data loaded since. If `path` is None, no other tables are available.
    """

    release: Snapshot
    path: str | None = None


DataFolder = str | RefreshedFolder


def input_path(data_dir: DataFolder, table: Table) -> str:
    """Return the table's path in the data directory."""
    path = data_dir.path if isinstance(data_dir, RefreshedFolder) else data_dir
    if path is None:
        raise ValueError(f"Name a data folder that holds {table.name}.")
    return f"{path}/{table.name}.parquet"


def get_release_with_table(data_dir: DataFolder, table: Table) -> Snapshot | None:
    """Return the release of an `RefreshedFolder` if it contains this warehouse table, else None."""
    has_table = isinstance(data_dir, RefreshedFolder) and data_dir.release.holds(table)
    return data_dir.release if has_table else None


def read_input(spark: SparkSession, data_dir: DataFolder, table: Table) -> DataFrame:
    """Read a full input table using its declared schema."""
    for target_table, input_table in INPUT_TABLE_BY_TARGET.items():
        if input_table == table and (
            release := get_release_with_table(data_dir, target_table)
        ):
            return release.read(target_table).select(
                *StructType.fromDDL(table.schema).names
            )
    return spark.read.schema(table.schema).parquet(input_path(data_dir, table))


def stream_input(
    spark: SparkSession,
    data_dir: DataFolder,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, including files that arrive later."""
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    pattern = re.sub(r"parquet$", "{parquet}", input_path(data_dir, table))
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved API responses, one per file under `<path>/geo_level=<area>/`, as a payload table.

    The payload ID is a hash of the file's path and modification time, which is also used as the
    fetch time. Only successful requests produce a file, so the status is always 200.
    """
    files_df = spark.read.schema("value string, geo_level string").text(
        path, wholetext=True
    )
    modified_at = F.col("_metadata.file_modification_time")
    return files_df.select(
        F.xxhash64("_metadata.file_path", modified_at).alias("payload_id"),
        "geo_level",
        in_utc(modified_at).alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )
