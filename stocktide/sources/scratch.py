"""Scratch storage for intermediate results, in the cluster's shared checkpoint directory."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from stocktide.sources.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession) -> str:
    """Create a directory that all executors can access and that is deleted on application exit."""
    path = f"{_resolve_shared_folder(spark)}/stocktide-{uuid.uuid4().hex}"
    FileSystem(spark, path).make_temporary_folder(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once by writing it to a scratch Parquet table and reading it back.

    Unlike a cache, the table survives executor loss, and Spark can use its size on disk to decide
    whether to broadcast it.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _resolve_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the system temp directory in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
    )
