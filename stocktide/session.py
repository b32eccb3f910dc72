"""SparkSession setup for the CLI. The library itself works with any session it is given."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a hot join key is worth an extra shuffle further down the plan.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A few compressed megabytes hold a million observations, too many for a single task.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Responses and pages can be megabytes each, and the reader keeps a whole batch in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A stream reuses a few hundred generated classes in every micro-batch; keep them all cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("stocktide")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
