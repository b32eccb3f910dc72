"""Runner for streaming queries that write to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stocktide.sources.warehouse import Warehouse


def run_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    interval: str | None = None,
) -> None:
    """Call `write_batch` on each micro-batch, resuming from the checkpoint for `stream_name`.

    By default, return once all available files are processed. Given an `interval` such as
    '1 hour', keep running and poll for new files at that interval.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.progress_folder(stream_name))
        .foreachBatch(lambda batch_df, _: write_batch(batch_df))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
