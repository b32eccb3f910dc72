"""Streaming jobs for scraped pages. See `run_stream` for `interval`."""

from functools import partial

from pyspark.sql import DataFrame

from stocktide.plans.pages import load_pages, merge_corpus
from stocktide.sources.warehouse import Warehouse
from stocktide.streaming.runner import run_stream


def follow_fetches(
    warehouse: Warehouse,
    fetches: DataFrame,
    targets: DataFrame,
    interval: str | None = None,
) -> None:
    """Append each fetched page to the page history exactly once and keep the corpus in sync.

    Fetches are deduplicated against the history table, so duplicates are detected however late
    they arrive and the stream is stateless.
    """
    write_batch = partial(load_pages, warehouse, targets=targets)
    run_stream(warehouse, "fetches", fetches, write_batch, interval)


def follow_history(
    warehouse: Warehouse, history: DataFrame, interval: str | None = None
) -> None:
    """Incrementally update the corpus from a page history that an external system appends to."""
    run_stream(
        warehouse, "history", history, partial(merge_corpus, warehouse), interval
    )
