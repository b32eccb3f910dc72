"""Helpers for running this package's code on executors over Arrow batches of bounded size."""

import gc
import io
import weakref
import zipfile
from collections.abc import Callable, Hashable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import stocktide
from stocktide.sources.files import FileSystem
from stocktide.sources.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]
Model = TypeVar("Model")

# Processing a slice allocates intermediate arrays many times its size.
SLICE_BYTES = 1024 * 1024

_contexts_with_package = weakref.WeakSet()
_model_cache = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors without installing it there."""
    sc = spark.sparkContext
    package_dir = Path(stocktide.__file__).parent
    # If the package is not a directory, it came from an archive that Spark has already distributed.
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_folder(spark)}/{package_dir.name}-modules.zip"
    FileSystem(spark, path).write_bytes(path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *cols: Column
) -> Column:
    """Ship this package to the executors and apply `func` to the columns as an Arrow UDF."""
    ship_package(SparkSession.active())
    return F.arrow_udf(func, return_type)(*cols)


def get_cached_model(factory: Callable[..., Model], source: Hashable) -> Model:
    """Return `factory(source)`, cached until any other model is requested on this Python worker.

    Spark reuses workers across jobs, so caching multiple models would accumulate memory.
    """
    model = _model_cache.get((factory, source))
    if model is None:
        _model_cache.clear()
        # Models contain reference cycles, so only the garbage collector can free them.
        gc.collect()
        pa.default_memory_pool().release_unused()
        model = _model_cache[factory, source] = factory(source)
    return model


def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting one row at a time."""
    for row in zip(*batch.columns):
        yield tuple(value.as_py() for value in row)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about `SLICE_BYTES` to keep intermediate arrays small."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def to_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' contiguous bytes and boundary offsets, treating nulls as empty."""
    filled = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_buffer(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the values between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
