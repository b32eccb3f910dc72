"""Atomic publishing of Parquet tables.

Overwriting a Parquet table in place empties it if the job fails. Jobs therefore write to new
directories and commit by saving a small *release* manifest that lists every table's directories.
Readers use the latest release, so they see either all of a job's changes or none of them.

    <root>/_releases/0000000007.json
    <root>/fact_sales/<id>/part-*.parquet
    <root>/fact_sales/<id>.keys/        delete keys, applied to earlier data directories

A warehouse supports one writer at a time. Its files are immutable and are never deleted.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.sources.files import FileSystem
from stocktide.sources.scratch import scratch_folder
from stocktide.sources.tables import Table

MAX_DATA_DIRS_PER_TABLE = 8


class ConcurrentPublishError(RuntimeError):
    """Another job published during this transaction. Nothing was committed; retry the job."""


def partition_columns(table: Table) -> dict[str, Column]:
    """Return the table's partition column as `{name: expression}`, or `{}` if it is unpartitioned.

    Data that already has this column and is sorted by it is written without another sort.
    """
    return (
        {table.partition.name: F.expr(table.partition.sql)} if table.partition else {}
    )


class Snapshot:
    """A point-in-time view of all tables, isolated from later writes."""

    def __init__(
        self, spark: SparkSession, folders: Mapping[str, Sequence[str]]
    ) -> None:
        self.spark = spark
        self.folders = {name: list(paths) for name, paths in folders.items()}

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self.folders

    def same_files(self, table: Table, other: Table) -> bool:
        """Return whether both tables exist and reference the same data files."""
        return self.holds(table) and self.folders[table.name] == self.folders.get(
            other.name
        )

    def read(self, table: Table, partition: str | None = None) -> DataFrame:
        """Read the table or one of its partitions. A missing table yields an empty DataFrame."""
        return self._combine(table, self.folders.get(table.name, []), partition)

    def _combine(
        self, table: Table, data_dirs: Sequence[str], partition: str | None = None
    ) -> DataFrame:
        """Union the data directories, dropping rows that match a later directory's delete keys."""
        schema, dfs = StructType.fromDDL(table.schema), []
        for next_index, data_dir in enumerate(data_dirs, start=1):
            df = self.spark.read.schema(table.stored_schema).parquet(data_dir)
            if partition:
                df = df.filter(F.col(table.partition.name) == partition)
            if table.key and data_dirs[next_index:]:
                df = df.join(
                    self._keys(table, data_dirs[next_index:]),
                    list(table.key),
                    "left_anti",
                )
            dfs.append(df.select(*schema.names))
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins to it.
        return reduce(
            DataFrame.union, dfs or [self.spark.createDataFrame([], schema).limit(0)]
        )

    def _keys(self, table: Table, data_dirs: Sequence[str]) -> DataFrame:
        """Read the delete keys. Spark uses their size on disk to decide whether to broadcast them."""
        paths = [f"{data_dir}.keys" for data_dir in data_dirs]
        return self.spark.read.schema(table.schema).parquet(*paths).select(*table.key)


class Transaction(Snapshot):
    """An uncommitted release. Its changes are visible only to the job writing it."""

    def __init__(self, snapshot: Snapshot, root: str) -> None:
        super().__init__(snapshot.spark, snapshot.folders)
        self._root = root

    def link(self, table: Table, source: Table) -> None:
        """Point the table at the current data files of `source`."""
        self.folders[table.name] = list(self.folders.get(source.name, []))

    def adopt(self, table: Table, *paths: str) -> None:
        """Register existing Parquet data as the table's contents without copying it.

        The data is read-only and must not change while any release references it. Multiple paths
        must be the table's data directories in another warehouse.
        """
        self.folders[table.name] = [
            FileSystem(self.spark, path).absolute(path) for path in paths
        ]

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return the written rows."""
        self.folders[table.name] = [self._write(table, rows)]
        return self.read(table)

    def add(
        self, table: Table, rows: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `rows`, or append them if the table has no key, and return the written rows.

        Only the new rows and their keys are written, regardless of volume. If some keys may have
        no replacement rows, pass the full set of keys to delete or replace in `keys`.
        """
        data_dir = self._write(table, rows)
        added_df = changes_df = self._combine(table, [data_dir])
        data_dirs = self.folders.setdefault(table.name, [])
        if data_dirs and table.key:
            delete_keys = added_df if keys is None else keys
            delete_keys.select(*table.key).distinct().write.parquet(f"{data_dir}.keys")
            changes_df = self._keys(table, [data_dir])
        if not (data_dirs and changes_df.isEmpty()):
            data_dirs.append(data_dir)
        if len(data_dirs) > MAX_DATA_DIRS_PER_TABLE:
            self._merge_recent_folders(table)
        return added_df

    def _write(self, table: Table, rows: DataFrame) -> str:
        data_dir = f"{self._root}/{table.name}/{uuid.uuid4().hex}"
        schema = StructType.fromDDL(table.stored_schema)
        partition_cols = partition_columns(table)
        missing_cols = {
            name: column
            for name, column in partition_cols.items()
            if name not in rows.columns
        }
        output_df = rows.withColumns(missing_cols).select(*schema.names).to(schema)
        output_df.write.partitionBy(*partition_cols).parquet(data_dir)
        return data_dir

    def _merge_recent_folders(self, table: Table) -> None:
        """Compact the newest directories, stopping at an older one larger than their total size."""
        data_dirs = self.folders[table.name]
        sizes = [
            FileSystem(self.spark, data_dir).size(data_dir) for data_dir in data_dirs
        ]
        start = len(data_dirs) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        self.folders[table.name] = data_dirs[:start]
        delete_keys = (
            self._keys(table, data_dirs[start:]) if table.key and start else None
        )
        self.add(table, self._combine(table, data_dirs[start:]), delete_keys)


class Warehouse:
    """The published tables under one root directory, on any storage that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in a scratch directory."""
        return cls(spark, scratch_folder(spark))

    def current(self) -> Snapshot:
        """Return the latest release's snapshot. Reuse it for consistent reads across tables."""
        return self._newest()[1]

    def read(self, table: Table) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(table)

    @contextmanager
    def publish(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it atomically on exit, unless the block raises."""
        version, snapshot = self._newest()
        txn = Transaction(snapshot, self.root)
        yield txn
        if txn.folders != snapshot.folders:
            pending_path = f"{self.root}/_releases/{uuid.uuid4().hex}.pending"
            self._files.write_text(pending_path, json.dumps(txn.folders, indent=2))
            manifest_path = f"{self.root}/_releases/{version + 1:010d}.json"
            if not self._files.rename_if_free(pending_path, manifest_path):
                raise ConcurrentPublishError(
                    f"Another job has already published {manifest_path}."
                )

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/_progress/{stream_name}"

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the latest release, for a retention job to review."""
        referenced_dirs = {
            data_dir
            for data_dirs in self.current().folders.values()
            for data_dir in data_dirs
        }
        existing_dirs = self._files.matching(f"{self.root}/[!_]*/*")
        return [
            path
            for path in existing_dirs
            if path.removesuffix(".keys") not in referenced_dirs
        ]

    def _newest(self) -> tuple[int, Snapshot]:
        manifest_path = self._files.last_matching(f"{self.root}/_releases/*.json")
        if manifest_path is None:
            return 0, Snapshot(self.spark, {})
        version = int(manifest_path.rpartition("/")[2].removesuffix(".json"))
        return version, Snapshot(
            self.spark, json.loads(self._files.read_text(manifest_path))
        )
