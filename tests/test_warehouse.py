"""Tests for atomic publishing and incremental writes that preserve existing data files."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stocktide.sources.scratch import SHARED_FOLDER_SETTING, materialize, scratch_folder
from stocktide.sources.tables import Table
from stocktide.sources.warehouse import (
    MAX_DATA_DIRS_PER_TABLE,
    ConcurrentPublishError,
    Warehouse,
)
from tests.building import (
    NO_BROADCAST_CONF,
    make_df,
    append_input_file,
    settings,
    values,
)

STOCK = Table("stock", "store string, units int", key=("store",))
LOG = Table("log", STOCK.schema)


def make_stock_df(*rows):
    return make_df(
        STOCK, [{"store": store, "units": units} for store, units in rows]
    ).coalesce(1)


def add(warehouse, table, *rows):
    with warehouse.publish() as txn:
        txn.add(table, make_stock_df(*rows))


def test_missing_table_reads_as_empty_df_with_schema(warehouse):
    assert warehouse.read(STOCK).dtypes == [("store", "string"), ("units", "int")]
    assert warehouse.read(STOCK).isEmpty()


def test_publish_is_atomic_and_previous_snapshot_stays_readable(warehouse):
    add(warehouse, STOCK, ("a", 1))
    previous_snapshot = warehouse.current()
    with warehouse.publish() as txn:
        txn.replace(STOCK, make_stock_df(("b", 2)))
        txn.add(LOG, txn.read(STOCK))
        assert (
            values(warehouse.read(STOCK)) == [("a", 1)]
            and warehouse.read(LOG).isEmpty()
        )
    reopened = Warehouse(warehouse.spark, warehouse.root)
    assert values(reopened.read(STOCK)) == values(reopened.read(LOG)) == [("b", 2)]
    assert values(previous_snapshot.read(STOCK)) == [("a", 1)]
    assert warehouse.unused_folders() == previous_snapshot.folders[STOCK.name]


def test_failed_write_publishes_nothing(warehouse):
    add(warehouse, STOCK, ("a", 1))
    with pytest.raises(PySparkException, match="disk full"), warehouse.publish() as txn:
        txn.replace(STOCK, make_stock_df(("b", 2)))
        txn.replace(
            LOG,
            make_stock_df(("c", 3)).withColumn(
                "units", F.raise_error("disk full").cast("int")
            ),
        )
    assert values(warehouse.read(STOCK)) == [("a", 1)]


def test_concurrent_publish_rejects_stale_transaction(warehouse):
    with pytest.raises(ConcurrentPublishError), warehouse.publish() as stale_txn:
        stale_txn.replace(STOCK, make_stock_df(("slow", 1)))
        add(warehouse, STOCK, ("fast", 1))
    assert values(warehouse.read(STOCK), "store") == ["fast"]


@pytest.mark.parametrize("changes", [{}, NO_BROADCAST_CONF])
def test_upsert_replaces_all_rows_for_key_without_rewriting_base(warehouse, changes):
    add(warehouse, STOCK, ("a", 1), ("a", 2), ("b", 3), ("b", 3))
    base_dirs = warehouse.current().folders[STOCK.name]
    with settings(warehouse.spark, changes):
        add(warehouse, STOCK, ("a", 9), ("c", 4))
        assert values(warehouse.read(STOCK)) == [("a", 9), ("b", 3), ("b", 3), ("c", 4)]
    assert warehouse.current().folders[STOCK.name][:-1] == base_dirs
    assert warehouse.unused_folders() == []


def test_deleted_key_stays_deleted_after_compaction(warehouse):
    add(warehouse, STOCK, *((f"store {n}", n) for n in range(5000)))
    base_dirs = warehouse.current().folders[STOCK.name]
    with warehouse.publish() as txn:
        txn.add(STOCK, make_stock_df(), keys=make_stock_df(("store 1", 0)))
    for i in range(MAX_DATA_DIRS_PER_TABLE):
        add(warehouse, STOCK, ("store 2", -i))
    assert values(warehouse.read(STOCK).filter("units < 3"), "store") == [
        "store 0",
        "store 2",
    ]
    assert warehouse.current().folders[STOCK.name][:1] == base_dirs


def test_empty_upsert_is_noop(warehouse):
    add(warehouse, STOCK, ("a", 1))
    initial_dirs = warehouse.current().folders
    add(warehouse, STOCK)
    assert warehouse.current().folders == initial_dirs


def test_small_writes_are_compacted_without_rewriting_base(warehouse):
    rng = Random(3)
    written_rows = [(f"store {n}", n) for n in range(5000)]
    for table in (STOCK, LOG):
        add(warehouse, table, *written_rows)
    initial_dirs = warehouse.current().folders
    for i in range(2 * MAX_DATA_DIRS_PER_TABLE):
        written_rows.append((f"store {rng.randint(4996, 5002)}", -i))
        for table in (STOCK, LOG):
            add(warehouse, table, written_rows[-1])
    assert values(warehouse.read(STOCK)) == sorted(dict(written_rows).items())
    assert values(warehouse.read(LOG)) == sorted(written_rows)
    for name, data_dirs in warehouse.current().folders.items():
        assert (
            len(data_dirs) <= MAX_DATA_DIRS_PER_TABLE
            and data_dirs[:1] == initial_dirs[name]
        )


def test_upsert_does_not_modify_external_files(warehouse, tmp_path):
    append_input_file(
        tmp_path, STOCK, [{"store": "a", "units": 1}, {"store": "b", "units": 2}]
    )
    external_dir = tmp_path / "stock.parquet"
    initial_contents = {path: path.read_bytes() for path in external_dir.iterdir()}
    with warehouse.publish() as txn:
        txn.adopt(STOCK, str(external_dir))
    add(warehouse, STOCK, ("a", 9))
    assert values(warehouse.read(STOCK)) == [("a", 9), ("b", 2)]
    assert {
        path: path.read_bytes() for path in external_dir.iterdir()
    } == initial_contents


def test_materialize_writes_to_shared_folder(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {SHARED_FOLDER_SETTING: str(tmp_path)}):
            (file_uri,) = materialize(make_stock_df(("a", 1))).inputFiles()
    assert Path(file_uri.removeprefix("file:")).is_relative_to(tmp_path)


def test_scratch_folder_raises_on_cluster_without_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
