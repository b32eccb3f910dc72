"""Store token ids in Arrow stream files that a trainer can memory-map for random access.

    <folder>/tokens/*.arrows   batches of `input_ids` and `attention_mask`, both fixed-size lists
    <folder>/documents/        Parquet index: the file and position of each document
    <folder>/files/            Parquet manifest: each file with its token and sequence offsets

Documents are packed across sequence boundaries, and only the last sequence of a file is padded.
The `files` manifest is written last and is the source of truth for which files are in the dataset.
Each task attempt uses unique file names, so a failed or retried task may leave an orphaned file
but cannot corrupt the dataset.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.llm.support.encoding import TOKEN_ID, Vocabulary
from stocktide.llm.support.shuffles import settle
from stocktide.llm.support.token_runs import SHARD_BYTES, TokenRun, map_token_runs
from stocktide.llm.support.workers import Batches, from_buffer, ship_package
from stocktide.scaling.windows import Groups
from stocktide.sources.files import FileSystem

SEQUENCES_PER_BATCH = 256

_DOCUMENTS_SCHEMA = "doc_id long, file string, position long, n_tokens long"
_FILES_SCHEMA = "file string, n_tokens long, n_sequences long, first_token long, first_sequence long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    pad_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write tokenized documents to a new folder in `doc_id` order and return the file manifest.

    Each document ends with `end_id`. Token ids are stored as uint16 if the vocabulary fits, and as
    uint32 otherwise. The folder must be accessible to both Spark and PyArrow from every executor.
    The write fails if the folder already contains a dataset.

    Null or empty text produces only `end_id`, and long text is not truncated. Rows are not
    deduplicated; ties on `doc_id` are ordered by text, and null ids come first. Other columns are
    ignored. Empty input produces a dataset with no token files.
    """
    spark = docs.sparkSession
    folder = FileSystem(spark, folder).absolute(folder)

    def write_runs(runs: Iterator[TokenRun], vocabulary: Vocabulary) -> Batches:
        max_token_id = max(len(vocabulary.spellings) - 1, end_id, pad_id)
        dtype = np.uint16 if max_token_id <= np.iinfo(np.uint16).max else np.uint32
        for run_index, run in enumerate(runs):
            name = f"{run.shard:08d}-{run_index:06d}-{uuid.uuid4().hex}.arrows"
            _write_stream(
                f"{folder}/tokens/{name}",
                run.ids.astype(dtype),
                sequence_length,
                pad_id,
            )
            yield pa.record_batch(
                {
                    "doc_id": run.doc_ids,
                    "file": pa.repeat(name, len(run.doc_ids)),
                    "position": run.offsets[:-1],
                    "n_tokens": np.diff(run.offsets),
                }
            )

    doc_index_df = map_token_runs(
        docs, write_runs, _DOCUMENTS_SCHEMA, tokenizer_path, end_id, shard_bytes
    )
    doc_index_df.write.parquet(f"{folder}/documents")

    files_df = settle(
        _read_document_index(spark, folder)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("n_sequences", F.ceil(F.col("n_tokens") / sequence_length))
    )
    sizes = {"first_token": F.col("n_tokens"), "first_sequence": F.col("n_sequences")}
    totals_df = Groups.measure(files_df, keys=[]).with_running_sums(
        files_df, ["file"], sizes
    )
    start_offsets = {name: F.col(name) - size for name, size in sizes.items()}
    totals_df.withColumns(start_offsets).write.parquet(f"{folder}/files")
    return list_token_files(spark, folder)


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file manifest of a completed dataset. File names sort in document order."""
    return spark.read.schema(_FILES_SCHEMA).parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's binary token `ids` and `start`, its token offset in the dataset."""
    folder = FileSystem(spark, folder).absolute(folder)

    def read_file(manifest: pa.Table, doc_index: pa.Table) -> pa.Table:
        (entry,) = manifest.to_pylist()
        ids = TokenFile(f"{folder}/tokens/{entry['file']}").unpadded_ids()
        if len(ids) != entry["n_tokens"]:
            raise ValueError(
                f"{entry['file']} holds {len(ids)} ids, not {entry['n_tokens']}."
            )
        doc_index = doc_index.sort_by("position")
        offsets = np.append(doc_index["position"].to_numpy(), len(ids))
        return pa.table(
            {
                "doc_id": doc_index["doc_id"],
                "start": entry["first_token"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": from_buffer(ids.astype(TOKEN_ID), offsets),
            }
        )

    ship_package(spark)
    return (
        list_token_files(spark, folder)
        .groupBy("file")
        .cogroup(_read_document_index(spark, folder).groupBy("file"))
        .applyInArrow(read_file, "doc_id long, start long, n_tokens long, ids binary")
    )


class TokenFile:
    """Reader for the sequences in one file. Local files are memory-mapped for zero-copy access."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_input_file(path) as source:
            self._batches = list(pa.ipc.open_stream(source))

    def __len__(self) -> int:
        return sum(len(batch) for batch in self._batches)

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return views of the token ids and attention mask for a zero-based sequence index.

        The mask is false for padding.
        """
        if number < 0:
            raise IndexError(number)
        batch_index, row_index = divmod(number, len(self._batches[0]))
        ids, mask = (
            column[row_index].values for column in self._batches[batch_index].columns
        )
        return ids.to_numpy(), mask

    def unpadded_ids(self) -> np.ndarray:
        """Return a copy of all token ids with padding removed."""
        chunks = [
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            for batch in self._batches
        ]
        return pa.concat_arrays(chunks).to_numpy()


def _write_stream(uri: str, ids: np.ndarray, sequence_length: int, pad_id: int) -> None:
    padding = (0, -len(ids) % sequence_length)
    columns = {
        "input_ids": np.pad(ids, padding, constant_values=pad_id),
        "attention_mask": np.pad(np.ones(len(ids), dtype=bool), padding),
    }
    table = pa.table(
        {
            name: pa.FixedSizeListArray.from_arrays(pa.array(values), sequence_length)
            for name, values in columns.items()
        }
    )
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, table.schema
    ) as writer:
        writer.write_table(table, max_chunksize=SEQUENCES_PER_BATCH)


def _read_document_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{folder}/documents")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI or local path to a PyArrow filesystem and path."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix(
            "file:"
        ).removeprefix("//")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
