"""Distributed listing and reading of directories with many small files.

Spark's built-in readers collect the status of every file on the driver before reading, so this
module keeps the listing in a DataFrame instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession

from tickerstar.functions.sql import quoted
from tickerstar.operators.sets import union_all
from tickerstar.operators.sizing import coalesce_small_files, estimate_task_count
from tickerstar.sources.files import FileSystem, list_files, open_on_executor
from tickerstar.sources.scratch import materialize

_BATCH_BYTES = 4 << 20
_ENTRY = pa.schema(
    {"file": pa.string(), "saved_at": pa.int64(), "is_folder": pa.bool_()}
)


class FileTree:
    """Recursive listing of the files in `folder` ending in `suffix`, excluding hidden and empty ones.

    `files` has the columns `file` (relative path), `saved_at` (modification time in microseconds)
    and `path` (full path). Executors list and read the files, and the listing is materialized in
    `scratch`. Falls back to Spark's reader if PyArrow cannot access the file system.
    """

    def __init__(
        self, spark: SparkSession, folder: str, suffix: str, scratch: str | None = None
    ):
        fs = FileSystem(spark, folder)
        self._uri = fs.uri(folder)
        self._scan = None
        root = f"{fs.qualified(folder)}/"
        self._identity = (
            f"substring(path, {len(root) + 1}) AS file",
            "unix_micros(modificationTime) AS saved_at",
        )
        if _is_reachable(self._uri):
            listing = _walk(spark, self._uri, suffix, scratch)
        else:
            self._scan = list_files(spark, folder, f"*{suffix}")
            listing = coalesce_small_files(self._scan).selectExpr(*self._identity)
        self.files = listing.selectExpr(
            "file", "saved_at", f"concat({quoted(root)}, file) AS path"
        )

    def with_content(self, files: DataFrame) -> DataFrame:
        """Add a `content` column to the given files. Files predating the oldest are not opened."""
        if self._scan is None:
            schema = files.selectExpr("*", "CAST(NULL AS binary) AS content").schema
            repartitioned = files.repartition(estimate_task_count(files), "file")
            return repartitioned.mapInArrow(partial(_read, self._uri), schema)
        (min_saved_at,) = files.selectExpr("min(saved_at)").first()
        mtime_filter = (
            "false"
            if min_saved_at is None
            else f"modificationTime >= timestamp_micros({min_saved_at})"
        )
        contents = coalesce_small_files(self._scan.filter(mtime_filter)).selectExpr(
            *self._identity, "content"
        )
        return files.join(contents, ["file", "saved_at"])


def _is_reachable(uri: str) -> bool:
    try:
        fs, root = open_on_executor(uri)
        return fs.get_file_info(root).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _walk(spark: SparkSession, uri: str, suffix: str, scratch: str | None) -> DataFrame:
    """List the tree breadth-first, distributing each level's directories across all cores."""
    folders = spark.sql("SELECT '' AS file")
    levels = []
    while not folders.isEmpty():
        entries = folders.repartition(estimate_task_count(folders), "file").mapInArrow(
            partial(_list_directories, uri, suffix),
            "file string, saved_at bigint, is_folder boolean",
        )
        levels.append(materialize(entries, scratch))
        folders = levels[-1].filter("is_folder").select("file")
    return union_all(levels).filter("NOT is_folder")


def _list_directories(
    uri: str, suffix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the subdirectories and matching files of each input directory.

    Modification times are truncated to Hadoop's millisecond precision, so a file has the same
    identity whether PyArrow or Spark lists it.
    """
    fs, root = open_on_executor(uri)
    for folder in (name for batch in batches for name in batch["file"].to_pylist()):
        entries = []
        for entry in fs.get_file_info(FileSelector(f"{root}/{folder}")):
            file = folder + entry.base_name
            if _is_hidden(entry.base_name):
                continue
            if entry.type == FileType.Directory:
                entries.append({"file": f"{file}/", "is_folder": True})
            elif file.endswith(suffix) and entry.size:
                saved_at = entry.mtime_ns // 1_000_000 * 1_000
                entries.append({"file": file, "saved_at": saved_at, "is_folder": False})
        yield pa.RecordBatch.from_pylist(entries, _ENTRY)


def _is_hidden(name: str) -> bool:
    is_reserved = name.startswith("_") and "=" not in name
    return is_reserved or name.startswith(".") or name.endswith("._COPYING_")


def _read(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, root = open_on_executor(uri)
    for batch in batches:
        contents, n_bytes = [], 0
        for end, file in enumerate(batch["file"].to_pylist(), 1):
            with fs.open_input_file(f"{root}/{file}") as stream:
                contents.append(stream.read())
            n_bytes += len(contents[-1])
            if n_bytes >= _BATCH_BYTES or end == len(batch):
                chunk = batch[end - len(contents) : end]
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
                contents, n_bytes = [], 0
