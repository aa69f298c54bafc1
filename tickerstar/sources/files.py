"""File operations missing from the Spark API, for any file system that Spark can read."""

from __future__ import annotations

from uuid import uuid4

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list matching files with their `path`, `uri`, `modificationTime` and `content`.

    A file is opened only if its content is selected.
    """
    reader = spark.read.format("binaryFile")
    files = reader.load(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    return files.selectExpr("*", "_metadata.file_path AS uri")


def open_on_executor(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a local, HDFS, S3 or GCS URI to a PyArrow file system and path for Python tasks."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the path as a URI with scheme and host, for use by other tools."""
        return self._fs.makeQualified(self._path(path)).toUri().toString()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path as it appears in Spark's file listings."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the entry names in a folder, or an empty list if it does not exist."""
        statuses = self._fs.globStatus(self._path(f"{folder}/*")) or []
        return [statuses[i].getPath().getName() for i in range(len(statuses))]

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def last_file(self, folder: str, suffix: str) -> str | None:
        """Return the path of the last file, by name, ending in `suffix`, or None if none match."""
        statuses = self._fs.globStatus(self._path(f"{folder}/*{suffix}"))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, path: str, text: str) -> None:
        """Create a text file atomically via a temporary file. Never overwrites an existing file."""
        temp_path = f"{path}.{uuid4().hex}.tmp"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising `FileExistsError` if the target already exists."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        self._fs.deleteOnExit(self._path(path))
