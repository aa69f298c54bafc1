"""Read and write crawled pages as folders of HTML files."""

from __future__ import annotations

from collections.abc import Iterator
from posixpath import dirname
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickerstar.functions.sql import exprs
from tickerstar.model import Table
from tickerstar.operators.sizing import coalesce_small_files, repartition_if_small
from tickerstar.sources.file_tree import FileTree
from tickerstar.sources.files import FileSystem, list_files, open_on_executor
from tickerstar.sources.parquet import empty_table, read_parquet

# Optional log that a crawler writes alongside its files, with each file's URL and fetch time.
FETCH_LOG = Table("fetches", "file string, url string, fetched_at timestamp_ntz")


def write_page_files(pages: DataFrame, folder: str, n_subfolders: int = 64) -> int:
    """Write each non-empty page to `PAGE_ID.html`, byte for byte, and return the file count.

    Files are sharded across subfolders so that executors can list them in parallel on read.
    """
    file_expr = f"concat(pmod(page_id, {n_subfolders}), '/', page_id, '.html') AS file"
    return _write_files(
        pages.filter("html <> ''").selectExpr(file_expr, "html"), folder
    )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `PAGE_ID.html` files into a pages table, one row per file.

    The file path and modification time are used as `url` and `fetched_at`.
    """
    return coalesce_small_files(list_files(spark, folder, "*.html")).selectExpr(
        "CAST(substring_index(substring_index(path, '/', -1), '.', 1) AS bigint) AS page_id",
        "path AS url",
        "CAST(content AS string) AS html",
        "CAST(modificationTime AS timestamp_ntz) AS fetched_at",
    )


def save_crawls(fetches: DataFrame, folder: str) -> int:
    """Append rows of `crawl_no`, `url`, `html` and `fetched_at` to a `SavedCrawls` folder.

    File names are derived from the URL alone, so URLs must be unique within a crawl.
    """
    file_expr = "format_string('crawl-%06d/page-%s.html', crawl_no, left(sha2(url, 256), 32)) AS file"
    page_files = fetches.selectExpr(file_expr, "url", "html", "fetched_at")
    page_files.select(*FETCH_LOG.columns).write.parquet(
        f"{folder}/{FETCH_LOG.name}", mode="append"
    )
    return _write_files(page_files.select("file", "html"), folder)


class SavedCrawls:
    """Reads arbitrarily named HTML files under a folder, usually one numbered subfolder per crawl.

    A fetch is identified by its relative path (`file`) and modification time (`saved_at`), so an
    overwritten file, or the same file name in a later crawl, counts as a new fetch.
    """

    IDENTITY = ["file", "saved_at"]

    def __init__(self, spark: SparkSession, folder: str, scratch: str | None = None):
        fs = FileSystem(spark, folder)
        log_path = f"{folder}/{FETCH_LOG.name}"
        if fs.exists(log_path):
            self._log = read_parquet(spark, FETCH_LOG, log_path)
        else:
            self._log = empty_table(spark, FETCH_LOG)
        self._tree = FileTree(spark, folder, ".html", scratch)

    def fetches(self) -> DataFrame:
        """Return each file's key columns, `crawl_no`, `url` and `fetched_at` without opening it.

        For files missing from `FETCH_LOG`, `url` and `fetched_at` fall back to the file path and
        modification time.
        """
        latest_log_entries = self._log.groupBy("file").agg(
            *exprs("max(struct(fetched_at, url)) AS logged")
        )
        listing = self._tree.files.selectExpr(
            "*", "CAST(timestamp_micros(saved_at) AS timestamp_ntz) AS modified"
        )
        return listing.join(latest_log_entries, "file", "left").selectExpr(
            *self.IDENTITY,
            "try_cast(regexp_extract(file, '^[^/0-9]*([0-9]+)/') AS int) AS crawl_no",
            "coalesce(logged.url, path) AS url",
            "nvl2(logged, logged.fetched_at, modified) AS fetched_at",
        )

    def with_html(self, fetches: DataFrame) -> DataFrame:
        """Add an `html` column to the given fetches. Files predating the oldest are not opened."""
        contents = self._tree.with_content(fetches)
        return contents.selectExpr(
            "* EXCEPT (content)", "CAST(content AS string) AS html"
        )

    def pages(self) -> DataFrame:
        """Return all files as a pages table, with a hash of `file` and `saved_at` as `page_id`."""
        return self.with_html(self.fetches()).selectExpr(
            "xxhash64(file, saved_at) AS page_id", "url", "html", "fetched_at"
        )


def _write_files(page_files: DataFrame, folder: str) -> int:
    """Write each row's `html` to its `file` as UTF-8 and return the file count.

    Spark's writers choose their own file names and add line endings, so executors write these
    directly. Each file is written to a temporary path and renamed once complete, and task retries
    are idempotent.
    """
    fs = FileSystem(page_files.sparkSession, folder)
    fs.make_folder(folder)
    uri = fs.uri(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        executor_fs, root = open_on_executor(uri)
        for batch in batches:
            paths = [f"{root}/{file}" for file in batch["file"].to_pylist()]
            for subfolder in set(map(dirname, paths)):
                executor_fs.create_dir(subfolder)
            for path, html in zip(paths, batch["html"]):
                temp_path = f"{path}.{uuid4().hex}.tmp"
                with executor_fs.open_output_stream(temp_path) as stream:
                    stream.write(html.as_buffer())
                executor_fs.move(temp_path, path)
            yield pa.record_batch({"n_files": [len(paths)]})

    file_counts = repartition_if_small(page_files, "file").mapInArrow(
        write_partition, "n_files bigint"
    )
    return file_counts.agg(*exprs("coalesce(sum(n_files), 0)")).first()[0]
