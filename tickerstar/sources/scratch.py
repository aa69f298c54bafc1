"""Working tables in the shared folder that `spark.checkpoint.dir` names.

An intermediate result that several steps need is written there once. Unlike a cache, it survives
the loss of executors, and its size is known when the next join is planned.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickerstar.sources.files import FileSystem
from tickerstar.sources.parquet import write_parquet

_run_folders: dict[tuple[str, str], str] = {}


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access and that is deleted on application exit."""
    shared_dir = _shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_dir)
    if run_key not in _run_folders:
        run_dir = f"{shared_dir}/tickerstar-{uuid4().hex}"
        fs = FileSystem(spark, run_dir)
        fs.make_folder(run_dir)
        fs.remove_at_exit(run_dir)
        _run_folders[run_key] = run_dir
    return f"{_run_folders[run_key]}/{prefix}-{uuid4().hex[:12]}"


def materialize(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Write `df` to a new table under `parent_dir` (default: scratch space) and read it back."""
    spark = df.sparkSession
    path = f"{parent_dir}/{uuid4().hex}" if parent_dir else scratch_path(spark, "table")
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch directory that is deleted when the block exits, for frequently run jobs."""
    work_dir = scratch_path(spark, "work")
    try:
        yield work_dir
    finally:
        FileSystem(spark, work_dir).remove(work_dir)


def _shared_folder(spark: SparkSession) -> str:
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_mode_folder(spark)


@cache
def _local_mode_folder(spark: SparkSession) -> str:
    temp_dir = "file://" + tempfile.mkdtemp(prefix="tickerstar-")
    FileSystem(spark, temp_dir).remove_at_exit(temp_dir)
    return temp_dir
