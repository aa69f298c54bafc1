"""DataFrame size estimation, and size-based broadcast and partitioning decisions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

BROADCAST_LIMIT_SETTING = "spark.tickerstar.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# Assumed bounds on the ratio of in-memory size to Parquet size. The upper bound only holds for
# fixed-width rows, because long repeated strings can have an arbitrarily high compression ratio.
_LEAST_EXPANSION, _MOST_EXPANSION = 4, 128
# Below this many bytes per core, a compressed file has too few row groups to use every core.
_BYTES_PER_CORE = 8 << 20
_TINY_BYTES = 64 << 10
# From this size up, the added parallelism outweighs the shuffle cost even for cheap per-row work.
MIN_REPARTITION_BYTES = 2 << 20

# A DataFrame's input files are fixed at creation, so its cached size is valid for its lifetime.
_known_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's file-based size estimate, which is very large if statistics are missing."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def row_bytes(dtypes: Iterable[tuple[str, str]]) -> str:
    """Build a SQL expression for a row's uncompressed size from (column name, type) pairs."""
    size_exprs = [
        (
            f"8 + coalesce(octet_length(CAST({name} AS string)), 0)"
            if _is_variable_width(dtype)
            else "8"
        )
        for name, dtype in dtypes
    ]
    return " + ".join(["8L", *size_exprs])


def cache_size(df: DataFrame, size_bytes: int) -> DataFrame:
    """Cache the DataFrame's uncompressed size to avoid measuring it later."""
    _known_sizes[df] = size_bytes
    return df


def measure_sizes(*dfs: DataFrame) -> None:
    """Measure and cache the uncompressed sizes of broadcast candidates in a single job."""
    candidates = [df for df in dfs if df not in _known_sizes and not is_large(df)]
    if candidates:
        row_size_dfs = (
            df.selectExpr(str(index), row_bytes(df.dtypes))
            for index, df in enumerate(candidates)
        )
        combined_df = coalesce_if_tiny(
            reduce(DataFrame.union, row_size_dfs).toDF("at", "size")
        )
        sizes = dict(combined_df.groupBy("at").sum("size").collect())
        for index, df in enumerate(candidates):
            cache_size(df, sizes.get(index, 0))


def is_known_empty(df: DataFrame) -> bool:
    """Return whether the optimizer can prove the DataFrame is empty without running a job."""
    return df._jdf.queryExecution().optimizedPlan().maxRows().toString() == "Some(0)"


def is_tiny(df: DataFrame) -> bool:
    """Return whether the estimated size is a few kilobytes, best handled by a single task."""
    return estimated_bytes(df) <= min(_TINY_BYTES, _get_broadcast_limit(df))


def is_large(df: DataFrame) -> bool:
    """Return whether the size estimate alone rules out a broadcast."""
    return estimated_bytes(df) * _LEAST_EXPANSION > _get_broadcast_limit(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` fits the broadcast limit, measuring it if the estimate is inconclusive."""
    limit = _get_broadcast_limit(df)
    if df not in _known_sizes:
        is_fixed_width = not any(_is_variable_width(dtype) for _, dtype in df.dtypes)
        if is_fixed_width and estimated_bytes(df) * _MOST_EXPANSION <= limit:
            return True
        measure_sizes(df)
    return _known_sizes.get(df, limit + 1) <= limit


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting a DataFrame based on its compressed file size."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df.hint("merge") if estimated_bytes(df) <= threshold else df


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a DataFrame of a few kilobytes to one partition, so grouping needs no shuffle."""
    return df.coalesce(1) if is_tiny(df) else df


def repartition_if_small(df: DataFrame, *keys: str, least_bytes: int = 0) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input already has enough splits, and one below `least_bytes` is not worth a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if least_bytes <= estimated_bytes(df) < num_cores * _BYTES_PER_CORE:
        return df.repartition(num_cores, *keys)
    return df


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for expensive per-row work, with at least one task per core."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size_based_count = min(estimated_bytes(df) // _BYTES_PER_CORE, shuffle_partitions)
    return max(spark.sparkContext.defaultParallelism, size_based_count)


def coalesce_small_files(files_df: DataFrame) -> DataFrame:
    """Coalesce a scan of small files. Spark would otherwise start a task per few dozen files."""
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.coalesce(
        max(num_cores, estimated_bytes(files_df) // _BYTES_PER_CORE)
    )


def _is_variable_width(dtype: str) -> bool:
    return dtype in ("string", "binary") or "<" in dtype


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
