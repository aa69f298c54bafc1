"""Skew-aware join and running maximum for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tickerstar.functions.sql import PRECEDING_ROWS_FRAME, exprs, comma_join
from tickerstar.operators.sizing import fits_broadcast, prevent_broadcast
from tickerstar.sources.scratch import materialize

_MIN_TASKS = 32
_SLOTS_PER_TASK = 16
_ADAPTIVE_SKEW_JOIN = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


def splits_per_key(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL expression for the number of tasks to split each key's rows across.

    Rows are counted by hash bucket, with a fixed number of buckets per task, so the count needs
    almost no shuffle and its result does not grow with the data. A key is split if its bucket
    exceeds the average row count per task.
    """
    num_tasks = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_TASKS
    )
    bucket_expr = f"pmod(xxhash64({comma_join(keys)}), {num_tasks * _SLOTS_PER_TASK})"
    counts = dict(rows.groupBy(expr(bucket_expr)).count().collect())
    rows_per_task = sum(counts.values()) / num_tasks
    hot_splits = [
        f"{bucket}L, {ceil(n / rows_per_task)}"
        for bucket, n in sorted(counts.items())
        if n > rows_per_task
    ]
    return (
        f"coalesce(try_element_at(map({comma_join(hot_splits)}), {bucket_expr}), 1)"
        if hot_splits
        else "1"
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    salt_by: Sequence[str] = ("id",),
    taken_from: DataFrame | None = None,
    adaptive: bool = False,
) -> DataFrame:
    """Join the lookup `table`, which has few rows per key, to `rows`, which may be skewed.

    A table that is known to be small is broadcast. Otherwise both sides are shuffled, hot keys
    are salted with a hash of `salt_by`, and only the lookup rows for those keys are replicated.
    The salt is deterministic, so a retried task sends each row to the same partition.
    With `null_safe`, null join keys match each other.

    `taken_from` is a DataFrame at least as large as `table`, whose size may already be cached.
    Detecting hot keys requires a scan of `rows`; with `adaptive`, they are handled by Spark's
    adaptive (AQE) skew join instead, provided it is enabled for the session.
    """
    key_aliases = {column: f"_lookup_{column}" for column in on}
    select_exprs = [
        f"{column} AS {key_aliases.get(column, column)}" for column in table.columns
    ]
    conditions = [
        f"{column} {'<=>' if null_safe else '='} {key_aliases[column]}" for column in on
    ]
    if (taken_from is not None and fits_broadcast(taken_from)) or fits_broadcast(table):
        table = broadcast(table.selectExpr(*select_exprs))
    elif adaptive and set(map(rows.sparkSession.conf.get, _ADAPTIVE_SKEW_JOIN)) == {
        "true"
    }:
        table = prevent_broadcast(table.selectExpr(*select_exprs))
    else:
        splits_expr = splits_per_key(rows, on)
        salt_expr = f"explode(sequence(0L, {splits_expr} - 1L)) AS _salt"
        table = prevent_broadcast(table.selectExpr(*select_exprs, salt_expr))
        conditions.append(
            f"pmod(xxhash64({comma_join(salt_by)}), {splits_expr}) = _salt"
        )
    return rows.join(table, expr(" AND ".join(conditions)), how).drop(
        *key_aliases.values(), "_salt"
    )


def assign_range_ids(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Range-partition by `order`, add the partition ID as `name` and materialize the result."""
    partitioned_df = rows.repartitionByRange(*order)
    return materialize(
        partitioned_df.selectExpr("*", f"spark_partition_id() AS {name}")
    )


def with_preceding_max(
    rows: DataFrame,
    *,
    key: str,
    order: Sequence[str],
    block: str,
    value: str,
    name: str,
) -> DataFrame:
    """Add column `name`: the maximum `value` over a key's preceding rows, null for its first row.

    If `value` is a struct that starts with the `order` columns, this is the previous row. `block`
    must be non-decreasing in sort order. Hot keys are split by `block` and each block is scanned
    separately, so only one maximum per block is shuffled to the key's single task.
    """
    is_hot_key = f"{splits_per_key(rows, [key])} > 1"
    blocks_df = rows.selectExpr("*", f"IF({is_hot_key}, {block}, NULL) AS _block")
    cross_block_window = f"PARTITION BY {key} ORDER BY _block {PRECEDING_ROWS_FRAME}"
    block_window = f"PARTITION BY {key}, _block ORDER BY {comma_join(order)} {PRECEDING_ROWS_FRAME}"
    preceding_max_df = (
        blocks_df.filter("_block IS NOT NULL")
        .groupBy(key, "_block")
        .agg(*exprs(f"max({value}) AS _greatest"))
        .selectExpr(
            key, "_block", f"max(_greatest) OVER ({cross_block_window}) AS _carried"
        )
    )
    return blocks_df.join(preceding_max_df, [key, "_block"], "left").selectExpr(
        *rows.columns,
        f"greatest(_carried, max({value}) OVER ({block_window})) AS {name}",
    )
