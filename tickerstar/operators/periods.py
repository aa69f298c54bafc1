"""Co-locate duplicate rows and cluster by period in a single shuffle.

Tables are partitioned by period, so hash-partitioned rows would need a second shuffle before being
written. The driver collects only one row per period.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tickerstar.functions.sql import exprs, comma_join, quoted
from tickerstar.operators.sizing import is_large

TASK = "_task"
ROWS_PER_TASK = 250_000

_LEAST_ROWS_PER_TASK = 1_000
_SLOTS = 64


def period_slot_expr(hash_expr: str) -> str:
    """Return a SQL expression for the hash bucket (slot) used to count rows within a period."""
    return f"pmod({hash_expr}, {_SLOTS})"


def repartition_by_period(
    rows: DataFrame, period: str, hash_expr: str, like: DataFrame | None = None
) -> DataFrame | None:
    """Shuffle into partitions of up to about `ROWS_PER_TASK` rows, with the partition ID in `TASK`.

    Small periods share a partition. Large ones are split by `hash_expr`, so rows with the same
    period and hash are co-located. Returns None if the hashes are skewed enough to overload a
    task.

    Counting takes an extra pass. `like` can supply a cheaper DataFrame with three columns: the same
    periods, a hash or slot that is equal whenever `hash_expr` is, and the row count.
    """
    spark = rows.sparkSession
    hashes = rows.selectExpr(period, hash_expr, "1L") if like is None else like
    by_slot = hashes.toDF("period", "mark", "n_rows").groupBy(
        *exprs("period", period_slot_expr("mark"))
    )
    slot_counts = by_slot.agg(*exprs("sum(n_rows) AS count"))
    aggregates = exprs(
        "sum(count) AS size", f"max(count) - sum(count) DIV {_SLOTS} AS excess"
    )
    period_stats = slot_counts.groupBy("period").agg(*aggregates).collect()
    if not period_stats:
        return rows.selectExpr("*", f"0 AS {TASK}")
    if any(stats.excess > ROWS_PER_TASK for stats in period_stats):
        return None

    period_stats.sort(key=lambda stats: (stats.period is None, stats.period))
    *offsets, n_rows = accumulate((stats.size for stats in period_stats), initial=0)
    rows_per_core = ceil(n_rows / spark.sparkContext.defaultParallelism)
    target_size = min(ROWS_PER_TASK, max(rows_per_core, _LEAST_ROWS_PER_TASK))
    values = comma_join(
        f"({'NULL' if value is None else quoted(str(value))}, {offset}L, {size}L)"
        for (value, size, _), offset in zip(period_stats, offsets)
    )
    period_offsets = spark.sql(
        f"SELECT CAST(col1 AS {dict(rows.dtypes)[period]}), col2, col3 FROM VALUES {values}"
    ).toDF("_period", "_first", "_size")
    task_id = (
        f"CAST((_first + pmod({hash_expr}, _size)) DIV {target_size} AS int) AS {TASK}"
    )
    joined = rows.join(broadcast(period_offsets), expr(f"{period} <=> _period"), "left")
    return joined.selectExpr(*rows.columns, task_id).repartitionById(
        ceil(n_rows / target_size), TASK
    )


def group_by_period(
    rows: DataFrame,
    period: str,
    columns: Sequence[str],
    aggregates: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Aggregate by `period` and `columns`, and cluster the result by period.

    Skewed input is aggregated before it is clustered, at the cost of a second shuffle.
    """
    partitioned = repartition_by_period(
        rows, period, f"xxhash64({comma_join(columns)})", like
    )
    if partitioned is None:
        groups = (
            rows.groupBy(*columns, period)
            .agg(*exprs(*aggregates))
            .hint("rebalance", period)
        )
    else:
        groups = (
            partitioned.groupBy(TASK, *columns, period)
            .agg(*exprs(*aggregates))
            .drop(TASK)
        )
    return groups.sortWithinPartitions(period)


def is_clustered_by_period(rows: DataFrame, period: str) -> bool:
    """Return whether the input is large and clustered by period well enough to skip a shuffle."""
    if not is_large(rows):
        return False
    pairs = rows.selectExpr(
        "spark_partition_id() AS task", f"{period} AS period"
    ).distinct()
    return pairs.selectExpr(
        "count(*) <= 2 * (count(DISTINCT task) + count(DISTINCT period))"
    ).first()[0]
