"""Null-safe set operations that preserve first-occurrence order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tickerstar.functions.sql import exprs, comma_join
from tickerstar.operators.periods import group_by_period
from tickerstar.operators.sizing import estimated_bytes, fits_broadcast, is_large

_PREFILTER_SIZE_RATIO = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_seen(
    df: DataFrame, columns: Sequence[str], order_col: str = "id"
) -> DataFrame:
    """Deduplicate on `columns`, keeping the minimum `order_col` for each combination."""
    return df.groupBy(*columns).agg(*exprs(f"min({order_col}) AS {order_col}"))


def compare_sets(
    incoming: DataFrame,
    stored: DataFrame,
    columns: Sequence[str],
    order_col: str = "id",
) -> DataFrame:
    """Return the distinct keys of both sides with the minimum incoming `order_col` and `is_stored`.

    `order_col` must be non-null in `incoming`; it is null in the result for keys only in `stored`.
    A single aggregation deduplicates and matches the two sides. Partial aggregation removes
    duplicates before the shuffle, so heavily duplicated rows do not cause skew.
    """
    combined, aggregates = _union_for_comparison(incoming, stored, columns, order_col)
    return combined.groupBy(*columns).agg(*exprs(*aggregates))


def unseen(
    incoming: DataFrame,
    stored: DataFrame,
    columns: Sequence[str],
    order_col: str = "id",
) -> DataFrame:
    """Like `first_seen`, but exclude combinations that already exist in `stored`."""
    return (
        compare_sets(incoming, stored, columns, order_col)
        .filter("NOT is_stored")
        .drop("is_stored")
    )


def find_unseen_by_period(
    incoming: DataFrame,
    stored: DataFrame,
    period: str,
    columns: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Like `unseen` on `period` and `columns`, with the result clustered by period."""
    combined, aggregates = _union_for_comparison(
        incoming, stored, [*columns, period], "id"
    )
    compared = group_by_period(combined, period, columns, aggregates, like)
    return compared.filter("NOT is_stored").drop("is_stored")


def should_prefilter(stored: DataFrame, incoming: DataFrame) -> bool:
    """Return whether `stored` is large enough relative to `incoming` to be worth prefiltering."""
    return is_large(stored) and estimated_bytes(
        stored
    ) >= _PREFILTER_SIZE_RATIO * estimated_bytes(incoming)


def prefilter_stored(
    stored: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows that match an incoming row on `columns`.

    If the batch is small and the table much larger, a broadcast semi join on the batch's hashes
    filters the table during the scan to avoid shuffling it. Otherwise `stored` is returned as is.
    """
    if not should_prefilter(stored, incoming):
        return stored
    hash_expr = f"xxhash64({comma_join(columns)})"
    incoming_hashes = incoming.selectExpr(f"{hash_expr} AS _wanted")
    if not fits_broadcast(incoming_hashes):
        return stored
    return stored.join(
        broadcast(incoming_hashes), expr(f"{hash_expr} = _wanted"), "left_semi"
    )


def _union_for_comparison(
    incoming: DataFrame, stored: DataFrame, columns: Sequence[str], order_col: str
) -> tuple[DataFrame, list[str]]:
    """Return the union of both sides and the aggregate expressions that compare them."""
    combined = incoming.selectExpr(*columns, order_col).union(
        stored.selectExpr(*columns, f"CAST(NULL AS bigint) AS {order_col}")
    )
    return combined, [
        f"max({order_col} IS NULL) AS is_stored",
        f"min({order_col}) AS {order_col}",
    ]
