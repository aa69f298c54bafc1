"""Consecutive row numbering without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, expr

from tickerstar.functions.sql import exprs, comma_join
from tickerstar.operators.sizing import fits_broadcast, is_tiny, cache_size, row_bytes
from tickerstar.sources.scratch import materialize

BLOCK_BITS = 14
MAX_LISTED_BLOCKS = 256

# Each row of the key bitmap covers 512 keys in eight 64-bit words.
_BITMAP_WORD_COLUMNS = [f"_word{i}" for i in range(8)]


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    start: int = 0,
    *,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Set `id_col` to consecutive numbers from `start`, ordered by `order_by`.

    The sort key must be unique and begin with a non-null bigint. That column is split into blocks
    of `2 ** block_bits` values, which bounds the work per task however the values are distributed.
    Each block is numbered independently and offset by the sizes of the preceding blocks. The result
    is deterministic across partitionings and retries. Counting the blocks takes an extra pass.
    """
    if is_tiny(df):
        other_cols = (column for column in df.columns if column != id_col)
        ordered = df.coalesce(1).sortWithinPartitions(*order_by)
        return ordered.selectExpr(
            f"monotonically_increasing_id() + {start}L AS {id_col}", *other_cols
        )
    return _with_offsets(df, order_by, "1L", id_col, start, block_bits)


def number_without_shuffle(
    df: DataFrame, key: str, id_col: str, start: int = 0, scratch_dir: str | None = None
) -> DataFrame | None:
    """Like `number_rows` for a single bigint key, but without shuffling the input rows.

    A bitmap of the keys is written to `scratch_dir` and broadcast. Each row is ranked by counting
    the set bits below its key. Returns None if a key is null or duplicated, if the bitmap is too
    large to broadcast, or if the input is too small to benefit.
    """
    if is_tiny(df):
        return None
    span = f"shiftright({key}, 9)"
    word_index = f"(shiftright({key}, 6) & 7)"
    bit_index = f"CAST({key} & 63 AS int)"
    word_aggs = (
        f"bit_or(IF({word_index} = {i}, shiftleft(1L, {bit_index}), 0L)) AS {word}"
        for i, word in enumerate(_BITMAP_WORD_COLUMNS)
    )
    bitmap = df.groupBy(*exprs(f"{span} AS _span")).agg(
        *exprs("count(*) AS _size", *word_aggs)
    )
    n_keys = " + ".join(f"bit_count({word})" for word in _BITMAP_WORD_COLUMNS)
    metrics = Observation()
    totals = (
        f"count_if(_size > {n_keys}) AS n_faults",
        f"sum({row_bytes(bitmap.dtypes)}) AS n_bytes",
    )
    bitmap = materialize(bitmap.observe(metrics, *exprs(*totals)), scratch_dir)
    if metrics.get["n_faults"] or not fits_broadcast(
        cache_size(bitmap, metrics.get["n_bytes"] or 0)
    ):
        return None

    offsets = _with_offsets(bitmap, ["_span"], "_size", "_start", start, BLOCK_BITS)
    n_below = " + ".join(
        f"CASE WHEN {word_index} > {i} THEN bit_count({word}) "
        f"WHEN {word_index} = {i} THEN bit_count({word} & ~shiftleft(-1L, {bit_index})) ELSE 0 END"
        for i, word in enumerate(_BITMAP_WORD_COLUMNS)
    )
    return df.join(broadcast(offsets), expr(f"{span} = _span"), "left").selectExpr(
        f"_start + {n_below} AS {id_col}",
        *(column for column in df.columns if column != id_col),
    )


def number_sorted(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    start: int,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Like `number_rows` for a unique sort key of any type. Writes sorted rows to `scratch_dir`."""
    ordered = df.orderBy(*order_by).selectExpr(
        "*", f"monotonically_increasing_id() AS {id_col}"
    )
    return number_rows(materialize(ordered, scratch_dir), [id_col], id_col, start)


def _with_offsets(
    df: DataFrame,
    order_by: Sequence[str],
    size: str,
    output_col: str,
    start: int,
    block_bits: int,
) -> DataFrame:
    """Set `output_col` to `start` plus the cumulative `size` of all preceding rows."""
    block_expr = f"shiftright({order_by[0]}, {block_bits})"
    window = (
        f"PARTITION BY _block ORDER BY {comma_join(order_by)} ROWS UNBOUNDED PRECEDING"
    )
    result = df.selectExpr("*", f"{block_expr} AS _block").selectExpr(
        "*", f"sum({size}) OVER ({window}) - {size} AS _within"
    )

    blocks = (
        df.groupBy(*exprs(block_expr))
        .agg(*exprs(f"sum({size})"))
        .toDF("_number", "_size")
    )
    sizes = sorted(blocks.take(MAX_LISTED_BLOCKS + 1))
    if len(sizes) <= MAX_LISTED_BLOCKS:
        offsets = accumulate((total for _, total in sizes), initial=start)
        entries = comma_join(
            f"{block}L, {offset}L" for (block, _), offset in zip(sizes, offsets)
        )
        result = result.selectExpr("*", f"map({entries or '0L, 0L'})[_block] AS _first")
    else:
        # Too many blocks for a map literal. Recurse on the much smaller table of block sizes.
        blocks = materialize(blocks)
        block_offsets = _with_offsets(
            blocks, ["_number"], "_size", "_start", start, BLOCK_BITS
        )
        block_offsets = block_offsets.selectExpr(
            "_number AS _block", "_start AS _first"
        )
        result = result.join(block_offsets, "_block", "left")
    return result.selectExpr(
        f"_first + _within AS {output_col}", *(c for c in df.columns if c != output_col)
    )
