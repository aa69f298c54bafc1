"""Sequence packing of document pieces with the best-two-fit bin packing algorithm.

The method is from Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
Pieces of equal length are interchangeable, so the packing is computed on the length histogram,
which has at most `capacity` entries at any scale. Spark then assigns each piece its position. The
result is the same as packing the whole corpus at once; no space is wasted at partition boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tickerstar.functions.sql import PRECEDING_ROWS_FRAME, exprs
from tickerstar.llm.frames import settle

_SLOT_COLUMNS = (
    "slot_length first_turn n_turns per_bin first_sequence first_offset".split()
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`.

    Sequences are numbered from 0, hold at most `capacity` tokens and are filled contiguously from
    offset 0. Other columns are preserved. Ties between equal lengths are broken by id, and each
    duplicate row gets its own position. A length outside 1 to `capacity` raises `ValueError`.
    """
    spark = pieces.sparkSession
    n_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sharded = settle(
        pieces.drop("sequence_id", "offset").selectExpr(
            "struct(*) AS row",
            "length",
            f"pmod(xxhash64(doc_id, piece), {n_shards}) AS shard",
        )
    )
    shard_counts = settle(sharded.groupBy("length", "shard").count())
    valid_length = expr(f"IF(length BETWEEN 1 AND {capacity}, length, NULL)")
    histogram = dict(shard_counts.groupBy(valid_length).sum("count").collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    # `turn` is a piece's rank within its length. Sharding avoids skew from common lengths.
    preceding_count = (
        f"sum(count) OVER (PARTITION BY length ORDER BY shard {PRECEDING_ROWS_FRAME})"
    )
    rank_in_shard = (
        "row_number() OVER (PARTITION BY length, shard ORDER BY row.doc_id, row.piece)"
    )
    shard_offsets = shard_counts.selectExpr(
        "length", "shard", f"coalesce({preceding_count}, 0) AS before"
    )
    # The window needs this shuffle anyway, so a broadcast would save nothing.
    ranked = sharded.join(shard_offsets.hint("merge"), ["length", "shard"]).selectExpr(
        "row", "length", f"before + {rank_in_shard} - 1 AS turn"
    )

    slots = spark.createDataFrame(_build_slot_table(histogram, capacity))
    join_condition = (
        "length = slot_length AND turn >= first_turn AND turn < first_turn + n_turns"
    )
    return ranked.join(broadcast(slots), expr(join_condition)).selectExpr(
        "row.*",
        "first_sequence + (turn - first_turn) DIV per_bin AS sequence_id",
        "first_offset + (turn - first_turn) % per_bin * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its pieces' concatenated `ids`, `doc_ids` and `lengths`."""
    sorted_parts = (
        "array_sort(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(*exprs(sorted_parts))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each bin pattern (piece counts by length) and the number of bins that use it.

    A bin is filled greedily with the longest pieces that fit. Its smallest piece is then replaced
    by the best-fitting pair of unpacked pieces, if that wastes less space. The same pattern would
    repeat until too few pieces of one of its lengths remain, so those bins are emitted in one step.
    That at least halves the count for that length, so the capacity bounds the number of patterns.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    while counts.any():
        remaining, free_space = counts.copy(), capacity
        while (candidates := np.flatnonzero(remaining[: free_space + 1])).size:
            smallest = candidates[-1]
            n_packed = min(remaining[smallest], free_space // smallest)
            remaining[smallest] -= n_packed
            free_space -= n_packed * smallest
        pair = _find_best_pair(remaining, free_space + smallest) if free_space else ()
        if sum(pair) > smallest:
            remaining[smallest] += 1
            np.subtract.at(remaining, list(pair), 1)

        used = counts - remaining
        lengths = np.flatnonzero(used)[::-1]
        n_bins = int((counts[lengths] // used[lengths]).min())
        counts -= n_bins * used
        yield Counter(dict(zip(lengths.tolist(), used[lengths].tolist()))), n_bins


def _find_best_pair(counts: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two available piece lengths with the largest sum within `free_space`, or `()`."""
    lengths = np.flatnonzero(counts[:free_space])
    indices = np.arange(len(lengths))
    partner_idx = np.searchsorted(lengths, free_space - lengths, "right") - 1
    candidates = np.flatnonzero(
        (partner_idx > indices) | ((partner_idx == indices) & (counts[lengths] > 1))
    )
    if not candidates.size:
        return ()
    # Break ties by taking the most balanced pair, which saves the shortest pieces for small gaps.
    best = candidates[::-1][
        np.argmax((lengths + lengths[partner_idx])[candidates[::-1]])
    ]
    return int(lengths[best]), int(lengths[partner_idx[best]])


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Map ranges of piece ranks to sequences and offsets, with one row per pattern and length."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, n_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, per_bin in pattern.items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    per_bin * n_bins,
                    per_bin,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += per_bin * n_bins
            offset += per_bin * length
        sequence_id += n_bins
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
