"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each benchmark item is split into sliding word windows, and each window is a set of shingles. A
passage that meets the containment threshold must include one of the window's rarest shingles, its
*prefix*. Only prefix shingles are joined with the corpus, so common phrases yield no candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_set, explode, expr

from tickerstar.functions.sql import exprs
from tickerstar.llm.arrays import (
    to_list_array,
    get_parent_indices,
    to_struct_list_array,
    make_text_udf,
)
from tickerstar.llm.frames import (
    IDENTITY,
    NON_NULL_TEXT,
    drop_rows,
    select_with_identity,
    settle,
)
from tickerstar.llm.words import Words, extract_words
from tickerstar.operators.sizing import repartition_if_small
from tickerstar.operators.skew import lookup

# Cap the per-task bitmap at 16 MB. A denser bitmap only sends more false positives to the join.
_MAX_BITMAP_BITS = 27
_BITS_PER_SHINGLE = 1024


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Report each document's overlap with the benchmark.

    Returns `doc_id`, `n_words`, `n_hit` (words covered by a match), `spans` (matches as word
    offsets), `items` (matched item ids, sorted as strings) and `contaminated`.

    `benchmark` must have `item_id` and `text` columns. A window is `window_words` consecutive words
    of an item, or the whole item if it is shorter. It matches a document span of the same length if
    at least a `containment` fraction of its shingles (all by default) appear at the same positions.

    Null texts have no words, and items without words have no windows. Items with a null id still
    match but are omitted from `items`. Duplicate items count once. Rows are checked independently.
    """
    report = _build_contamination_report(
        docs, benchmark, window_words, shingle_words, containment
    )
    return report.drop(*IDENTITY)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    report = _build_contamination_report(
        docs, benchmark, window_words, shingle_words, containment
    )
    return drop_rows(docs, settle(report.filter("contaminated").select(*IDENTITY)))


def _build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    containment: float,
) -> DataFrame:
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    corpus = repartition_if_small(select_with_identity(docs))
    windows = settle(
        _build_benchmark_windows(benchmark, window_words, shingle_words, containment)
    )
    sizes = sorted(
        size for (size,) in windows.select("shingle_words").distinct().collect()
    )
    prefixes = settle(_select_prefix_shingles(windows, corpus, sizes))

    probe = make_text_udf(
        partial(
            _probe_texts,
            bitmap=_build_bitmap(prefixes),
            sizes=sizes,
            reach=window_words - 1,
        ),
        "struct<n_words: bigint, "
        "found: array<struct<shingle: bigint, at: int, context_at: int, context: binary>>>",
    )
    probed = corpus.select("doc_id", *IDENTITY, probe("text").alias("probe"))
    probed = settle(probed.select("doc_id", *IDENTITY, "probe.*"))
    hits = (
        _find_occurrences(probed, prefixes)
        .groupBy(*IDENTITY)
        .agg(
            *exprs(
                "array_sort(collect_set(struct(start, start + size(words) AS end))) AS spans",
                "array_sort(array_distinct(flatten(collect_set(items)))) AS items",
            )
        )
    )
    hit_positions = (
        "array_distinct(flatten(transform(spans, s -> sequence(s.start, s.end - 1))))"
    )
    return (
        probed.drop("found")
        .join(hits, IDENTITY, "left")
        .selectExpr(
            *IDENTITY,
            "doc_id",
            "n_words",
            f"CAST(coalesce(array_size({hit_positions}), 0) AS bigint) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(items, array()) AS items",
            "spans IS NOT NULL AS contaminated",
        )
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, containment: float
) -> DataFrame:
    """Return each distinct window's `words`, `items`, `shingles` and minimum overlap (`needed`)."""
    starts = f"sequence(1, greatest(size(words) - {window_words - 1}, 1))"
    hash_shingles = make_text_udf(
        partial(_hash_shingles, size=shingle_words), "array<bigint>"
    )
    return (
        benchmark.selectExpr(
            "CAST(item_id AS string) AS item",
            f"{extract_words(NON_NULL_TEXT)} AS words",
        )
        .filter("size(words) > 0")
        .selectExpr(
            "item",
            f"explode(transform({starts}, n -> slice(words, n, {window_words})))",
        )
        .toDF("item", "words")
        .groupBy("words")
        .agg(collect_set("item").alias("items"))
        .withColumn("shingles", hash_shingles(array_join("words", " ")))
        .selectExpr(
            "*",
            f"least(size(words), {shingle_words}) AS shingle_words",
            f"CAST(ceil({containment}BD * size(shingles)) AS int) AS needed",
        )
    )


def _select_prefix_shingles(
    windows: DataFrame, corpus: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Select each window's rarest shingles in the corpus. Any match must contain at least one."""
    window_shingles = windows.selectExpr(
        "*",
        "size(shingles) - needed + 1 AS prefix_size",
        "posexplode(shingles) AS (place, shingle)",
    ).drop("shingles")
    find_candidates = make_text_udf(
        partial(
            _find_candidate_shingles, bitmap=_build_bitmap(window_shingles), sizes=sizes
        ),
        "array<bigint>",
    )
    counts = (
        corpus.select(explode(find_candidates("text")).alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    rarity_window = "PARTITION BY words ORDER BY count NULLS FIRST, shingle, place"
    return (
        window_shingles.join(counts, "shingle", "left")
        .selectExpr("*", f"row_number() OVER ({rarity_window}) AS rarity")
        .filter("rarity <= prefix_size AND count > 0")
        .select("shingle", "place", "words", "items", "shingle_words", "needed")
    )


def _find_occurrences(probed: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on prefix shingles, apply length and position filters, and verify the words match."""
    candidates = probed.selectExpr(*IDENTITY, "n_words", "inline(found)")
    context_words = extract_words("CAST(context AS string)")
    span_words = (
        f"slice({context_words}, greatest(start - context_at, 0) + 1, size(words))"
    )
    is_match = "n -> slice(stretch, n, shingle_words) = slice(words, n, shingle_words)"
    n_matches = (
        f"size(filter(sequence(1, size(words) - shingle_words + 1), {is_match}))"
    )
    return (
        lookup(candidates, prefixes, ["shingle"], "inner", salt_by=["rank", "at"])
        .selectExpr("*", "at - place AS start")
        .filter("size(words) <= n_words AND start BETWEEN 0 AND n_words - size(words)")
        # Bind the span to a lambda variable to avoid recomputing it for every shingle.
        .filter(f"exists(array({span_words}), stretch -> {n_matches} >= needed)")
    )


def _build_bitmap(shingles: DataFrame) -> np.ndarray:
    """Build a bitmap filter over `shingle` so tasks can skip shingles that have no join match."""
    bits = min(
        (shingles.count() * _BITS_PER_SHINGLE + 64).bit_length(), _MAX_BITMAP_BITS
    )
    slot_masks = (
        shingles.groupBy(expr(f"shiftright(shingle & {2**bits - 1}, 6) AS slot"))
        .agg(*exprs("bit_or(shiftleft(1L, CAST(shingle & 63 AS int))) AS mask"))
        .toArrow()
    )
    bitmap = np.zeros(2**bits // 64, "<i8")
    bitmap[slot_masks["slot"].to_numpy()] = slot_masks["mask"].to_numpy()
    return bitmap.view(np.uint8)


def _filter_shingles_by_bitmap(
    words: Words, bitmap: np.ndarray, sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingles whose bit is set, their starting word indices, and per-text offsets."""
    shingles = [np.zeros(0, np.int64)]
    starts_by_size = [np.zeros(0, np.int64)]
    for size in sizes:
        starts, _ = words.runs(size)
        hashes = words.hash_runs(starts, size).view(np.int64)
        in_bitmap = (
            bitmap[(hashes >> 3) & (len(bitmap) - 1)] >> (hashes & 7).astype(np.uint8)
        ) & 1
        candidate_idx = np.flatnonzero(in_bitmap.view(bool))
        shingles.append(hashes[candidate_idx])
        starts_by_size.append(starts[candidate_idx])
    starts = np.concatenate(starts_by_size)
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    return (
        np.concatenate(shingles)[order],
        starts,
        np.searchsorted(starts, words.bounds),
    )


def _hash_shingles(texts: pa.Array, size: int) -> pa.Array:
    hashes, bounds = Words(texts).shingles(size)
    return to_list_array(hashes.view(np.int64), bounds)


def _find_candidate_shingles(
    texts: pa.Array, bitmap: np.ndarray, sizes: Sequence[int]
) -> pa.Array:
    shingles, _, bounds = _filter_shingles_by_bitmap(Words(texts), bitmap, sizes)
    return to_list_array(shingles, bounds)


def _probe_texts(
    texts: pa.Array, bitmap: np.ndarray, sizes: Sequence[int], reach: int
) -> pa.Array:
    """Return each text's word count and candidate shingles, with `reach` context words per side."""
    words = Words(texts)
    shingles, starts, bounds = _filter_shingles_by_bitmap(words, bitmap, sizes)
    text_idx = get_parent_indices(bounds)
    text_starts = words.bounds[text_idx]
    context_first = np.maximum(starts - reach, text_starts)
    context_last = np.minimum(starts + reach, words.bounds[text_idx + 1] - 1)
    candidates = to_struct_list_array(
        bounds,
        shingle=shingles,
        at=starts - text_starts,
        context_at=context_first - text_starts,
        context=words.excerpts(context_first, context_last),
    )
    return pa.StructArray.from_arrays([words.counts, candidates], ["n_words", "found"])
