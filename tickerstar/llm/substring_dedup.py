"""Remove passages that are exact or near duplicates of text in an earlier document.

Paragraphs are matched by MinHash banding and an exact Jaccard test, and clustered by connected
components. A copied passage need not begin or end at a line break, so every sliding window of
`passage_words` words also gets a signature: a single MinHash over its long shingles. Adjacent
windows usually share that MinHash, their *anchor*, and are shuffled as one *run*. Runs with the same
anchor are compared whole, and window by window only if their content differs.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, inline
from pyspark.sql.pandas.types import from_arrow_type

from tickerstar.functions.sql import exprs
from tickerstar.llm.arrays import (
    counts_to_offsets,
    to_binary_array,
    get_parent_indices,
    to_struct_list_array,
    make_text_udf,
    to_utf8_buffer,
)
from tickerstar.llm.clustering import cluster_similar_texts
from tickerstar.llm.frames import (
    IDENTITY,
    select_with_identity,
    settle,
    with_group_aggregates,
)
from tickerstar.llm.similarity import Similarity
from tickerstar.llm.words import Words
from tickerstar.operators.sizing import repartition_if_small
from tickerstar.sources.scratch import working_folder

PARAGRAPH_SIMILARITY = Similarity(
    threshold=0.8,
    shingle_words=5,
    weighted=False,
    min_words=32,
    recall=0.999,
    max_hashes=96,
)

_UNITS_TYPE = "array<struct<start: int, end: int, node: binary>>"
_PARAGRAPHS_TYPE = "array<struct<start: int, end: int, node: binary, wrapped: binary>>"
_MINHASH_RUNS_TYPE = (
    "array<struct<start: int, end: int, anchor: bigint, wording: bigint>>"
)
_RANK_AGGREGATES = {"first": "min(rank)", "last": "max(rank)"}
_SPAN_COLUMNS = [*IDENTITY, "start", "end"]
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_DEDUPED_TEXT_TYPE = pa.struct({"text": pa.binary(), "removed": _SPANS_TYPE})


def dedup_passages(
    docs: DataFrame,
    similarity: Similarity = PARAGRAPH_SIMILARITY,
    passage_words: int = 50,
) -> DataFrame:
    """Deduplicate paragraphs and passages across documents.

    Returns `doc_id`, the remaining `text`, the `removed` byte spans, `source_ids` and `is_shared`.

    A paragraph has at least `similarity.min_words` words, on one line or in a block of shorter
    lines. A line without words ends a block, unless the blocks on both sides are each too short.

    Each cluster of similar paragraphs is kept in the document with the smallest id and removed from
    all others. The same applies to every duplicate window of `passage_words` words, at any position,
    from its first word to its last. Other text is unchanged. `source_ids` lists earlier documents
    that contain the removed text, and `is_shared` is true for both originals and duplicates.

    Null text is treated as empty. Duplicates within one document are kept. Rows with the same id,
    or with null ids, count as one document, and null ids sort last. Every input row is returned.
    """
    if passage_words < similarity.min_words:
        raise ValueError("a passage cannot be shorter than a paragraph")
    ranked_docs = repartition_if_small(select_with_identity(docs))
    lines = ranked_docs.selectExpr(r"explode(split(text, '\n')) AS text")
    # Each word takes at least a byte and a separator.
    long_lines = lines.where(f"octet_length(text) >= {2 * similarity.min_words - 1}")
    paragraphs_udf = make_text_udf(
        partial(_extract_paragraphs, min_words=similarity.min_words), _PARAGRAPHS_TYPE
    )
    paragraphs = settle(ranked_docs.select(*IDENTITY, inline(paragraphs_udf("text"))))
    multiline = paragraphs.where("wrapped IS NOT NULL").selectExpr(
        "CAST(wrapped AS string) AS text"
    )
    cluster_roots = cluster_similar_texts(long_lines.union(multiline), similarity)

    paragraphs = paragraphs.join(cluster_roots, "node", "left").selectExpr(
        *IDENTITY, "start", "end", "coalesce(root, node) AS node"
    )
    passages = _find_duplicate_passages(docs, similarity.min_words, passage_words)

    duplicates = (
        _find_duplicate_units(paragraphs)
        .unionByName(passages)
        .groupBy(*IDENTITY)
        .agg(
            *exprs(
                "array_sort(collect_set(IF(first < rank, struct(start, end), NULL))) AS spans",
                "array_sort(collect_set(IF(first < rank, first, NULL))) AS source_ids",
            )
        )
    )
    remove_spans_udf = arrow_udf(_remove_spans, from_arrow_type(_DEDUPED_TEXT_TYPE))
    docs_with_spans = select_with_identity(docs).join(duplicates, IDENTITY, "left")
    affected_text = expr("IF(size(spans) > 0, CAST(text AS binary), NULL)")
    return docs_with_spans.withColumn(
        "cut", remove_spans_udf(affected_text, "spans")
    ).selectExpr(
        "doc_id",
        "coalesce(CAST(cut.text AS string), text) AS text",
        "cut.removed",
        "coalesce(source_ids, array()) AS source_ids",
        "spans IS NOT NULL AS is_shared",
    )


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return units whose `node` occurs in multiple documents, with the earliest as `first`."""
    with working_folder(units.sparkSession) as scratch_dir:
        with_ranks = with_group_aggregates(
            settle(units, scratch_dir), "node", _RANK_AGGREGATES, _SPAN_COLUMNS
        )
        return settle(with_ranks.where("first < last").select(*_SPAN_COLUMNS, "first"))


def _find_duplicate_passages(
    docs: DataFrame, shingle_words: int, passage_words: int
) -> DataFrame:
    """Return spans exactly covering windows in multiple documents, with the earliest as `first`."""
    ranked_docs = select_with_identity(docs)
    minhash_runs_udf = make_text_udf(
        partial(
            _extract_minhash_runs,
            shingle_words=shingle_words,
            passage_words=passage_words,
        ),
        _MINHASH_RUNS_TYPE,
    )
    with working_folder(docs.sparkSession) as scratch_dir:
        runs = settle(
            repartition_if_small(ranked_docs).select(
                *IDENTITY, inline(minhash_runs_udf("text"))
            ),
            scratch_dir,
        )
        hash_aggregates = {"lowest": "min(wording)", "highest": "max(wording)"}
        candidates = with_group_aggregates(
            runs, "anchor", _RANK_AGGREGATES | hash_aggregates, _SPAN_COLUMNS
        )
        candidates = candidates.where("first < last").selectExpr(
            *_SPAN_COLUMNS,
            "struct(anchor, wording) AS node",
            "lowest < highest AS has_variants",
        )
        ranked_runs = settle(
            with_group_aggregates(
                settle(candidates, scratch_dir), "node", _RANK_AGGREGATES, _SPAN_COLUMNS
            )
        )

    # Later copies of a run are removed whole, so only its first document needs a per-window check.
    excerpts = _extract_excerpts(
        ranked_docs, ranked_runs.where("has_variants AND first = rank")
    )
    hash_passages_udf = make_text_udf(
        partial(_hash_passages, passage_words=passage_words), _UNITS_TYPE
    )
    windows = excerpts.select(
        *IDENTITY, "origin", inline(hash_passages_udf("text"))
    ).selectExpr(*IDENTITY, "origin + start AS start", "origin + end AS end", "node")
    return (
        ranked_runs.where("first < last")
        .select(*_SPAN_COLUMNS, "first")
        .union(_find_duplicate_units(windows))
    )


def _extract_excerpts(docs: DataFrame, span_rows: DataFrame) -> DataFrame:
    """Extract the `text` of each span, with its byte offset in the document as `origin`."""
    spans = span_rows.groupBy(*IDENTITY).agg(
        *exprs("collect_set(struct(start, end)) AS spans")
    )
    text_expr = (
        "CAST(substring(bytes, span.start + 1, span.end - span.start) AS string)"
    )
    excerpts_expr = (
        f"transform(spans, span -> struct(span.start AS origin, {text_expr} AS text))"
    )
    # Bind the bytes to a lambda variable to avoid copying a long text for every span.
    return docs.join(spans, IDENTITY).selectExpr(
        *IDENTITY,
        f"inline(flatten(transform(array(CAST(text AS binary)), bytes -> {excerpts_expr})))",
    )


def _extract_paragraphs(texts: pa.Array, min_words: int) -> pa.Array:
    """Return each paragraph's byte span and fingerprint, and its text as `wrapped` if multiline."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_offsets = lines_by_text.offsets.to_numpy()
    byte_offsets = counts_to_offsets(pc.binary_length(lines).to_numpy() + 1)
    first_line, last_line = _find_paragraph_bounds(
        Words(lines).counts, get_parent_indices(line_offsets), min_words
    )
    paragraph_offsets = np.searchsorted(first_line, line_offsets)
    text_indices = get_parent_indices(paragraph_offsets)
    text_starts = byte_offsets[line_offsets[text_indices]]
    start = byte_offsets[first_line] - text_starts
    end = byte_offsets[last_line + 1] - 1 - text_starts
    data, text_offsets = to_utf8_buffer(texts)
    spans = zip(
        (text_offsets[text_indices] + start).tolist(),
        (text_offsets[text_indices] + end).tolist(),
    )
    contents = [data[low:high].tobytes() for low, high in spans]
    return to_struct_list_array(
        paragraph_offsets,
        start=start,
        end=end,
        node=pa.array(
            [hashlib.sha256(content).digest()[:16] for content in contents], pa.binary()
        ),
        wrapped=pa.array(contents, pa.binary(), mask=first_line == last_line),
    )


def _find_paragraph_bounds(
    n_words: np.ndarray, text_indices: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each paragraph's first and last line, given each line's word count and text index."""
    word_offsets = counts_to_offsets(n_words)
    first = last = np.flatnonzero(n_words)
    # Merge adjacent short lines first, then any remaining short blocks across lines without words.
    for max_distance in (1, len(n_words)):
        is_short = word_offsets[last + 1] - word_offsets[first] < min_words
        is_near = (first[1:] - last[:-1] <= max_distance) & (
            text_indices[first[1:]] == text_indices[last[:-1]]
        )
        merge_indices = np.flatnonzero(is_short[:-1] & is_short[1:] & is_near)
        first = np.delete(first, merge_indices + 1)
        last = np.delete(last, merge_indices)
    has_min_words = word_offsets[last + 1] - word_offsets[first] >= min_words
    return first[has_min_words], last[has_min_words]


def _extract_minhash_runs(
    texts: pa.Array, shingle_words: int, passage_words: int
) -> pa.Array:
    """Group consecutive windows that share a MinHash into runs.

    Returns each run's byte span, MinHash (`anchor`) and content hash (`wording`).
    """
    words = Words(texts)
    shingle_starts = np.arange(max(len(words.starts) - shingle_words + 1, 0))
    hashes = words.hash_runs(shingle_starts, shingle_words)

    # Sliding minimum, doubling the width each step. The index in the low 32 bits gives the argmin.
    minima = (hashes << np.uint64(32)) | shingle_starts.astype(np.uint64)
    width = 1
    while (step := min(width, passage_words - shingle_words + 1 - width)) > 0:
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    window_starts, _ = words.runs(passage_words)
    anchor_indices = minima[window_starts].astype(np.uint32).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(anchor_indices, prepend=-1))
    first_word = window_starts[run_starts]
    lengths = np.diff(run_starts, append=len(window_starts)) + passage_words - 1
    anchors = hashes[anchor_indices[run_starts]].view(np.int64)
    content_hashes = words.hash_runs(first_word, lengths, seed=1).view(np.int64)
    return _build_byte_spans(
        words, first_word, lengths, anchor=anchors, wording=content_hashes
    )


def _hash_passages(texts: pa.Array, passage_words: int) -> pa.Array:
    """Return the byte span and 128-bit hash of every window of `passage_words` words."""
    words = Words(texts)
    window_starts, _ = words.runs(passage_words)
    hash_halves = np.column_stack(
        [words.hash_runs(window_starts, passage_words, seed) for seed in (0, 1)]
    )
    fingerprints = to_binary_array(
        hash_halves.ravel(), 2 * np.arange(len(window_starts) + 1)
    )
    return _build_byte_spans(words, window_starts, passage_words, node=fingerprints)


def _build_byte_spans(
    words: Words,
    first_word: np.ndarray,
    lengths: np.ndarray | int,
    **fields: np.ndarray | pa.Array,
) -> pa.Array:
    """Convert word ranges to per-text lists of `start` and `end` byte offsets, plus `fields`."""
    span_offsets = np.searchsorted(first_word, words.bounds)
    text_starts = words.text_starts[get_parent_indices(span_offsets)]
    start = words.starts[first_word] - text_starts
    end = words.ends[first_word + lengths - 1] - text_starts
    return to_struct_list_array(span_offsets, start=start, end=end, **fields)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its sorted spans removed, and those spans with overlaps merged."""
    span_offsets = counts_to_offsets(
        spans.value_lengths().fill_null(0).to_numpy()
    ).tolist()
    starts, ends = (field.to_numpy().tolist() for field in spans.flatten().flatten())
    results = []
    for text, low, high in zip(texts.to_pylist(), span_offsets, span_offsets[1:]):
        segments, removed_spans, cursor = [], [], 0
        for start, end in zip(starts[low:high], ends[low:high]):
            if not removed_spans or start > cursor:
                segments.append(text[cursor:start])
                removed_spans.append({"start": start})
            cursor = removed_spans[-1]["end"] = max(cursor, end)
        results.append(
            {
                "text": text and b"".join([*segments, text[cursor:]]),
                "removed": removed_spans,
            }
        )
    return pa.array(results, _DEDUPED_TEXT_TYPE)
