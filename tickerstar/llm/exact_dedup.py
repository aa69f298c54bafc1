"""Sort-based exact deduplication of documents. Runs entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerstar.llm.frames import (
    IDENTITY,
    drop_duplicate_docs,
    rank_to_id,
    select_with_identity,
    settle,
)
from tickerstar.operators.sizing import MIN_REPARTITION_BYTES, repartition_if_small
from tickerstar.operators.skew import lookup, splits_per_key

# Sampled range partition keys are collected to the driver, so use only a content prefix and hash.
_SPLITTER_BYTES = 16


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with identical normalised text and flag the row to keep.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256`.

    Normalisation collapses each run of ASCII whitespace to a single space. The row with the
    smallest id in each group is kept. Texts are compared byte for byte, never by hash alone.

    Null text is treated as empty, and null ids sort last. Every row is returned, and exactly one
    per group is `kept`, even if its id is duplicated.
    """
    return _flag_duplicates(docs).selectExpr(
        "doc_id",
        f"{rank_to_id('keep_rank')} AS keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, preserving all columns."""
    return drop_duplicate_docs(docs, _flag_duplicates(docs).filter("group_size > 1"))


def normalize_whitespace(text: str) -> str:
    """Return SQL that collapses each whitespace run to one space and casts the text to binary.

    Literal replacements are several times faster than a regex that matches every space.
    """
    for code in range(0x09, 0x0E):
        text = f"replace({text}, chr({code}), ' ')"
    return f"CAST(IF(contains({text}, '  '), regexp_replace({text}, '  +', ' '), {text}) AS binary)"


def _flag_duplicates(docs: DataFrame) -> DataFrame:
    """Flag duplicates by sorting. Skewed groups are salted and their partial results merged."""
    df = repartition_if_small(
        select_with_identity(docs), *IDENTITY, least_bytes=MIN_REPARTITION_BYTES
    )
    df = df.selectExpr(
        "doc_id", "rank", "tag", f"{normalize_whitespace('text')} AS content"
    )
    n_splits = splits_per_key(df, ["content"])
    salted = df.selectExpr(
        "*", "1L AS size", f"pmod(xxhash64(rank, tag), {n_splits}) AS piece"
    )
    columns = [
        "doc_id",
        "rank",
        "tag",
        "keep_rank",
        "group_size",
        "kept",
        "text_sha256",
    ]
    if n_splits == "1":
        return _annotate_sorted_runs(salted).select(*columns)

    candidate_content = f"IF(kept AND {n_splits} > 1, content, NULL) AS content"
    runs = settle(_annotate_sorted_runs(salted).selectExpr(*columns, candidate_content))
    candidates = runs.filter("content IS NOT NULL").selectExpr(
        "content", "rank", "tag", "group_size AS size", "0L AS piece"
    )
    canonical = (
        _annotate_sorted_runs(candidates)
        .filter("kept")
        .selectExpr(
            "text_sha256",
            "rank AS best_rank",
            "tag AS best_tag",
            "group_size AS whole_size",
        )
    )
    merged = lookup(
        runs.select(*columns), settle(canonical), ["text_sha256"], salt_by=["rank"]
    )
    return merged.selectExpr(
        "doc_id",
        "rank",
        "tag",
        "coalesce(best_rank, keep_rank) AS keep_rank",
        "coalesce(whole_size, group_size) AS group_size",
        "kept AND coalesce(rank = best_rank AND tag = best_tag, true) AS kept",
        "text_sha256",
    )


def _annotate_sorted_runs(df: DataFrame) -> DataFrame:
    """Add `kept`, `keep_rank`, `group_size` and `text_sha256` for each run of identical content.

    Range partitioning is the only shuffle, as it satisfies the windows' required distribution.
    """
    partition_cols = ["lead", "digest", "piece"]
    ordered_window = "PARTITION BY lead, digest, piece ORDER BY content, rank, tag"
    cumulative_window = f"{ordered_window} ROWS UNBOUNDED PRECEDING"
    run_window = "PARTITION BY lead, digest, piece, run_no"
    return (
        df.selectExpr(
            "*",
            f"substring(content, 1, {_SPLITTER_BYTES}) AS lead",
            "xxhash64(content) AS digest",
        )
        .repartitionByRange(*partition_cols)
        .selectExpr(
            "*", f"NOT (content <=> lag(content) OVER ({ordered_window})) AS kept"
        )
        .selectExpr(
            "*",
            f"count_if(kept) OVER ({cumulative_window}) AS run_no",
            "sha2(content, 256) AS text_sha256",
        )
        .selectExpr(
            "*",
            f"min(rank) OVER ({run_window}) AS keep_rank",
            f"sum(size) OVER ({run_window}) AS group_size",
        )
    )
