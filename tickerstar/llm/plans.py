"""Entry points that expose each corpus operator as a function of `(spark, data_dir)`.

`data_dir` contains `documents`, `pages`, `benchmark` and `labels` as `NAME.parquet`. Large outputs,
such as texts and token ids, are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickerstar.functions.sql import exprs
from tickerstar.llm.decontamination import find_contamination
from tickerstar.llm.exact_dedup import find_exact_duplicates
from tickerstar.llm.frames import settle
from tickerstar.llm.language_id import fit_language_model, identify_languages
from tickerstar.llm.line_dedup import dedup_lines
from tickerstar.llm.near_dedup import find_near_duplicates
from tickerstar.llm.packing import pack_pieces
from tickerstar.llm.quality import fit_quality_model, score_quality
from tickerstar.llm.substring_dedup import dedup_passages
from tickerstar.llm.tokenizing import tokenize_documents
from tickerstar.llm.url_filter import (
    ALLOW,
    BLOCK,
    host_contains_any,
    classify_urls,
    create_listed_rules,
    apply_listed_rules,
    mine_rules,
)
from tickerstar.llm.warc import parse_page_id, read_warc, write_warc
from tickerstar.sources.scratch import scratch_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

# (host, path, verdict) rules that take precedence over mined rules.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# Hostname keywords that indicate adult content, gambling, drugs, advertising or spam.
UNWANTED_WORDS = (
    "adult porn xxx bets betting casino poker pills viagra ads spam warez".split()
)

# Holdout splits: documents excluded from each model's training so that it can be evaluated on them.
_FOLD = "crc32(CAST(CAST(doc_id AS string) AS binary))"
LANGUAGE_HELD_OUT = f"({_FOLD} % 4 <=> 2)"
QUALITY_HELD_OUT = f"({_FOLD} % 3 <=> 1)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and the remaining text's digest."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from it."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS bigint) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack `docs`, returning each piece's position and a checksum of its token ids.

    `tokenizer_dir` defaults to `$TOKENIZER_DIR`.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_documents(
        docs, tokenizer_path, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )
    checksummed = pieces.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return pack_pieces(checksummed, SEQUENCE_TOKENS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, then read them back and return the record metadata."""
    warc_dir = scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).selectExpr(
        f"{parse_page_id('record_id')} AS page_id",
        "payload_bytes",
        "coalesce(sha2(payload, 256), substring_index(payload_digest, ':', -1)) AS payload_digest",
        "IF(error IS NULL, record_type, raise_error(concat(error, ' in ', file))) AS record_type",
        f"{parse_page_id('refers_to')} AS refers_to",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the passages removed as exact or near duplicates of those in earlier documents."""
    return dedup_passages(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "is_shared AS has_repeat",
        "CAST(size(removed) AS bigint) AS n_removed",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS removed_bytes",
        "get(source_ids, 0) AS first_source_id",
        "sha2(text, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(f"NOT {LANGUAGE_HELD_OUT}"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to rules mined from labels.

    A URL is labelled `block` if its host contains one of the `UNWANTED_WORDS`. Otherwise its label
    comes from the matching listed rule, or else from the document whose id ends its path: `block`
    if that is toxic or low quality. Labels are only used for mining; all verdicts come from rules.
    """
    pages = read_table(spark, data_dir, "pages")
    rules = create_listed_rules(spark, URL_RULES)
    urls = settle(pages.select("url").distinct())
    url_doc_ids = urls.selectExpr(
        "url",
        r"try_cast(regexp_extract(url, '/([0-9]+)(/|\\.html)?([?#]|$)') AS bigint) AS doc_id",
    )
    doc_labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(*exprs("bool_or(toxic = 1 OR quality = 0) AS is_bad"))
    )
    label = f"""CASE WHEN {host_contains_any(UNWANTED_WORDS)} THEN '{BLOCK}'
                     WHEN verdict IS NOT NULL THEN verdict
                     WHEN is_bad THEN '{BLOCK}'
                     WHEN NOT is_bad THEN '{ALLOW}'
                END AS verdict"""
    labelled_urls = url_doc_ids.join(settle(doc_labels), "doc_id", "left")
    labelled_urls = labelled_urls.join(apply_listed_rules(urls, rules), "url", "left")
    return classify_urls(
        pages, rules, mine_rules(labelled_urls.selectExpr("url", label))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by the id of the kept document."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on two thirds of them with positive labels only."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_docs = docs.filter(f"NOT {QUALITY_HELD_OUT}")
    positives = train_docs.join(
        labels.filter("quality = 1").select("doc_id"), "doc_id", "left_semi"
    )
    return score_quality(docs, fit_quality_model(positives, train_docs)).selectExpr(
        "doc_id", f"{QUALITY_HELD_OUT} AS held_out", "score", "predicted"
    )
