"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. `sf_dir`
contains `documents.parquet` and `benchmark.parquet`. The four filters preserve all input columns,
regardless of name, and never modify the text. Null text is treated as empty, null IDs sort last
when breaking ties, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerstar.llm.decontamination import drop_contaminated
from tickerstar.llm.exact_dedup import drop_exact_duplicates
from tickerstar.llm.frames import settle
from tickerstar.llm.language_id import drop_unidentified, fit_language_model
from tickerstar.llm.near_dedup import drop_near_duplicates
from tickerstar.llm.plans import read_table, sequence_layout


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or that a model trained on `lang` cannot classify."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ID."""
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a position in a 1,024-token sequence."""
    return sequence_layout(docs)


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_first_near_copies),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
