"""Near-duplicate document detection with BagMinHash."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerstar.llm.clustering import cluster_similar_texts
from tickerstar.llm.frames import (
    IDENTITY,
    drop_duplicate_docs,
    fingerprint,
    rank_to_id,
    select_with_identity,
    settle,
    with_group_aggregates,
)
from tickerstar.llm.similarity import Similarity
from tickerstar.operators.sizing import repartition_if_small

NEAR_DUPLICATE_SIMILARITY = Similarity(threshold=0.8, shingle_words=5, weighted=True)


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `class_id`, `class_size` and `kept`.

    Two documents match when the Jaccard similarity of their word shingle multisets reaches the
    threshold, which is verified exactly. A cluster is a connected component of matches. Its
    smallest id is the `class_id`, and that document is kept.

    A text with fewer words than a shingle counts as one shingle. Texts without words, including
    nulls, match only if they are identical. Null ids sort last, and ties between ids are broken by
    a hash of the text. Rows with the same id and text get the same result.
    """
    return _cluster_documents(docs, similarity).selectExpr(
        "doc_id", f"{rank_to_id('first.rank')} AS class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` cluster, with all its columns."""
    return drop_duplicate_docs(
        docs, _cluster_documents(docs, similarity).filter("class_size > 1")
    )


def _cluster_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    rows = repartition_if_small(select_with_identity(docs))
    nodes = rows.selectExpr("doc_id", *IDENTITY, f"{fingerprint('text')} AS node")
    clustered = nodes.join(cluster_similar_texts(rows, similarity), "node", "left")
    clustered = settle(
        clustered.selectExpr("doc_id", *IDENTITY, "coalesce(root, node) AS root")
    )
    aggregates = {"first": "min(struct(rank, tag))", "class_size": "count(*)"}
    with_cluster_stats = with_group_aggregates(clustered, "root", aggregates, IDENTITY)
    return with_cluster_stats.selectExpr(
        "*", "rank = first.rank AND tag = first.tag AS kept"
    )
