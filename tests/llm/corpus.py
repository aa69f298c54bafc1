"""Small test corpora and pure-Python reference implementations. All text is synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "rank",
    "tag",
    "row",
    "node",
    "content",
    "kept",
    "score",
    "length",
    "piece",
    "a.b",
)

_SYLLABLES = "ba ko mi su te ra lo ne pi du ga ve zo hu".split()


def generate_text(seed, n_words, syllables=_SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text, *positions):
    """Replace the word at each given position with a new one."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{len(positions)}"
    return " ".join(words)


def make_documents_df(spark, rows):
    return make_df(spark, DOCS_SCHEMA, rows)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"map('{name}', 1) AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def shingles(text, size=5):
    words = split_words(text)
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return Counter(tuple(words[start : start + size]) for start in starts)


def weighted_jaccard(a, b):
    return (a & b).total() / max((a | b).total(), 1)


def brute_force_clusters(rows, threshold=0.8, weighted=True):
    """Map each ID to the smallest ID in its connected component, comparing all pairs."""
    shingle_counts, texts = {doc_id: shingles(text) for doc_id, text in rows}, dict(
        rows
    )
    if not weighted:
        shingle_counts = {
            doc_id: Counter(set(counts)) for doc_id, counts in shingle_counts.items()
        }
    clusters = {doc_id: doc_id for doc_id in shingle_counts}
    for a, b in combinations(shingle_counts, 2):
        if (
            texts[a] == texts[b]
            or weighted_jaccard(shingle_counts[a], shingle_counts[b]) >= threshold
        ):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters
