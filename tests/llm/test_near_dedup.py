import hashlib
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    brute_force_clusters,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_tuples
from tickerstar.llm import clustering
from tickerstar.llm.clustering import cluster_similar_texts
from tickerstar.llm.near_dedup import (
    NEAR_DUPLICATE_SIMILARITY,
    drop_near_duplicates,
    find_near_duplicates,
)

TEXT = generate_text(1, 100)
LONG = generate_text(2, 100_000)
EDGE_CASE_ROWS = [
    (3, TEXT),
    (3, TEXT),
    (4, TEXT.upper().replace(" ", ", ")),
    (None, replace_words(TEXT, 50)),
    (6, None),
    (5, ""),
    (7, "..."),
    (8, "two words"),
    (9, "Two words!"),
    (10, "two other words"),
    (11, LONG),
    (12, replace_words(LONG, 0, 99_999)),
    (13, LONG[: len(LONG) // 2]),
    (None, "no id at all"),
]


@pytest.fixture(scope="module")
def tangled():
    """Corpus with variants above and below the threshold, transitive matches, and boilerplate."""
    rng = random.Random(4)
    texts = [
        replace_words(TEXT, *rng.sample(range(100), rng.randint(1, 3)))
        for _ in range(120)
    ]
    chain_words = generate_text(3, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text(4, 60)} {generate_text(100 + n, rng.randint(5, 25))}"
        for n in range(60)
    ]
    texts += [generate_text(200 + n, 50) for n in range(20)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_clusters_match_brute_force(spark, tangled):
    rows = tangled + [(1000 + n, tangled[0][1]) for n in range(100)]
    clusters = brute_force_clusters(rows)
    sizes = Counter(clusters.values())
    expected = [
        (doc_id, cluster_id, sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in clusters.items()
    ]
    assert_same_rows(find_near_duplicates(make_documents_df(spark, rows)), expected)


def test_small_block_size_preserves_clusters(large_spark, tangled):
    roots = dict(
        to_sorted_tuples(
            cluster_similar_texts(
                make_documents_df(large_spark, tangled),
                NEAR_DUPLICATE_SIMILARITY,
                (8192, 8192),
            )
        )
    )
    nodes = {
        doc_id: hashlib.sha256(text.encode()).digest()[:16] for doc_id, text in tangled
    }
    min_id_by_root = {}
    actual = {
        doc_id: min_id_by_root.setdefault(roots.get(node, node), doc_id)
        for doc_id, node in nodes.items()
    }
    assert actual == brute_force_clusters(tangled)


def test_documents_sharing_only_boilerplate_are_not_compared_across_blocks(
    spark, monkeypatch
):
    def verify_spy(tiles, similarity):
        n_compared.append(tiles.count())
        return original_verify(tiles, similarity)

    original_verify = clustering._verify
    n_compared = []
    monkeypatch.setattr(clustering, "_verify", verify_spy)
    rows = [
        (n, " ".join([TEXT, *(f"own{n}x{i}" for i in range(15))])) for n in range(600)
    ]
    assert cluster_similar_texts(
        make_documents_df(spark, rows), NEAR_DUPLICATE_SIMILARITY, (8192, 8192)
    ).isEmpty()
    assert n_compared[0] >= len(rows) and n_compared[1] == 0


def test_threshold_is_inclusive_and_shingles_are_weighted_by_frequency(spark):
    base_text = " ".join(f"w{n}" for n in range(14))
    rows = [
        (1, base_text),
        (2, base_text.removesuffix(" w12 w13")),
        (3, base_text.removeprefix("w0 w1 w2 ")),
    ]
    rows += [(4, "again " * 104), (5, "again " * 84), (6, "again " * 50)]
    result_df = find_near_duplicates(make_documents_df(spark, rows)).select(
        "doc_id", "class_id"
    )
    assert dict(to_sorted_tuples(result_df)) == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6}


def test_handles_edge_case_rows(spark):
    expected = [(3, 3, 4, True), (3, 3, 4, True), (4, 3, 4, False), (None, 3, 4, False)]
    expected += [(doc_id, doc_id, 1, True) for doc_id in (7, 10, 13, None)]
    for doc_id in (5, 8, 11):
        expected += [(doc_id, doc_id, 2, True), (doc_id + 1, doc_id, 2, False)]
    assert_same_rows(
        find_near_duplicates(
            with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
        ),
        expected,
    )


def test_drop_near_duplicates_keeps_one_full_row_per_cluster_with_tied_ids(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [*EDGE_CASE_ROWS[:10], (3, replace_words(TEXT, 9)), EDGE_CASE_ROWS[-1]],
        )
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(deduped_df.select("doc_id"), zip([3, 5, 7, 8, 10, None]))


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
