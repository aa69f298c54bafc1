import random

import pytest

from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, to_sorted_tuples
from tickerstar.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_TEXT = " ".join(f"w{n}" for n in range(14))


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def brute_force_contamination(text, items):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        size = min(len(item := split_words(item)), 10)
        ngrams = {
            tuple(item[start : start + size])
            for start in range(len(item) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(key) for key in matched_ids - {None}),
        bool(matched_positions),
    )


def assert_equals_brute_force(spark, rows, items):
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = find_contamination(docs, make_benchmark_df(spark, items))
    assert_same_rows(
        result_df.drop("spans"),
        [(doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows],
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_small_vocabulary_matches_brute_force(request, session):
    def random_text(n_words):
        return "".join(
            rng.choice("abAé") + rng.choice([" ", ", ", "\n"]) for _ in range(n_words)
        )

    rng = random.Random(5)
    items = [
        (n, random_text(size))
        for n, size in enumerate([4, 5, 6, 7, 9, 10, 11, 30, 60, 60, 60, 3])
    ]
    rows = [(n, random_text(rng.randrange(300))) for n in range(80)]
    assert_equals_brute_force(request.getfixturevalue(session), rows, items)


def test_handles_edge_case_rows(spark):
    items = [
        (10, BENCHMARK_TEXT),
        (9, BENCHMARK_TEXT),
        (9, BENCHMARK_TEXT),
        (None, "lone"),
        (3, None),
        (4, " ... "),
        (5, "Éa b"),
    ]
    rows = [
        (1, BENCHMARK_TEXT.upper().replace(" ", " -- ")),
        (1, "w0 w1 w2 w3 w4 w5 w6 w7 w8 and w9"),
        (2, "a lone word"),
        (2, "a lone word"),
        (None, "éa b, Éa B"),
        (3, None),
        (4, ""),
        (5, f"{generate_text(1, 200_000)} w4 w5 w6 w7 w8 w9 w10 w11 w12 w13"),
    ]
    assert_equals_brute_force(spark, rows, items)


def test_handles_empty_inputs(spark):
    assert_equals_brute_force(spark, [(1, BENCHMARK_TEXT)], [])
    assert_equals_brute_force(spark, [], [(1, BENCHMARK_TEXT)])


def test_lower_containment_threshold_tolerates_one_changed_word(spark):
    docs = make_documents_df(
        spark,
        [
            (1, f"x {replace_words(BENCHMARK_TEXT, 6)}"),
            (2, replace_words(BENCHMARK_TEXT, 3, 9)),
        ],
    )
    settings = {"window_words": 14, "shingle_words": 2, "containment": 0.8}
    result_df = find_contamination(
        docs, make_benchmark_df(spark, [(1, BENCHMARK_TEXT)]), **settings
    )
    assert to_sorted_tuples(result_df.select("doc_id", "spans")) == [
        (1, [{"start": 1, "end": 15}]),
        (2, []),
    ]


def test_drop_contaminated_filters_by_text_not_id(spark):
    rows = [
        (1, BENCHMARK_TEXT),
        (1, "clean"),
        (None, BENCHMARK_TEXT),
        (None, None),
        (2, "clean"),
        (2, "clean"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    filtered_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, BENCHMARK_TEXT)])
    )
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if row[1] != BENCHMARK_TEXT],
    )
