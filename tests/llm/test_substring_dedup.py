import random
from collections import defaultdict
from itertools import batched

from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    brute_force_clusters,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_tuples
from tickerstar.llm.substring_dedup import dedup_passages

PARAGRAPH = generate_text(1, 60)


def run_substring_dedup(spark, rows):
    deduped_df = dedup_passages(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    return deduped_df.select("doc_id", "text", "source_ids", "is_shared")


def wrap(text, words_per_line, gap="\n"):
    return gap.join(map(" ".join, batched(text.split(), words_per_line)))


def test_keeps_near_duplicate_paragraphs_only_in_first_document(spark):
    # No variant leaves 50 consecutive words intact, and `transitive` is similar only to `similar`.
    similar = replace_words(PARAGRAPH, 30)
    transitive = replace_words(similar, 15)
    dissimilar = replace_words(PARAGRAPH, 8, 22, 44)
    short = generate_text(2, 31)
    rows = [
        (1, f"é first\n{PARAGRAPH}\n{PARAGRAPH}\n{short}"),
        (2, f"é before\n{similar}\nafter\n{short}"),
        (3, transitive),
        (4, dissimilar),
        (5, f"{generate_text(3, 80)}\n{generate_text(3, 80)}"),
    ]
    expected = [
        (*rows[0], [], True),
        (2, f"é before\n\nafter\n{short}", [1], True),
        (3, "", [1], True),
        (*rows[3], [], False),
        (*rows[4], [], False),
    ]
    assert_same_rows(run_substring_dedup(spark, rows), expected)


def test_detects_line_wrapped_near_duplicate_paragraphs(spark):
    # Each copy has a different edit, so no two documents share 50 consecutive words.
    variants = {doc_id: replace_words(PARAGRAPH, 26 + doc_id) for doc_id in range(2, 7)}
    unique_text = wrap(generate_text(6, 40), 8)
    line = generate_text(7, 40)
    halves = wrap(PARAGRAPH, 30).split("\n")
    rows = [
        (1, wrap(PARAGRAPH, 10)),
        (2, wrap(variants[2], 7)),
        (3, variants[3]),
        (4, f"é title\n\n{wrap(variants[4], 12)}\n \n{unique_text}"),
        (5, f"{line}\n{wrap(variants[5], 31)}\n"),
        (6, wrap(variants[6], 10, gap="\r\n\r\n")),
        *enumerate(halves, 7),
    ]
    expected = [
        (*rows[0], [], True),
        *((doc_id, "", [1], True) for doc_id in (2, 3, 6)),
        (4, f"é title\n\n\n \n{unique_text}", [1], True),
        (5, f"{line}\n\n", [1], True),
        *((*row, [], False) for row in rows[6:]),
    ]
    assert_same_rows(run_substring_dedup(spark, rows), expected)


def test_paragraph_clusters_match_brute_force(spark):
    rng = random.Random(2)
    paragraphs = [
        replace_words(
            generate_text(rng.randrange(25), 70),
            *rng.sample(range(70), rng.randint(0, 2)),
        )
        for _ in range(240)
    ]
    canonical_ids = brute_force_clusters(list(enumerate(paragraphs)))
    deduped = [
        text if canonical_ids[i] // 3 == i // 3 else ""
        for i, text in enumerate(paragraphs)
    ]
    rows, expected = (
        list(enumerate(map("\n".join, batched(p, 3)))) for p in (paragraphs, deduped)
    )
    result_df = dedup_passages(make_documents_df(spark, rows), passage_words=1000)
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_removes_fifty_word_duplicates_at_any_offset_and_preserves_context(spark):
    rng, rows, contexts = random.Random(1), [], {}
    for doc_id in range(300):
        passage = [f"p{doc_id % 100}w{n}" for n in range(50)]
        wrapped = "".join(word + rng.choice("     \n") for word in passage)
        contexts[doc_id] = (
            f"{generate_text(doc_id, 40)} é{doc_id}",
            f"ü{doc_id} {generate_text(-doc_id - 1000, 40)}",
        )
        rows.append((doc_id, f"{contexts[doc_id][0]} {wrapped}{contexts[doc_id][1]}"))
    for doc_id, text, removed_spans, source_ids, is_shared in to_sorted_tuples(
        dedup_passages(make_documents_df(spark, rows))
    ):
        prefix, suffix = contexts[doc_id]
        assert is_shared and text.startswith(prefix) and text.endswith(suffix)
        if doc_id < 100:
            assert (text, removed_spans, source_ids) == (rows[doc_id][1], [], [])
        else:
            (span,), original = removed_spans, rows[doc_id][1].encode()
            assert text.encode() == original[: span["start"]] + original[span["end"] :]
            assert (
                {source_id % 100 for source_id in source_ids}
                == {source_ids[0]}
                == {doc_id % 100}
            )
            assert f"p{doc_id % 100}w" not in text


def test_removed_passages_match_brute_force_ngram_index(large_spark):
    rng, rows = random.Random(3), []
    sources = [generate_text(seed, 150).split() for seed in range(12)] + [
        ["la", "lé"] * 75
    ]
    for doc_id in range(150):
        words = []
        for part in range(rng.randint(1, 3)):
            start, length = rng.randrange(90), rng.choice([49, 50, 51, 90])
            words += [*rng.choice(sources)[start : start + length], f"é{doc_id}x{part}"]
        # Ten-word lines make each document a single wrapped paragraph.
        rows.append((doc_id, "\n".join(map(" ".join, batched(words, 10)))))

    def extract_ngrams(text):
        words = text.split()
        return [tuple(words[start : start + 50]) for start in range(len(words) - 49)]

    doc_ids_by_ngram, expected = defaultdict(set), {}
    for doc_id, text in rows:
        for ngram in extract_ngrams(text):
            doc_ids_by_ngram[ngram].add(doc_id)
    for doc_id, text in rows:
        postings = [doc_ids_by_ngram[ngram] for ngram in extract_ngrams(text)]
        removed_positions = {
            start + n
            for start, doc_ids in enumerate(postings)
            if min(doc_ids) < doc_id
            for n in range(50)
        }
        remaining_words = [
            word for i, word in enumerate(text.split()) if i not in removed_positions
        ]
        expected[doc_id] = (
            remaining_words,
            any(len(doc_ids) > 1 for doc_ids in postings),
        )
    for doc_id, canonical_id in brute_force_clusters(rows, weighted=False).items():
        if canonical_id < doc_id:
            expected[doc_id], expected[canonical_id] = ([], True), (
                expected[canonical_id][0],
                True,
            )
    actual = to_sorted_tuples(run_substring_dedup(large_spark, rows))
    assert {
        doc_id: (text.split(), is_shared) for doc_id, text, _, is_shared in actual
    } == expected


def test_handles_edge_case_rows_and_heavily_duplicated_paragraph(spark):
    long_text = generate_text(5, 100_000)
    rows = [
        (1, PARAGRAPH),
        (1, PARAGRAPH),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, long_text),
    ]
    copy_ids = [None, *range(10, 400)]
    expected = [(1, PARAGRAPH, [], True)] * 2 + [(2, "", [], False), (3, "", [], False)]
    expected += [
        (4, long_text, [], True),
        (5, "", [4], True),
        *((doc_id, "", [1], True) for doc_id in copy_ids),
    ]
    assert_same_rows(
        run_substring_dedup(spark, rows + [(doc_id, PARAGRAPH) for doc_id in copy_ids]),
        expected,
    )


def test_empty_input(spark):
    assert dedup_passages(make_documents_df(spark, [])).isEmpty()
