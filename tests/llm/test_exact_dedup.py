import hashlib
import re
from collections import defaultdict

from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, to_sorted_tuples
from tickerstar.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

LONG_TEXT = generate_text(1, 200_000)
EDGE_CASE_ROWS = [
    (4, "a \t\r\n b"),
    (2, "a\x0b\x0cb"),
    (2, "a\x0b\x0cb"),
    (None, "a b"),
    (3, " a b"),
    (5, "a\u00a0b"),
    (6, "A b"),
    (8, None),
    (7, ""),
    (None, "alone"),
    (10, f"{LONG_TEXT} x"),
    (11, f"{LONG_TEXT} y"),
    (12, f"{LONG_TEXT}\n\nx"),
]


def test_handles_edge_case_rows(spark):
    result_df = find_exact_duplicates(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    ).drop("text_sha256")
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (3, 5, 6, 11, None)]
    whitespace_variants = [
        (2, 2, 4, True),
        *((doc_id, 2, 4, False) for doc_id in (2, 4, None)),
    ]
    duplicate_pairs = [
        (7, 7, 2, True),
        (8, 7, 2, False),
        (10, 10, 2, True),
        (12, 10, 2, False),
    ]
    assert_same_rows(result_df, singletons + whitespace_variants + duplicate_pairs)


def test_drop_exact_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(deduped_df.select("doc_id"), zip([2, 3, 5, 6, 7, None, 10, 11]))


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_skewed_group_is_counted_correctly_across_partitions(large_spark):
    rows = [
        (n, "hot text" if n % 3 == 1 else f"same long start {n % 900}")
        for n in range(3000)
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text].append(doc_id)
    expected = [
        (
            doc_id,
            doc_ids[0],
            len(doc_ids),
            doc_id == doc_ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, doc_ids in ids_by_text.items()
        for doc_id in doc_ids
    ]
    assert_same_rows(
        find_exact_duplicates(make_documents_df(large_spark, rows)), expected
    )


def test_plan_has_single_range_shuffle_and_no_python_udfs(spark):
    result_df = find_exact_duplicates(
        spark.range(5000).selectExpr("id AS doc_id", "string(id DIV 2) AS text")
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange (\w+)", plan) == ["rangepartitioning"]
    assert not re.search("Python|Arrow|Pandas", plan)
    assert to_sorted_tuples(result_df.selectExpr("count_if(kept)")) == [(2500,)]
