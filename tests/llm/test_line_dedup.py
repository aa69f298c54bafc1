import random
import re
from pathlib import Path

from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tests.support import assert_same_rows, to_sorted_tuples
from tickerstar.llm.line_dedup import dedup_lines
from tickerstar.llm.line_index import LineIndex


def make_line_owners_df(spark, owner_id, *line_hashes):
    rows = ", ".join(f"(X'{line_hash:02x}', {owner_id}L)" for line_hash in line_hashes)
    return spark.sql(f"VALUES {rows} AS lines(hash, owner)")


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line number {n}" for n in range(50_000))
    rows = [
        (5, " SHARED line\t\nshort\nshared line\nÉcole normale\nnine char"),
        (1, "shared line\nshort\nshared line\nécole normale\nnine char\néééééééééé"),
        (1, "shared line"),
        (7, "shared line\n"),
        (7, "shared line\n"),
        (None, "éééééééééé\nonly a null id has this"),
        (8, None),
        (-9, ""),
        (20, long_text),
        (21, f"{long_text}\nthe very last line"),
    ]
    assert_same_rows(
        dedup_lines(with_conflicting_columns(make_documents_df(spark, rows))),
        [
            (5, "short\nÉcole normale\nnine char", 5, 2),
            (*rows[1], 6, 0),
            (1, "shared line", 1, 0),
            (7, "", 2, 1),
            (7, "", 2, 1),
            (None, "only a null id has this", 2, 1),
            (8, "", 1, 0),
            (-9, "", 1, 0),
            (20, long_text, 50_000, 0),
            (21, "the very last line", 50_001, 50_000),
        ],
    )


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()


def test_incremental_dedup_with_reopened_index_matches_brute_force_and_is_idempotent(
    spark, path
):
    rng = random.Random(3)
    rows = [
        (n, "\n".join(f"common line {rng.randrange(90)}" for _ in range(5)))
        for n in range(40)
    ]
    expected, owner_by_line = [], {}
    for doc_id, text in rows:
        retained_lines = [
            line
            for line in text.split("\n")
            if owner_by_line.setdefault(line, doc_id) == doc_id
        ]
        expected.append((doc_id, "\n".join(retained_lines), 5, 5 - len(retained_lines)))
    for batch_slice in (slice(15), slice(15, None), slice(15, None)):
        index = LineIndex(spark, path, fanout=2, buckets=2)
        deduped_df = dedup_lines(
            make_documents_df(spark, rows[batch_slice]), index, batches=1
        )
        assert_same_rows(deduped_df, expected[batch_slice])


def test_compacts_full_levels_and_merges_runs_without_shuffle(spark, path):
    index = LineIndex(spark, path, fanout=2, buckets=2)
    for batch in range(5):
        inserted_df = index.admit(
            make_line_owners_df(spark, batch, 0, batch, batch + 1)
        )
        assert inserted_df.count() == (1 if batch else 2)
    assert [len(runs) for runs in LineIndex(spark, path).levels] == [1, 0, 1]
    index.release_compacted()
    assert len(list(Path(path).glob("line_run_*"))) == 2

    with index.merging():
        unseen_df = index.unseen(make_line_owners_df(spark, 9, *range(7)))
        assert to_sorted_tuples(unseen_df) == [(b"\x06", 9)]
        plan = (
            unseen_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("Initial Plan")[-1]
        )
    assert len(re.findall("SortMergeJoin.*LeftAnti", plan)) == 2
    assert "hashpartitioning(seen" not in plan and "Sort [seen" not in plan
