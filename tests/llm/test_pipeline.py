"""Check that each pipeline stage drops the bad rows seeded for it. All text is synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import replace_words, generate_text, with_conflicting_columns
from tests.support import make_arrow_table, assert_same_rows, make_df
from tickerstar.sources.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = generate_text(999, 20)
CLEAN_ROWS = [
    *((n, generate_text(n, 120), "aa") for n in range(30)),
    (None, generate_text(50, 50_000), None),
]
BAD_ROWS_BY_STAGE = {
    "language_id": [(40, None, "aa"), (41, "", None), (42, "1 2 3", "aa")],
    "exact_dedup": [(43, CLEAN_ROWS[0][1].replace(" ", "\n"), "aa"), CLEAN_ROWS[1]],
    "near_dedup": [(44, replace_words(CLEAN_ROWS[2][1], 60), "aa")],
    "decontamination": [(45, f"{generate_text(45, 100)} {QUESTION}", "aa")],
}
ROWS = [*CLEAN_ROWS, *(row for rows in BAD_ROWS_BY_STAGE.values() for row in rows)]


@pytest.fixture
def folder(tmp_path):
    benchmark_table = make_arrow_table(
        "item_id bigint, text string", [(1, QUESTION), (None, None)]
    )
    pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
    return tmp_path


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, ROWS))
    expected = list(ROWS)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, str(folder)))
        for row in BAD_ROWS_BY_STAGE[name]:
            expected.remove(row)
        assert filtered_df.dtypes == docs.dtypes
        assert_same_rows(filtered_df.select("doc_id", "text", "lang"), expected)
        docs = filtered_df
    first_pieces_df = pack(spark, docs, str(folder)).filter("piece = 0")
    assert_same_rows(first_pieces_df.select("doc_id"), [row[:1] for row in CLEAN_ROWS])


def test_pipeline_handles_empty_input(spark, folder):
    pq.write_table(make_arrow_table(DOCUMENTS_SCHEMA, []), folder / "documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(folder)).isEmpty()
