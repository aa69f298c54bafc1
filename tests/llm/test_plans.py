"""Test the built-in plans on realistic tables against reference SQL or held-out labels."""

import os
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.support import assert_same_table
from tickerstar.llm import plans, plans_sql
from tickerstar.llm.__main__ import main

TABLES = ("documents", "benchmark", "labels", "pages")


def connect_duckdb(data_dir):
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def read(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()


def with_ground_truth(result_df, data_dir, table):
    return result_df.toArrow().to_pandas().merge(read(data_dir, table))


def assign_folds(doc_ids, n_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


@pytest.mark.parametrize(
    "name",
    ["deduplicated_lines", "exact_duplicates", "benchmark_overlap", "archived_pages"],
)
def test_plan_matches_sql(spark, medium_dir, name):
    expected = (
        connect_duckdb(medium_dir)
        .sql(getattr(plans_sql, name.upper()))
        .to_arrow_table()
    )
    assert_same_table(getattr(plans, name)(spark, medium_dir).toArrow(), expected)


def test_plan_runs_from_cli(spark, small_dir, path):
    main(["exact_duplicates", f"--data={small_dir}", f"--output={path}"])
    assert pq.read_table(path).num_rows == len(read(small_dir, "documents"))


def test_listed_url_rules_match_sql(spark, medium_dir):
    verdicts_df = plans.url_verdicts(spark, medium_dir).where(
        "verdict IN ('allow', 'block')"
    )
    listed_df = verdicts_df.selectExpr(
        *verdicts_df.columns[:4], "nvl2(rule, verdict, NULL) AS verdict"
    )
    expected = (
        connect_duckdb(medium_dir).sql(plans_sql.LISTED_URL_VERDICTS).to_arrow_table()
    )
    assert_same_table(listed_df.toArrow(), expected)


def test_mined_rules_block_spam_hosts_with_few_false_positives(spark, largest_dir):
    unlisted = (
        plans.url_verdicts(spark, largest_dir)
        .where("rule IS NULL")
        .toArrow()
        .to_pandas()
    )
    block_rate = (
        (unlisted.verdict == "block").groupby(unlisted.host.str.contains("-")).mean()
    )
    assert block_rate[True] == 1 and block_rate[False] < 0.1


def test_packing_preserves_token_ids_and_fills_sequences(spark, small_dir):
    pieces = with_ground_truth(
        plans.packed_sequences(spark, small_dir), small_dir, "documents"
    )
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{plans.TOKENIZER_FILE}"
    )
    for (_, text), doc_pieces in pieces.groupby(["doc_id", "text"]):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        chunks = np.split(token_ids, sorted(doc_pieces.start)[1:])
        assert list(doc_pieces.sort_values("piece").ids_crc32) == list(
            map(zlib.crc32, chunks)
        )
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 1024 and sequence_lengths.mean() >= 0.98 * 1024


def test_language_accuracy_on_held_out_fold(spark, medium_dir):
    predictions = with_ground_truth(
        plans.document_languages(spark, medium_dir), medium_dir, "documents"
    )
    assert (predictions.held_out == (assign_folds(predictions.doc_id, 4) == 2)).all()
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.99
    assert predictions.rejected.mean() <= 0.01


def test_quality_recall_per_class_on_held_out_fold(spark, largest_dir):
    predictions = with_ground_truth(
        plans.quality_scores(spark, largest_dir), largest_dir, "labels"
    )
    assert (predictions.held_out == (assign_folds(predictions.doc_id, 3) == 1)).all()
    is_correct = (predictions.predicted == predictions.quality)[predictions.held_out]
    assert is_correct.groupby(predictions.quality).mean().min() >= 0.95


def test_held_out_labels_do_not_leak_into_predictions(spark, small_dir, tmp_path):
    # Synthetic data: replace every held-out label with an incorrect one.
    docs = read(small_dir, "documents")
    labels = read(small_dir, "labels")
    docs.loc[assign_folds(docs.doc_id, 4) == 2, "lang"] = "xx"
    labels.loc[assign_folds(labels.doc_id, 3) == 1, "quality"] = 1 - labels.quality
    docs.to_parquet(tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")
    for plan in (plans.document_languages, plans.quality_scores):
        assert_same_table(
            plan(spark, str(tmp_path)).toArrow(), plan(spark, small_dir).toArrow()
        )
