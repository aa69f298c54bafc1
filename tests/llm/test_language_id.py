"""Language identification tests, using synthetic languages with overlapping syllable sets."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, to_sorted_tuples
from tickerstar.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": "ba ko mi su te ra".split(),
    "bb": "ba ko mi wö sch ung".split(),
    "cc": "ba ko te què eau ñi".split(),
}


def generate_language_text(lang, seed, n_words):
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_language_text(lang, seed, 80), lang)
        for lang in SYLLABLES
        for seed in range(60)
    ]
    return make_df(
        spark,
        LABELLED_SCHEMA,
        [*rows, rows[0], (None, "aa"), ("", "dd"), ("ba ko", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_examples=6000)


def test_scores_are_calibrated_on_held_out_short_texts(model):
    cases = [
        (generate_language_text(lang, n, 1 + n % 2), lang)
        for lang in SYLLABLES
        for n in range(1000, 2000)
    ]
    texts, languages = zip(*cases)
    fields = model.predict(pa.array(texts)).flatten()
    predictions, scores, rejected = (np.array(field.to_pylist()) for field in fields)
    is_correct = predictions == languages
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert is_correct[rejected].mean() < 0.7 < 0.9 < is_correct[~rejected].mean()


def test_handles_edge_case_rows(spark, model):
    mostly_bb = f"{generate_language_text('aa', 1, 20_000)} {generate_language_text('bb', 2, 100_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 … ½ !"),
        (None, generate_language_text("cc", 99, 30).upper()),
    ]
    rows += [(5, mostly_bb), *[(6, generate_language_text("aa", 99, 30))] * 2]
    result_df = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    expected = [(doc_id, "und", 0.0, True) for doc_id in (1, 2, 3)]
    expected += [
        (None, "cc", 1.0, False),
        (5, "bb", 1.0, False),
        *[(6, "aa", 1.0, False)] * 2,
    ]
    rounded_df = result_df.selectExpr(
        "doc_id", "lang_pred", "round(score, 1)", "rejected"
    )
    assert_same_rows(rounded_df, expected)


def test_unseen_script_gets_known_label_but_is_rejected(spark, model):
    rows = [
        (1, generate_text(1, 200, "жи до ру на".split())),
        (2, generate_language_text("aa", 99, 30)),
        (3, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    _, language, _, rejected = to_sorted_tuples(identify_languages(docs, model))[0]
    assert language in SYLLABLES and rejected
    filtered_df = drop_unidentified(docs, model)
    assert filtered_df.dtypes == docs.dtypes and to_sorted_tuples(
        filtered_df.select("doc_id")
    ) == [(2,)]


def test_model_is_independent_of_partitioning(labelled, model):
    retrained_model = fit_language_model(labelled.repartition(5), max_examples=6000)
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_handles_empty_and_single_row_training_sets(spark):
    docs = make_documents_df(spark, [(1, "ba ko"), (2, "1")])
    for rows, expected in (([], ("und", 0.0)), ([("ba ko", "aa")], ("aa", 1.0))):
        model = fit_language_model(
            make_df(spark, LABELLED_SCHEMA, rows), max_examples=100
        )
        actual = to_sorted_tuples(identify_languages(docs, model))
        assert actual == [(1, *expected, False), (2, "und", 0, True)]
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()
