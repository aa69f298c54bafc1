"""Test quality scoring. Low-quality samples are synthetic, generated by corrupting clean text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, to_sorted_tuples
from tickerstar.llm.quality import fit_on_statistics, fit_quality_model, score_quality
from tickerstar.llm.text_statistics import STATISTICS, text_statistics


def good(seed):
    return (
        generate_text(seed, random.Random(str(seed)).randint(20, 170)).capitalize()
        + "."
    )


def junk(seed):
    text = good(seed)
    return [text.upper(), text.replace(" ", " $$$ "), f"{text[:9]} " * 40][seed % 3]


def generate_mixed_quality_texts(n_good, n_junk):
    return [good(5000 + n) for n in range(n_good)] + [junk(n) for n in range(n_junk)]


@pytest.fixture(scope="module")
def model(spark):
    positives_df = make_documents_df(
        spark, [*enumerate(map(good, range(300))), (None, None), (0, good(0))]
    )
    return fit_quality_model(
        positives_df,
        make_documents_df(
            spark, enumerate([*generate_mixed_quality_texts(700, 300), "", None])
        ),
    )


def test_text_statistics_match_hand_computed_values():
    stats, empty_stats = text_statistics(pa.array(["Go go go go, 1234 $\n", ""]))
    char_ratios = [1 / 20, 4 / 20, 5 / 20, 1 / 20, 1 / 20, 1 / 20]
    repetition_ratios = [3 / 5, 3 / 5, 1 / 5, 3 / 5]
    assert stats == pytest.approx(
        [*char_ratios, np.log(6), np.log(3.4), 4 / 5, *repetition_ratios]
    )
    assert empty_stats.tolist() == [0] * len(STATISTICS)


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_estimates_class_prior_and_classifies_unseen_texts(share):
    unlabelled = generate_mixed_quality_texts(
        round(1000 * share), round(1000 * (1 - share))
    )
    statistics = [
        text_statistics(pa.array(texts))
        for texts in (map(good, range(500)), unlabelled)
    ]
    model = fit_on_statistics(*statistics, prior=None)
    assert model.prior == pytest.approx(share, abs=0.05)
    for make_text, is_good in ((good, True), (junk, False)):
        scores = model.score(pa.array(map(make_text, range(9000, 9300)))).to_numpy()
        assert ((scores >= 0.5) == is_good).mean() >= 0.97


def test_scores_edge_case_rows(spark, model):
    junk_with_clean_prefix = good(1) + junk(1) * 5000
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, good(9000)),
        (5, junk_with_clean_prefix),
    ]
    rows += [(6, junk(9000))] * 2
    scores_df = score_quality(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    assert_same_rows(
        scores_df.drop("score"), [(doc_id, int(doc_id is None)) for doc_id, _ in rows]
    )
    assert (
        to_sorted_tuples(scores_df.filter("doc_id < 4").select("score")) == [(0.0,)] * 3
    )


def test_empty_inputs(spark, model):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, good(1))])
    assert score_quality(empty_df, model).isEmpty()
    assert to_sorted_tuples(
        score_quality(docs_df, fit_quality_model(empty_df, docs_df))
    ) == [(1, 0.5, 1)]
