"""Evaluate the machine learning models on held-out data."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests import golden
from tests.support import assert_same_rows, make_df, to_sorted_tuples
from tickerstar.etl.star import with_dimension_columns
from tickerstar.learning import anomalies, forecasts, peers, sectors, yields
from tickerstar.model import FACT, STAGING, STAR_TABLES
from tickerstar.plans import learning
from tickerstar.sources.folder import TableFolder
from tickerstar.sources.scratch import materialize


@pytest.fixture(scope="module")
def data(spark, medium_dir):
    return TableFolder(spark, medium_dir)


def with_facts(data, facts_df):
    return {table: data[table] for table in STAR_TABLES} | {
        FACT: materialize(facts_df.select(*FACT.columns))
    }


def test_sector_accuracy_beats_majority_class_baseline(spark, largest_dir):
    predictions_df = sectors.predict_sectors(TableFolder(spark, largest_dir)[STAGING])
    n_labelled, accuracy, baseline_accuracy = sectors.evaluate_sector_accuracy(
        predictions_df
    ).first()
    assert n_labelled >= 1000 and accuracy >= baseline_accuracy + 0.2


def test_sector_prediction_has_no_label_leakage(spark):
    def predict(*stocks):
        rows = [
            {"id": i, "stockcode": str(i), "companyfullname": name, "sector": sector}
            for i, (name, sector) in enumerate(stocks)
        ]
        return [
            row[2]
            for row in to_sorted_tuples(
                sectors.predict_sectors(make_df(spark, STAGING.ddl, rows))
            )
        ]

    other_stocks = [
        ("A STEEL", "Metal"),
        ("B STEEL", "Metal"),
        ("C BANK", "Finance"),
        (None, "N/A"),
    ]
    for own_sector in ("Finance", "Unique", None):
        assert predict(("D STEEL", own_sector), *other_stocks)[0] == "Metal"
    assert predict(("A STEEL", "Metal"), ("B", None)) == [None, "Metal"]


def test_yield_estimates_beat_median_baseline_without_test_month_leakage(data):
    estimates_df = materialize(yields.estimate_yields(data))
    _, model_error, median_error = yields.evaluate_yield_estimates(estimates_df).first()
    assert model_error <= 0.8 * median_error

    inflated_yield_sql = "dividentyield + IF(loaddate >= DATE '2023-12-01' AND dividentyield >= 0, 50, 0)"
    facts_df = with_dimension_columns(data[FACT], data, ["loaddate"]).withColumn(
        "dividentyield", expr(inflated_yield_sql)
    )
    rerun_df = yields.estimate_yields(with_facts(data, facts_df.repartition(3)))
    assert to_sorted_tuples(rerun_df.drop("known_yield")) == to_sorted_tuples(
        estimates_df.drop("known_yield")
    )


def test_clusters_are_compact_and_independent_of_row_order(data):
    clustered_rows = to_sorted_tuples(peers.cluster_peers(data))
    points = np.array([row[1:4] for row in clustered_rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row[4] for row in clustered_rows])
    assert set(labels) == set(range(8))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.4 * (points**2).sum()
    )
    shuffled_star = with_facts(data, data[FACT].repartition(5, "lastprice"))
    assert_same_rows(peers.cluster_peers(shuffled_star), clustered_rows)


def test_flags_injected_anomalies_with_few_false_positives(data):
    # Inject synthetic errors: a misplaced decimal point in some rows and a wrong sector in others.
    scaled_price_sql = "CAST(try_cast(lastprice AS double) * 10 AS string)"
    corrupted_df = data[STAGING].withColumns(
        {
            "lastprice": expr(f"IF(id % 199 = 0, {scaled_price_sql}, lastprice)"),
            "sector": expr("IF(id % 199 = 50, 'Enregy', sector)"),
        }
    )
    scores = anomalies.score_listings(corrupted_df, data).toArrow().to_pandas()
    for remainder, reason in ((0, "share_count"), (50, "sector")):
        injected = scores[scores.id % 199 == remainder]
        assert (
            injected.reasons.map(
                lambda reasons, reason=reason: reason in reasons
            ).mean()
            >= 0.9
        )
    assert len(scores) == data[STAGING].count()
    assert scores[~(scores.id % 199).isin([0, 50])].is_suspect.mean() <= 0.1


def test_single_stored_day_sets_has_history(spark):
    star = golden.star(spark, golden.EXPECTED | {FACT: golden.EXPECTED[FACT][:1]})
    scores_df = anomalies.score_listings(golden.staged(spark), star)
    history_flags_df = scores_df.select("stockcode", "has_history").distinct()
    assert to_sorted_tuples(history_flags_df) == [("0012", True), ("5235SS", False)]


def test_extreme_returns_widen_prediction_interval(spark):
    forecast = forecasts.forecast_next_closes(
        golden.make_price_series_star(spark, A=[10, 30] * 8)
    ).first()
    assert forecast.low_close < 15 and forecast.high_close > 60


def test_backtest_intervals_are_calibrated_and_error_is_near_naive_baseline(data):
    report = forecasts.backtest(data).toArrow().to_pandas()
    overall = report[report.columns[2:]].apply(np.average, weights=report.n_forecasts)
    assert 0.85 <= overall["share_in_range"] <= 0.95
    assert overall["model_error"] <= 1.02 * overall["naive_error"]


@pytest.mark.parametrize(
    ("plan", "rule"),
    [
        (learning.predict_company_sector, "predicted_sector IS NOT NULL"),
        (learning.estimate_dividend_yield, "estimated_yield >= 0"),
        (learning.company_peer_clusters, "cluster_no BETWEEN 0 AND 7"),
        (
            learning.unusual_listing_scores,
            "score >= 0 AND is_suspect = (size(reasons) > 0)",
        ),
        (
            learning.forecast_next_close,
            "0 < low_close AND forecast_close BETWEEN low_close AND high_close",
        ),
    ],
)
def test_handles_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, plan, rule):
    rows = to_sorted_tuples(plan(spark, awkward_dir).selectExpr("*", rule))
    assert rows and all(row[-1] for row in rows)
    assert len({row[0] for row in rows}) == len(rows)
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert plan(spark, empty_dir).isEmpty()
