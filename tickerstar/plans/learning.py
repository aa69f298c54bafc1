"""Entry points for the machine learning models.

The supervised models log their evaluation metrics. If `report_dir` is set, they also append the
metrics to a JSON Lines table in that directory.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tickerstar.learning import anomalies, forecasts, peers, sectors, yields
from tickerstar.model import STAGING
from tickerstar.sources.folder import TableFolder
from tickerstar.sources.scratch import materialize

_log = logging.getLogger(__name__)


def predict_company_sector(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Return each stock's scraped sector and the sector predicted from all other stocks."""
    predictions = materialize(
        sectors.predict_sectors(TableFolder(spark, data_dir)[STAGING])
    )
    _write_metrics(
        "sector-accuracy", sectors.evaluate_sector_accuracy(predictions), report_dir
    )
    return predictions


def estimate_dividend_yield(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Estimate dividend yields for facts with a missing yield and for the held-out last month."""
    estimates = materialize(yields.estimate_yields(TableFolder(spark, data_dir)))
    _write_metrics(
        "yield-errors", yields.evaluate_yield_estimates(estimates), report_dir
    )
    return estimates.drop("median_yield")


def company_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into eight peer groups by size, dividend yield and return on equity."""
    return peers.cluster_peers(TableFolder(spark, data_dir))


def unusual_listing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each staged row. High scores indicate likely scraping errors."""
    data = TableFolder(spark, data_dir)
    return anomalies.score_listings(data[STAGING], data)


def forecast_next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stock's next closing price with a 90% prediction interval."""
    return forecasts.forecast_next_closes(TableFolder(spark, data_dir))


def backtest_close_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate forecast error and prediction interval coverage on a two-week holdout."""
    return forecasts.backtest(TableFolder(spark, data_dir))


def _write_metrics(name: str, metrics: DataFrame, report_dir: str | None) -> None:
    metrics = materialize(metrics)
    _log.info("%s: %s", name, metrics.first().asDict())
    if report_dir:
        metrics.selectExpr("*", "now() AS measured_at").write.json(
            f"{report_dir}/{name}", "append"
        )
