"""Cluster stocks into peer groups by market cap, dividend yield and return on equity (k-means)."""

from __future__ import annotations

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickerstar.analytics.daily import get_dated_facts
from tickerstar.functions.numbers import cap_amount, finite_or_null
from tickerstar.functions.sql import comma_join
from tickerstar.model import TableSource
from tickerstar.operators.ranking import last_per_group
from tickerstar.sources.scratch import materialize

FEATURES = ("log_cap", "dividentyield", "returnonequity")

_POINTS_PER_TASK = 10_000
_MAX_TASKS = 8192


def cluster_peers(star: TableSource, n_clusters: int = 8, seed: int = 1) -> DataFrame:
    """Return each stock's latest complete features and `cluster_no`, clustering on z-scores."""
    stocks_df = materialize(_get_latest_features(star))
    stats_exprs = (
        f"struct(avg({feature}), stddev_pop({feature}))" for feature in FEATURES
    )
    n_stocks, *feature_stats = stocks_df.selectExpr("count(*)", *stats_exprs).first()
    if not n_stocks:
        return stocks_df.selectExpr("*", "0 AS cluster_no")

    # K-means initialization samples each partition in row order. Fix the partitioning and sort
    # order, and round the mean and stddev, so that clusters do not depend on the storage layout.
    scaled_features = comma_join(
        (
            f"({feature} - double('{mean:.10g}')) / double('{stddev:.10g}')"
            if stddev
            else "0D"
        )
        for feature, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    features_df = stocks_df.withColumn(
        "features", array_to_vector(expr(f"array({scaled_features})"))
    )
    n_partitions = min(ceil(n_stocks / _POINTS_PER_TASK), _MAX_TASKS)
    sorted_df = features_df.repartition(n_partitions, "stockcode").sortWithinPartitions(
        "stockcode"
    )
    kmeans = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=5e-3, predictionCol="cluster_no"
    )
    return kmeans.fit(sorted_df).transform(features_df).drop("features")


def _get_latest_features(star: TableSource) -> DataFrame:
    is_complete = " AND ".join(
        f"{finite_or_null(feature)} IS NOT NULL" for feature in FEATURES[1:]
    )
    facts_df = get_dated_facts(star, is_complete).selectExpr(
        "*", f"ln({cap_amount('marketcap')}) AS log_cap"
    )
    valid_df = facts_df.filter("log_cap IS NOT NULL")
    return last_per_group(valid_df, ["stockcode"], ["loaddate", "id"], FEATURES)
