"""Impute missing or invalid dividend yields.

Yield is the payout ratio divided by the P/E ratio, and payout ratios tend to be stable. The model
learns the median payout ratio by sector, market and share count, shrinking sparse groups toward
broader ones. Without a P/E ratio, it learns the yield directly. Medians come from fixed-bucket
histograms, so training is one aggregation whose size does not grow with the number of facts or
depend on their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerstar.etl.cleansing import with_finite_measures
from tickerstar.etl.star import with_dimension_columns
from tickerstar.functions.dates import month_start
from tickerstar.functions.numbers import cap_amount, finite_or_null, log_bucket
from tickerstar.functions.sql import exprs, comma_join
from tickerstar.model import FACT, TableSource
from tickerstar.operators.skew import lookup
from tickerstar.sources.scratch import materialize

# Weight of the prior from broader groups, as an equivalent number of facts in the group itself.
PRIOR_WEIGHT_IN_FACTS = 1

# Ordered from most to least specific. The final fallback is the global median yield.
_GROUPING_LEVELS = (
    ("basis", "sector", "marketname", "shares"),
    ("basis", "sector"),
    ("basis",),
)
_GROUP_KEY_EXPRS = [
    f"xxhash64({level}, {comma_join(columns)})"
    for level, columns in enumerate(_GROUPING_LEVELS)
]
_GLOBAL_GROUP_KEY = "0L"
_BUCKETS_PER_UNIT = 200


def estimate_yields(star: TableSource) -> DataFrame:
    """Estimate yields for facts that lack one (`missing`) and for the latest month (`test`).

    The model is trained only on earlier months. `median_yield` is the global median baseline.
    """
    features_df = materialize(_build_fact_features(star))
    model_df = materialize(_train(features_df.filter("row_kind = 'train'")))
    scoring_df = features_df.filter("row_kind IN ('missing', 'test')")
    for level, group_key in enumerate([*_GROUP_KEY_EXPRS, _GLOBAL_GROUP_KEY]):
        medians_df = model_df.toDF("group_id", f"median_{level}", f"n_facts_{level}")
        scoring_df = lookup(
            scoring_df.selectExpr("*", f"{group_key} AS group_id"),
            medians_df,
            ["group_id"],
        )
        scoring_df = scoring_df.drop("group_id")
    smoothed_median = f"median_{len(_GROUP_KEY_EXPRS) - 1}"
    for level in reversed(range(len(_GROUP_KEY_EXPRS) - 1)):
        group_weight = f"n_facts_{level} / (n_facts_{level} + {PRIOR_WEIGHT_IN_FACTS})"
        smoothed_median = f"({smoothed_median} + coalesce({group_weight} * (median_{level} - {smoothed_median}), 0))"
    global_median = f"median_{len(_GROUP_KEY_EXPRS)}"
    return scoring_df.selectExpr(
        "id",
        "row_kind",
        "known_yield",
        f"coalesce({finite_or_null(f'{smoothed_median} / scale')}, {global_median}) AS estimated_yield",
        f"{global_median} AS median_yield",
    )


def evaluate_yield_estimates(estimates_df: DataFrame) -> DataFrame:
    """Compare mean absolute error on the test month with the training-median baseline."""
    return estimates_df.filter("row_kind = 'test'").selectExpr(
        "count(*) AS n_test_rows",
        "avg(abs(estimated_yield - known_yield)) AS model_error",
        "avg(abs(median_yield - known_yield)) AS median_error",
    )


def _build_fact_features(star: TableSource) -> DataFrame:
    facts_df = with_finite_measures(star[FACT])
    date_keys_df = facts_df.select("loaddate_key").distinct()
    dates_df = with_dimension_columns(
        date_keys_df, star, ["loaddate"], salt_by=["loaddate_key"]
    )
    test_month = dates_df.selectExpr(month_start("max(loaddate)")).scalar()
    share_count = finite_or_null(f"try_divide({cap_amount('marketcap')}, lastprice)")
    return (
        with_dimension_columns(facts_df, star, ["sector", "marketname", "loaddate"])
        .withColumn("test_month", test_month)
        .selectExpr(
            "id",
            "sector",
            "marketname",
            "IF(dividentyield >= 0, dividentyield, NULL) AS known_yield",
            """CASE WHEN known_yield IS NULL THEN 'missing'
                    WHEN loaddate >= test_month THEN 'test'
                    WHEN loaddate < test_month THEN 'train'
               END AS row_kind""",
            """CASE WHEN priceearningratio > 0 THEN 'earnings'
                    WHEN returnonequity > 0 THEN 'profit of unknown size'
                    ELSE 'no profit'
               END AS basis""",
            "IF(priceearningratio > 0, priceearningratio, 1D) AS scale",
            f"{share_count} AS n_shares",
        )
        .selectExpr("* EXCEPT (n_shares)", f"{log_bucket('n_shares', 32)} AS shares")
    )


def _train(train_df: DataFrame) -> DataFrame:
    """Compute group medians at every level. Exact `percentile` is safe as groups have few buckets."""

    def bucketize(value: str) -> str:
        return f"rint(log1p(least({value}, 1e300)) * {_BUCKETS_PER_UNIT})"

    key_bucket_pairs = [f"{group_key}, payout" for group_key in _GROUP_KEY_EXPRS] + [
        f"{_GLOBAL_GROUP_KEY}, {bucketize('known_yield')}"
    ]
    histograms_df = (
        train_df.selectExpr("*", f"{bucketize('known_yield * scale')} AS payout")
        .selectExpr(
            f"stack({len(key_bucket_pairs)}, {comma_join(key_bucket_pairs)}) AS (group_id, band)"
        )
        .groupBy("group_id", "band")
        .count()
    )
    median_expr = f"expm1(percentile(band, 0.5, count) / {_BUCKETS_PER_UNIT}) AS median"
    return histograms_df.groupBy("group_id").agg(
        *exprs(median_expr, "sum(count) AS n_facts")
    )
