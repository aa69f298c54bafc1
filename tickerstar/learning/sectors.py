"""Predict each stock's sector, to impute missing labels and validate existing ones.

The model is naive Bayes over company name tokens, the market and bucketed measures. It consists
only of counts, so a stock's own label can be subtracted before scoring. This gives leave-one-out
predictions in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerstar.functions.numbers import cap_amount, log_bucket, parse_double
from tickerstar.functions.sql import exprs, comma_join
from tickerstar.functions.text import null_if_placeholder
from tickerstar.model import MEASURE_COLUMNS
from tickerstar.operators.ranking import last_per_group
from tickerstar.operators.skew import lookup
from tickerstar.sources.scratch import materialize

# Pseudocount added to each feature, distributed across sectors in proportion to their priors.
SMOOTHING = 2.0


def predict_sectors(staged_df: DataFrame) -> DataFrame:
    """Return each stock's `known_sector` and `predicted_sector`, based on its latest staged row."""
    stocks_df = materialize(_build_stock_features(staged_df))
    features_df = stocks_df.selectExpr(
        "stockcode", "known_sector", "explode(clues) AS clue"
    )
    feature_counts_df = (
        features_df.filter("known_sector IS NOT NULL")
        .groupBy(*exprs("clue", "known_sector AS sector"))
        .agg(*exprs("count(*) AS n_together"))
    )
    # Every stock has the empty-string feature, so its counts give the number of stocks per sector.
    sector_counts_df = feature_counts_df.filter("clue = ''").selectExpr(
        "sector",
        "n_together AS n_sector",
        "sum(n_together) OVER (PARTITION BY clue) AS n_all",
    )
    model_df = materialize(
        lookup(feature_counts_df, sector_counts_df, ["sector"], salt_by=["clue"])
    )

    held_out_count = "CAST(known_sector <=> sector AS int)"
    scores_df = (
        lookup(features_df, model_df, ["clue"], salt_by=["stockcode"])
        .selectExpr(
            "*",
            "n_all - CAST(known_sector IS NOT NULL AS int) AS n_others",
            f"nullif(n_sector - {held_out_count}, 0) / n_others AS prior",
            f"log1p((n_together - {held_out_count}) / ({SMOOTHING}D * prior)) AS lift",
            "IF(clue = '', ln(prior), lift) AS weight",
        )
        .groupBy("stockcode", "known_sector", "sector")
        # Sum as integers so that the score does not depend on summation order.
        .agg(*exprs("sum(CAST(weight * 1e9 AS bigint)) AS score"))
    )
    prediction_expr = "max_by(sector, IF(score IS NULL, NULL, struct(score, sector))) AS predicted_sector"
    return scores_df.groupBy("stockcode", "known_sector").agg(*exprs(prediction_expr))


def evaluate_sector_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Compare held-out accuracy with the majority-class baseline."""
    return (
        predictions_df.filter("known_sector IS NOT NULL")
        .groupBy("known_sector")
        .agg(
            *exprs(
                "count(*) AS n", "count_if(predicted_sector = known_sector) AS n_right"
            )
        )
        .selectExpr(
            "sum(n) AS n_labelled",
            "sum(n_right) / sum(n) AS held_out_accuracy",
            "max(n) / sum(n) AS commonest_share",
        )
    )


def _build_stock_features(staged_df: DataFrame) -> DataFrame:
    input_columns = (
        "companyfullname",
        "marketname",
        "sector",
        "marketcap",
        *MEASURE_COLUMNS,
    )
    latest_df = last_per_group(
        staged_df.filter("stockcode IS NOT NULL"), ["stockcode"], ["id"], input_columns
    )
    parsed_df = latest_df.selectExpr(
        "stockcode",
        f"{null_if_placeholder('sector')} AS known_sector",
        r"regexp_extract_all(upper(coalesce(companyfullname, '')), r'\p{L}+', 0) AS words",
        "marketname",
        f"{cap_amount('marketcap')} AS cap",
        *(f"{parse_double(measure)} AS {measure}" for measure in MEASURE_COLUMNS),
    )
    feature_exprs = {
        "market": "marketname",
        "cap": log_bucket("cap", 0.5),
        "price": log_bucket("lastprice", 1),
        "valuation": log_bucket("priceearningratio", 2),
        "profitability": log_bucket("returnonequity", 2),
        "payout": log_bucket("least(abs(dividentyield * priceearningratio), 1e6)", 4),
    }
    feature_tokens = comma_join(
        f"concat('{name}=', {expr})" for name, expr in feature_exprs.items()
    )
    return parsed_df.selectExpr(
        "stockcode",
        "known_sector",
        f"array_union(words, array_compact(array('', {feature_tokens}))) AS clues",
    )
