"""Score staged rows for likely scraping errors before they are loaded.

Each stock's typical values, spread and labels are profiled from the warehouse. Because prices
drift, stocks split and companies change, each row is also compared with the stock's previous and
next staged days. A value is anomalous only if it deviates from all three baselines. Two signals,
implied share count and implied earnings, barely move with the market, so they can reveal a single
incorrect field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerstar.analytics.daily import STOCK_WINDOW, STOCK_DAY, get_daily_facts
from tickerstar.etl.cleansing import cleanse
from tickerstar.etl.star import with_dimension_columns
from tickerstar.functions.numbers import cap_amount
from tickerstar.functions.sql import exprs, comma_join, quoted
from tickerstar.model import LABEL_COLUMNS, MEASURE_COLUMNS, TableSource
from tickerstar.operators.sizing import repartition_if_small
from tickerstar.operators.skew import lookup
from tickerstar.session import run_in_parallel
from tickerstar.sources.scratch import materialize

ANOMALY_THRESHOLD = 6.0

# Signal name -> (SQL expression, minimum spread). The minimum applies even if history is constant.
_SIGNALS = {
    "price": ("ln(lastprice)", 0.1),
    "market_value": ("ln(cap)", 0.1),
    "share_count": ("ln(cap) - ln(lastprice)", 0.05),
    "earnings": ("ln(cap) - ln(priceearningratio)", 0.2),
    "dividend_yield": ("log1p(dividentyield)", 0.15),
    "return_on_equity": ("returnonequity", 2.0),
}
_LABELS = ("companyfullname", *LABEL_COLUMNS)
_ALL_FEATURES = (*_SIGNALS, *_LABELS)
_BASELINES = ("usual", "before", "after")


def score_listings(staged_df: DataFrame, star: TableSource) -> DataFrame:
    """Return an anomaly `score`, an `is_suspect` flag and the `reasons` for each staged row.

    Each signal's deviation is a robust z-score, and the signal is listed in `reasons` if that
    reaches `ANOMALY_THRESHOLD`. A missing stock code or timestamp, an unexpected label, or a null
    in a normally populated signal scores exactly the threshold. `score` is the L2 norm of the
    deviations. `has_history` indicates whether the warehouse has history for the stock.
    """
    wide_df = cleanse(repartition_if_small(staged_df, "id")).selectExpr(
        "*", f"{cap_amount('marketcap')} AS cap"
    )
    signals_df, profiles_df = run_in_parallel(
        staged_df.sparkSession,
        lambda: materialize(_extract_signals(wide_df)),
        lambda: materialize(build_stock_profiles(star)),
    )
    joined_df = lookup(
        lookup(signals_df, _get_adjacent_days(signals_df), STOCK_DAY),
        profiles_df,
        ["stockcode"],
    )

    deviation_exprs = {name: _deviation_expr(name) for name in _ALL_FEATURES}
    deviation_exprs["identity"] = (
        f"IF(stockcode IS NULL OR loaddate IS NULL, {ANOMALY_THRESHOLD}D, 0D)"
    )
    deviations_df = joined_df.selectExpr(
        "id",
        *STOCK_DAY,
        "n_days IS NOT NULL AS has_history",
        f"array({comma_join(deviation_exprs.values())}) AS deviations",
    )
    reason_names = f"array({comma_join(map(quoted, deviation_exprs))})"
    return deviations_df.selectExpr(
        "id",
        *STOCK_DAY,
        "sqrt(aggregate(deviations, 0D, (total, next) -> total + next * next)) AS score",
        f"array_max(deviations) >= {ANOMALY_THRESHOLD} AS is_suspect",
        f"filter({reason_names}, (name, at) -> deviations[at] >= {ANOMALY_THRESHOLD}) AS reasons",
        "has_history",
    )


def build_stock_profiles(star: TableSource) -> DataFrame:
    """Compute each stock's signal medians, signal spreads and label modes from its daily facts.

    A signal's `usual_*` median is null unless the signal is present on more than half of the days.
    """
    key_columns = ("company_key", "market_key", "shariah_key", "sector_key")
    daily_df = _extract_signals(
        with_dimension_columns(
            get_daily_facts(star, *key_columns, "cap", *MEASURE_COLUMNS), star, _LABELS
        )
    )
    agg_exprs = [
        "count(*) AS n_days",
        *(f"mode({name}, true) AS usual_{name}" for name in _LABELS),
    ]
    for name in _SIGNALS:
        quartiles = f"percentile({name}, array(0.25, 0.5, 0.75))"
        agg_exprs.append(
            f"IF(2 * count({name}) > count(*), {quartiles}[1], NULL) AS usual_{name}"
        )
        # The interquartile range of a normal distribution is 1.349 standard deviations.
        agg_exprs.append(f"({quartiles}[2] - {quartiles}[0]) / 1.349 AS spread_{name}")
    # Repartition first: partial percentile buffers are larger to shuffle than their input rows.
    return (
        daily_df.repartition("stockcode").groupBy("stockcode").agg(*exprs(*agg_exprs))
    )


def _extract_signals(df: DataFrame) -> DataFrame:
    """Compute the signals and hash the labels, which are only compared for equality."""
    return df.selectExpr(
        "id",
        *STOCK_DAY,
        *(f"{signal_expr} AS {name}" for name, (signal_expr, _) in _SIGNALS.items()),
        *(f"xxhash64({name}) AS {name}" for name in _LABELS),
    )


def _get_adjacent_days(signals_df: DataFrame) -> DataFrame:
    """For each stock and date, return the latest features of its previous and next staged dates."""
    by_stock_day = signals_df.dropna(subset=STOCK_DAY).groupBy(*STOCK_DAY)
    latest_df = by_stock_day.agg(
        *exprs(*(f"max_by({name}, id) AS {name}" for name in _ALL_FEATURES))
    )
    return latest_df.selectExpr(
        *STOCK_DAY,
        *(
            f"lag({name}) OVER ({STOCK_WINDOW}) AS before_{name}"
            for name in _ALL_FEATURES
        ),
        *(
            f"lead({name}) OVER ({STOCK_WINDOW}) AS after_{name}"
            for name in _ALL_FEATURES
        ),
    )


def _deviation_expr(feature: str) -> str:
    """Return a feature's deviation from its closest baseline, or 0 if there is no baseline."""
    if feature in _LABELS:
        matches_baseline = f"greatest({comma_join(f'{feature} = {baseline}_{feature}' for baseline in _BASELINES)})"
        return f"IF(NOT {matches_baseline}, {ANOMALY_THRESHOLD}D, 0D)"
    min_distance = f"least({comma_join(f'abs({feature} - {baseline}_{feature})' for baseline in _BASELINES)})"
    scale = f"greatest(spread_{feature}, {_SIGNALS[feature][1]}D)"
    # Label hashes are never null, so a non-null sector hash means that the baseline exists.
    not_null_checks = (
        f"nvl2({baseline}_sector, {baseline}_{feature} IS NOT NULL, NULL)"
        for baseline in _BASELINES
    )
    return f"coalesce({min_distance} / {scale}, IF(least({comma_join(not_null_checks)}), {ANOMALY_THRESHOLD}D, 0D))"
