"""Forecast each stock's next close, with a prediction interval.

Returns are scaled by the stock's recent volatility, which is shrunk toward the sector's when the
stock has little history. A pooled regression predicts the next return from the latest stock and
sector returns, and its residual quantiles define the interval. Features use only data available on
the date of the forecast, so the model can be backtested without look-ahead bias.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tickerstar.analytics.daily import STOCK_WINDOW, STOCK_DAY, get_daily_closes
from tickerstar.analytics.sectors import SECTOR_DAY
from tickerstar.etl.star import with_dimension_columns
from tickerstar.functions.sql import exprs, comma_join
from tickerstar.model import TableSource
from tickerstar.operators.skew import lookup
from tickerstar.sources.scratch import materialize

HALF_LIFE_IN_CLOSES = 40
SECTOR_WEIGHT_IN_CLOSES = 5
SHRINKAGE_IN_DATES = 20
STANDARD_ERRORS = 2.5

# A log return of this size gets half weight. Much larger ones are stock splits or bad prices with
# almost no predictive value, so they are smoothly downweighted.
_OUTLIER_CHANGE_SCALE = 0.3
_DEFAULT_VOLATILITY = 0.02
_FEATURE_EXPRS = (
    "1D",
    "coalesce(own / volatility, 0D)",
    "coalesce(sector_return / volatility, 0D)",
)


@dataclass(frozen=True)
class ForecastModel:
    """Regression weights and the residual quantiles that bound the prediction interval."""

    weights: tuple[float, ...]
    low_error: float = -2.0
    high_error: float = 2.0

    @property
    def expected(self) -> str:
        return " + ".join(
            f"{weight!r}D * {feature}"
            for weight, feature in zip(self.weights, _FEATURE_EXPRS)
        )

    def forecast(self, features_df: DataFrame) -> DataFrame:
        """Add the forecast close and prediction interval for `horizon` weekdays ahead."""
        offsets = {
            "forecast_close": 0.0,
            "low_close": self.low_error,
            "high_close": self.high_error,
        }
        return features_df.selectExpr(
            "*",
            *(
                f"base * exp(volatility * sqrt(horizon) * ({self.expected} + {offset!r}D)) AS {name}"
                for name, offset in offsets.items()
            ),
        )


def forecast_next_closes(star: TableSource, coverage: float = 0.9) -> DataFrame:
    """Forecast the weekday after each stock's last close, with an interval at level `coverage`."""
    features_df = _build_training_data(star)
    return (
        _fit(features_df, coverage)
        .forecast(features_df.filter("next_date IS NULL"))
        .selectExpr(
            "stockcode",
            "sector",
            "loaddate AS last_date",
            "close_price AS last_close",
            "date_add(loaddate, IF(weekday(loaddate) < 4, 1, 7 - weekday(loaddate))) AS forecast_date",
            "forecast_close",
            "low_close",
            "high_close",
            "n_closes",
        )
    )


def backtest(
    star: TableSource, coverage: float = 0.9, test_days: int = 14
) -> DataFrame:
    """Hold out the last `test_days` days and report forecast accuracy on them by sector.

    Errors are mean absolute log errors. `naive_error` is the baseline of repeating the last close.
    """
    features_df = _build_training_data(star)
    cutoff = features_df.selectExpr(f"date_sub(max(loaddate), {test_days})").scalar()
    features_df = features_df.withColumn("cutoff", cutoff)
    model = _fit(features_df.filter("next_date <= cutoff"), coverage)
    return (
        model.forecast(features_df.filter("next_date > cutoff"))
        .groupBy("sector")
        .agg(
            *exprs(
                "count(*) AS n_forecasts",
                "avg(abs(ln(forecast_close / next_close))) AS model_error",
                "avg(abs(ln(close_price / next_close))) AS naive_error",
                "avg(IF(next_close BETWEEN low_close AND high_close, 1D, 0D)) AS share_in_range",
            )
        )
    )


def _build_training_data(star: TableSource) -> DataFrame:
    """Return one row per daily close, with point-in-time features and the next close."""
    weekday_index = (
        "5 * floor((unix_date(loaddate) + 3) / 7) + least(weekday(loaddate), 4)"
    )
    price_changes_df = (
        with_dimension_columns(get_daily_closes(star, "sector_key"), star, ["sector"])
        .selectExpr(
            "id", *STOCK_DAY, "sector", "close_price", f"{weekday_index} AS weekday_no"
        )
        .selectExpr(
            "*",
            f"lag(close_price) OVER ({STOCK_WINDOW}) AS previous_close",
            f"ln(close_price) - lag(ln(close_price)) OVER ({STOCK_WINDOW}) AS change",
            f"ln(close_price) - lag(ln(close_price), 2) OVER ({STOCK_WINDOW}) AS two_changes",
            f"greatest(weekday_no - lag(weekday_no) OVER ({STOCK_WINDOW}), 1) AS elapsed",
        )
    )
    # Treat a price about 10x the previous two as a decimal error; forecast from the previous close.
    is_decimal_error = "abs(change - ln(10)) < 0.2 AND abs(two_changes - ln(10)) < 0.4"
    returns_df = materialize(
        price_changes_df.selectExpr(
            "id",
            *STOCK_DAY,
            "sector",
            "close_price",
            "elapsed",
            f"IF({is_decimal_error}, previous_close, close_price) AS base",
            f"{_robust_weight_expr('change')} AS trust",
            "trust * change / sqrt(elapsed) AS own",
        )
    )
    sector_stats_df = returns_df.groupBy(*SECTOR_DAY).agg(
        *exprs(
            "try_divide(sum(own), sum(trust)) AS sector_return",
            "try_divide(sum(abs(own)), sum(trust)) AS sector_volatility",
        )
    )
    prior_volatility = f"coalesce(nullif(sector_volatility, 0), {_DEFAULT_VOLATILITY}D)"
    numbered_df = lookup(
        returns_df, sector_stats_df, SECTOR_DAY, null_safe=True
    ).selectExpr("*", f"CAST(row_number() OVER ({STOCK_WINDOW}) AS bigint) AS n_closes")
    return materialize(
        numbered_df.selectExpr(
            "* EXCEPT (id, elapsed, trust, sector_volatility)",
            f"({_decayed_sum_expr('abs(own)')} + {SECTOR_WEIGHT_IN_CLOSES} * {prior_volatility})"
            f" / ({_decayed_sum_expr('trust')} + {SECTOR_WEIGHT_IN_CLOSES}) AS volatility",
            f"lead(elapsed, 1, 1) OVER ({STOCK_WINDOW}) AS horizon",
            f"lead(loaddate) OVER ({STOCK_WINDOW}) AS next_date",
            f"lead(close_price) OVER ({STOCK_WINDOW}) AS next_close",
        )
    )


def _robust_weight_expr(log_return: str) -> str:
    return f"(1 / (1 + pow(({log_return}) / {_OUTLIER_CHANGE_SCALE}, 4)))"


def _decayed_sum_expr(value: str) -> str:
    """Return an exponentially decayed running sum over each stock's history."""
    recency_weight = f"pow(2, n_closes / {HALF_LIFE_IN_CLOSES})"
    return f"coalesce(sum({value} * {recency_weight}) OVER ({STOCK_WINDOW}) / {recency_weight}, 0)"


def _fit(features_df: DataFrame, coverage: float) -> ForecastModel:
    """Aggregate the normal equations per date in Spark, then solve them on the driver.

    No returns are dropped. The regression applies their robust weights (`trust`), while the
    prediction interval uses unweighted residuals.
    """
    log_return = "(ln(next_close) - ln(base))"
    train_df = features_df.filter("next_close IS NOT NULL").selectExpr(
        "*",
        f"{log_return} / sqrt(horizon) / volatility AS target",
        f"{_robust_weight_expr(log_return)} AS trust",
    )
    equations = (
        comma_join(f"sum(trust * {a} * {b})" for b in (*_FEATURE_EXPRS, "target"))
        for a in _FEATURE_EXPRS
    )
    matrix_rows = comma_join(f"array({equation})" for equation in equations)
    equations_by_date = sorted(
        train_df.groupBy("next_date").agg(*exprs(f"array({matrix_rows})")).collect()
    )
    shape = (len(equations_by_date), len(_FEATURE_EXPRS), len(_FEATURE_EXPRS) + 1)
    model = ForecastModel(
        _solve_shrunk_weights(
            np.reshape([equations for _, equations in equations_by_date], shape)
        )
    )

    tail_prob = (1 - coverage) / 2
    quantiles_expr = f"percentile_approx(target - ({model.expected}), array({tail_prob}D, {1 - tail_prob}D))"
    (bounds,) = train_df.selectExpr(quantiles_expr).first()
    return (
        ForecastModel(model.weights, min(bounds[0], 0.0), max(bounds[1], 0.0))
        if bounds
        else model
    )


def _solve_shrunk_weights(equations_by_date: np.ndarray) -> tuple[float, ...]:
    """Solve for least-squares weights, shrinking statistically insignificant ones to 0.

    Standard errors are clustered by date because same-day news affects all stocks. They are
    underestimated when there are few dates, so shorter histories get extra shrinkage. If no weight
    is significant, the forecast is the last close.
    """
    xtx = equations_by_date[:, :, :-1]
    xty = equations_by_date[:, :, -1]
    xtx_inv = np.linalg.pinv(xtx.sum(axis=0))
    weights = xtx_inv @ xty.sum(axis=0)
    squared_thresholds = STANDARD_ERRORS**2 * (
        ((xty - xtx @ weights) @ xtx_inv) ** 2
    ).sum(axis=0)
    shrinkage_factor = len(equations_by_date) / (
        len(equations_by_date) + SHRINKAGE_IN_DATES
    )
    pairs = zip(weights.tolist(), squared_thresholds.tolist())
    return tuple(
        shrinkage_factor * (w - threshold_sq / w) if w * w > threshold_sq else 0.0
        for w, threshold_sq in pairs
    )
