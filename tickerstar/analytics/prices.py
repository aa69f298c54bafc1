"""Per-stock price series. Only `adjust_for_splits` modifies scraped prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, desc, product

from tickerstar.analytics.daily import (
    STOCK_WINDOW,
    STOCK_DAY,
    get_daily_closes,
    with_previous_close,
)
from tickerstar.functions.dates import month_start
from tickerstar.functions.sql import exprs, comma_join
from tickerstar.model import DATE, TableSource
from tickerstar.operators.calendars import build_observed_calendar
from tickerstar.operators.ranking import top_per_group

# Common non-integer split ratios, as new shares per old share.
_FRACTIONAL_SPLITS = ("5 / 4", "4 / 3", "3 / 2", "5 / 3", "5 / 2")
_EMA_BLOCK_SIZE = 32


def compute_returns_and_averages(star: TableSource) -> DataFrame:
    """Compute the gross return, 20-period SMA and EMA, and 52-week range for each close."""
    price_series = (
        get_daily_closes(star)
        .repartition("stockcode")
        .groupBy("stockcode")
        .agg(*exprs("sort_array(collect_list(struct(loaddate, close_price))) AS days"))
    )
    ema = _ema_expr("prices", weight=2 / 21)
    closes = price_series.selectExpr("*", "days.close_price AS prices").selectExpr(
        "stockcode",
        f"inline(arrays_zip(days.loaddate, prices, {ema})) "
        "AS (loaddate, close_price, smoothed)",
    )
    window_52w = f"OVER ({STOCK_WINDOW} RANGE 363 PRECEDING)"
    sma = f"avg(close_price) OVER ({STOCK_WINDOW} ROWS 19 PRECEDING)"
    return closes.selectExpr(
        "stockcode",
        "loaddate",
        "close_price",
        f"close_price / lag(close_price) OVER ({STOCK_WINDOW}) AS ratio",
        f"IF(row_number() OVER ({STOCK_WINDOW}) >= 20, {sma}, NULL) AS mean_20",
        "smoothed",
        f"max(close_price) {window_52w} AS high_52w",
        f"min(close_price) {window_52w} AS low_52w",
    )


def _ema_expr(prices: str, weight: float) -> str:
    """Build a SQL expression for the exponential moving average (EMA) at each array element.

    The EMA is recursive, so a window function cannot compute it. `aggregate` copies its accumulator
    at every step, so the array is processed in small blocks, each seeded with the preceding EMA.
    """

    def next_ema_expr(previous_ema: str) -> str:
        return (
            f"coalesce({weight!r}D * price + {1 - weight!r}D * {previous_ema}, price)"
        )

    block_indices = (
        f"sequence(0, CAST((size({prices}) - 1) DIV {_EMA_BLOCK_SIZE} AS int))"
    )
    block = f"slice({prices}, n * {_EMA_BLOCK_SIZE} + 1, {_EMA_BLOCK_SIZE})"
    next_seed = f"aggregate({block}, ends[n], (mean, price) -> {next_ema_expr('mean')})"
    append_seed = f"(ends, n) -> array_append(ends, {next_seed})"
    seeds = f"aggregate({block_indices}, array(double(NULL)), {append_seed})"
    append_ema = f"(means, price) -> array_append(means, {next_ema_expr('element_at(means, -1)')})"
    block_emas = (
        f"slice(aggregate({block}, array(start), {append_ema}), 2, {_EMA_BLOCK_SIZE})"
    )
    return f"flatten(transform({seeds}, (start, n) -> {block_emas}))"


def compute_monthly_bars(star: TableSource) -> DataFrame:
    """Aggregate daily closes into monthly OHLC bars with month-over-month gross returns."""
    closes = get_daily_closes(star).selectExpr(
        "*", f"{month_start('loaddate')} AS month_start"
    )
    bars = closes.groupBy("stockcode", "month_start").agg(
        *exprs(
            "min_by(close_price, loaddate) AS open_price",
            "max(close_price) AS high_price",
            "min(close_price) AS low_price",
            "max_by(close_price, loaddate) AS close_price",
            "count(*) AS n_closes",
        )
    )
    window = "OVER (PARTITION BY stockcode ORDER BY month_start)"
    is_consecutive = f"lag(month_start) {window} = add_months(month_start, -1)"
    return bars.selectExpr(
        "*",
        f"IF({is_consecutive}, close_price / lag(close_price) {window}, NULL) AS month_ratio",
    )


def forward_fill_prices(star: TableSource) -> DataFrame:
    """Forward-fill prices for every load date between each stock's first and last close."""
    calendar = build_observed_calendar(star[DATE], "loaddate").selectExpr(
        "loaddate", "day_no"
    )
    intervals = (
        get_daily_closes(star)
        .join(calendar, "loaddate")
        .selectExpr(
            "stockcode",
            "close_price AS price",
            "loaddate AS price_date",
            "day_no AS first_day",
            f"coalesce(lead(day_no) OVER ({STOCK_WINDOW}) - 1, day_no) AS last_day",
        )
    )
    daily_prices = intervals.selectExpr(
        "*", "explode(sequence(first_day, last_day)) AS day_no"
    )
    return daily_prices.join(calendar, "day_no").selectExpr(
        "stockcode",
        "loaddate",
        "price",
        "price_date",
        "price_date < loaddate AS is_filled",
    )


def find_unchanged_price_runs(star: TableSource, min_closes: int = 5) -> DataFrame:
    """Find runs of identical closes, which may indicate a trading suspension or stale pages."""
    closes = get_daily_closes(star).selectExpr(
        "*",
        f"row_number() OVER ({STOCK_WINDOW}) AS close_no",
        f"lag(close_price) OVER ({STOCK_WINDOW}) AS previous_close",
        f"lag(loaddate) OVER ({STOCK_WINDOW}) AS previous_date",
        "count(*) OVER (PARTITION BY stockcode) AS n_all",
        "max(loaddate) OVER (PARTITION BY stockcode) AS final_date",
    )
    # Keep only the first close of each run, and derive its end from the start of the next run.
    runs = closes.filter("NOT close_price <=> previous_close").selectExpr(
        "stockcode",
        "loaddate AS first_date",
        f"coalesce(lead(previous_date) OVER ({STOCK_WINDOW}), final_date) AS last_date",
        "close_price AS price",
        f"coalesce(lead(close_no) OVER ({STOCK_WINDOW}), n_all + 1) - close_no AS n_closes",
        f"lead(close_no) OVER ({STOCK_WINDOW}) IS NULL AS is_ongoing",
    )
    return runs.filter(f"n_closes >= {min_closes}")


def get_top_movers(star: TableSource, size: int = 10) -> DataFrame:
    """Return each day's top gainers and losers, with the total number of movers per direction."""
    movers = (
        with_previous_close(get_daily_closes(star))
        .filter("ratio <> 1")
        .selectExpr("*", "IF(ratio > 1, 'up', 'down') AS direction")
    )
    group_keys = ["loaddate", "direction"]
    counts = movers.groupBy(*group_keys).agg(*exprs("count(*) AS n_movers"))
    top_movers = top_per_group(
        movers, group_keys, "IF(ratio > 1, -ratio, ratio), stockcode", size
    )
    return top_movers.join(counts, group_keys).selectExpr(
        *group_keys,
        "place",
        "stockcode",
        "close_price",
        "previous_close",
        "ratio",
        "n_movers",
    )


def compute_risk_metrics(star: TableSource) -> DataFrame:
    """Compute each stock's volatility, beta against the equal-weighted market, and max drawdown."""
    returns = with_previous_close(get_daily_closes(star)).selectExpr(
        "stockcode",
        "loaddate",
        "ln(ratio) AS own",
        f"1 - close_price / max(close_price) OVER ({STOCK_WINDOW}) AS drawdown",
    )
    # Safe to broadcast: there is only one row per date.
    market_returns = broadcast(
        returns.groupBy("loaddate").agg(*exprs("avg(own) AS market"))
    )
    paired_market = "IF(own IS NULL, NULL, market)"
    beta = f"try_divide(covar_pop(own, market), var_pop({paired_market}))"
    return (
        returns.join(market_returns, "loaddate")
        .groupBy("stockcode")
        .agg(
            *exprs(
                "count(own) AS n_returns",
                "stddev_samp(own) AS volatility",
                f"IF(min({paired_market}) < max({paired_market}), {beta}, NULL) AS beta",
                "max(drawdown) AS max_drawdown",
            )
        )
    )


def adjust_for_splits(star: TableSource, tolerance: float = 0.05) -> DataFrame:
    """Detect stock splits and back-adjust closes so that splits do not appear as price changes.

    The share count is inferred as market cap / price. A split or reverse split changes that count
    by an integer factor or a simple ratio such as 3-for-2, moving the price rather than the market
    cap. A bad price causes a jump that then reverts, so the count must be stable both before and
    after the change. `split_factor` is new shares per old share on split dates, and 1 otherwise.

    At either end of a series only one side can be checked, so `is_confirmed` is false. Unconfirmed
    splits are still applied unless the ratio is 10, which is more likely a decimal point error.
    """
    closes = get_daily_closes(star, "cap").selectExpr(
        "*", "ln(cap) - ln(close_price) AS log_shares"
    )
    # Closes without a market cap go in a separate window partition, where no split is detected.
    window = "OVER (PARTITION BY stockcode, log_shares IS NULL ORDER BY loaddate)"
    log_changes = closes.repartition("stockcode").selectExpr(
        "*",
        f"log_shares - lag(log_shares) {window} AS step",
        f"ln(cap) - lag(ln(cap)) {window} AS value_step",
    )
    ratios = (
        f"array(greatest(rint(exp(abs(step))), 2), {comma_join(_FRACTIONAL_SPLITS)})"
    )
    ratio_errors = (
        f"transform({ratios}, r -> struct(abs(abs(step) - ln(r)) AS miss, r AS ratio))"
    )
    candidates = log_changes.selectExpr(
        "*",
        f"array_min({ratio_errors}) AS nearest",
        f"abs(lag(step) {window}) AS before",
        f"abs(lead(step) {window}) AS after",
    )
    is_split = f"""greatest(nearest.miss, before, after) < {tolerance}
        AND 2 * abs(value_step) < abs(step)"""
    splits = candidates.selectExpr(
        *STOCK_DAY,
        "close_price",
        f"IF({is_split}, pow(nearest.ratio, sign(step)), 1D) AS split_factor",
        f"IF({is_split}, before + after IS NOT NULL, NULL) AS is_confirmed",
        "IF(is_confirmed OR nearest.ratio <> 10, split_factor, 1D) AS applied",
    )
    newest_first = Window.partitionBy("stockcode").orderBy(desc("loaddate"))
    return splits.withColumn(
        "from_here", product("applied").over(newest_first)
    ).selectExpr(
        *STOCK_DAY,
        "close_price",
        "split_factor",
        "close_price * applied / from_here AS adjusted_close",
        "is_confirmed",
    )
