"""Sector reports. To avoid skew, a sector's daily rows are never collected into a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import product

from tickerstar.analytics.daily import (
    STOCK_WINDOW,
    get_daily_closes,
    get_daily_facts,
    get_dated_facts,
    with_previous_close,
)
from tickerstar.etl.star import with_dimension_columns
from tickerstar.functions.dates import month_start
from tickerstar.functions.numbers import cap_amount
from tickerstar.functions.sql import exprs, comma_join
from tickerstar.functions.text import ascii_upper
from tickerstar.model import TableSource
from tickerstar.operators.clipping import sigma_clip
from tickerstar.operators.ranking import (
    exact_median,
    join_groups,
    last_per_group,
    top_per_group,
    rank_values,
)
from tickerstar.operators.skew import lookup
from tickerstar.sources.scratch import materialize

SECTOR_DAY = ("loaddate", "sector")

# Sum market caps as doubles, because a sector total can overflow a bigint.
TOTAL_CAP = "sum(CAST(cap AS double))"


def _with_sector(df: DataFrame, star: TableSource) -> DataFrame:
    return with_dimension_columns(df, star, ["sector"])


def compute_daily_summary(star: TableSource) -> DataFrame:
    """Compute stock count, total market cap, exact median P/E and mean yield per sector and day."""
    facts = get_daily_facts(
        star, "sector_key", "cap", "priceearningratio", "dividentyield"
    )
    metrics = materialize(
        _with_sector(facts, star).selectExpr(
            *SECTOR_DAY,
            "cap",
            "IF(priceearningratio > 0, priceearningratio, NULL) AS pe",
            "IF(dividentyield >= 0, dividentyield, NULL) AS paid",
        )
    )
    totals = metrics.groupBy(*SECTOR_DAY).agg(
        *exprs(
            "count(*) AS n_stocks",
            "count(cap) AS n_caps",
            f"{TOTAL_CAP} AS total_cap",
            "avg(paid) AS mean_yield",
        )
    )
    medians = exact_median(metrics, SECTOR_DAY, "pe", "median_pe")
    return join_groups(totals, medians, SECTOR_DAY, "left").selectExpr(
        *SECTOR_DAY, "n_stocks", "n_caps", "total_cap", "median_pe", "mean_yield"
    )


def compute_clipped_valuations(star: TableSource, sigmas: float = 3.0) -> DataFrame:
    """Compute P/E statistics per sector and day after removing outliers by sigma clipping."""
    facts = get_daily_facts(star, "sector_key", "priceearningratio").filter(
        "priceearningratio > 0"
    )
    clipped = sigma_clip(
        _with_sector(facts, star), SECTOR_DAY, "priceearningratio", sigmas
    )
    return clipped.withColumnsRenamed(
        {"mean": "mean_pe", "min": "min_pe", "max": "max_pe"}
    )


def compute_compliance_shares(star: TableSource) -> DataFrame:
    """Compute month-end Shariah label counts and the compliant share of market cap per sector."""
    facts = get_dated_facts(star).selectExpr(
        "*", f"{month_start('loaddate')} AS month_start"
    )
    month_ends = last_per_group(
        facts,
        ["stockcode", "month_start"],
        ["loaddate", "id"],
        ["id", "sector_key", "shariah_key", "marketcap"],
    )
    labelled = with_dimension_columns(
        month_ends, star, ["sector", "shariah"]
    ).selectExpr(
        "month_start",
        "sector",
        f"{ascii_upper('trim(shariah)')} AS label",
        f"{cap_amount('marketcap')} AS cap",
    )
    return labelled.groupBy("month_start", "sector").agg(
        *exprs(
            "count_if(label = 'YES') AS n_yes",
            "count_if(label = 'NO') AS n_no",
            "count_if((label IN ('YES', 'NO')) IS NOT TRUE) AS n_other",
            f"try_divide(sum(IF(label = 'YES', coalesce(cap, 0D), 0D)), {TOTAL_CAP}) "
            "AS yes_cap_share",
        )
    )


def get_largest_companies(star: TableSource, size: int = 10) -> DataFrame:
    """Return the top stocks by market cap per sector and day, with their share of the total."""
    facts = get_daily_facts(star, "company_key", "sector_key", "cap").filter("cap > 0")
    market_caps = materialize(_with_sector(facts, star).drop("sector_key"))
    totals = market_caps.groupBy(*SECTOR_DAY).agg(*exprs(f"{TOTAL_CAP} AS total_cap"))
    top_stocks = top_per_group(market_caps, SECTOR_DAY, "cap DESC, stockcode", size)
    return join_groups(
        with_dimension_columns(top_stocks, star, ["companyfullname"]),
        totals,
        SECTOR_DAY,
    ).selectExpr(
        *SECTOR_DAY,
        "place",
        "stockcode",
        "companyfullname",
        "cap",
        "cap / total_cap AS sector_share",
    )


def screen_value_stocks(star: TableSource) -> DataFrame:
    """Return stocks that beat at least half of their sector on each of P/E, yield and ROE."""
    measures = ("priceearningratio", "dividentyield", "returnonequity")
    count_columns = ("n_dearer", "n_lower_yield", "n_lower_roe")
    facts = get_daily_facts(star, "sector_key", *measures).filter(
        "priceearningratio > 0 AND dividentyield IS NOT NULL AND returnonequity IS NOT NULL"
    )
    peers = materialize(_with_sector(facts, star).drop("sector_key"))
    # Negate P/E so that a higher score is better for all three measures.
    scores = peers.selectExpr(
        "*", f"posexplode(array(-{comma_join(measures)})) AS (measure_no, score)"
    )
    group_keys = [*SECTOR_DAY, "measure_no"]
    top_half = rank_values(scores, group_keys, "score").filter(
        "2 * n_below >= n_values"
    )
    passing_scores = lookup(
        scores, top_half, [*group_keys, "score"], "inner", null_safe=True
    )
    columns = ("loaddate", "stockcode", "sector", *measures)
    pivot_exprs = (
        f"max(IF(measure_no = {i}, n_below, NULL)) AS {name}"
        for i, name in enumerate(count_columns)
    )
    return (
        passing_scores.groupBy(*columns)
        .agg(*exprs("max(n_values) AS n_peers", *pivot_exprs))
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in count_columns))
    )


def compute_price_index(star: TableSource) -> DataFrame:
    """Compute a chain-linked, market-cap-weighted daily price index per sector (base 100)."""
    returns = with_previous_close(
        get_daily_closes(star, "sector_key", "cap")
    ).selectExpr("*", f"CAST(lag(cap) OVER ({STOCK_WINDOW}) AS double) AS weight")
    sector_returns = (
        _with_sector(returns.filter("weight > 0"), star)
        .groupBy("sector", "loaddate")
        .agg(
            *exprs(
                "count(*) AS n_stocks",
                "sum(weight * ratio) / sum(weight) AS day_factor",
            )
        )
    )
    window = Window.partitionBy("sector").orderBy("loaddate")
    return sector_returns.withColumn(
        "index_level", 100 * product("day_factor").over(window)
    )


def compute_return_correlations(star: TableSource, min_dates: int = 3) -> DataFrame:
    """Compute the Pearson correlation of daily log returns for each pair of sectors.

    Stock returns are averaged first, so the self-join input has only one row per sector and date.
    """
    returns = with_previous_close(get_daily_closes(star, "sector_key")).filter(
        "ratio IS NOT NULL"
    )
    sector_returns = (
        _with_sector(returns, star)
        .filter("sector IS NOT NULL")
        .groupBy(*SECTOR_DAY)
        .agg(*exprs("avg(ln(ratio))"))
    )
    pairs = sector_returns.toDF("loaddate", "sector_a", "a").join(
        sector_returns.toDF("loaddate", "sector_b", "b"), "loaddate"
    )
    pearson = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    return (
        pairs.filter("sector_a < sector_b")
        .groupBy("sector_a", "sector_b")
        .agg(
            *exprs(
                "count(*) AS n_dates",
                f"IF(min(a) < max(a) AND min(b) < max(b), {pearson}, NULL) AS correlation",
            )
        )
        .filter(f"n_dates >= {min_dates}")
    )
