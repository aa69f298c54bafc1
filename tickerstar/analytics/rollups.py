"""Rollups and cubes. Facts are pre-aggregated so that only small summaries are expanded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerstar.analytics.daily import get_daily_facts
from tickerstar.analytics.sectors import TOTAL_CAP
from tickerstar.etl.star import with_dimension_columns
from tickerstar.functions.numbers import finite_or_null
from tickerstar.functions.sql import exprs, comma_join
from tickerstar.model import FACT, TableSource


def build_calendar_rollup(star: TableSource) -> DataFrame:
    """Roll up fact, stock and date counts and price stats by month, quarter, year and overall."""
    grains = ("year", "quarter", "month")
    grain_expr = "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' "
    grain_expr += "ELSE 'all' END AS grain"
    valid_price = f"IF(lastprice > 0, {finite_or_null('lastprice')}, NULL)"
    facts = with_dimension_columns(star[FACT], star, ["stockcode", "loaddate", *grains])
    # One scan yields a row per date for the metrics, and a row per stock and month to count stocks.
    by_date = [*grains, "loaddate"]
    by_stock = [*grains, "stockcode"]
    summaries = facts.groupingSets([by_date, by_stock], *by_date, "stockcode").agg(
        *exprs(
            "grouping(stockcode) = 1 AS is_date",
            "count(*) AS n_facts",
            f"count({valid_price}) AS n_prices",
            f"sum({valid_price}) AS price_sum",
            f"min({valid_price}) AS min_price",
            f"max({valid_price}) AS max_price",
        )
    )
    date_filter = "FILTER (WHERE is_date)"
    rollup = summaries.rollup(*grains).agg(
        *exprs(
            grain_expr,
            f"sum(n_facts) {date_filter} AS n_facts",
            "count(DISTINCT stockcode) AS n_stockcodes",
            "CAST(size(collect_set(loaddate)) AS bigint) AS n_dates",
            "min(min_price) AS min_price",
            "max(max_price) AS max_price",
            f"try_divide(sum(price_sum) {date_filter}, sum(n_prices) {date_filter}) AS mean_price",
        )
    )
    return rollup.selectExpr("grain", "* EXCEPT (grain)")


def build_market_sector_cube(star: TableSource) -> DataFrame:
    """Build a daily cube of stock counts and market cap by market, sector and Shariah label.

    `rolled_up` is a bitmask of the rolled-up columns: 4 for market, 2 for sector and 1 for Shariah.
    """
    keys = ("market_key", "sector_key", "shariah_key")
    labels = ("marketname", "sector", "shariah")
    cells = (
        get_daily_facts(star, *keys, "cap")
        .groupBy("loaddate", *keys)
        .agg(*exprs("count(*) AS n_stocks", f"{TOTAL_CAP} AS total_cap"))
    )
    return cells.sparkSession.sql(
        f"""SELECT loaddate, CAST(grouping_id() AS int) AS rolled_up, {comma_join(labels)},
                   sum(n_stocks) AS n_stocks, sum(total_cap) AS total_cap
            FROM {{cells}}
            GROUP BY loaddate, CUBE ({comma_join(labels)})""",
        cells=with_dimension_columns(cells, star, labels, salt_by=["loaddate"]),
    )
