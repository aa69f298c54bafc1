"""Fact table views shared by the reports: daily facts and daily closing prices.

A stock may have any number of facts per date. Both views deduplicate to the highest id, using
partial aggregation to reduce frequently polled stocks before the shuffle. The result has at most
one row per stock and date, so each stock's window partition is bounded by the number of dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerstar.etl.star import with_dimension_columns
from tickerstar.functions.numbers import cap_amount, finite_or_null
from tickerstar.functions.sql import exprs
from tickerstar.model import COMPANY, DIMENSIONS, FACT, MEASURE_COLUMNS, TableSource
from tickerstar.operators.sizing import fits_broadcast, measure_sizes

STOCK_DAY = ("stockcode", "loaddate")
STOCK_WINDOW = "PARTITION BY stockcode ORDER BY loaddate"
IS_PRICED = "lastprice > 0 AND lastprice < double('Infinity')"

_KEY_COLUMNS = ("company_key", "loaddate_key")
_MEASURE_EXPRS = {
    "cap": cap_amount("marketcap"),
    **{name: finite_or_null(name) for name in MEASURE_COLUMNS},
}


def get_dated_facts(star: TableSource, condition: str = "true") -> DataFrame:
    """Return facts matching `condition` with their stock code and date, dropping rows missing either."""
    return _with_stock_and_date(star[FACT].filter(condition), star)


def get_daily_facts(
    star: TableSource, *columns: str, condition: str = "true"
) -> DataFrame:
    """Return the latest fact per stock and date, with the requested keys, finite measures or `cap`."""
    facts = (
        star[FACT]
        .filter(condition)
        .selectExpr(
            *dict.fromkeys(
                [
                    "id",
                    *_KEY_COLUMNS,
                    *(name for name in columns if name not in _MEASURE_EXPRS),
                ]
            ),
            *(
                f"{_MEASURE_EXPRS[name]} AS {name}"
                for name in columns
                if name in _MEASURE_EXPRS
            ),
        )
    )
    measure_sizes(*(star[dimension] for dimension in DIMENSIONS))
    if not fits_broadcast(star[COMPANY]):
        # The join will shuffle, so deduplicate by key first to limit skew from frequently polled stocks.
        facts = _get_latest_per_group(facts, _KEY_COLUMNS, columns)
    return _get_latest_per_group(_with_stock_and_date(facts, star), STOCK_DAY, columns)


def get_daily_closes(star: TableSource, *columns: str) -> DataFrame:
    """Like `get_daily_facts`, but only over facts with a positive, finite price, renamed to `close_price`."""
    daily_facts = get_daily_facts(star, "lastprice", *columns, condition=IS_PRICED)
    return daily_facts.withColumnRenamed("lastprice", "close_price")


def with_previous_close(prices: DataFrame) -> DataFrame:
    """Add `previous_close`, regardless of age, and the `ratio` to it. Both are null for a first close."""
    return prices.selectExpr(
        "*",
        f"lag(close_price) OVER ({STOCK_WINDOW}) AS previous_close",
        "close_price / previous_close AS ratio",
    )


def _with_stock_and_date(facts: DataFrame, star: TableSource) -> DataFrame:
    joined = with_dimension_columns(facts, star, STOCK_DAY)
    return joined.filter("stockcode IS NOT NULL AND loaddate IS NOT NULL")


def _get_latest_per_group(
    facts: DataFrame, group_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    agg_exprs = [
        f"max_by({name}, id) AS {name}" for name in columns if name not in group_keys
    ]
    return facts.groupBy(*group_keys).agg(*exprs("max(id) AS id", *agg_exprs))
