"""Cleanse staged text records and convert them to typed wide rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerstar.functions.dates import date_of
from tickerstar.functions.numbers import cap_amount, finite_or_null, parse_double
from tickerstar.functions.sql import names_where
from tickerstar.functions.text import is_placeholder, strip_chars, null_if_placeholder
from tickerstar.model import MEASURE_COLUMNS, NAME_COLUMNS, WIDE_COLUMNS

UNKNOWN = "Unknown"

# The SQL expression for each wide column. Names and codes pass through unchanged, because `NA`
# can be a real stock name. The two labels required by the star schema default to `UNKNOWN`.
CLEANSING_RULES = {
    **{name: name for name in NAME_COLUMNS},
    "marketname": null_if_placeholder("marketname"),
    "shariah": f"coalesce({null_if_placeholder('shariah')}, '{UNKNOWN}')",
    "sector": f"coalesce({null_if_placeholder('sector')}, '{UNKNOWN}')",
    "marketcap": null_if_placeholder("marketcap"),
    **{measure: parse_double(measure) for measure in MEASURE_COLUMNS},
    "loaddate": date_of("loaddatetime"),
}


def get_cleansing_exprs(*columns: str) -> list[str]:
    """Return aliased cleansing expressions for the given wide columns."""
    return [f"{CLEANSING_RULES[column]} AS {column}" for column in columns]


def cleanse(staged: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert staged rows to wide rows, keeping `id` and evaluating `extra_exprs` on raw values."""
    return staged.selectExpr("id", *get_cleansing_exprs(*WIDE_COLUMNS), *extra_exprs)


def cleanse_with_parse_errors(staged: DataFrame) -> DataFrame:
    """Cleanse staged rows and add `unparsed`: the measures that were present but failed to parse."""
    presence_flags = [
        f"NOT {is_placeholder(measure)} AS has_{measure}" for measure in MEASURE_COLUMNS
    ]
    unparsed = names_where({m: f"has_{m} AND {m} IS NULL" for m in MEASURE_COLUMNS})
    return cleanse(staged, *presence_flags).selectExpr(
        "id", *WIDE_COLUMNS, f"{unparsed} AS unparsed"
    )


def with_finite_measures(facts: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures written by older loads with null."""
    return facts.selectExpr(
        *(
            f"{finite_or_null(name)} AS {name}" if name in MEASURE_COLUMNS else name
            for name in facts.columns
        )
    )


def filter_identified_rows(staged: DataFrame) -> DataFrame:
    """Keep staged rows with a non-null stock code and load timestamp."""
    return staged.filter("stockcode IS NOT NULL AND loaddatetime IS NOT NULL")


def get_valid_prices(staged: DataFrame) -> DataFrame:
    """Return parsed, positive prices from rows that have a stock code and load timestamp."""
    columns = (
        "id",
        "stockcode",
        "loaddatetime",
        f"{parse_double('lastprice')} AS price",
    )
    return filter_identified_rows(staged).selectExpr(*columns).filter("price > 0")


def repair_shifted_columns(staged: DataFrame) -> DataFrame:
    """Shift values left by one column where stray whitespace was scraped as the first cell.

    Affected rows have a blank `marketcap` and a market cap in `lastprice`. Their last measure was
    never scraped and is set to null. `was_shifted` flags the repaired rows.
    """
    is_blank = f"marketcap <> '' AND {strip_chars('marketcap')} = ''"
    is_shifted = f"({is_blank} AND {cap_amount('lastprice')} IS NOT NULL) IS TRUE"
    next_column = dict(zip(("marketcap", *MEASURE_COLUMNS), (*MEASURE_COLUMNS, "NULL")))
    repair_exprs = [
        (
            f"IF(was_shifted, {next_column[name]}, {name}) AS {name}"
            if name in next_column
            else name
        )
        for name in staged.columns
    ]
    flagged = staged.selectExpr("*", f"{is_shifted} AS was_shifted")
    return flagged.selectExpr(*repair_exprs, "was_shifted")
