"""Derived tables for fast queries: current quotes, company history and monthly aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerstar.etl.cleansing import (
    get_cleansing_exprs,
    filter_identified_rows,
    with_finite_measures,
)
from tickerstar.etl.star import with_dimension_columns
from tickerstar.functions.dates import month_start
from tickerstar.functions.sql import exprs, comma_join
from tickerstar.model import (
    FACT,
    LABEL_COLUMNS,
    MEASURE_COLUMNS,
    Table,
    TableSource,
    columns_ddl,
)
from tickerstar.operators.ranking import last_per_group
from tickerstar.sources.store import TableStore, rewrite_periods

_QUOTE_COLUMNS = ("companyfullname", "marketcap", *MEASURE_COLUMNS, "loaddate")
_TRACKED_COLUMNS = ("companyfullname", "stockshortname", *LABEL_COLUMNS)
_FACT_WATERMARK_KEY = "monthly_summary:next_fact_id"

CURRENT_QUOTES = Table(
    "current_quotes",
    f"stockcode string, companyfullname string, marketcap string, {columns_ddl(MEASURE_COLUMNS, 'double')}, "
    "loaddate date, outcome string",
)
COMPANY_HISTORY = Table(
    "company_history",
    f"stockcode string, version_no int, {columns_ddl(_TRACKED_COLUMNS, 'string')}, valid_from date, "
    "valid_to date, n_dates bigint",
)
MONTHLY_SUMMARY = Table(
    "monthly_summary",
    "stockcode string, month_start date, n_facts bigint, n_added bigint, n_prices bigint, "
    "min_price double, max_price double, price_sum double",
    period="month_start",
)


def initialize_quotes(star: TableSource, path: str) -> TableStore:
    """Publish each stock's latest stored fact as its current quote."""
    facts = with_dimension_columns(
        with_finite_measures(star[FACT]), star, ["stockcode", *_QUOTE_COLUMNS]
    )
    valid_facts = facts.filter("stockcode IS NOT NULL AND loaddate IS NOT NULL")
    quotes = last_per_group(
        valid_facts, ["stockcode"], ["loaddate", "id"], _QUOTE_COLUMNS
    )
    store = TableStore(facts.sparkSession, path)
    store.replace(CURRENT_QUOTES, quotes.selectExpr("*", "'kept' AS outcome"))
    return store.publish()


def upsert_quotes(staged: DataFrame, path: str) -> TableStore:
    """Upsert each stock's latest staged row into current quotes, unless the stored quote is newer.

    `outcome` records the action taken for each row: `inserted`, `updated` or `kept`.
    """
    store = TableStore(staged.sparkSession, path)
    latest_rows = last_per_group(
        filter_identified_rows(staged),
        ["stockcode"],
        ["loaddatetime", "id"],
        [*_QUOTE_COLUMNS[:-1], "loaddatetime"],
    )
    quote_fields = comma_join(
        [
            "companyfullname",
            "marketcap",
            *get_cleansing_exprs(*MEASURE_COLUMNS, "loaddate"),
        ]
    )
    incoming = latest_rows.selectExpr("stockcode", f"struct({quote_fields}) AS offer")
    existing = store[CURRENT_QUOTES].selectExpr(
        "stockcode", f"struct({comma_join(_QUOTE_COLUMNS)}) AS held"
    )
    merged = existing.join(incoming, "stockcode", "full").selectExpr(
        "stockcode",
        """CASE WHEN held IS NULL THEN 'inserted'
                WHEN offer.loaddate >= held.loaddate THEN 'updated'
                ELSE 'kept'
           END AS outcome""",
        "IF(outcome = 'kept', held, offer) AS quote",
    )
    store.replace(CURRENT_QUOTES, merged.selectExpr("stockcode", "quote.*", "outcome"))
    return store.publish()


def build_company_versions(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever a stock's names or labels change.

    Uses the latest record per date. `valid_to` is exclusive, and null for the current version.
    """
    cleansed = filter_identified_rows(staged).selectExpr(
        "id",
        "loaddatetime",
        *get_cleansing_exprs("stockcode", "loaddate", *_TRACKED_COLUMNS),
    )
    daily_latest = last_per_group(
        cleansed, ["stockcode", "loaddate"], ["loaddatetime", "id"], _TRACKED_COLUMNS
    )
    window = "OVER (PARTITION BY stockcode ORDER BY loaddate)"
    tracked_struct = f"struct({comma_join(_TRACKED_COLUMNS)})"
    version_starts = daily_latest.selectExpr(
        "*",
        f"row_number() {window} AS day_no",
        "count(*) OVER (PARTITION BY stockcode) AS n_days",
        f"lag({tracked_struct}) {window} <=> {tracked_struct} AS is_unchanged",
    ).filter("NOT is_unchanged")
    return version_starts.selectExpr(
        "stockcode",
        f"row_number() {window} AS version_no",
        *_TRACKED_COLUMNS,
        "loaddate AS valid_from",
        f"lead(loaddate) {window} AS valid_to",
        f"coalesce(lead(day_no) {window}, n_days + 1) - day_no AS n_dates",
    )


def write_company_history(staged: DataFrame, path: str) -> TableStore:
    """Publish the output of `build_company_versions` as the company history table."""
    store = TableStore(staged.sparkSession, path)
    store.replace(COMPANY_HISTORY, build_company_versions(staged))
    return store.publish()


def update_monthly_summary(star: TableStore, path: str) -> TableStore:
    """Incrementally merge new facts into the monthly summary. The first call does a full load.

    Only new facts are read and only their months are rewritten. The watermark (the next fact id) is
    published with the summary to prevent double counting. Rebuild the summary from scratch after
    reloading dates or renumbering the star schema's keys.
    """
    store = TableStore(star.spark, path)
    watermark = store.marks.get(_FACT_WATERMARK_KEY)
    if watermark is None:
        store.replace(
            MONTHLY_SUMMARY,
            _compute_monthly_aggregates(star[FACT], star, is_added=False),
        )
    elif watermark < star.next_key(FACT):
        increment = _compute_monthly_aggregates(
            star.read_from(FACT, watermark), star, is_added=True
        )
        rewrite_periods(store, MONTHLY_SUMMARY, increment, _merge_monthly_aggregates)
    store.marks[_FACT_WATERMARK_KEY] = star.next_key(FACT)
    return store.publish()


def read_monthly_summary(store: TableSource) -> DataFrame:
    """Read the monthly summary, replacing `price_sum` (stored for merging) with `mean_price`."""
    return store[MONTHLY_SUMMARY].selectExpr(
        "* EXCEPT (price_sum)", "try_divide(price_sum, n_prices) AS mean_price"
    )


def _compute_monthly_aggregates(
    facts: DataFrame, star: TableSource, is_added: bool
) -> DataFrame:
    facts = with_dimension_columns(
        with_finite_measures(facts), star, ["stockcode", "loaddate"]
    )
    return _merge_monthly_aggregates(
        facts.selectExpr(
            "stockcode",
            f"{month_start('loaddate')} AS month_start",
            "1L AS n_facts",
            f"{int(is_added)}L AS n_added",
            "IF(lastprice IS NULL, 0L, 1L) AS n_prices",
            *(
                f"lastprice AS {name}"
                for name in ("min_price", "max_price", "price_sum")
            ),
        )
    )


def _merge_monthly_aggregates(figures: DataFrame) -> DataFrame:
    sum_exprs = (
        f"sum({name}) AS {name}"
        for name in ("n_facts", "n_added", "n_prices", "price_sum")
    )
    return figures.groupBy("stockcode", "month_start").agg(
        *exprs(*sum_exprs, "min(min_price) AS min_price", "max(max_price) AS max_price")
    )
