"""Pre-load checks on the staging table: profiling, audits and reconciliation with the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerstar.analytics.daily import STOCK_DAY, get_daily_closes
from tickerstar.etl.cleansing import (
    cleanse,
    get_cleansing_exprs,
    filter_identified_rows,
    get_valid_prices,
)
from tickerstar.etl.star import denormalize
from tickerstar.functions.numbers import parse_double
from tickerstar.functions.sql import PRECEDING_ROWS_FRAME, exprs, comma_join
from tickerstar.functions.text import is_placeholder, strip_chars
from tickerstar.model import RECORD_COLUMNS, WIDE_COLUMNS, TableSource
from tickerstar.operators.sets import compare_sets, union_all
from tickerstar.operators.sizing import repartition_if_small
from tickerstar.operators.skew import lookup
from tickerstar.sources.scratch import materialize


def profile_columns(staged: DataFrame) -> DataFrame:
    """Count missing, padded, numeric and distinct values in each raw text column, per load date.

    Values are pre-aggregated, so each distinct one is checked only once.
    """
    value_counts = (
        repartition_if_small(staged, "id")
        .selectExpr(
            *get_cleansing_exprs("loaddate"),
            f"posexplode(array({comma_join(RECORD_COLUMNS)})) AS (field, value)",
        )
        .groupBy("loaddate", "field", "value")
        .count()
    )
    predicates = {
        "n_rows": "true",
        "n_null": "value IS NULL",
        "n_placeholder": is_placeholder("value"),
        "n_numeral": f"{parse_double('value')} IS NOT NULL",
        "n_padded": f"value <> {strip_chars('value')}",
    }
    profile = value_counts.groupBy("loaddate", "field").agg(
        *exprs(
            *(
                f"sum(IF({predicate}, count, 0)) AS {metric}"
                for metric, predicate in predicates.items()
            ),
            "count(value) AS n_distinct",
            "max(length(value)) AS max_length",
        )
    )
    quoted_names = comma_join(f"'{name}'" for name in RECORD_COLUMNS)
    return profile.selectExpr(
        "loaddate",
        f"array({quoted_names})[field] AS column_name",
        "* EXCEPT (loaddate, field)",
    )


def daily_audit(staged: DataFrame) -> DataFrame:
    """Count scraped rows, distinct records, resulting facts and stock codes per load date.

    Each level is aggregated from the one below it, so staging is scanned once.
    """

    def roll_up(
        df: DataFrame, group_columns: tuple[str, ...], *count_exprs: str
    ) -> DataFrame:
        sum_exprs = (
            f"sum({name}) AS {name}" for name in df.columns if name.startswith("n_")
        )
        time_exprs = ("min(first_time) AS first_time", "max(last_time) AS last_time")
        return df.groupBy(*group_columns).agg(
            *exprs(*sum_exprs, *count_exprs, *time_exprs)
        )

    raw_rows = staged.selectExpr(
        *RECORD_COLUMNS,
        *get_cleansing_exprs("loaddate"),
        "loaddatetime AS first_time",
        "loaddatetime AS last_time",
    )
    records = roll_up(raw_rows, WIDE_COLUMNS, "count(*) AS n_rows")
    cleansed = records.selectExpr(
        *get_cleansing_exprs(*RECORD_COLUMNS),
        f"* EXCEPT ({comma_join(RECORD_COLUMNS)})",
    )
    wide_rows = roll_up(cleansed, WIDE_COLUMNS, "count(*) AS n_records")
    stock_days = roll_up(wide_rows, STOCK_DAY, "count(*) AS n_wide_rows")
    return roll_up(
        stock_days,
        ("loaddate",),
        "count(stockcode) AS n_stockcodes",
        "count_if(stockcode IS NOT NULL AND n_wide_rows > 1) AS n_conflicting_codes",
    )


def reconcile_staging_with_star(staged: DataFrame, star: TableSource) -> DataFrame:
    """Count distinct denormalized rows per date found in staging only, the warehouse only, or both."""
    return (
        compare_sets(cleanse(staged), denormalize(star), WIDE_COLUMNS)
        .groupBy("loaddate")
        .agg(
            *exprs(
                "count_if(is_stored AND id IS NOT NULL) AS n_both",
                "count_if(NOT is_stored) AS n_staged_only",
                "count_if(id IS NULL) AS n_stored_only",
            )
        )
    )


def find_late_arriving_rows(staged: DataFrame) -> DataFrame:
    """Find rows inserted after a later-dated row of the same stock, which a latest-day load misses.

    Only the first id of each stock and date can advance the stock's latest date. The window
    therefore runs over daily aggregates, avoiding a skewed sort of a heavily polled stock's rows.
    """
    rows = filter_identified_rows(staged).selectExpr(
        "id", *get_cleansing_exprs(*STOCK_DAY)
    )
    stock_days = rows.groupBy(*STOCK_DAY).agg(
        *exprs("min(id) AS first_id", "max(id) AS last_id")
    )
    later_days_window = (
        f"PARTITION BY stockcode ORDER BY loaddate DESC {PRECEDING_ROWS_FRAME}"
    )
    days_by_stock = (
        stock_days.selectExpr(
            "*", f"min(first_id) OVER ({later_days_window}) AS overtaken_at"
        )
        .groupBy("stockcode")
        .agg(
            *exprs(
                "collect_list(struct(loaddate, first_id, last_id, overtaken_at)) AS days"
            )
        )
    )
    # For each day with late rows, collect the later days whose first id precedes its last id.
    days_with_late_rows = days_by_stock.selectExpr(
        "stockcode",
        """inline(transform(filter(days, day -> day.overtaken_at < day.last_id), day -> struct(
               day.loaddate AS loaddate,
               day.overtaken_at AS overtaken_at,
               filter(days, d -> d.loaddate > day.loaddate AND d.first_id < day.last_id) AS later
           )))""",
    )
    return (
        lookup(rows, materialize(days_with_late_rows), STOCK_DAY, "inner")
        .filter("id > overtaken_at")
        .selectExpr(
            *rows.columns,
            "array_max(filter(later, d -> d.first_id < id).loaddate) AS newest_date_before",
            "datediff(newest_date_before, loaddate) AS days_late",
        )
    )


def detect_price_jumps(
    staged: DataFrame, star: TableSource, factor: float = 2.0
) -> DataFrame:
    """Compare each staged price with the stock's last stored close from an earlier date.

    The as-of join runs over distinct (stock, date) pairs, and its result is joined back to the rows.
    """
    prices = materialize(
        get_valid_prices(staged).selectExpr(
            "id", *get_cleansing_exprs(*STOCK_DAY), "price"
        )
    )
    stored_closes = get_daily_closes(star).selectExpr(*STOCK_DAY, "close_price")
    # Staged days have a null close and sort first, so the window excludes the same day's close.
    as_of_window = "OVER (PARTITION BY stockcode ORDER BY loaddate, close_price)"
    previous_closes = (
        union_all([stored_closes, prices.selectExpr(*STOCK_DAY).distinct()])
        .selectExpr(
            "*",
            f"max(IF(close_price IS NULL, NULL, loaddate)) {as_of_window} AS close_date",
            f"last(close_price, true) {as_of_window} AS stored_close",
        )
        .filter("close_price IS NULL AND close_date IS NOT NULL")
        .drop("close_price")
    )
    return lookup(prices, previous_closes, STOCK_DAY).selectExpr(
        "*",
        "price / stored_close AS ratio",
        f"""CASE WHEN ratio IS NULL THEN 'no_history'
                 WHEN ratio >= {factor}D OR ratio <= 1 / {factor}D THEN 'jump'
                 ELSE 'ok'
            END AS verdict""",
    )
