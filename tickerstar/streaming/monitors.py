"""Streaming crawl monitors: current listings, hourly bars, price alerts and fetch sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tickerstar.etl.cleansing import filter_identified_rows, get_valid_prices
from tickerstar.functions.dates import date_of, hour_start, time_slot
from tickerstar.functions.sql import PRECEDING_ROWS_FRAME, exprs
from tickerstar.model import STAGING, Table
from tickerstar.operators.numbering import BLOCK_BITS
from tickerstar.operators.ranking import last_per_group
from tickerstar.operators.skew import with_preceding_max
from tickerstar.quality.crawl import IS_BLANK
from tickerstar.session import run_in_parallel
from tickerstar.sources.scratch import materialize, working_folder
from tickerstar.sources.store import TableStore, collect_periods, rewrite_periods
from tickerstar.streaming.landing import each_batch

# Tables with one row per stock are hash-bucketed, so a batch rewrites only the affected buckets.
_STOCK_BUCKET = "pmod(xxhash64(stockcode), 64)"

CURRENT_LISTINGS = Table(
    "current_listings",
    f"{STAGING.ddl}, n_rows bigint, first_seen timestamp_ntz",
    period=_STOCK_BUCKET,
)
# Bars store the timestamp and ID of their open and close prices so that late data can update them.
HOURLY_BARS = Table(
    "hourly_bars",
    "stockcode string, hour_start timestamp_ntz, open_price double, high_price double, "
    "low_price double, close_price double, n_rows bigint, open_time timestamp_ntz, open_id bigint, "
    "close_time timestamp_ntz, close_id bigint, loaddate date",
    period="loaddate",
)
LAST_PRICES = Table(
    "last_prices",
    "id bigint, stockcode string, loaddatetime timestamp_ntz, price double",
    period=_STOCK_BUCKET,
)
PRICE_ALERTS = Table(
    "price_alerts", f"{LAST_PRICES.ddl}, previous_id bigint, previous_price double"
)
FETCH_SESSIONS = Table(
    "fetch_sessions",
    "url string, first_fetch timestamp_ntz, last_fetch timestamp_ntz, n_fetches bigint, "
    "n_blank bigint, last_date date",
    period="last_date",
)

_MAX_ID_BLOCKS = 1 << 16


def current_listings(staged: DataFrame, path: str) -> DataStreamWriter:
    """Maintain the latest scraped record for each stock. Streaming state has one row per stock."""

    def upsert(updates_df: DataFrame, store: TableStore) -> None:
        with working_folder(store.spark) as work_dir:
            updates_df = materialize(updates_df, work_dir)
            buckets = collect_periods(CURRENT_LISTINGS, updates_df)
            existing_df = store.read(CURRENT_LISTINGS, buckets)
            unchanged_df = existing_df.join(updates_df, "stockcode", "left_anti")
            store.replace(
                CURRENT_LISTINGS, updates_df.unionByName(unchanged_df), buckets
            )

    latest_df = last_per_group(
        filter_identified_rows(staged),
        ["stockcode"],
        ["loaddatetime", "id"],
        [column for column in STAGING.columns if column != "stockcode"],
        "count(*) AS n_rows",
        "min(loaddatetime) AS first_seen",
    )
    return each_batch(latest_df, path, "current_listings", upsert).outputMode("update")


def hourly_bars(staged: DataFrame, path: str) -> DataStreamWriter:
    """Maintain hourly open, high, low and close (OHLC) bars for each stock."""

    def upsert_bars(batch_df: DataFrame, store: TableStore) -> None:
        ticks_df = get_valid_prices(batch_df).selectExpr(
            "stockcode",
            f"{hour_start('loaddatetime')} AS hour_start",
            *(
                f"price AS {prefix}_price"
                for prefix in ("open", "high", "low", "close")
            ),
            *(f"loaddatetime AS {prefix}_time" for prefix in ("open", "close")),
            *(f"id AS {prefix}_id" for prefix in ("open", "close")),
            "1L AS n_rows",
        )
        rewrite_periods(store, HOURLY_BARS, _merge_bars(ticks_df), _merge_bars)

    return each_batch(staged, path, "hourly_bars", upsert_bars)


def _merge_bars(bars: DataFrame) -> DataFrame:
    merged_df = bars.groupBy("stockcode", "hour_start").agg(
        *exprs(
            "min(struct(open_time, open_id, open_price)) AS opening",
            "max(struct(close_time, close_id, close_price)) AS closing",
            "max(high_price) AS high_price",
            "min(low_price) AS low_price",
            "sum(n_rows) AS n_rows",
        )
    )
    return merged_df.selectExpr(
        "* EXCEPT (opening, closing)",
        "opening.*",
        "closing.*",
        f"{date_of('hour_start')} AS loaddate",
    )


def price_alerts(staged: DataFrame, path: str, factor: float = 2.0) -> DataStreamWriter:
    """Append an alert when a stock's consecutive prices differ by a ratio of at least `factor`.

    Rows must arrive in ID order. A row with an older timestamp than a preceding row is ignored as
    stale, so the previous price comes from the preceding row with the greatest timestamp and ID.
    """

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        buckets_expr = f"collect_set({_STOCK_BUCKET})"
        min_id, max_id, buckets = batch_df.selectExpr(
            "min(id)", "max(id)", buckets_expr
        ).first()
        if min_id is None:
            return
        if not store.is_empty(LAST_PRICES) and min_id < store.next_key(LAST_PRICES):
            raise ValueError(
                f"id {min_id} arrived after a higher one; alerts need id order"
            )
        block_width = max(1 << BLOCK_BITS, (max_id - min_id) // _MAX_ID_BLOCKS)
        order_by = ["loaddatetime", "id"]
        with working_folder(store.spark) as work_dir:
            existing_df = store.read(LAST_PRICES, buckets)
            prices_df = materialize(
                get_valid_prices(batch_df).unionByName(existing_df), work_dir
            )
            latest_df = last_per_group(
                prices_df, ["stockcode"], order_by, [*order_by, "price"]
            )
            run_in_parallel(
                store.spark,
                lambda: store.append(
                    PRICE_ALERTS, _detect_price_alerts(prices_df, block_width, factor)
                ),
                lambda: store.replace(LAST_PRICES, latest_df, buckets),
            )

    return each_batch(staged, path, "price_alerts", process_batch)


def _detect_price_alerts(
    prices_df: DataFrame, block_width: int, factor: float
) -> DataFrame:
    lagged_df = with_preceding_max(
        prices_df,
        key="stockcode",
        order=["id"],
        block=f"id DIV {block_width}",
        value="struct(loaddatetime, id, price)",
        name="previous",
    )
    is_price_jump = (
        f"price >= previous.price * {factor}D OR price <= previous.price / {factor}D"
    )
    return lagged_df.filter(
        f"loaddatetime >= previous.loaddatetime AND ({is_price_jump})"
    ).selectExpr(
        *prices_df.columns,
        "previous.id AS previous_id",
        "previous.price AS previous_price",
    )


def fetch_sessions(
    pages: DataFrame, path: str, gap_minutes: int = 30
) -> DataStreamWriter:
    """Sessionize fetches by URL, ending a session after more than `gap_minutes` of inactivity.

    Fetches in the same time bucket of that length always share a session. Each batch is therefore
    pre-aggregated to one row per URL and bucket, which avoids skew from heavily polled URLs.
    """
    gap = f"INTERVAL {gap_minutes} MINUTES"

    def upsert_sessions(batch_df: DataFrame, store: TableStore) -> None:
        (start_date,) = batch_df.selectExpr(date_of(f"min(fetched_at) - {gap}")).first()
        if start_date is None:
            return
        fetches_df = batch_df.filter("fetched_at IS NOT NULL").selectExpr(
            "url",
            f"{time_slot('fetched_at', gap_minutes)} AS session_no",
            "fetched_at AS first_fetch",
            "fetched_at AS last_fetch",
            "1L AS n_fetches",
            f"CAST({IS_BLANK} AS bigint) AS n_blank",
        )
        affected_dates = [
            day for day in store.periods(FETCH_SESSIONS) if day >= str(start_date)
        ]
        partial_df = _merge_sessions(fetches_df).unionByName(
            store.read(FETCH_SESSIONS, affected_dates)
        )
        window_spec = "PARTITION BY url ORDER BY first_fetch"
        prev_end = f"max(last_fetch) OVER ({window_spec} {PRECEDING_ROWS_FRAME})"
        sessionized_df = partial_df.selectExpr(
            "*", f"first_fetch > {prev_end} + {gap} AS is_start"
        ).selectExpr("*", f"count_if(is_start) OVER ({window_spec}) AS session_no")
        store.replace(FETCH_SESSIONS, _merge_sessions(sessionized_df), affected_dates)

    return each_batch(pages, path, "fetch_sessions", upsert_sessions)


def _merge_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    merged_df = partial_sessions_df.groupBy("url", "session_no").agg(
        *exprs(
            "min(first_fetch) AS first_fetch",
            "max(last_fetch) AS last_fetch",
            "sum(n_fetches) AS n_fetches",
            "sum(n_blank) AS n_blank",
        )
    )
    return merged_df.selectExpr(
        "* EXCEPT (session_no)", f"{date_of('last_fetch')} AS last_date"
    )
