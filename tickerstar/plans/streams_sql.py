"""DuckDB SQL batch queries that reproduce the final results of `streams`."""

from tickerstar.plans.shared_sql import (
    DIMENSIONS,
    PRICES,
    RECORD_COLUMNS,
    WIDE_COLUMNS,
    cleansed_staging_sql,
    refresh_ctes,
    null_safe_equals,
)

STREAM_REFRESH_WAREHOUSE = f"WITH {refresh_ctes()} SELECT {WIDE_COLUMNS} FROM unseen"

STREAM_DISTINCT_RECORDS = f"""
SELECT DISTINCT {RECORD_COLUMNS}, loaddatetime::DATE AS loaddate FROM staged_listings"""

_MIN_KEY_LOOKUPS = ", ".join(
    f"(SELECT min({key}) FROM {name} d WHERE {null_safe_equals(natural_key, 'w', 'd')}) AS {fact_key}"
    for name, (key, fact_key, natural_key) in DIMENSIONS.items()
)

STREAM_RESOLVE_KEYS = f"""
SELECT *, list_count([company_key, market_key, shariah_key, sector_key, loaddate_key]) = 5
           AS is_resolved
FROM (SELECT id, {_MIN_KEY_LOOKUPS} FROM {cleansed_staging_sql()} w)"""

STREAM_CURRENT_LISTINGS = """
SELECT *, count(*) OVER stock AS n_rows, min(loaddatetime) OVER stock AS first_seen
FROM staged_listings WHERE stockcode IS NOT NULL AND loaddatetime IS NOT NULL
WINDOW stock AS (PARTITION BY stockcode)
QUALIFY row_number() OVER (stock ORDER BY loaddatetime DESC, id DESC) = 1"""

STREAM_HOURLY_PRICE_BARS = f"""
SELECT stockcode, date_trunc('hour', loaddatetime) AS hour_start,
       first(price ORDER BY loaddatetime, id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY loaddatetime, id) AS close_price,
       count(*) AS n_rows
FROM {PRICES} GROUP BY ALL"""

STREAM_PRICE_ALERTS = f"""
SELECT *, lag(id) OVER w AS previous_id, lag(price) OVER w AS previous_price
FROM (FROM {PRICES}
      QUALIFY loaddatetime = max(loaddatetime) OVER (PARTITION BY stockcode ORDER BY id))
WINDOW w AS (PARTITION BY stockcode ORDER BY id)
QUALIFY price >= 2 * previous_price OR price <= previous_price / 2"""

STREAM_FETCH_SESSIONS = """
WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at)
               + INTERVAL 30 MINUTE AS is_start
    FROM listing_pages WHERE fetched_at IS NOT NULL)
SELECT url, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch, count(*) AS n_fetches,
       count(*) FILTER (coalesce(html, '') = '') AS n_blank
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY url ORDER BY fetched_at) AS session_no
      FROM marked)
GROUP BY url, session_no"""
