"""DuckDB SQL equivalents of `quality`, excluding reports that require HTML parsing."""

from tickerstar.plans.shared_sql import (
    DAILY_CTES,
    NULL_PLACEHOLDERS,
    PRICES,
    RECORD_COLUMNS,
    WIDE_COLUMNS,
    cleansed_staging_sql,
    format_columns,
    denormalized_facts_sql,
    parse_number,
)

PROFILE_STAGING_COLUMNS = rf"""
SELECT loaddatetime::DATE AS loaddate, column_name, count(*) AS n_rows,
       count(*) - count(value) AS n_null,
       count(*) FILTER (value IN {NULL_PLACEHOLDERS}) AS n_placeholder,
       count({parse_number("value")}) AS n_numeral,
       count(*) FILTER (regexp_matches(value, '\A[ \t\r\n]|[ \t\r\n]\z')) AS n_padded,
       count(DISTINCT value) AS n_distinct, max(length(value))::INT AS max_length
FROM staged_listings UNPIVOT INCLUDE NULLS (value FOR column_name IN ({RECORD_COLUMNS}))
GROUP BY ALL"""

DAILY_LOAD_AUDIT = f"""
WITH codes AS (
    SELECT loaddate, w.stockcode, count(*) AS n_rows,
           count(DISTINCT row({format_columns(RECORD_COLUMNS, "s.@")})) AS n_records,
           count(DISTINCT row({format_columns(RECORD_COLUMNS, "w.@")})) AS n_wide_rows,
           min(loaddatetime) AS first_time, max(loaddatetime) AS last_time
    FROM {cleansed_staging_sql()} w JOIN staged_listings s USING (id) GROUP BY ALL)
SELECT loaddate, {format_columns("n_rows, n_records, n_wide_rows", "sum(@)::BIGINT AS @")},
       count(stockcode) AS n_stockcodes,
       count(stockcode) FILTER (codes.n_wide_rows > 1) AS n_conflicting_codes,
       min(first_time) AS first_time, max(last_time) AS last_time
FROM codes GROUP BY loaddate"""

RECONCILE_STAGING_WITH_WAREHOUSE = f"""
WITH staged AS (SELECT {WIDE_COLUMNS} FROM {cleansed_staging_sql()}), held AS (SELECT {WIDE_COLUMNS} FROM {denormalized_facts_sql()})
SELECT loaddate, count(*) FILTER (side = 'both') AS n_both,
       count(*) FILTER (side = 'staged') AS n_staged_only,
       count(*) FILTER (side = 'stored') AS n_stored_only
FROM (SELECT loaddate, 'both' AS side FROM (FROM staged INTERSECT FROM held)
      UNION ALL SELECT loaddate, 'staged' FROM (FROM staged EXCEPT FROM held)
      UNION ALL SELECT loaddate, 'stored' FROM (FROM held EXCEPT FROM staged))
GROUP BY loaddate"""

LATE_STAGED_ROWS = """
SELECT *, (newest_date_before - loaddate)::INT AS days_late
FROM (SELECT id, stockcode, loaddatetime::DATE AS loaddate,
             max(loaddatetime::DATE) OVER (PARTITION BY stockcode ORDER BY id) AS newest_date_before
      FROM staged_listings WHERE stockcode IS NOT NULL AND loaddatetime IS NOT NULL)
WHERE loaddate < newest_date_before"""

PRICE_JUMP_CHECK = f"""
WITH {DAILY_CTES}
SELECT *, CASE WHEN ratio IS NULL THEN 'no_history'
               WHEN ratio >= 2 OR ratio <= 0.5 THEN 'jump' ELSE 'ok' END AS verdict
FROM (SELECT id, p.stockcode, loaddatetime::DATE AS loaddate, price, c.loaddate AS close_date,
             close_price AS stored_close, price / close_price AS ratio
      FROM {PRICES} p
      ASOF LEFT JOIN closes c ON p.stockcode = c.stockcode AND loaddatetime::DATE > c.loaddate)"""

CHANGED_PAGES = """
SELECT page_id, url, previous_page_id, status,
       max(if(status = 'same', NULL, fetched_at))
           OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS same_since
FROM (SELECT *, lag(page_id) OVER w AS previous_page_id,
             CASE WHEN lag(html) OVER w IS NULL THEN 'first'
                  WHEN lag(html) OVER w = html THEN 'same' ELSE 'changed' END AS status
      FROM listing_pages WHERE html IS NOT NULL AND fetched_at IS NOT NULL
      WINDOW w AS (PARTITION BY url ORDER BY fetched_at, page_id))"""

STANDARD_LABEL_SPELLINGS = rf"""
SELECT column_name, label, count(*) AS n_rows,
       first(label) OVER (
           PARTITION BY column_name, translate(trim(label, E' \t\r\n'),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           ORDER BY count(*) DESC, label) AS standard
FROM {cleansed_staging_sql()} UNPIVOT (label FOR column_name IN (marketname, shariah, sector))
GROUP BY column_name, label"""

RESTORE_STOCK_CODES = f"""
SELECT company_key, companyfullname, stockcode, first(stockcode) OVER w AS restored_code,
       first(company_key) OVER w AS restored_key
FROM dim_company WHERE companyfullname NOT IN {NULL_PLACEHOLDERS} AND ltrim(stockcode, '0') <> ''
WINDOW w AS (PARTITION BY companyfullname, ltrim(stockcode, '0')
             ORDER BY length(stockcode) DESC, company_key)
QUALIFY stockcode <> restored_code"""
