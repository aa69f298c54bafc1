"""DuckDB reference queries for the `ingestion` plans. HTML parsing has no SQL equivalent."""

from tickerstar.plans.shared_sql import (
    MEASURE_COLUMNS,
    NULL_PLACEHOLDERS,
    RECORD_COLUMNS,
    WIDE_COLUMNS,
    cleansed_staging_sql,
    format_columns,
    denormalized_facts_sql,
    null_safe_equals,
)

_UNPARSED = format_columns(
    MEASURE_COLUMNS,
    f"CASE WHEN w.@ IS NULL AND s.@ NOT IN {NULL_PLACEHOLDERS} THEN '@' END",
)

CLEANSE_STAGING = f"""
SELECT w.*, [name FOR name IN [{_UNPARSED}] IF name IS NOT NULL] AS unparsed
FROM {cleansed_staging_sql()} w JOIN staged_listings s USING (id)"""

FLAG_LATEST_DAY = """
SELECT id, stockcode, loaddatetime, max(loaddatetime) OVER () AS max_loaddatetime,
       coalesce(loaddatetime::DATE = max_loaddatetime::DATE, false) AS is_latest
FROM staged_listings"""

REPAIR_SHIFTED_ROWS = r"""
SELECT * REPLACE (
    if(was_shifted, lastprice, marketcap) AS marketcap,
    if(was_shifted, priceearningratio, lastprice) AS lastprice,
    if(was_shifted, dividentyield, priceearningratio) AS priceearningratio,
    if(was_shifted, returnonequity, dividentyield) AS dividentyield,
    if(was_shifted, NULL, returnonequity) AS returnonequity)
FROM (SELECT *, coalesce(
          regexp_full_match(marketcap, '[ \t\r\n]+') AND regexp_full_match(
              lastprice, '[ \t\r\n]*[0-9]{1,6}([.][0-9]{1,3})?[kmbKMB][ \t\r\n]*'),
          false) AS was_shifted
      FROM staged_listings)"""

COMPACT_STAGING = f"""
SELECT *, loaddatetime::DATE AS loaddate, count(*) OVER copies AS n_copies
FROM staged_listings
WINDOW copies AS (PARTITION BY {RECORD_COLUMNS}, loaddatetime::DATE)
QUALIFY id = min(id) OVER copies"""

ARCHIVE_LOADED_STAGING = f"""
SELECT w.id, w.loaddate, if(count(s.id) > 0, 'archive', 'staging') AS destination,
       min(s.id) AS fact_id
FROM {cleansed_staging_sql()} w LEFT JOIN {denormalized_facts_sql()} s ON {null_safe_equals(WIDE_COLUMNS, "w", "s")}
GROUP BY w.id, w.loaddate"""
