"""DuckDB SQL equivalents of `steps`, excluding steps that require HTML parsing."""

from tickerstar.plans.handoffs_sql import COMPLETE_RECORDS
from tickerstar.plans.shared_sql import (
    CALENDAR_COLUMNS,
    DIMENSIONS,
    PRIMARY_KEYS,
    MEASURE_COLUMNS,
    NAME_COLUMNS,
    NULL_PLACEHOLDERS,
    RECORD_COLUMNS,
    WIDE_COLUMNS,
    cleansed_staging_sql,
    format_columns,
    denormalized_facts_sql,
    refresh_ctes,
    null_safe_equals,
    parse_timestamp,
    union,
)
from tickerstar.plans.warehouse_sql import LATEST_DAY

_LABELS = "marketname, shariah, sector, marketcap"


def _key_lookup_sql(dimension_name: str) -> str:
    key, fact_key, natural_key = DIMENSIONS[dimension_name]
    min_key_sql = f"SELECT min({key}) FROM {dimension_name} d WHERE {null_safe_equals(natural_key, 'w', 'd')}"
    return f"SELECT id, {natural_key}, ({min_key_sql}) AS {fact_key} FROM {cleansed_staging_sql()} w"


PAGE_DIGESTS = """
SELECT * EXCLUDE html, strlen(html) AS n_bytes, sha256(html) AS sha256 FROM listing_pages"""

COMPLETE_CSV_RECORDS = f"WITH {COMPLETE_RECORDS} SELECT * FROM complete"

PARSED_TIMESTAMPS = f"""
WITH {COMPLETE_RECORDS}
SELECT file_id, id, loaddatetime AS written, {parse_timestamp("loaddatetime")} AS parsed FROM complete"""

WIDE_FACTS_CSV_ROUND_TRIP = f"""
SELECT row_number() OVER (ORDER BY id) - 1 AS row_index, id,
       {format_columns(f"{NAME_COLUMNS}, {_LABELS}", "nullif(@, '') AS @")}, {MEASURE_COLUMNS}, loaddate
FROM {denormalized_facts_sql()}"""

_SPARK_TYPE = """CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
    WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END"""

CREATED_TABLES = union(
    f"""SELECT '{name}' AS table_name,
               (SELECT string_agg(column_name || ' ' || {_SPARK_TYPE}, ', ') FROM (DESCRIBE {name}))
                   AS column_types,
               0::BIGINT AS n_rows_when_created, count(*) AS n_rows,
               count(DISTINCT {key}) AS n_keys, max({key}) AS max_key FROM {name}"""
    for name, key in ({"staged_listings": "id"} | PRIMARY_KEYS).items()
)

LATEST_LOAD_TIME = "SELECT max(loaddatetime) AS max_loaddatetime FROM staged_listings"

LATEST_DAY_ROWS = LATEST_DAY

RAW_RECORDS = f"SELECT id, {RECORD_COLUMNS} FROM staged_listings"

LABELS_WITHOUT_PLACEHOLDERS = f"""
SELECT id, {format_columns(_LABELS, f"if(@ IN {NULL_PLACEHOLDERS}, NULL, @) AS @")} FROM staged_listings"""

NUMERIC_MEASURES = f"SELECT id, {MEASURE_COLUMNS} FROM {cleansed_staging_sql()}"

LOAD_DATES = (
    "SELECT id, loaddatetime, loaddatetime::DATE AS loaddate FROM staged_listings"
)

OBSERVED_DATES = f"""
SELECT DISTINCT loaddate, {CALENDAR_COLUMNS} FROM ({LOAD_DATES}) WHERE loaddate IS NOT NULL"""

DAYS_OF_MONTH = f"SELECT loaddate, day FROM ({OBSERVED_DATES})"
WEEKDAY_NAMES = f"SELECT loaddate, dayofweek FROM ({OBSERVED_DATES})"
MONTH_NAMES = f"SELECT loaddate, month FROM ({OBSERVED_DATES})"
QUARTERS = f"SELECT loaddate, quarter FROM ({OBSERVED_DATES})"
YEARS = f"SELECT loaddate, year FROM ({OBSERVED_DATES})"

DISTINCT_COMPANIES = (
    f"SELECT {NAME_COLUMNS}, min(id) AS id FROM staged_listings GROUP BY ALL"
)

DISTINCT_WIDE_ROWS = (
    f"SELECT {WIDE_COLUMNS}, min(id) AS id FROM {cleansed_staging_sql()} GROUP BY ALL"
)

DENSE_IDS = (
    "SELECT row_number() OVER (ORDER BY id) - 1 AS position, id FROM staged_listings"
)

STORED_AND_STAGED_ROWS = f"SELECT {WIDE_COLUMNS} FROM {denormalized_facts_sql()} UNION ALL SELECT {WIDE_COLUMNS} FROM {cleansed_staging_sql()}"

MERGED_WIDE_ROWS = f"""
WITH held AS (SELECT DISTINCT {WIDE_COLUMNS} FROM {denormalized_facts_sql()})
SELECT *, true AS is_stored FROM held
UNION ALL SELECT *, false FROM (SELECT {WIDE_COLUMNS} FROM {cleansed_staging_sql()} EXCEPT FROM held)"""

COMPANY_KEYS = _key_lookup_sql("dim_company")
MARKET_KEYS = _key_lookup_sql("dim_market")
SHARIAH_KEYS = _key_lookup_sql("dim_shariah")
SECTOR_KEYS = _key_lookup_sql("dim_sector")
DATE_KEYS = _key_lookup_sql("dim_date")

MERGED_COMPANIES = f"WITH {refresh_ctes()} SELECT * FROM next_dim_company"
MERGED_MARKETS = f"WITH {refresh_ctes()} SELECT * FROM next_dim_market"
MERGED_SHARIAH_LABELS = f"WITH {refresh_ctes()} SELECT * FROM next_dim_shariah"
MERGED_SECTORS = f"WITH {refresh_ctes()} SELECT * FROM next_dim_sector"
MERGED_DATES = f"WITH {refresh_ctes()} SELECT * FROM next_dim_date"
