"""DuckDB reference queries for the `databases` plans."""

from tickerstar.plans.shared_sql import FACT_COLUMNS, FINITE_MEASURES, refresh_ctes
from tickerstar.plans.warehouse_sql import DENORMALIZE_STAR, LATEST_DAY

DATABASE_REFRESH = f"WITH {refresh_ctes()} SELECT {FACT_COLUMNS} FROM published"

DATABASE_BULK_INSERT = f"""
WITH both_loads AS (FROM fact_marketwatch UNION ALL FROM pending_facts)
SELECT * REPLACE ({FINITE_MEASURES})
FROM (FROM fact_marketwatch UNION ALL
      FROM pending_facts WHERE (SELECT count(DISTINCT id) = count(*) FROM both_loads))"""

DATABASE_LATEST_DAY_EXTRACT = LATEST_DAY

DATABASE_TABLE_SCAN = "SELECT * FROM dim_company"

DATABASE_STAR_JOIN = DENORMALIZE_STAR
