"""DuckDB reference queries for the `integrity` plans."""

from tickerstar.plans.shared_sql import (
    CANDIDATE_STAR_CTES,
    DIMENSIONS,
    FINITE_MEASURES,
    PRIMARY_KEYS,
    format_columns,
    union,
)

_REQUIRED_COLUMNS = {
    "dim_shariah": "shariah",
    "dim_sector": "sector",
    "dim_date": "loaddate, day, dayofweek, month, quarter, year",
}
_CANDIDATE_CTES = (
    f"WITH {CANDIDATE_STAR_CTES}, offered_staged_listings AS (FROM staged_listings) "
)


def _orphan_predicate(prefix: str) -> str:
    return " OR ".join(
        f"""t.{foreign_key} IS NOT NULL
            AND NOT EXISTS (FROM {prefix}{table} d WHERE d.{key} = t.{foreign_key})"""
        for table, (key, foreign_key, _) in DIMENSIONS.items()
    )


def _build_audit_query(attempt: int, prefix: str, table: str) -> str:
    key = PRIMARY_KEYS[table]
    violation_predicate = format_columns(
        _REQUIRED_COLUMNS.get(table, key), "@ IS NULL", " OR "
    )
    if table == "fact_marketwatch":
        violation_predicate = _orphan_predicate(prefix)
    return f"""SELECT {attempt} AS attempt, '{table}' AS table_name, count(*) AS offered_rows,
            count(*) FILTER (is_bad) AS bad_rows
        FROM (SELECT {key} IS NULL OR count(*) OVER (PARTITION BY {key}) > 1 OR {violation_predicate} AS is_bad
              FROM {prefix}{table} t)"""


CHECK_PRIMARY_KEYS = _CANDIDATE_CTES + union(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS n_rows
        FROM offered_{table} GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"""
    for table, key in ({"staged_listings": "id"} | PRIMARY_KEYS).items()
)

CHECK_REQUIRED_VALUES = _CANDIDATE_CTES + union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_nulls FROM offered_{table}"""
    for table, columns in (
        _REQUIRED_COLUMNS | {"staged_listings": "shariah, sector, loaddatetime"}
    ).items()
    for column in columns.split(", ")
)

CHECK_FOREIGN_KEYS = _CANDIDATE_CTES + union(
    f"""SELECT '{foreign_key}' AS column_name, f.{foreign_key} AS key_value, count(*) AS n_facts,
               min(id) AS first_id
        FROM offered_fact_marketwatch f ANTI JOIN offered_{table} d ON d.{key} = f.{foreign_key}
        WHERE f.{foreign_key} IS NOT NULL GROUP BY f.{foreign_key}"""
    for table, (key, foreign_key, _) in DIMENSIONS.items()
)

_AUDIT_QUERIES = union(
    _build_audit_query(*attempt, table)
    for attempt in ((1, ""), (2, "offered_"))
    for table in PRIMARY_KEYS
)

LOAD_STAR = f"""{_CANDIDATE_CTES}
SELECT *, coalesce(last(if(accepted, offered_rows, NULL) IGNORE NULLS)
                       OVER (PARTITION BY table_name ORDER BY attempt), 0) AS rows_after
FROM (SELECT *, sum(bad_rows) OVER (PARTITION BY attempt) = 0 AS accepted FROM ({_AUDIT_QUERIES}))"""

LOAD_FACTS_WITH_QUARANTINE = f"""{_CANDIDATE_CTES}
SELECT *, CASE WHEN id IS NULL THEN 'null_id'
               WHEN id IN (SELECT id FROM fact_marketwatch) THEN 'id_taken'
               WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'id_conflict'
               WHEN {_orphan_predicate("offered_")} THEN 'orphan'
               ELSE 'loaded' END AS verdict
FROM (SELECT *, count(*) AS n_copies
      FROM (SELECT * REPLACE ({FINITE_MEASURES}) FROM pending_facts) GROUP BY ALL) t"""
