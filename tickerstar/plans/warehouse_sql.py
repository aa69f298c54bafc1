"""DuckDB SQL equivalents of the `warehouse` plans."""

from tickerstar.plans.shared_sql import (
    DIMENSIONS,
    FACT_COLUMNS,
    FINITE_MEASURES,
    PRIMARY_KEYS,
    MEASURE_COLUMNS,
    MEMBER_COLUMNS,
    NAME_COLUMNS,
    WIDE_COLUMNS,
    cleansed_staging_sql,
    format_columns,
    denormalized_facts_sql,
    refresh_ctes,
    parse_number,
    null_safe_equals,
    union,
)

LATEST_DAY = """
SELECT * FROM staged_listings
WHERE loaddatetime::DATE = (SELECT max(loaddatetime)::DATE FROM staged_listings)"""

REFRESH_WAREHOUSE = (
    f"WITH {refresh_ctes()} SELECT {FACT_COLUMNS}, {MEMBER_COLUMNS} FROM published"
)

INITIAL_WAREHOUSE_LOAD = (
    f"WITH {refresh_ctes(stored='false')} SELECT * EXCLUDE is_added FROM published"
)

REFRESH_LATEST_DAY = f"""
WITH {refresh_ctes(f"({LATEST_DAY})")} SELECT {FACT_COLUMNS}, {MEMBER_COLUMNS} FROM published WHERE is_added"""

REFRESH_AFTER_FAILURE = f"WITH {refresh_ctes()} " + union(
    f"""SELECT {attempt} AS attempt, '{name}' AS table_name, count(*) AS n_rows,
               count(DISTINCT {key}) AS n_keys, max({key}) AS max_key FROM {version}_{name}"""
    for attempt, version in ((1, "old"), (2, "next"), (3, "next"))
    for name, key in PRIMARY_KEYS.items()
)

_IN_LOAD_ORDER = """(SELECT * REPLACE (
    row_number() OVER (ORDER BY date_trunc('month', loaddatetime) NULLS LAST, id) AS id)
    FROM staged_listings)"""

BACKFILL_BY_MONTH = f"""
WITH {refresh_ctes(_IN_LOAD_ORDER, stored="false")}
SELECT {FACT_COLUMNS}, date_trunc('month', loaddate)::DATE AS load_month FROM published"""

RELOAD_STAGED_DAYS = f"""
WITH wide AS (FROM {cleansed_staging_sql()} WHERE loaddate IS NOT NULL)
SELECT id, {WIDE_COLUMNS} FROM {denormalized_facts_sql()} ANTI JOIN wide USING (loaddate)
UNION ALL
SELECT (SELECT coalesce(max(id), -1) FROM fact_marketwatch) + row_number() OVER (ORDER BY min(id)),
       {WIDE_COLUMNS}
FROM wide GROUP BY {WIDE_COLUMNS}"""

_NEW_KEY_JOINS = " ".join(
    f"""LEFT JOIN (SELECT old_key, dense_rank() OVER (ORDER BY lowest) - 1 AS new_key
                   FROM (SELECT {key} AS old_key,
                                min({key}) OVER (PARTITION BY {natural_key}) AS lowest
                         FROM {name})) AS {foreign_key}s ON {foreign_key}s.old_key = f.{foreign_key}"""
    for name, (key, foreign_key, natural_key) in DIMENSIONS.items()
)
_FACT_KEYS = ", ".join(foreign_key for _, foreign_key, _ in DIMENSIONS.values())

RENUMBER_WAREHOUSE = f"""
WITH pointed AS (
    SELECT f.* REPLACE ({FINITE_MEASURES}, {format_columns(_FACT_KEYS, "@s.new_key AS @")})
    FROM fact_marketwatch f {_NEW_KEY_JOINS})
SELECT row_number() OVER (ORDER BY old_id) - 1 AS id, *
FROM (SELECT * EXCLUDE id, min(id) AS old_id, count(*) AS n_merged FROM pointed GROUP BY ALL)"""

_RENUMBERED_SIZES = {
    name: f"SELECT DISTINCT {natural_key} FROM next_{name}"
    for name, (_, _, natural_key) in DIMENSIONS.items()
} | {
    # Distinguish an orphaned foreign key from one that references a member with null attributes.
    "fact_marketwatch": f"SELECT DISTINCT {WIDE_COLUMNS}, "
    + ", ".join(
        f"({foreign_key} IN (SELECT {key} FROM next_{name})) IS TRUE"
        for name, (key, foreign_key, _) in DIMENSIONS.items()
    )
    + " FROM published"
}
_VERSION_SIZES = union(
    [
        *(
            f"""SELECT {version_no} AS version_no, '{name}' AS table_name, count(*) AS n_rows,
                       max({key}) AS max_key FROM {version}_{name}"""
            for version_no, version in ((1, "old"), (2, "next"), (4, "next"))
            for name, key in PRIMARY_KEYS.items()
        ),
        *(
            f"SELECT 3, '{name}', count(*), nullif(count(*), 0) - 1 FROM ({subquery})"
            for name, subquery in _RENUMBERED_SIZES.items()
        ),
    ]
)

RESTORE_AND_EXPIRE_VERSIONS = f"""
WITH {refresh_ctes()} SELECT *, if(version_no = 4, n_rows, NULL) AS rows_after FROM ({_VERSION_SIZES})"""

SQL_OVER_PUBLISHED_STAR = f"WITH {refresh_ctes()} " + union(
    f"""SELECT '{stage}' AS stage, loaddate, marketname, shariah, sector, count(*) AS n_facts,
               count(DISTINCT stockcode) AS n_stocks, max(id) AS max_id
        FROM published WHERE {predicate} GROUP BY ALL"""
    for stage, predicate in (("before", "NOT is_added"), ("after", "true"))
)

TRUNCATE_WAREHOUSE = union(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_before,
               count(*) * {int(name == "staged_listings")} AS rows_after,
               (SELECT list(column_name) FROM (DESCRIBE {name})) AS column_names FROM {name}"""
    for name in ("staged_listings", *PRIMARY_KEYS)
)

DENORMALIZE_STAR = f"SELECT id, {WIDE_COLUMNS} FROM {denormalized_facts_sql()}"

LOOKUP_COMPANY_BY_CODE = f"""
SELECT id, s.stockcode, count(c.company_key) AS n_code_members,
       min(c.company_key) AS first_code_key, max(c.company_key) AS last_code_key,
       min(c.company_key) FILTER ({null_safe_equals(NAME_COLUMNS, "s", "c")}) AS company_key
FROM staged_listings s LEFT JOIN dim_company c ON {null_safe_equals("stockcode", "s", "c")}
GROUP BY id, s.stockcode"""

UPSERT_CURRENT_QUOTES = f"""
WITH quotes AS (
    SELECT stockcode, companyfullname, marketcap, {MEASURE_COLUMNS}, loaddate, NULL AS loaddatetime, id
    FROM {denormalized_facts_sql()}
    UNION ALL
    SELECT stockcode, companyfullname, marketcap, {format_columns(MEASURE_COLUMNS, parse_number("@"))},
           loaddatetime::DATE, loaddatetime, id
    FROM staged_listings)
SELECT * EXCLUDE (loaddatetime, id),
       CASE WHEN loaddatetime IS NULL THEN 'kept'
            WHEN bool_or(loaddatetime IS NULL) OVER (PARTITION BY stockcode) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM quotes WHERE stockcode IS NOT NULL AND loaddate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY stockcode ORDER BY loaddate DESC, loaddatetime DESC NULLS LAST, id DESC) = 1"""

_TRACKED = "companyfullname, stockshortname, marketname, shariah, sector"

COMPANY_HISTORY = f"""
WITH days AS (
    SELECT w.* FROM {cleansed_staging_sql()} w JOIN staged_listings s USING (id)
    WHERE w.stockcode IS NOT NULL AND loaddate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY w.stockcode, loaddate ORDER BY loaddatetime DESC, id DESC) = 1),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY stockcode ORDER BY loaddate)
        - row_number() OVER (PARTITION BY stockcode, {_TRACKED} ORDER BY loaddate) AS island
    FROM days)
SELECT stockcode, (row_number() OVER w)::INT AS version_no, {_TRACKED},
       min(loaddate) AS valid_from, lead(min(loaddate)) OVER w AS valid_to, count(*) AS n_dates
FROM islands GROUP BY stockcode, {_TRACKED}, island
WINDOW w AS (PARTITION BY stockcode ORDER BY min(loaddate))"""

MAINTAIN_MONTHLY_SUMMARY = f"""
WITH {refresh_ctes()}
SELECT stockcode, date_trunc('month', loaddate)::DATE AS month_start, count(*) AS n_facts,
       count(*) FILTER (is_added) AS n_added, count(lastprice) AS n_prices,
       min(lastprice) AS min_price, max(lastprice) AS max_price, avg(lastprice) AS mean_price
FROM published GROUP BY ALL"""
