"""Shared DuckDB SQL fragments.

Each rule is implemented as simply as possible, using global windows and correlated subqueries. No
expressions are shared with the Spark code, so a bug in one is not repeated in the other.
"""

NAME_COLUMNS = "companyfullname, stockshortname, stockcode"
MEASURE_COLUMNS = "lastprice, priceearningratio, dividentyield, returnonequity"
RECORD_COLUMNS = (
    f"{NAME_COLUMNS}, marketname, shariah, sector, marketcap, {MEASURE_COLUMNS}"
)
WIDE_COLUMNS = f"{RECORD_COLUMNS}, loaddate"
FACT_COLUMNS = f"id, company_key, market_key, shariah_key, sector_key, marketcap, {MEASURE_COLUMNS}, loaddate_key"
MEMBER_COLUMNS = f"{NAME_COLUMNS}, marketname, shariah, sector, loaddate"
CALENDAR_COLUMNS = """day(loaddate)::INT AS day, dayname(loaddate) AS dayofweek,
    monthname(loaddate) AS month, quarter(loaddate)::INT AS quarter, year(loaddate)::INT AS year"""
NULL_PLACEHOLDERS = """('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""

# Dimension name -> (surrogate key, foreign key in the fact table, natural key columns).
DIMENSIONS = {
    "dim_company": ("company_key", "company_key", NAME_COLUMNS),
    "dim_market": ("market_key", "market_key", "marketname"),
    "dim_shariah": ("shariah_key", "shariah_key", "shariah"),
    "dim_sector": ("sector_key", "sector_key", "sector"),
    "dim_date": ("date_key", "loaddate_key", "loaddate"),
}
PRIMARY_KEYS = {name: key for name, (key, _, _) in DIMENSIONS.items()} | {
    "fact_marketwatch": "id"
}


def format_columns(columns: str, template: str, separator: str = ", ") -> str:
    """Substitute each column for `@` in the template and join the results with `separator`."""
    return separator.join(
        template.replace("@", column) for column in columns.split(", ")
    )


def union(queries) -> str:
    return "\nUNION ALL\n".join(queries)


def null_safe_equals(columns: str, left: str, right: str) -> str:
    return format_columns(columns, f"{left}.@ IS NOT DISTINCT FROM {right}.@", " AND ")


def parse_number(column: str) -> str:
    trimmed = rf"trim({column}, E' \t\r\n')"
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match({trimmed}, '{pattern}')
        AND isfinite(TRY_CAST({trimmed} AS DOUBLE)) THEN TRY_CAST({trimmed} AS DOUBLE) END"""


def parse_timestamp(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d([.]\d{1,6})?"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} >= '0001'
        THEN TRY_CAST({column} AS TIMESTAMP) END"""


_MARKET_CAP_TEXT = r"lower(trim(marketcap, E' \t\r\n'))"
MARKET_CAP_EXPR = f"""CASE WHEN regexp_full_match({_MARKET_CAP_TEXT}, '[0-9]{{1,6}}([.][0-9]{{1,3}})?[kmb]')
    THEN (TRY_CAST({_MARKET_CAP_TEXT}[:-2] AS DECIMAL(24, 3))
          * CASE {_MARKET_CAP_TEXT}[-1] WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1000000000 END
         )::BIGINT END"""
FINITE_MEASURES = format_columns(
    MEASURE_COLUMNS, "CASE WHEN isfinite(@) THEN @ END AS @"
)


def cleansed_staging_sql(source: str = "staged_listings") -> str:
    label_expr = f"CASE WHEN @ NOT IN {NULL_PLACEHOLDERS} THEN @ END"
    return f"""(SELECT id, {NAME_COLUMNS}, {format_columns("marketname", f"{label_expr} AS @")},
        {format_columns("shariah, sector", f"coalesce({label_expr}, 'Unknown') AS @")},
        {format_columns("marketcap", f"{label_expr} AS @")}, {format_columns(MEASURE_COLUMNS, parse_number("@") + " AS @")},
        loaddatetime::DATE AS loaddate FROM {source})"""


def denormalized_facts_sql(prefix: str = "") -> str:
    """Build a subquery that joins facts to all dimensions and sets non-finite measures to null."""
    joins = " ".join(
        f"LEFT JOIN {prefix}{name} AS {name} ON {name}.{key} = f.{fact_key}"
        for name, (key, fact_key, _) in DIMENSIONS.items()
    )
    return f"""(SELECT f.* REPLACE ({FINITE_MEASURES}), {MEMBER_COLUMNS}, day, dayofweek, month, quarter,
        year FROM {prefix}fact_marketwatch f {joins})"""


def refresh_ctes(source: str = "staged_listings", stored: str = "true") -> str:
    """Build the CTEs for a warehouse refresh: `next_TABLE`, `added_facts` and `published`.

    If the SQL predicate `stored` is false, the refresh starts from an empty warehouse.
    """
    ctes = [f"wide AS {cleansed_staging_sql(source)}"]
    ctes += [
        f"old_{name} AS (SELECT * FROM {name} WHERE {stored})" for name in PRIMARY_KEYS
    ]
    for name, (key, _, natural_key) in DIMENSIONS.items():
        is_date = name == "dim_date"
        ctes.append(
            f"""next_{name} AS (SELECT * FROM old_{name} UNION ALL
            SELECT (SELECT coalesce(max({key}), -1) FROM old_{name})
                       + row_number() OVER (ORDER BY min(id)),
                   {natural_key} {f", {CALENDAR_COLUMNS}" if is_date else ""}
            FROM wide w ANTI JOIN old_{name} d ON {null_safe_equals(natural_key, "w", "d")}
            {"WHERE loaddate IS NOT NULL" if is_date else ""} GROUP BY {natural_key})"""
        )
    lookups = " ".join(
        f"""LEFT JOIN (SELECT {natural_key}, min({key}) AS {fact_key} FROM next_{name} GROUP BY ALL)
            AS {name} ON {null_safe_equals(natural_key, "w", name)}"""
        for name, (key, fact_key, natural_key) in DIMENSIONS.items()
    )
    ctes += [
        f"""unseen AS (SELECT (SELECT coalesce(max(id), -1) FROM old_fact_marketwatch)
                + row_number() OVER (ORDER BY min(w.id)) AS id, {WIDE_COLUMNS}
            FROM wide w ANTI JOIN {denormalized_facts_sql("old_")} s ON {null_safe_equals(WIDE_COLUMNS, "w", "s")} GROUP BY {WIDE_COLUMNS})""",
        f"added_facts AS (SELECT {FACT_COLUMNS} FROM unseen w {lookups})",
        "next_fact_marketwatch AS (FROM old_fact_marketwatch UNION ALL FROM added_facts)",
        f"""published AS (
            SELECT *, id IN (SELECT id FROM unseen) AS is_added FROM {denormalized_facts_sql("next_")})""",
    ]
    return ",\n".join(ctes)


CANDIDATE_STAR_CTES = ",\n".join(
    [
        "offered_fact_marketwatch AS (FROM fact_marketwatch UNION ALL FROM pending_facts)",
        "offered_dim_company AS (FROM dim_company)",
        *(
            f"""offered_{name} AS (FROM {name} UNION ALL
                SELECT {columns} FROM pending_members WHERE table_name = '{name}')"""
            for name, columns in {
                "dim_market": "market_key, marketname",
                "dim_shariah": "shariah_key, shariah",
                "dim_sector": "sector_key, sector",
                "dim_date": "date_key, loaddate, day, dayofweek, month, quarter, year",
            }.items()
        ),
    ]
)

# `dated` holds facts with a non-null stock code and date. `daily` and `closes` keep the latest
# fact and the latest positive price, respectively, per stock and day.
DAILY_CTES = f"""dated AS (SELECT *, {MARKET_CAP_EXPR} AS cap, date_trunc('month', loaddate)::DATE AS month_start
        FROM {denormalized_facts_sql()} WHERE stockcode IS NOT NULL AND loaddate IS NOT NULL),
    daily AS (FROM dated QUALIFY id = max(id) OVER (PARTITION BY stockcode, loaddate)),
    last_priced AS (FROM dated WHERE lastprice > 0
        QUALIFY id = max(id) OVER (PARTITION BY stockcode, loaddate)),
    closes AS (SELECT stockcode, loaddate, month_start, sector, lastprice AS close_price,
            lag(lastprice) OVER w AS previous_close, lastprice / lag(lastprice) OVER w AS ratio,
            lag(cap) OVER w AS previous_cap, row_number() OVER w AS close_no
        FROM last_priced WINDOW w AS (PARTITION BY stockcode ORDER BY loaddate))"""

PRICES = f"""(SELECT id, stockcode, loaddatetime, {parse_number("lastprice")} AS price
    FROM staged_listings WHERE stockcode IS NOT NULL AND loaddatetime IS NOT NULL AND price > 0)"""
