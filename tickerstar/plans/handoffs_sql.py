"""DuckDB reference queries for the `handoffs` plans."""

from tickerstar.plans.shared_sql import (
    DIMENSIONS,
    FACT_COLUMNS,
    PRIMARY_KEYS,
    MEMBER_COLUMNS,
    NAME_COLUMNS,
    NULL_PLACEHOLDERS,
    RECORD_COLUMNS,
    WIDE_COLUMNS,
    format_columns,
    refresh_ctes,
    parse_number,
    parse_timestamp,
    union,
)

_COLUMNS = f"id, {RECORD_COLUMNS}, loaddatetime"
_FIELDS = ", ".join(
    f"nullif(fields[{index}], '') AS {name}"
    for index, name in enumerate(_COLUMNS.split(", "), 2)
)

# The `complete` CTE holds the records with 14 fields. Each file is tokenized into fields with their
# trailing delimiters, and a field's record number is the count of preceding line terminators.
COMPLETE_RECORDS = rf"""
pieces AS (
    SELECT file_id, unnest(found) AS piece, generate_subscripts(found, 1) AS piece_no
    FROM (SELECT file_id, regexp_extract_all(
              csv_text || chr(1), '("([^"\x01]|"")*"?)?[^,\n\x01]*[,\n\x01]') AS found
          FROM handoff_files)),
texts AS (
    SELECT file_id, piece_no, regexp_replace(piece, '(,|\r?\n|\x01)\z', '') AS text,
           count(*) FILTER (piece[-1] <> ',') OVER (PARTITION BY file_id ORDER BY piece_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM pieces),
records AS (
    SELECT file_id, line_no, list(
        if(text[1] = '"', replace(regexp_extract(text, '^"(([^"]|"")*)', 1), '""', '"'), text)
        ORDER BY piece_no) AS fields
    FROM texts GROUP BY file_id, line_no HAVING count(*) > 1 OR max(text) <> ''
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)),
complete AS (SELECT file_id, {_FIELDS} FROM records WHERE len(fields) = 14)"""

EXTRACT_SOURCES_TO_CSV = f"""
SELECT row_number() OVER (ORDER BY id) - 1 AS row_index, id,
       {format_columns(RECORD_COLUMNS, "nullif(@, '') AS @")}, loaddatetime
FROM staged_listings"""

_MEMBERS = " UNION ALL BY NAME ".join(
    f"""SELECT '{table}' AS table_name, {key} AS member_key, *,
               {key} NOT IN (SELECT {key} FROM {table}) AS is_new FROM next_{table}"""
    for table, (key, _, _) in DIMENSIONS.items()
)

TRANSFORM_DIMENSIONS = f"""
WITH {refresh_ctes()}
SELECT table_name, member_key, {NAME_COLUMNS}, coalesce(marketname, shariah, sector) AS label, loaddate,
       day, dayofweek, month, quarter, year, is_new
FROM ({_MEMBERS})"""

TRANSFORM_FACT = f"WITH {refresh_ctes()} SELECT * FROM added_facts"

IMPORT_CSV_HANDOFF = f"""
WITH {COMPLETE_RECORDS}
SELECT * REPLACE (TRY_CAST(id AS BIGINT) AS id, {parse_timestamp("loaddatetime")} AS loaddatetime)
FROM complete WHERE regexp_full_match(id, '[0-9]{{1,18}}')"""

REFRESH_FROM_CSV_HANDOFF = f"""
WITH {refresh_ctes(f"({IMPORT_CSV_HANDOFF})")} SELECT {WIDE_COLUMNS} FROM unseen"""

INFER_CSV_COLUMN_TYPES = f"""
WITH {COMPLETE_RECORDS},
cells AS (
    SELECT file_id, column_name, CASE WHEN text NOT IN {NULL_PLACEHOLDERS} THEN text END AS value
    FROM complete UNPIVOT INCLUDE NULLS (text FOR column_name IN ({_COLUMNS})))
SELECT file_id, column_name,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]{{1,18}}')) THEN 'integer'
            WHEN count({parse_number("value")}) = count(value) THEN 'number'
            ELSE 'text' END AS inferred_type,
       count(value) AS n_values, count(*) - count(value) AS n_missing,
       count(*) FILTER (regexp_full_match(value, '0[0-9]+')) AS n_leading_zero
FROM cells GROUP BY file_id, column_name"""

HANDOFF_TASKS_TO_WAREHOUSE = (
    f"WITH {refresh_ctes()} SELECT {FACT_COLUMNS}, {MEMBER_COLUMNS} FROM published"
)

_TEXT_COLUMNS_BY_TABLE = {
    "staged_listings": RECORD_COLUMNS,
    "fact_marketwatch": "marketcap",
    "dim_company": NAME_COLUMNS,
    "dim_market": "marketname",
    "dim_shariah": "shariah",
    "dim_sector": "sector",
    "dim_date": "dayofweek, month",
}
_TASK_SUMMARIES = union(
    f"""SELECT '{task}' AS task, '{table}' AS table_name, count(*) AS n_rows,
               max({PRIMARY_KEYS.get(table, "id")}) AS max_key,
               {format_columns(_TEXT_COLUMNS_BY_TABLE[table], "count(*) FILTER (@ IS NULL)", " + ")} AS n_null_texts,
               {format_columns(_TEXT_COLUMNS_BY_TABLE[table], "count(*) FILTER (@ = '')", " + ")} AS n_empty_texts
        FROM {"" if task == "extract" else "next_"}{table}"""
    for task, tables in {
        "extract": _TEXT_COLUMNS_BY_TABLE,
        "dimensions": DIMENSIONS,
        "fact": ["fact_marketwatch"],
        "load": PRIMARY_KEYS,
    }.items()
    for table in tables
)

RETRY_HANDOFF_TASKS = f"WITH {refresh_ctes()} {_TASK_SUMMARIES}"
