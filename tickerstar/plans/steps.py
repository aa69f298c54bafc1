"""Individual ETL steps, each run in isolation over its full input.

Use these to debug an unexpected warehouse value by inspecting one transformation at a time. Most
return the step's input alongside its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerstar.etl import job, staging
from tickerstar.etl.cleansing import cleanse, get_cleansing_exprs
from tickerstar.etl.dimensions import build_new_members, with_calendar_attributes
from tickerstar.etl.extraction import extract_listing_records, extract_listing_rows
from tickerstar.etl.star import (
    denormalize,
    get_next_key,
    compute_table_stats,
    with_keys,
)
from tickerstar.functions import dates, numbers, text
from tickerstar.model import (
    COMPANY,
    DATE,
    HANDOFF_FILES,
    LABEL_COLUMNS,
    MARKET,
    MEASURE_COLUMNS,
    PAGES,
    RECORD_COLUMNS,
    SECTOR,
    SHARIAH,
    STAGING,
    STAR_TABLES,
    WIDE_COLUMNS,
    WIDE_FACTS,
    Dimension,
)
from tickerstar.operators.numbering import number_rows
from tickerstar.operators.sets import compare_sets, first_seen, union_all
from tickerstar.session import parallel_map
from tickerstar.sources.csv import Handoff, csv_records
from tickerstar.sources.folder import TableFolder
from tickerstar.sources.scratch import materialize, scratch_path
from tickerstar.sources.store import TableStore

_ROW = ("page_id", "row_no")


def page_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored page's URL, fetch time, size in bytes and SHA-256 hash."""
    return TableFolder(spark, data_dir)[PAGES].selectExpr(
        "* EXCEPT (html)",
        "bigint(octet_length(html)) AS n_bytes",
        "sha2(html, 256) AS sha256",
    )


def first_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of the first link, span and heading in each listing row."""
    rows = _listing_rows(spark, data_dir)
    return rows.selectExpr(
        *_ROW, "link_text", "span_text", "get(h3_texts, 0) AS heading_text"
    )


def positional_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sector, market cap and measures by position from every listing row, valid or not."""
    records = extract_listing_records(TableFolder(spark, data_dir)[PAGES])
    return records.selectExpr(*_ROW, "sector", "marketcap", *MEASURE_COLUMNS)


def image_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL of the first image in each listing row."""
    return _listing_rows(spark, data_dir).selectExpr(*_ROW, "image_src")


def image_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the Shariah compliance label from each listing row's image."""
    return extract_listing_records(TableFolder(spark, data_dir)[PAGES]).selectExpr(
        *_ROW, "shariah"
    )


def split_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each link text on its first space into the short name and raw stock code."""
    return _listing_rows(spark, data_dir).selectExpr(
        *_ROW,
        "link_text",
        f"{text.before_first_space('link_text')} AS stockshortname",
        f"{text.after_first_space('link_text')} AS printed_code",
    )


def bare_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw stock code before and after stripping its parentheses."""
    code_expr = text.strip_parentheses("printed_code")
    return split_links(spark, data_dir).selectExpr(
        *_ROW, "printed_code", f"{code_expr} AS stockcode"
    )


def accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records extracted from all pages."""
    return _valid_records(spark, data_dir).selectExpr(*_ROW, *RECORD_COLUMNS)


def load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load timestamp each record would be assigned in staging."""
    timestamped = staging.with_load_time(_valid_records(spark, data_dir))
    return timestamped.selectExpr(*_ROW, "stockcode", "loaddatetime")


def serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequential id each record would get, continuing from the existing staging ids."""
    first_id = get_next_key(TableFolder(spark, data_dir), STAGING, first=1)
    return staging.with_serial_ids(
        materialize(_valid_records(spark, data_dir).select(*_ROW)), first_id
    )


def complete_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete records from the handoff CSV files as strings, without the index column."""
    records = csv_records(TableFolder(spark, data_dir)[HANDOFF_FILES], STAGING.columns)
    return records.filter("is_complete").selectExpr("file_id", *STAGING.columns)


def parsed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of each handoff record."""
    return complete_csv_records(spark, data_dir).selectExpr(
        "file_id",
        "id",
        "loaddatetime AS written",
        f"{dates.parse_timestamp('loaddatetime')} AS parsed",
    )


def wide_facts_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the denormalized facts to CSV and read them back with their assigned row index."""
    handoff = Handoff(spark, scratch_path(spark, "extract"))
    handoff.replace(WIDE_FACTS, denormalize(TableFolder(spark, data_dir)))
    return handoff.publish().with_index(WIDE_FACTS)


def created_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the seven tables and report their schemas and row counts before and after loading."""
    data = TableFolder(spark, data_dir)
    path = scratch_path(spark, "tables")
    tables = (STAGING, *STAR_TABLES)
    job.create_tables(spark, staging_path=path, warehouse_path=path)
    store = TableStore(spark, path).require(*tables)
    initial_stats = union_all(
        store[table].selectExpr(
            f"'{table.name}' AS table_name",
            f"'{table.ddl}' AS column_types",
            "count(*) AS n_rows_when_created",
        )
        for table in store.definitions()
    )
    parallel_map(spark, tables, lambda table: store.append(table, data[table]))
    return initial_stats.join(
        compute_table_stats(store.publish(), tables), "table_name"
    )


def latest_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load timestamp in staging."""
    return staging.get_latest_load_time(_read_staging(spark, data_dir))


def latest_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows for the latest load date."""
    return staging.filter_latest_day(_read_staging(spark, data_dir))


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eleven scraped fields of each staged row."""
    return _read_staging(spark, data_dir).selectExpr("id", *RECORD_COLUMNS)


def labels_without_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's labels and market cap, replacing placeholders with null."""
    columns = (
        f"{text.null_if_placeholder(name)} AS {name}"
        for name in (*LABEL_COLUMNS, "marketcap")
    )
    return _read_staging(spark, data_dir).selectExpr("id", *columns)


def numeric_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged row's measures as doubles. Non-numeric values become null."""
    columns = (
        f"{numbers.parse_double(measure)} AS {measure}" for measure in MEASURE_COLUMNS
    )
    return _read_staging(spark, data_dir).selectExpr("id", *columns)


def load_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's load timestamp and load date."""
    return _read_staging(spark, data_dir).selectExpr(
        "id", "loaddatetime", *get_cleansing_exprs("loaddate")
    )


def observed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct load dates with their calendar attributes, excluding null dates."""
    return with_calendar_attributes(
        load_dates(spark, data_dir).select("loaddate").distinct()
    ).dropna()


def days_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the month for each load date."""
    return observed_dates(spark, data_dir).select("loaddate", "day")


def weekday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday name for each load date."""
    return observed_dates(spark, data_dir).select("loaddate", "dayofweek")


def month_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month name for each load date."""
    return observed_dates(spark, data_dir).select("loaddate", "month")


def quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter for each load date."""
    return observed_dates(spark, data_dir).select("loaddate", "quarter")


def years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year for each load date."""
    return observed_dates(spark, data_dir).select("loaddate", "year")


def distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged companies, keeping the id of each first occurrence."""
    return first_seen(_read_staging(spark, data_dir), COMPANY.identity)


def distinct_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleansed staging rows, keeping the id of each first occurrence."""
    return first_seen(cleanse(_read_staging(spark, data_dir)), WIDE_COLUMNS)


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the staged ids to a contiguous, zero-based sequence."""
    return number_rows(_read_staging(spark, data_dir).select("id"), ["id"], "position")


def stored_and_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the denormalized facts with the cleansed staging rows, keeping duplicates."""
    data = TableFolder(spark, data_dir)
    return union_all([denormalize(data), cleanse(data[STAGING])]).drop("id")


def merged_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate denormalized facts and staged rows, flagging those already stored."""
    data = TableFolder(spark, data_dir)
    return compare_sets(cleanse(data[STAGING]), denormalize(data), WIDE_COLUMNS).drop(
        "id"
    )


def company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing company key for each staged row."""
    return _lookup_dimension_keys(TableFolder(spark, data_dir), COMPANY)


def market_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing market key for each staged row."""
    return _lookup_dimension_keys(TableFolder(spark, data_dir), MARKET)


def shariah_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing Shariah compliance key for each staged row."""
    return _lookup_dimension_keys(TableFolder(spark, data_dir), SHARIAH)


def sector_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing sector key for each staged row."""
    return _lookup_dimension_keys(TableFolder(spark, data_dir), SECTOR)


def date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing date key for each staged row."""
    return _lookup_dimension_keys(TableFolder(spark, data_dir), DATE)


def merged_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the company dimension after the next refresh."""
    return _merge_dimension(TableFolder(spark, data_dir), COMPANY)


def merged_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the market dimension after the next refresh."""
    return _merge_dimension(TableFolder(spark, data_dir), MARKET)


def merged_shariah_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the Shariah compliance dimension after the next refresh."""
    return _merge_dimension(TableFolder(spark, data_dir), SHARIAH)


def merged_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the sector dimension after the next refresh."""
    return _merge_dimension(TableFolder(spark, data_dir), SECTOR)


def merged_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the date dimension after the next refresh."""
    return _merge_dimension(TableFolder(spark, data_dir), DATE)


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir)[STAGING]


def _listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_listing_rows(TableFolder(spark, data_dir)[PAGES])


def _valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_listing_records(TableFolder(spark, data_dir)[PAGES]).filter(
        "reason IS NULL"
    )


def _lookup_dimension_keys(data: TableFolder, dimension: Dimension) -> DataFrame:
    rows_with_keys = with_keys(cleanse(data[STAGING]), data, [dimension])
    return rows_with_keys.selectExpr("id", *dimension.identity, dimension.fact_key)


def _merge_dimension(data: TableFolder, dimension: Dimension) -> DataFrame:
    existing = data[dimension]
    next_key = get_next_key(data, dimension)
    return existing.union(
        build_new_members(dimension, cleanse(data[STAGING]), existing, next_key)
    )
