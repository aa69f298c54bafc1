"""Plans that parse listing pages into records and load them into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerstar.etl import cleansing, extraction, staging
from tickerstar.etl.staging import ARCHIVE, REJECTED_ROWS
from tickerstar.model import PAGES, STAGING
from tickerstar.quality.crawl import page_inventory
from tickerstar.sources.folder import TableFolder
from tickerstar.sources.page_files import read_page_files, write_page_files
from tickerstar.sources.scratch import scratch_path
from tickerstar.sources.store import TableStore


def scan_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as HTML files, read them back and summarize each file's contents."""
    pages_dir = scratch_path(spark, "pages")
    write_page_files(TableFolder(spark, data_dir)[PAGES], pages_dir)
    return page_inventory(read_page_files(spark, pages_dir))


def extract_row_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing row's raw text values and image, before record validation."""
    return extraction.extract_listing_rows(
        TableFolder(spark, data_dir)[PAGES].selectExpr("page_id", "html")
    )


def reject_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the malformed listing rows with their rejection reasons."""
    records_df = extraction.extract_listing_records(TableFolder(spark, data_dir)[PAGES])
    store = TableStore(spark, scratch_path(spark, "rejects"))
    store.append(REJECTED_ROWS, records_df.filter("reason IS NOT NULL"))
    return store.publish()[REJECTED_ROWS]


def ingest_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the parsed page records to a copy of staging and return them with their new IDs."""
    tables = TableFolder(spark, data_dir)
    store = (
        TableStore(spark, scratch_path(spark, "staging"))
        .copy_from(tables, [STAGING])
        .publish()
    )
    return staging.ingest_pages(tables[PAGES], store.path).selectExpr(*STAGING.columns)


def cleanse_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each staged record to a typed wide row, listing the measures that failed to parse."""
    return cleansing.cleanse_with_parse_errors(TableFolder(spark, data_dir)[STAGING])


def flag_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged rows, flagging those from the latest load date."""
    staging_df = TableFolder(spark, data_dir)[STAGING]
    return staging.with_latest_day_flag(
        staging_df.selectExpr("id", "stockcode", "loaddatetime")
    )


def repair_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows with shifted measures realigned to the correct columns."""
    return cleansing.repair_shifted_columns(TableFolder(spark, data_dir)[STAGING])


def compact_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite staging by load date, removing the duplicates left by crawl retries."""
    return staging.compact(
        TableFolder(spark, data_dir)[STAGING], scratch_path(spark, "compacted")
    )


def archive_loaded_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive staged rows already loaded into the star schema and return each row's destination."""
    tables = TableFolder(spark, data_dir)
    store = staging.archive_loaded_rows(
        tables[STAGING], tables, scratch_path(spark, "staging")
    )
    columns = ("id", *cleansing.get_cleansing_exprs("loaddate"))
    archived_df = store[ARCHIVE].selectExpr(
        *columns, "'archive' AS destination", "fact_id"
    )
    return archived_df.union(store[STAGING].selectExpr(*columns, "'staging'", "NULL"))
