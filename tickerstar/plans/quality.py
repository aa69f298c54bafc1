"""Data quality reports for the crawl and the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerstar.model import COMPANY, PAGES, STAGING
from tickerstar.quality import crawl, repairs, staged
from tickerstar.sources.folder import TableFolder


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each scraped column for missing, padded and unparseable values per load date."""
    return staged.profile_columns(TableFolder(spark, data_dir)[STAGING])


def daily_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the scraped row count, duplicates and resulting fact count for each load date."""
    return staged.daily_audit(TableFolder(spark, data_dir)[STAGING])


def reconcile_staging_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count denormalized rows found in staging only, the warehouse only, or both, per date."""
    data = TableFolder(spark, data_dir)
    return staged.reconcile_staging_with_star(data[STAGING], data)


def late_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving rows, staged after a row with a later date for the same stock."""
    return staged.find_late_arriving_rows(TableFolder(spark, data_dir)[STAGING])


def price_jump_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incoming price with the stock's most recent prior close in the warehouse."""
    data = TableFolder(spark, data_dir)
    return staged.detect_price_jumps(data[STAGING], data)


def page_yield_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records extracted from each day's pages."""
    return crawl.daily_yield(TableFolder(spark, data_dir)[PAGES])


def crawl_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive crawl dates on which a page was not fetched or had no listing table."""
    return crawl.find_coverage_gaps(TableFolder(spark, data_dir)[PAGES])


def changed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fetches whose content differs from the previous fetch of the same URL."""
    return crawl.detect_page_changes(TableFolder(spark, data_dir)[PAGES])


def standard_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each staged label to its most frequent spelling."""
    return repairs.find_standard_spellings(TableFolder(spark, data_dir)[STAGING])


def restore_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company members whose stock code lost its leading zeros, with the restored code."""
    return repairs.restore_leading_zeros(TableFolder(spark, data_dir)[COMPANY])
