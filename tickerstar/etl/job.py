"""End-to-end job: stage stored pages, then load, validate and publish the star schema."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tickerstar.etl.extraction import DEFAULT_LAYOUT, SiteLayout
from tickerstar.etl.refresh import merge
from tickerstar.etl.staging import ARCHIVE, ingest_pages
from tickerstar.model import PAGES, STAGING, STAR_TABLES
from tickerstar.operators.sizing import is_known_empty
from tickerstar.sources.parquet import read_parquet
from tickerstar.sources.store import TableStore

_MIN_ID = -(2**63)


def create_tables(spark: SparkSession, staging_path: str, warehouse_path: str) -> None:
    """Create the staging table and the six warehouse tables, empty and typed, where missing."""
    TableStore(spark, staging_path).create(STAGING).publish()
    TableStore(spark, warehouse_path).create(*STAR_TABLES).publish()


def run_job(
    spark: SparkSession,
    pages_path: str,
    staging_path: str,
    warehouse_path: str,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> TableStore:
    """Stage new pages, load them incrementally and return the warehouse.

    Both steps are idempotent, so a run that fails at any point can simply be restarted.
    """
    ingest_pages(read_parquet(spark, PAGES, pages_path), staging_path, layout)
    return load_incremental(spark, staging_path, warehouse_path)


def load_incremental(
    spark: SparkSession, staging_path: str, warehouse_path: str
) -> TableStore:
    """Merge unprocessed staged rows into the warehouse, regardless of their load dates.

    The next staging id is published with the star schema as a watermark, so later runs read only
    newly appended rows. Archived rows are included, so a truncated or restored warehouse reloads them.
    """
    staging = TableStore(spark, staging_path)
    warehouse = TableStore(spark, warehouse_path)
    watermark_key = f"staging:{staging.path}"
    first_id = warehouse.marks.get(watermark_key, _MIN_ID)
    next_id = staging.next_key(STAGING, first=1)
    if first_id != next_id:
        unprocessed = staging.read_from(STAGING, first_id)
        archived = staging.read_from(ARCHIVE, first_id).select(*STAGING.columns)
        if is_known_empty(archived):
            merge(unprocessed, warehouse, days=staging.periods(STAGING, first_id))
        else:
            merge(unprocessed.union(archived), warehouse)
        warehouse.marks[watermark_key] = next_id
    return warehouse.publish()
