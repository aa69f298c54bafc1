"""Run the streaming jobs by replaying a stored table in three micro-batches with one restart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickerstar.etl.staging import STAGING_WITH_LINEAGE
from tickerstar.etl.star import denormalize
from tickerstar.model import FACT, PAGES, STAGING, Table
from tickerstar.plans.warehouse import create_working_copy
from tickerstar.sources.folder import TableFolder
from tickerstar.sources.scratch import scratch_path
from tickerstar.sources.store import TableStore
from tickerstar.streaming import loads, monitors
from tickerstar.streaming.landing import replay_as_stream


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pages as a stream and return the resulting staging table."""
    store = _replay_to_store(TableFolder(spark, data_dir), PAGES, loads.ingest_pages)
    return store[STAGING_WITH_LINEAGE].selectExpr("page_id", "row_no", *STAGING.columns)


def stream_refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed staging rows into a warehouse copy and return the new facts, denormalized."""
    data = TableFolder(spark, data_dir)
    initial_store = TableStore(spark, create_working_copy(data))
    star = _replay_to_store(data, STAGING, loads.refresh_star, initial_store.path)
    return denormalize(star, star.read_from(FACT, initial_store.next_key(FACT))).drop(
        "id"
    )


def stream_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records per load date, since crawl retries produce duplicates."""
    store = _replay_to_store(
        TableFolder(spark, data_dir), STAGING, loads.distinct_records
    )
    return store[loads.DISTINCT_RECORDS]


def stream_resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each incoming row's dimension keys and flag whether all five were resolved."""
    data = TableFolder(spark, data_dir)
    store = _replay_to_store(
        data, STAGING, lambda stream, path: loads.resolve_keys(stream, path, data)
    )
    return store[loads.RESOLVED_ROWS].unionByName(store[loads.UNRESOLVED_ROWS])


def stream_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest scraped record, row count and first-seen timestamp."""
    store = _replay_to_store(
        TableFolder(spark, data_dir), STAGING, monitors.current_listings
    )
    return store[monitors.CURRENT_LISTINGS]


def stream_hourly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly OHLC bars for each stock, updating them for late-arriving rows."""
    bars = _replay_to_store(
        TableFolder(spark, data_dir), STAGING, monitors.hourly_bars
    )[monitors.HOURLY_BARS]
    return bars.drop("open_time", "open_id", "close_time", "close_id", "loaddate")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose price is at least double or at most half the stock's previous price."""
    store = _replay_to_store(
        TableFolder(spark, data_dir), STAGING, monitors.price_alerts
    )
    return store[monitors.PRICE_ALERTS]


def stream_fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize fetches by URL, allowing at most 30 minutes between consecutive fetches."""
    store = _replay_to_store(
        TableFolder(spark, data_dir), PAGES, monitors.fetch_sessions
    )
    return store[monitors.FETCH_SESSIONS].drop("last_date")


def _replay_to_store(
    data: TableFolder,
    table: Table,
    job: Callable[[DataFrame, str], DataStreamWriter],
    path: str | None = None,
) -> TableStore:
    """Replay the table through the streaming job and return the job's output store."""
    path = path or scratch_path(data.spark, "stream")
    replay_as_stream(data[table], table, lambda stream: job(stream, path))
    return TableStore(data.spark, path)
