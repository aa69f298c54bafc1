"""Streaming jobs that load pages into staging and staged rows into the star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tickerstar.etl.cleansing import cleanse, get_cleansing_exprs
from tickerstar.etl.extraction import DEFAULT_LAYOUT, SiteLayout
from tickerstar.etl.refresh import merge
from tickerstar.etl.staging import append_pages
from tickerstar.etl.star import with_keys
from tickerstar.model import (
    FACT_KEYS,
    RECORD_COLUMNS,
    WIDE_COLUMNS,
    Table,
    TableSource,
    columns_ddl,
)
from tickerstar.operators.sets import prefilter_stored, find_unseen_by_period
from tickerstar.session import run_in_parallel
from tickerstar.sources.scratch import materialize, working_folder
from tickerstar.sources.store import TableStore, collect_periods
from tickerstar.streaming.landing import each_batch

DISTINCT_RECORDS = Table(
    "distinct_records",
    f"{columns_ddl(RECORD_COLUMNS, 'string')}, loaddate date",
    period="loaddate",
)
RESOLVED_ROWS = Table(
    "resolved_rows",
    f"id bigint, {columns_ddl(FACT_KEYS, 'bigint')}, is_resolved boolean",
)
UNRESOLVED_ROWS = Table("unresolved_rows", RESOLVED_ROWS.ddl)


def ingest_pages(
    pages: DataFrame, path: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataStreamWriter:
    """Append parsed records and rejected rows from incoming pages to the staging store."""
    return each_batch(pages, path, "ingest_pages", partial(append_pages, layout=layout))


def refresh_star(staged: DataFrame, path: str) -> DataStreamWriter:
    """Merge each batch of staged rows into the warehouse and publish the validated star schema."""
    return each_batch(staged, path, "refresh_star", merge)


def distinct_records(staged: DataFrame, path: str) -> DataStreamWriter:
    """Deduplicate raw records per load date, regardless of how late duplicates arrive."""

    def append_new_records(batch_df: DataFrame, store: TableStore) -> None:
        records_df = batch_df.selectExpr(
            "id", *RECORD_COLUMNS, *get_cleansing_exprs("loaddate")
        )
        existing_df = store.read(
            DISTINCT_RECORDS, collect_periods(DISTINCT_RECORDS, records_df)
        )
        new_df = find_unseen_by_period(
            records_df,
            prefilter_stored(existing_df, records_df, WIDE_COLUMNS),
            "loaddate",
            RECORD_COLUMNS,
        )
        store.append(DISTINCT_RECORDS, new_df, is_clustered=True)

    return each_batch(staged, path, "distinct_records", append_new_records)


def resolve_keys(
    staged: DataFrame, path: str, dimensions: TableSource
) -> DataStreamWriter:
    """Look up surrogate keys and quarantine rows that reference a missing dimension member."""

    def resolve_batch(batch_df: DataFrame, store: TableStore) -> None:
        is_resolved = " AND ".join(f"{key} IS NOT NULL" for key in FACT_KEYS)
        keyed_df = with_keys(cleanse(batch_df), dimensions).selectExpr(
            "id", *FACT_KEYS, f"{is_resolved} AS is_resolved"
        )
        with working_folder(store.spark) as work_dir:
            materialized_df = materialize(keyed_df, work_dir)
            run_in_parallel(
                store.spark,
                lambda: store.append(
                    RESOLVED_ROWS, materialized_df.filter("is_resolved")
                ),
                lambda: store.append(
                    UNRESOLVED_ROWS, materialized_df.filter("NOT is_resolved")
                ),
            )

    return each_batch(staged, path, "resolve_keys", resolve_batch)
