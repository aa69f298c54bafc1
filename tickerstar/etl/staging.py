"""Ingest scraped records into the staging table, and compact and archive it."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerstar.etl.cleansing import CLEANSING_RULES, cleanse, get_cleansing_exprs
from tickerstar.etl.extraction import (
    DEFAULT_LAYOUT,
    SiteLayout,
    extract_listing_records,
)
from tickerstar.etl.star import Days, denormalize, get_facts_on_staged_dates
from tickerstar.functions.dates import date_of
from tickerstar.functions.sql import exprs, comma_join
from tickerstar.model import (
    NAME_COLUMNS,
    RECORD_COLUMNS,
    STAGING,
    WIDE_COLUMNS,
    Table,
    TableSource,
)
from tickerstar.operators.numbering import number_rows, number_sorted
from tickerstar.operators.periods import TASK, repartition_by_period, group_by_period
from tickerstar.operators.sets import first_seen, union_all
from tickerstar.operators.sizing import is_known_empty
from tickerstar.operators.skew import lookup
from tickerstar.session import run_in_parallel
from tickerstar.sources.page_files import SavedCrawls
from tickerstar.sources.scratch import materialize, working_folder
from tickerstar.sources.store import TableStore

# Staging plus lineage columns, which are null for rows loaded from other sources.
STAGING_WITH_LINEAGE = replace(
    STAGING, ddl=f"{STAGING.ddl}, page_id bigint, row_no int"
)
REJECTED_ROWS = Table(
    "rejected_rows",
    "page_id bigint, row_no int, url string, link_text string, reason string",
)
INGESTED_PAGES = Table("ingested_pages", "page_id bigint")
INGESTED_FILES = Table(
    "ingested_files",
    "page_id bigint, file string, saved_at bigint, crawl_no int, url string",
)
REJECTED_FILE_ROWS = replace(REJECTED_ROWS, ddl=f"{REJECTED_ROWS.ddl}, crawl_no int")
ARCHIVE = Table("archived_listings", f"{STAGING.ddl}, fact_id bigint")

# A page can contain hundreds of records, so page blocks are smaller than row blocks.
_PAGE_BLOCK_BITS = 8
# File page ids start far above those of any pages table, so both can feed the same staging table.
_FIRST_FILE_ID = 1 << 62


def ingest_pages(
    pages: DataFrame,
    path: str,
    layout: SiteLayout = DEFAULT_LAYOUT,
    load_time: datetime | None = None,
) -> DataFrame:
    """Append the pages' records to the staging store at `path` and return the appended rows.

    Ids continue from the current maximum, in page and row order. Records are timestamped with their
    page's fetch time, or `load_time` if given. Records, rejected rows and page ids are published
    atomically, and previously ingested pages are skipped, so ingestion is idempotent.
    """
    store = TableStore(pages.sparkSession, path)
    appended = append_pages(pages, store, layout, load_time)
    store.publish()
    return appended


def append_pages(
    pages: DataFrame,
    store: TableStore,
    layout: SiteLayout = DEFAULT_LAYOUT,
    load_time: datetime | None = None,
) -> DataFrame:
    """Run the writes of `ingest_pages`, leaving the caller to publish the store."""
    pages = _drop_ingested_pages(pages, store)
    appended, _ = run_in_parallel(
        store.spark,
        lambda: _append_records(
            extract_listing_records(pages, layout), store, REJECTED_ROWS, load_time
        ),
        lambda: store.append(INGESTED_PAGES, pages),
    )
    return appended


def ingest_crawls(
    spark: SparkSession,
    crawl_folder: str,
    path: str,
    layout: SiteLayout = DEFAULT_LAYOUT,
    load_time: datetime | None = None,
) -> TableStore:
    """Append records from new HTML files in `crawl_folder` to the staging store at `path`.

    Ids continue in crawl, URL and row order. `INGESTED_FILES` is published with the records and maps
    each page id to its file, so every fetch is ingested exactly once, regardless of name or content.
    """
    store = TableStore(spark, path)
    first_id = store.next_key(INGESTED_FILES, _FIRST_FILE_ID)
    with working_folder(spark) as scratch:
        crawls = SavedCrawls(spark, crawl_folder, scratch)
        new_fetches = crawls.fetches().join(
            store[INGESTED_FILES], crawls.IDENTITY, "left_anti"
        )
        order_by = ["crawl_no", "url", "file"]
        numbered = number_sorted(
            materialize(new_fetches, scratch), order_by, "page_id", first_id, scratch
        )
        new_files = store.append(INGESTED_FILES, numbered)
        if not is_known_empty(new_files):
            pages = crawls.with_html(numbered).drop(*crawls.IDENTITY)
            _append_records(
                extract_listing_records(pages, layout),
                store,
                REJECTED_FILE_ROWS,
                load_time,
            )
    return store.create(STAGING_WITH_LINEAGE).publish()


def _append_records(
    parsed: DataFrame,
    store: TableStore,
    reject_table: Table,
    load_time: datetime | None,
) -> DataFrame:
    first_id = store.next_key(STAGING, first=1)
    with working_folder(store.spark) as folder:
        parsed = materialize(parsed, folder)
        valid_records = with_load_time(parsed.filter("reason IS NULL"), load_time)
        appended, _ = run_in_parallel(
            store.spark,
            lambda: store.append(
                STAGING_WITH_LINEAGE, with_serial_ids(valid_records, first_id)
            ),
            lambda: store.append(reject_table, parsed.filter("reason IS NOT NULL")),
        )
    return appended


def with_load_time(records: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add `loaddatetime`. The system clock is never used, so task retries are deterministic."""
    timestamp_expr = (
        f"TIMESTAMP_NTZ '{load_time.isoformat(' ')}'" if load_time else "fetched_at"
    )
    return records.selectExpr("*", f"{timestamp_expr} AS loaddatetime")


def with_serial_ids(records: DataFrame, first_id: int) -> DataFrame:
    """Add contiguous ids starting at `first_id`, in page and row order."""
    return number_rows(
        records, ["page_id", "row_no"], "id", first_id, block_bits=_PAGE_BLOCK_BITS
    )


def _drop_ingested_pages(pages: DataFrame, store: TableStore) -> DataFrame:
    """Drop previously ingested pages, reading only their ids where possible.

    New pages usually have higher ids than all ingested ones. In that case a range filter selects
    them, and the HTML of the old pages is neither read nor shuffled.
    """
    if store.is_empty(INGESTED_PAGES):
        return pages
    new_ids = store.without_known_keys(INGESTED_PAGES, pages.select("page_id"))
    (min_new_id,) = new_ids.selectExpr("min(page_id)").first()
    candidate_pages = pages.filter(
        "false" if min_new_id is None else f"page_id >= {min_new_id}"
    )
    return store.without_known_keys(INGESTED_PAGES, candidate_pages)


def get_latest_load_time(staged: DataFrame) -> DataFrame:
    """Return a single row with `max_loaddatetime`, which is null if no row has a load time."""
    return staged.selectExpr("max(loaddatetime) AS max_loaddatetime")


def with_latest_day_flag(staged: DataFrame) -> DataFrame:
    """Add the latest load time and an `is_latest` flag for rows on that calendar date."""
    same_day = f"{date_of('loaddatetime')} = {date_of('max_loaddatetime')}"
    return staged.withColumn(
        "max_loaddatetime", get_latest_load_time(staged).scalar()
    ).selectExpr("*", f"({same_day}) IS TRUE AS is_latest")


def filter_latest_day(staged: DataFrame) -> DataFrame:
    """Return the rows of the latest load date, or no rows if all load times are null."""
    return read_latest_day({STAGING: staged})[0]


def read_latest_day(staging: TableSource) -> tuple[DataFrame, Days]:
    """Return the rows of the latest load date, along with that date.

    A `TableStore` gets the date and its files from the manifest; other sources require a scan. Spark
    cannot prune row groups by TIMESTAMP_NTZ, but it can by id, and ids are roughly chronological.
    """
    if isinstance(staging, TableStore):
        days = sorted(staging.periods(STAGING) - {None})[-1:]
        return staging.read(STAGING, days), days
    staged = staging[STAGING]
    latest_expr = f"max(struct({STAGING.period}, -id))"
    (latest,) = (
        staged.filter("loaddatetime IS NOT NULL").selectExpr(latest_expr).first()
    )
    if latest is None:
        return staged.filter("false"), []
    day, negated_id = latest
    return staged.filter(f"id >= {-negated_id} AND {STAGING.period} = DATE '{day}'"), [
        str(day)
    ]


def compact(staged: DataFrame, path: str) -> DataFrame:
    """Deduplicate staging and write it to a new table partitioned by load date.

    The first occurrence of each record per date is kept, so a refresh assigns the same keys as before.
    """
    dated_rows = staged.selectExpr(*STAGING.columns, *get_cleansing_exprs("loaddate"))
    agg_exprs = [
        "min(id) AS id",
        "min_by(loaddatetime, id) AS loaddatetime",
        "count(*) AS n_copies",
    ]
    grouped = group_by_period(dated_rows, "loaddate", RECORD_COLUMNS, agg_exprs)
    deduplicated = grouped.selectExpr(*STAGING.columns, "loaddate", "n_copies")
    deduplicated.write.partitionBy("loaddate").parquet(path)
    return (
        staged.sparkSession.read.schema(deduplicated.schema)
        .parquet(path)
        .selectExpr(*deduplicated.columns)
    )


def archive_loaded_rows(staged: DataFrame, star: TableSource, path: str) -> TableStore:
    """Archive the staged rows that are already in the star schema and keep the rest in staging.

    Both tables are published atomically to the store at `path`, which may be the store that `staged`
    was read from. Rows that are already archived are not added again.
    """
    spark = staged.sparkSession
    store = TableStore(spark, path)
    staged = store.without_known_keys(ARCHIVE, staged)
    wide_facts = denormalize(star, get_facts_on_staged_dates(staged, star))
    with working_folder(spark) as folder:
        wide_facts = materialize(wide_facts, folder)
        matched = _match_facts_by_date(staged, wide_facts) or _match_facts_by_lookup(
            staged, wide_facts, folder
        )
        df = materialize(matched, folder)
        store.discard(STAGING)
        run_in_parallel(
            spark,
            lambda: store.append(
                ARCHIVE, df.filter("fact_id IS NOT NULL"), is_clustered=True
            ),
            lambda: store.append(
                STAGING, df.filter("fact_id IS NULL"), is_clustered=True
            ),
        )
    return store.publish()


def _match_facts_by_date(staged: DataFrame, wide_facts: DataFrame) -> DataFrame | None:
    """Return staged rows clustered by date, each with the lowest matching id in `wide_facts`.

    Rows are shuffled once and cleansed afterwards. Return None if a heavily duplicated row causes skew.
    """
    record_expr = (
        f"coalesce(shown, struct({comma_join(get_cleansing_exprs(*RECORD_COLUMNS))}))"
    )
    facts = wide_facts.selectExpr(
        "id AS fact_id", f"struct({comma_join(RECORD_COLUMNS)}) AS shown", "loaddate"
    )
    combined = union_all(
        [staged.selectExpr(*STAGING.columns, *get_cleansing_exprs("loaddate")), facts]
    )
    hash_inputs = (
        f"nvl2(shown, shown.{name}, {CLEANSING_RULES[name]})"
        for name in ("stockcode", "marketcap")
    )
    repartitioned = repartition_by_period(
        combined, "loaddate", f"xxhash64({comma_join(hash_inputs)})"
    )
    if repartitioned is None:
        return None
    min_fact_id_expr = (
        f"min(fact_id) OVER (PARTITION BY loaddate, {TASK}, {record_expr}) AS fact_id"
    )
    matched = repartitioned.selectExpr(
        *STAGING.columns, "shown IS NULL AS is_staged", min_fact_id_expr
    )
    return matched.filter("is_staged").drop("is_staged")


def _match_facts_by_lookup(
    staged: DataFrame, wide_facts: DataFrame, folder: str
) -> DataFrame:
    """Return the same rows as `_match_facts_by_date`, using a join that handles skewed keys."""
    min_fact_ids = materialize(
        first_seen(wide_facts, WIDE_COLUMNS).withColumnRenamed("id", "fact_id"), folder
    )
    raw_columns = [
        column for column in STAGING.columns if column not in ("id", *NAME_COLUMNS)
    ]
    matched = lookup(
        cleanse(staged, f"struct({comma_join(raw_columns)}) AS raw"),
        min_fact_ids,
        WIDE_COLUMNS,
        null_safe=True,
    )
    df = matched.selectExpr("id", *NAME_COLUMNS, "raw.*", "fact_id", "loaddate")
    return (
        df.hint("rebalance", "loaddate")
        .sortWithinPartitions("loaddate")
        .drop("loaddate")
    )
