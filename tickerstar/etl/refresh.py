"""Merge staged records into the star schema.

A load inserts new dimension members and facts, and never updates or renumbers existing rows. New
surrogate keys are contiguous and assigned in order of first appearance, so they are deterministic.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickerstar.etl.cleansing import cleanse, with_finite_measures
from tickerstar.etl.constraints import enforce_constraints
from tickerstar.etl.dimensions import append_members, find_missing_members
from tickerstar.etl.loading import append_numbered, append_with_keys
from tickerstar.etl.staging import read_latest_day
from tickerstar.etl.star import (
    Days,
    get_staged_date_keys,
    denormalize,
    get_facts_on_staged_dates,
    prune_older_facts,
    lookup_keys_by_hash,
    with_keys,
    with_dimension_columns,
)
from tickerstar.etl.tally import StagingSummary, summarize_staging
from tickerstar.functions.sql import null_safe_in, exprs
from tickerstar.model import (
    COMPANY,
    DATE,
    DIMENSIONS,
    FACT,
    MEASURE_COLUMNS,
    STAGING,
    STAR_TABLES,
    Table,
    TableSource,
)
from tickerstar.operators.sets import (
    should_prefilter,
    prefilter_stored,
    find_unseen_by_period,
)
from tickerstar.operators.sizing import (
    MIN_REPARTITION_BYTES,
    fits_broadcast,
    is_known_empty,
    is_large,
    measure_sizes,
    repartition_if_small,
)
from tickerstar.session import run_in_parallel
from tickerstar.sources.parquet import read_parquet
from tickerstar.sources.scratch import materialize, working_folder
from tickerstar.sources.store import TableStore

DIMENSIONS_WRITTEN = "dimensions written"
FACTS_WRITTEN = "facts written"
CHECKS_PASSED = "checks passed"

_UNDATED = "undated"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The tables after a load, and the first surrogate key available to the load in each."""

    star: TableStore
    first_keys: dict[Table, int]

    def added(self, table: Table) -> DataFrame:
        """Return the rows that the load added to the table."""
        return self.star.read_from(table, self.first_keys[table])


def initialize_warehouse(star: TableSource, path: str) -> TableStore:
    """Initialize a warehouse at `path` as an unvalidated copy of a star schema, preserving its keys.

    Only NaN and infinite measures change: they become null.
    """
    return append_with_keys(star, TableStore(star[DATE].sparkSession, path)).publish()


def refresh(
    staged: DataFrame,
    path: str,
    on_progress: Callable[[str], None] = _log.info,
    start_from: TableSource | None = None,
) -> LoadResult:
    """Merge staged rows into the warehouse at `path`, validate the new rows and publish.

    The load is atomic and idempotent. `on_progress` is called after each stage and may raise to
    abort the load. With `start_from`, the rows are merged into a copy of that star schema, which
    becomes the warehouse.
    """
    result = merge(
        staged, TableStore(staged.sparkSession, path), on_progress, start_from
    )
    result.star.publish()
    return result


def refresh_latest_day(
    staging: TableSource, path: str, start_from: TableSource | None = None
) -> LoadResult:
    """Like `refresh`, but load only the rows of the latest load date."""
    latest_rows, days = read_latest_day(staging)
    result = merge(
        latest_rows,
        TableStore(latest_rows.sparkSession, path),
        start_from=start_from,
        days=days,
    )
    result.star.publish()
    return result


def merge(
    staged: DataFrame,
    store: TableStore,
    on_progress: Callable[[str], None] = _log.info,
    start_from: TableSource | None = None,
    days: Days | None = None,
) -> LoadResult:
    """Run the writes and validation of `refresh`, leaving the caller to publish the store.

    Copying the star schema and finding new dimension members are independent, so they run in
    parallel. Facts are merged afterwards because they are compared by foreign key. The staged rows
    are scanned twice: once for the summary and once for the key lookup.
    """
    store.create(*STAR_TABLES)
    stored = start_from or store.snapshot()
    result = LoadResult(store, {})

    def initialize_tables(*tables: Table) -> None:
        if start_from:
            append_with_keys(start_from, store, tables)
        result.first_keys.update({table: store.next_key(table) for table in tables})

    def prepare_fact_load() -> tuple[StagingSummary, dict[Table, DataFrame], DataFrame]:
        summary, _ = run_in_parallel(
            store.spark,
            lambda: summarize_staging(staged, folder),
            lambda: initialize_tables(*DIMENSIONS),
        )
        new_members, existing_facts = run_in_parallel(
            store.spark,
            lambda: append_members(
                find_missing_members(summary, stored, folder), store
            ),
            lambda: get_facts_on_staged_dates(summary.dates, stored, days),
        )
        return summary, new_members, existing_facts

    with working_folder(store.spark) as folder:
        (summary, added, existing_facts), _ = run_in_parallel(
            store.spark, prepare_fact_load, lambda: initialize_tables(FACT)
        )
        on_progress(DIMENSIONS_WRITTEN)
        new_facts = build_new_facts(summary, existing_facts, stored, store, folder)
        added[FACT] = append_numbered(store, FACT, new_facts, "id", folder)
        on_progress(FACTS_WRITTEN)
    enforce_constraints(added, store, result.first_keys)
    on_progress(CHECKS_PASSED)
    return result


def build_new_facts(
    summary: StagingSummary,
    existing_facts: DataFrame,
    stored: TableSource,
    merged: TableSource,
    folder: str,
) -> DataFrame:
    """Build one fact per distinct cleansed row not in `existing_facts`, with its lowest staging id.

    `existing_facts` comes from the star schema `stored`, and `merged` contains both its dimension
    members and the staged ones. Both sides are first mapped to each member's lowest surrogate key.
    Comparing keys is then equivalent to comparing attributes, so only narrow rows are shuffled.
    The result is materialized in `folder`, clustered by date.
    """
    staged = summary.staged
    cleansed = cleanse(staged)
    date_distribution = summary.dates.selectExpr("loaddate", "slot", "n_rows")
    if not is_known_empty(existing_facts):
        existing_facts = prefilter_stored(
            with_finite_measures(existing_facts),
            cleansed,
            ("marketcap", *MEASURE_COLUMNS),
        )
        existing_facts = prune_older_facts(summary, existing_facts, stored, folder)
    measure_sizes(
        *(star[dimension] for star in (stored, merged) for dimension in DIMENSIONS)
    )
    dated_facts = with_dimension_columns(existing_facts, stored, ["loaddate"])
    date_distribution = date_distribution.union(
        dated_facts.selectExpr("loaddate", "xxhash64(company_key, marketcap)", "1L")
    )

    if not is_large(staged):
        cleansed = cleanse(
            repartition_if_small(staged, "id", least_bytes=MIN_REPARTITION_BYTES)
        )
    keyed_dfs = None
    if not fits_broadcast(merged[COMPANY]) and not should_prefilter(
        merged[COMPANY], cleansed
    ):
        keyed_dfs = lookup_keys_by_hash(
            cleansed, existing_facts, stored, merged, folder
        )
    keyed_dfs = keyed_dfs or [
        with_keys(df, merged) for df in (cleansed, denormalize(stored, existing_facts))
    ]
    new_facts = find_unseen_by_period(
        *keyed_dfs, "loaddate", FACT.columns[1:], like=date_distribution
    )
    return materialize(new_facts.selectExpr(*FACT.columns), folder)


def reload_days(staged: DataFrame, path: str) -> LoadResult:
    """Overwrite the facts for every date in `staged`. Files for other dates are not touched."""
    store = TableStore(staged.sparkSession, path)
    dated_rows = staged.filter("loaddatetime IS NOT NULL")
    date_keys, _, _ = get_staged_date_keys(dated_rows, store)
    store.discard(FACT, date_keys)
    result = merge(dated_rows, store)
    store.publish()
    return result


def backfill(
    staged: DataFrame,
    path: str,
    name: str = "backfill",
    on_progress: Callable[[str], None] = _log.info,
) -> TableStore:
    """Load staging one calendar month at a time, oldest first and undated rows last.

    Each month is published with its maximum staging id as a watermark. A later run with the same
    `name` skips months whose watermark is unchanged, so it resumes an interrupted run or loads
    late-arriving rows. Pending months are partitioned in one pass, so each load reads only its own.
    """
    spark = staged.sparkSession
    store = TableStore(spark, path)
    days_by_month, max_ids = defaultdict(set), {}
    for day, max_id in staged.groupBy(*exprs(STAGING.period)).max("id").collect():
        month = str(day)[:7] if day else _UNDATED
        days_by_month[month].add(day and str(day))
        max_ids[month] = max(max_id, max_ids.get(month, max_id))
    pending_months = sorted(
        month
        for month in days_by_month
        if store.marks.get(f"{name}:{month}") != max_ids[month]
    )

    month_expr = (
        f"coalesce(left(CAST({STAGING.period} AS string), 7), '{_UNDATED}') AS month"
    )
    pending_rows = staged.selectExpr(*STAGING.columns, month_expr).filter(
        null_safe_in("month", "string", pending_months)
    )
    with working_folder(spark) as folder:
        pending_rows.write.partitionBy("month").parquet(folder)
        for month in pending_months:
            month_rows = read_parquet(spark, STAGING, f"{folder}/month={month}")
            merge(month_rows, store, on_progress, days=days_by_month[month])
            store.marks[f"{name}:{month}"] = max_ids[month]
            store.publish()
    return store
