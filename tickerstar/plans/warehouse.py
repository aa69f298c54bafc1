"""Plans that build, refresh and maintain the star schema."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickerstar.etl import derived, job
from tickerstar.etl import refresh as refreshing
from tickerstar.etl.loading import truncate_star
from tickerstar.etl.refresh import (
    DIMENSIONS_WRITTEN,
    initialize_warehouse,
    backfill,
    refresh,
    reload_days,
)
from tickerstar.etl.renumbering import FACT_WITH_LINEAGE, renumber_keys
from tickerstar.etl.star import (
    denormalize,
    compute_table_stats,
    with_code_matches,
    with_keys,
    with_dimension_columns,
)
from tickerstar.functions.dates import month_start
from tickerstar.functions.sql import comma_join, quoted
from tickerstar.model import (
    COMPANY,
    DATE,
    FACT,
    PAGES,
    STAGING,
    STAR_TABLES,
    WIDE_COLUMNS,
)
from tickerstar.operators.sets import union_all
from tickerstar.session import run_in_parallel
from tickerstar.sources.folder import TableFolder
from tickerstar.sources.scratch import materialize, scratch_path
from tickerstar.sources.store import MissingVersionError, TableStore


def create_working_copy(data: TableFolder) -> str:
    """Copy the folder's star schema into a new scratch warehouse and return its path."""
    return initialize_warehouse(data, scratch_path(data.spark, "warehouse")).path


def pages_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL job on copies of staging and the warehouse, and return all published facts."""
    data = TableFolder(spark, data_dir)
    staging = TableStore(spark, scratch_path(spark, "staging"))
    warehouse_path, _ = run_in_parallel(
        spark,
        lambda: create_working_copy(data),
        lambda: staging.copy_from(data, [STAGING]).publish(),
    )
    star = job.run_job(spark, data.location(PAGES), staging.path, warehouse_path)
    return with_dimension_columns(star[FACT], star)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all staged rows into the warehouse and return all facts with their dimension columns."""
    data = TableFolder(spark, data_dir)
    star = refresh(
        data[STAGING], scratch_path(spark, "warehouse"), start_from=data
    ).star
    return with_dimension_columns(star[FACT], star)


def initial_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed tables and run the initial load from staging."""
    path = scratch_path(spark, "warehouse")
    job.create_tables(spark, staging_path=path, warehouse_path=path)
    star = refresh(TableFolder(spark, data_dir)[STAGING], path).star
    return with_dimension_columns(star[FACT], star, [*WIDE_COLUMNS, *DATE.columns])


def refresh_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the latest staged day into the warehouse and return the inserted facts."""
    data = TableFolder(spark, data_dir)
    load_result = refreshing.refresh_latest_day(
        data, scratch_path(spark, "warehouse"), start_from=data
    )
    return with_dimension_columns(load_result.added(FACT), load_result.star)


class InjectedFailure(Exception):
    """Raised deliberately to test failure recovery."""


def fail_at_stage(stage: str) -> Callable[[str], None]:
    """Return a progress listener that raises `InjectedFailure` when the job reaches `stage`."""

    def listener(current_stage: str) -> None:
        if current_stage == stage:
            raise InjectedFailure

    return listener


def refresh_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: fail a refresh midway, rerun it twice, and return table stats per attempt."""

    def get_attempt_stats(attempt: int) -> DataFrame:
        return compute_table_stats(TableStore(spark, path), STAR_TABLES).selectExpr(
            f"{attempt} AS attempt", "*"
        )

    data = TableFolder(spark, data_dir)
    path = create_working_copy(data)
    with suppress(InjectedFailure):
        refresh(data[STAGING], path, on_progress=fail_at_stage(DIMENSIONS_WRITTEN))
    attempt_stats = [get_attempt_stats(1)]
    for attempt in (2, 3):
        refresh(data[STAGING], path)
        attempt_stats.append(get_attempt_stats(attempt))
    return union_all(attempt_stats)


def backfill_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the warehouse in monthly batches and return each fact with its load month."""
    star = backfill(
        TableFolder(spark, data_dir)[STAGING], scratch_path(spark, "warehouse")
    )
    return with_dimension_columns(star[FACT], star, ["loaddate"]).selectExpr(
        *FACT.columns, f"{month_start('loaddate')} AS load_month"
    )


def reload_staged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the facts for every date in staging and return all facts, denormalized."""
    data = TableFolder(spark, data_dir)
    return denormalize(reload_days(data[STAGING], create_working_copy(data)).star)


def renumber_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate dimensions and facts, renumber all keys from 0, and return the new fact table."""
    return renumber_keys(
        TableFolder(spark, data_dir), scratch_path(spark, "warehouse")
    )[FACT_WITH_LINEAGE]


def restore_and_expire_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: roll back a renumbering, expire old versions, and return stats per version."""

    def get_readable_version_stats() -> DataFrame:
        version_stats = []
        for version_no, version in enumerate(versions, 1):
            with suppress(MissingVersionError):
                stats = compute_table_stats(
                    TableStore(spark, path, version), STAR_TABLES
                )
                version_stats.append(
                    stats.selectExpr(f"{version_no} AS version_no", "* EXCEPT (n_keys)")
                )
        return materialize(union_all(version_stats))

    data = TableFolder(spark, data_dir)
    path = create_working_copy(data)
    versions = [TableStore(spark, path).version]
    refreshed = refresh(data[STAGING], path).star
    versions += [refreshed.version, renumber_keys(refreshed, path).version]
    restored = TableStore(spark, path).restore(refreshed.version)
    versions.append(restored.version)

    stats_before = get_readable_version_stats()
    restored.expire(keep=1)
    stats_after = (
        get_readable_version_stats()
        .drop("max_key")
        .withColumnRenamed("n_rows", "rows_after")
    )
    return stats_before.join(stats_after, ["version_no", "table_name"], "left")


def sql_over_published_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same SQL query against the warehouse's catalog views before and after a refresh."""
    data = TableFolder(spark, data_dir)
    database = f"star_{uuid4().hex}"
    query = f"""
        SELECT loaddate, marketname, shariah, sector,
               count(*) AS n_facts, count(DISTINCT stockcode) AS n_stocks, max(id) AS max_id
        FROM {database}.fact_marketwatch
        LEFT JOIN {database}.dim_company USING (company_key)
        LEFT JOIN {database}.dim_market USING (market_key)
        LEFT JOIN {database}.dim_shariah USING (shariah_key)
        LEFT JOIN {database}.dim_sector USING (sector_key)
        LEFT JOIN {database}.dim_date ON date_key = loaddate_key
        GROUP BY ALL"""
    path = (
        TableStore(spark, create_working_copy(data))
        .offer_views(database, STAR_TABLES)
        .path
    )
    try:
        result_before = materialize(spark.sql(query)).selectExpr(
            "'before' AS stage", "*"
        )
        refresh(data[STAGING], path)
        return result_before.union(spark.sql(query).selectExpr("'after'", "*"))
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def truncate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate all seven tables, truncate the six star tables, and report row counts and columns."""
    populated = TableStore(spark, scratch_path(spark, "warehouse"))
    populated.copy_from(TableFolder(spark, data_dir), (STAGING, *STAR_TABLES)).publish()
    truncate_star(spark, populated.path)
    truncated = TableStore(spark, populated.path)
    return union_all(
        truncated[table]
        .selectExpr(f"'{table.name}' AS table_name", "count(*) AS rows_after")
        .withColumn("rows_before", populated[table].selectExpr("count(*)").scalar())
        .selectExpr(
            "*", f"array({comma_join(map(quoted, table.columns))}) AS column_names"
        )
        for table in truncated.definitions()
    ).select("table_name", "rows_before", "rows_after", "column_names")


def denormalize_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every stored fact to its five dimensions."""
    return denormalize(TableFolder(spark, data_dir))


def lookup_company_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged row's company by full natural key and, for comparison, by code alone."""
    data = TableFolder(spark, data_dir)
    return with_keys(
        with_code_matches(data[STAGING], data), data, [COMPANY]
    ).selectExpr(
        "id",
        "stockcode",
        "n_code_members",
        "first_code_key",
        "last_code_key",
        "company_key",
    )


def upsert_current_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the current quotes table from the warehouse, upsert the staged rows and return it."""
    data = TableFolder(spark, data_dir)
    quotes = derived.initialize_quotes(data, scratch_path(spark, "quotes"))
    return derived.upsert_quotes(data[STAGING], quotes.path)[derived.CURRENT_QUOTES]


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each stock's names and labels."""
    staged = TableFolder(spark, data_dir)[STAGING]
    store = derived.write_company_history(staged, scratch_path(spark, "history"))
    return store[derived.COMPANY_HISTORY]


def maintain_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts by stock and month, then update the summary incrementally after a refresh."""
    data = TableFolder(spark, data_dir)
    warehouse = TableStore(spark, create_working_copy(data))
    summary_path = scratch_path(spark, "summary")
    _, load_result = run_in_parallel(
        spark,
        lambda: derived.update_monthly_summary(warehouse, summary_path),
        lambda: refresh(data[STAGING], warehouse.path),
    )
    return derived.read_monthly_summary(
        derived.update_monthly_summary(load_result.star, summary_path)
    )
