"""Validate and load pending rows. The candidate star is the stored star schema plus those rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerstar.etl import constraints
from tickerstar.etl.loading import (
    LAST_VERDICTS,
    CandidateStar,
    load_facts,
    replace_star,
)
from tickerstar.model import FACT, PENDING_FACTS, STAGING, STAR_TABLES
from tickerstar.operators.sets import union_all
from tickerstar.sources.folder import TableFolder
from tickerstar.sources.scratch import scratch_path
from tickerstar.sources.store import TableStore


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in staging and in the candidate star."""
    candidate = CandidateStar(TableFolder(spark, data_dir))
    return constraints.find_primary_key_violations(candidate, (STAGING, *STAR_TABLES))


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the candidate star's required columns and their source columns in staging."""
    required_columns = {
        table: table.required for table in STAR_TABLES if table.required
    }
    required_columns[STAGING] = ("shariah", "sector", "loaddatetime")
    return constraints.count_nulls(
        CandidateStar(TableFolder(spark, data_dir)), required_columns
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact foreign keys with no matching dimension member in the candidate star."""
    return constraints.find_foreign_key_violations(
        CandidateStar(TableFolder(spark, data_dir))
    )


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try loading the stored star, then the candidate, into a new warehouse and report on both."""
    tables = TableFolder(spark, data_dir)
    path = scratch_path(spark, "warehouse")
    reports = []
    for attempt, source_star in enumerate((tables, CandidateStar(tables)), 1):
        try:
            audits, accepted = replace_star(source_star, path), True
        except constraints.ConstraintError as error:
            audits, accepted = error.audits, False
        warehouse = TableStore(spark, path)
        reports += [
            warehouse[table].selectExpr(
                f"{attempt} AS attempt",
                f"'{table.name}' AS table_name",
                f"{audit.offered_rows}L AS offered_rows",
                f"{audit.bad_rows}L AS bad_rows",
                f"{accepted} AS accepted",
                "count(*) AS rows_after",
            )
            for table, audit in audits.items()
        ]
    return union_all(reports)


def load_facts_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid pending facts to a copy of the fact table and return each row's load status."""
    tables = TableFolder(spark, data_dir)
    store = (
        TableStore(spark, scratch_path(spark, "facts"))
        .copy_from(tables, [FACT])
        .publish()
    )
    updated_store = load_facts(
        tables[PENDING_FACTS], CandidateStar(tables), store.path, load_name="pending"
    )
    return updated_store[LAST_VERDICTS]
