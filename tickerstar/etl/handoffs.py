"""Run the refresh as four separate tasks that exchange data through CSV handoffs.

This lets a scheduler retry each step and lets users inspect the intermediate files. The dimension
and fact tasks depend only on upstream handoffs. Each writes existing and new rows to separate
files, and records the first new key of each table in a marker.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from tickerstar.etl.cleansing import with_finite_measures
from tickerstar.etl.constraints import AuditResult, enforce_constraints
from tickerstar.etl.dimensions import append_members, find_missing_members
from tickerstar.etl.loading import append_with_keys
from tickerstar.etl.refresh import LoadResult, build_new_facts
from tickerstar.etl.star import get_facts_on_staged_dates, with_dimension_columns
from tickerstar.etl.tally import summarize_staging
from tickerstar.model import (
    DIMENSIONS,
    FACT,
    STAGING,
    STAR_TABLES,
    WIDE_FACTS,
    Table,
    TableSource,
)
from tickerstar.operators.sets import union_all
from tickerstar.session import run_in_parallel
from tickerstar.sources.csv import INDEX, Handoff, indexed
from tickerstar.sources.scratch import working_folder
from tickerstar.sources.store import TableStore

STORED_FACTS_WRITTEN = "stored facts written"

_log = logging.getLogger(__name__)


def export_sources(staged: DataFrame, star: TableSource, path: str) -> Handoff:
    """Export staging, the denormalized fact table and the five dimensions for other tools."""
    wide_facts = with_dimension_columns(
        indexed(with_finite_measures(star[FACT]), FACT.key), star
    )
    extracts = {STAGING: staged, WIDE_FACTS: wide_facts} | {
        d: star[d] for d in DIMENSIONS
    }
    return Handoff(staged.sparkSession, path).copy_from(extracts, extracts).publish()


def run_extract_task(
    staged: DataFrame, star: TableSource, path: str, compressed: bool = False
) -> Handoff:
    """Publish a handoff of staging, the existing facts with their keys, and the five dimensions."""
    extracts = {STAGING: staged} | {table: star[table] for table in STAR_TABLES}
    handoff = Handoff(staged.sparkSession, path, compressed=compressed)
    return handoff.copy_from(extracts, extracts).publish()


def run_dimension_task(
    extract: TableSource, path: str, compressed: bool = False
) -> LoadResult:
    """Publish a handoff of the extract's dimensions plus the new members in its staging table."""
    handoff = Handoff(extract[STAGING].sparkSession, path, compressed=compressed)
    return _publish_handoff(merge_dimensions_into(handoff, extract))


def merge_dimensions_into(target: TableStore, extract: TableSource) -> LoadResult:
    """Write the merged dimensions to any kind of store without publishing it."""
    with working_folder(target.spark) as folder:
        new_members, _ = run_in_parallel(
            target.spark,
            lambda: find_missing_members(
                summarize_staging(extract[STAGING], folder), extract, folder
            ),
            lambda: target.copy_from(extract, DIMENSIONS),
        )
        result = LoadResult(
            target, {dimension: target.next_key(dimension) for dimension in DIMENSIONS}
        )
        append_members(new_members, target)
    return result


def run_fact_task(
    extract: TableSource,
    dimensions: TableSource | None,
    path: str,
    on_progress: Callable[[str], None] = _log.info,
    compressed: bool = False,
) -> LoadResult:
    """Publish a handoff of existing and new facts, with foreign keys from the merged `dimensions`.

    If `dimensions` is None, the task merges them itself while it writes the existing facts.
    """
    spark = extract[STAGING].sparkSession
    handoff = Handoff(spark, path, compressed=compressed)

    def get_merged_dimensions() -> TableSource:
        return (
            dimensions or merge_dimensions_into(TableStore(spark, folder), extract).star
        )

    with working_folder(spark) as folder:
        merged_dimensions, summary, _ = run_in_parallel(
            spark,
            get_merged_dimensions,
            lambda: summarize_staging(extract[STAGING], folder),
            lambda: handoff.truncate(FACT).append(
                FACT, with_finite_measures(extract[FACT])
            ),
        )
        on_progress(STORED_FACTS_WRITTEN)
        first_id = handoff.next_key(FACT)
        n_stored = handoff.n_rows(FACT)
        existing_facts = get_facts_on_staged_dates(summary.dates, extract)
        facts = indexed(
            build_new_facts(
                summary, existing_facts, extract, merged_dimensions, folder
            ),
            "id",
            n_stored,
        )
        # New ids are contiguous, so derive them from the index to avoid a second numbering pass.
        id_expr = f"{INDEX} + {first_id - n_stored}L AS id"
        handoff.append(FACT, facts.selectExpr(INDEX, id_expr, *FACT.columns[1:]))
    return _publish_handoff(LoadResult(handoff, {FACT: first_id}))


def run_load_task(
    dimensions: Handoff, facts: Handoff, path: str
) -> dict[Table, AuditResult]:
    """Validate both handoffs' new rows, then atomically publish the six tables as the warehouse."""
    sources = {
        table: (facts if table is FACT else dimensions).require(table)
        for table in STAR_TABLES
    }
    first_keys = {
        table: source.marks[_first_key_marker(table)]
        for table, source in sources.items()
    }
    star = {table: source[table] for table, source in sources.items()}
    added = {
        table: sources[table].files_from(table, key)
        for table, key in first_keys.items()
    }
    store = append_with_keys(star, TableStore(facts.spark, path))
    audits = enforce_constraints(added, store, first_keys)
    store.publish()
    return audits


def run_tasks(staged: DataFrame, star: TableSource, path: str) -> TableStore:
    """Run the four tasks in order, with temporary handoffs, and return the warehouse at `path`."""
    spark = staged.sparkSession
    with working_folder(spark) as folder:
        extract = run_extract_task(staged, star, f"{folder}/extract", compressed=True)
        dimensions = run_dimension_task(
            extract, f"{folder}/dimensions", compressed=True
        ).star
        facts = run_fact_task(
            extract, dimensions, f"{folder}/facts", compressed=True
        ).star
        run_load_task(dimensions, facts, path)
    return TableStore(spark, path)


def compute_reconciliation_metrics(
    source: TableSource, tables: Iterable[Table]
) -> DataFrame:
    """Compute metrics to verify that a task preserved all rows, nulls and empty strings."""

    def compute_table_metrics(table: Table) -> DataFrame:
        string_columns = [
            name for name, data_type in table.types.items() if data_type == "string"
        ]
        null_count_expr = " + ".join(
            f"count_if({name} IS NULL)" for name in string_columns
        )
        empty_count_expr = " + ".join(
            f"count_if({name} = '')" for name in string_columns
        )
        return source[table].selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS n_rows",
            f"max({table.key}) AS max_key",
            f"{null_count_expr or '0L'} AS n_null_texts",
            f"{empty_count_expr or '0L'} AS n_empty_texts",
        )

    return union_all(map(compute_table_metrics, tables))


def _publish_handoff(result: LoadResult) -> LoadResult:
    result.star.marks = {
        _first_key_marker(table): key for table, key in result.first_keys.items()
    }
    result.star.publish()
    return result


def _first_key_marker(table: Table) -> str:
    return f"first added key:{table.name}"
