"""Load rows that already have keys: full star schemas, or facts with invalid rows quarantined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerstar.etl.cleansing import with_finite_measures
from tickerstar.etl.constraints import (
    AuditResult,
    enforce_constraints,
    with_orphan_flag,
)
from tickerstar.functions.sql import exprs
from tickerstar.model import (
    FACT,
    PENDING_DIMENSIONS,
    PENDING_FACTS,
    PENDING_MEMBERS,
    STAR_TABLES,
    Table,
    TableSource,
)
from tickerstar.operators.numbering import number_without_shuffle, number_rows
from tickerstar.operators.periods import is_clustered_by_period
from tickerstar.operators.skew import lookup
from tickerstar.session import parallel_map, run_in_parallel
from tickerstar.sources.scratch import materialize, working_folder
from tickerstar.sources.store import TableStore

QUARANTINED_FACTS = Table(
    "quarantined_facts", f"{FACT.ddl}, n_copies bigint, verdict string"
)
LAST_VERDICTS = Table("last_load_verdicts", QUARANTINED_FACTS.ddl)


class CandidateStar:
    """A view that unions each table of `source` with its pending rows, without deduplicating."""

    def __init__(self, source: TableSource):
        self._source = source

    def __getitem__(self, table: Table) -> DataFrame:
        stored = self._source[table]
        if table is FACT:
            return stored.unionByName(self._source[PENDING_FACTS])
        if table in PENDING_DIMENSIONS:
            members = self._source[PENDING_MEMBERS].filter(
                f"table_name = '{table.name}'"
            )
            return stored.unionByName(members.selectExpr(*table.columns))
        return stored


def replace_star(source: TableSource, path: str) -> dict[Table, AuditResult]:
    """Overwrite all six tables at `path` with those of `source`, or raise `ConstraintError`.

    A rejected load changes neither the warehouse nor the source tables.
    """
    star = {table: source[table] for table in STAR_TABLES}
    audits = enforce_constraints(star, star)
    append_with_keys(star, TableStore(star[FACT].sparkSession, path)).publish()
    return audits


def append_with_keys(
    star: TableSource, store: TableStore, tables: Sequence[Table] = STAR_TABLES
) -> TableStore:
    """Overwrite `tables` in the store with those of `star`, without validating or publishing.

    NaN and infinite measures become null. Markers from earlier loads are stale and are cleared.
    """

    def copy_table(table: Table) -> None:
        df = with_finite_measures(star[table])
        is_clustered = table is FACT and is_clustered_by_period(df, FACT.period)
        store.truncate(table).append(table, df, is_clustered)

    parallel_map(store.spark, tables, copy_table)
    store.marks.clear()
    return store


def append_numbered(
    store: TableStore, table: Table, df: DataFrame, order_by: str, folder: str
) -> DataFrame:
    """Append rows, assigning the table's next surrogate keys in `order_by` order.

    `df` must already be materialized and clustered by period.
    """
    first_key = store.next_key(table)
    if numbered := number_without_shuffle(df, order_by, table.key, first_key, folder):
        return store.append(table, numbered, is_clustered=True)
    return store.append(table, number_rows(df, [order_by], table.key, first_key))


def truncate_star(spark: SparkSession, path: str) -> None:
    """Atomically truncate the fact and dimension tables, leaving the store's other tables intact.

    Markers from earlier loads are also cleared, so that the next run reloads all of staging.
    """
    store = TableStore(spark, path).truncate(*STAR_TABLES)
    store.marks.clear()
    store.publish()


def load_facts(
    pending: DataFrame, dimensions: TableSource, path: str, load_name: str
) -> TableStore:
    """Append valid pending facts to the fact table at `path` and quarantine the rest.

    `LAST_VERDICTS` records the outcome of each distinct pending row. The load is skipped if
    `load_name` has already been published.
    """
    spark = pending.sparkSession
    store = TableStore(spark, path)
    load_marker = f"facts:{load_name}"
    if load_marker in store.marks:
        return store
    grouped = with_finite_measures(pending).groupBy(*FACT.columns)
    with working_folder(spark) as folder:
        deduplicated = materialize(grouped.agg(*exprs("count(*) AS n_copies")), folder)
        verdicts = store.replace(
            LAST_VERDICTS, _with_verdicts(deduplicated, store[FACT], dimensions)
        )
    run_in_parallel(
        spark,
        lambda: store.append(FACT, verdicts.filter("verdict = 'loaded'")),
        lambda: store.append(QUARANTINED_FACTS, verdicts.filter("verdict <> 'loaded'")),
    )
    store.marks[load_marker] = store.version + 1
    return store.publish()


def _with_verdicts(
    pending: DataFrame, stored: DataFrame, dimensions: TableSource
) -> DataFrame:
    """Add a `verdict` to deduplicated pending rows. Only stored ids within their range are read."""
    min_id, max_id = pending.selectExpr("min(id)", "max(id)").first()
    range_filter = "false" if min_id is None else f"id BETWEEN {min_id} AND {max_id}"
    all_ids = pending.selectExpr("id", "false AS is_taken").union(
        stored.selectExpr("id", "true")
    )
    duplicate_ids = (
        all_ids.filter(range_filter)
        .groupBy("id")
        .agg(*exprs("count(*) AS n_claims", "max(is_taken) AS is_taken"))
        .filter("n_claims > 1")
    )
    flagged = lookup(
        with_orphan_flag(pending, dimensions),
        duplicate_ids,
        ["id"],
        salt_by=FACT.columns,
    )
    return flagged.selectExpr(
        *pending.columns,
        """CASE WHEN id IS NULL THEN 'null_id'
                WHEN is_taken THEN 'id_taken'
                WHEN n_claims > 1 THEN 'id_conflict'
                WHEN is_orphan THEN 'orphan'
                ELSE 'loaded'
           END AS verdict""",
    )
