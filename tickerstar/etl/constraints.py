"""Checks for primary key, not-null and foreign key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickerstar.functions.sql import exprs, comma_join
from tickerstar.model import (
    DIMENSIONS,
    FACT,
    FACT_KEYS,
    STAR_TABLES,
    Table,
    TableSource,
)
from tickerstar.operators.sets import union_all
from tickerstar.operators.sizing import coalesce_if_tiny
from tickerstar.operators.skew import lookup
from tickerstar.sources.scratch import materialize

# 2 ** _RUN_BITS consecutive keys share a row of counters. More would waste memory on sparse keys.
_RUN_BITS = 4


class AuditResult(NamedTuple):
    """The number of incoming rows for a table, and how many of them violate a constraint."""

    offered_rows: int = 0
    bad_rows: int = 0


class ConstraintError(ValueError):
    """Raised when a load violates a constraint. `audits` holds the per-table results."""

    def __init__(self, audits: Mapping[Table, AuditResult]):
        self.audits = audits
        violations = (
            f"{a.bad_rows} in {table.name}" for table, a in audits.items() if a.bad_rows
        )
        super().__init__(f"load refused, bad rows: {comma_join(violations)}")


def find_primary_key_violations(
    source: TableSource, tables: Iterable[Table]
) -> DataFrame:
    """Return each null or duplicate primary key in the given tables, with its row count.

    Keys are packed into 64-bit bitmaps that are merged map-side. Only keys in bitmaps with fewer
    set bits than rows are then counted. A few scattered duplicates can flag most bitmaps, so this
    second pass uses one row of counters per range of consecutive keys instead of one row per key.
    """
    keys = union_all(
        source[table].selectExpr(
            f"'{table.name}' AS table_name", f"{table.key} AS key_value"
        )
        for table in tables
    ).selectExpr("*", "shiftright(key_value, 6) AS word")
    bitmap_key = ["table_name", "word"]
    n_bits = (
        "coalesce(bit_count(bit_or(shiftleft(1L, CAST(key_value & 63 AS int)))), 0)"
    )
    bitmap_checks = keys.groupBy(*bitmap_key).agg(
        *exprs(f"count(*) > {n_bits} AS is_faulty")
    )
    flagged = materialize(bitmap_checks.filter("is_faulty").select(*bitmap_key))
    candidates = lookup(
        keys,
        flagged,
        bitmap_key,
        "left_semi",
        null_safe=True,
        salt_by=["key_value"],
        adaptive=True,
    )
    offsets = range(1 << _RUN_BITS)
    key_offsets = candidates.selectExpr(
        "table_name",
        f"shiftright(key_value, {_RUN_BITS}) AS run",
        f"coalesce(key_value & {offsets[-1]}, 0) AS place",
    )
    counters = comma_join(f"count_if(place = {offset})" for offset in offsets)
    return (
        key_offsets.groupBy("table_name", "run")
        .agg(*exprs(f"array({counters}) AS counts"))
        .selectExpr("table_name", "run", "posexplode(counts) AS (place, n_rows)")
        .selectExpr(
            "table_name", f"shiftleft(run, {_RUN_BITS}) + place AS key_value", "n_rows"
        )
        .filter("n_rows > IF(key_value IS NULL, 0, 1)")
    )


def count_nulls(
    source: TableSource, required: Mapping[Table, Sequence[str]]
) -> DataFrame:
    """Count rows and nulls for each required column, scanning each table once."""

    def count_table_nulls(table: Table, columns: Sequence[str]) -> DataFrame:
        count_structs = comma_join(
            f"struct('{column}' AS column_name, count(*) AS n_rows, "
            f"count_if({column} IS NULL) AS n_nulls)"
            for column in columns
        )
        counts = source[table].selectExpr(f"array({count_structs}) AS counts")
        return counts.selectExpr(f"'{table.name}' AS table_name", "inline(counts)")

    return union_all(
        count_table_nulls(table, columns) for table, columns in required.items()
    )


def find_foreign_key_violations(star: TableSource) -> DataFrame:
    """Return each foreign key missing from its dimension, with its fact count and lowest fact id.

    The fact table is scanned once. Keys are matched by union and aggregation instead of a join, so
    hot keys are pre-aggregated before the shuffle and duplicate dimension rows cause no fan-out.
    """
    unpivot_expr = (
        f"posexplode(array({comma_join(FACT_KEYS)})) AS (position, key_value)"
    )
    foreign_keys = star[FACT].selectExpr(unpivot_expr, "id", "false AS is_member")
    dimension_keys = [
        star[dimension].selectExpr(
            f"{i} AS position", f"{dimension.key} AS key_value", "true AS is_member"
        )
        for i, dimension in enumerate(DIMENSIONS)
    ]
    key_names = comma_join(f"'{key}'" for key in FACT_KEYS)
    return (
        union_all([foreign_keys, *dimension_keys])
        .filter("key_value IS NOT NULL")
        .groupBy("position", "key_value")
        .agg(
            *exprs(
                "count(*) AS n_facts",
                "min(id) AS first_id",
                "max(is_member) AS is_member",
            )
        )
        .filter("NOT is_member")
        .selectExpr(
            f"array({key_names})[position] AS column_name",
            "key_value",
            "n_facts",
            "first_id",
        )
    )


def with_orphan_flag(facts: DataFrame, star: TableSource) -> DataFrame:
    """Add `is_orphan`, which is true if any non-null foreign key is missing from its dimension."""
    flagged = facts
    for dimension in DIMENSIONS:
        key = dimension.fact_key
        dimension_keys = star[dimension].selectExpr(
            f"{dimension.key} AS {key}", f"true AS has_{key}"
        )
        flagged = lookup(
            flagged,
            coalesce_if_tiny(dimension_keys).distinct(),
            [key],
            salt_by=("id", *FACT_KEYS),
        )
    is_orphan = " OR ".join(
        f"{key} IS NOT NULL AND has_{key} IS NULL" for key in FACT_KEYS
    )
    return flagged.selectExpr(*facts.columns, f"({is_orphan}) AS is_orphan")


def enforce_constraints(
    incoming: Mapping[Table, DataFrame],
    star: TableSource,
    first_keys: Mapping[Table, int] | None = None,
) -> dict[Table, AuditResult]:
    """Validate incoming rows for the star schema and raise `ConstraintError` on any violation.

    Foreign keys are checked against `star`. For appends, `first_keys` gives each table's next
    available key. Lower keys are treated as already in use, which avoids reading existing facts.
    """
    violation_exprs = {
        table: _row_violation_expr(table, first_keys) for table in incoming
    }
    row_counts, is_valid = _check_constraints(incoming, star, violation_exprs)
    if is_valid:
        return {table: AuditResult(row_counts.get(table, 0)) for table in incoming}
    invalid_counts = _count_invalid_rows(incoming, star, violation_exprs)
    raise ConstraintError(
        {
            t: AuditResult(row_counts.get(t, 0), invalid_counts.get(t, 0))
            for t in incoming
        }
    )


def _row_violation_expr(table: Table, first_keys: Mapping[Table, int] | None) -> str:
    """Build a SQL predicate that matches row-level constraint violations."""
    conditions = [f"{column} IS NULL" for column in (table.key, *table.required)]
    if first_keys:
        conditions.append(f"{table.key} < {first_keys[table]}")
    return f"({' OR '.join(conditions)})"


def _check_constraints(
    incoming: Mapping[Table, DataFrame],
    star: TableSource,
    violation_exprs: Mapping[Table, str],
) -> tuple[dict[Table, int], bool]:
    """Return per-table row counts and whether all constraints hold, using an exact, join-free check.

    Keys are packed into 64-bit bitmaps that are merged map-side. Fewer set bits than rows indicates
    a duplicate key. A bit set by a fact but by no dimension row indicates an orphaned foreign key.
    """

    def key_struct(table: Table, key: str, role: int, is_invalid: str = "false") -> str:
        fields = f"{STAR_TABLES.index(table)} AS table_no, {key} AS key_value, {role} AS role"
        return f"struct({fields}, {is_invalid} AS is_bad)"

    def bitmap_expr(role: int) -> str:
        bit = "shiftleft(1L, CAST(key_value & 63 AS int))"
        return f"bit_or(IF(role = {role} AND key_value IS NOT NULL, {bit}, 0L))"

    pk_role, fk_role, dimension_role = range(3)
    sources = []
    for table, df in incoming.items():
        fk_structs = [
            key_struct(d, d.fact_key, fk_role) for d in DIMENSIONS if table is FACT
        ]
        sources.append(
            (
                df,
                [
                    key_struct(table, table.key, pk_role, violation_exprs[table]),
                    *fk_structs,
                ],
            )
        )
    sources += [
        (star[d], [key_struct(d, d.key, dimension_role)])
        for d in DIMENSIONS
        if FACT in incoming
    ]
    has_duplicates = f"count_if(role = {pk_role}) > bit_count({bitmap_expr(pk_role)})"
    has_orphans = f"({bitmap_expr(fk_role)} & ~{bitmap_expr(dimension_role)}) <> 0"
    results = (
        union_all(
            df.selectExpr(f"inline(array({comma_join(structs)}))")
            for df, structs in sources
        )
        .groupBy(*exprs("table_no", "shiftright(key_value, 6)"))
        .agg(
            *exprs(
                f"count_if(role = {pk_role}) AS n_rows",
                f"max(is_bad) OR {has_duplicates} OR {has_orphans} AS is_faulty",
            )
        )
        .groupBy("table_no")
        .agg(*exprs("sum(n_rows) AS n_rows", "max(is_faulty) AS is_faulty"))
        .collect()
    )
    return {STAR_TABLES[row.table_no]: row.n_rows for row in results}, not any(
        r.is_faulty for r in results
    )


def _count_invalid_rows(
    incoming: Mapping[Table, DataFrame],
    star: TableSource,
    violation_exprs: Mapping[Table, str],
) -> dict[Table, int]:
    """Count invalid rows per table. Each row counts once, and all rows sharing a key are invalid."""

    def flag_invalid_rows(table: Table, df: DataFrame) -> DataFrame:
        is_invalid = violation_exprs[table]
        if table is FACT:
            df = with_orphan_flag(df, star)
            is_invalid = f"{is_invalid} OR is_orphan"
        return df.selectExpr(
            f"{STAR_TABLES.index(table)} AS table_no",
            f"{table.key} AS key_value",
            f"{is_invalid} AS is_bad",
        )

    counts = (
        union_all(flag_invalid_rows(table, df) for table, df in incoming.items())
        .groupBy("table_no", "key_value")
        .agg(*exprs("IF(count(*) > 1, count(*), count_if(is_bad)) AS n_bad"))
        .groupBy("table_no")
        .sum("n_bad")
    )
    return {
        STAR_TABLES[table_no]: n_invalid for table_no, n_invalid in counts.collect()
    }
