"""Fully rebuild a star schema, deduplicating each table and assigning contiguous keys from 0."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerstar.etl.cleansing import with_finite_measures
from tickerstar.etl.constraints import enforce_constraints
from tickerstar.etl.loading import append_numbered
from tickerstar.functions.sql import exprs
from tickerstar.model import (
    DIMENSIONS,
    FACT,
    FACT_KEYS,
    STAR_TABLES,
    Dimension,
    Table,
    TableSource,
)
from tickerstar.operators.numbering import number_rows
from tickerstar.operators.periods import group_by_period
from tickerstar.operators.skew import lookup
from tickerstar.session import parallel_map
from tickerstar.sources.scratch import materialize, working_folder
from tickerstar.sources.store import TableStore

# The fact table plus lineage: the lowest original id and the number of facts merged into each row.
FACT_WITH_LINEAGE = Table(
    FACT.name, f"{FACT.ddl}, old_id bigint, n_merged bigint", period=FACT.period
)


def renumber_keys(star: TableSource, path: str) -> TableStore:
    """Publish a renumbered copy of the star schema at `path`, which may be its source path.

    Row order is preserved. Orphaned foreign keys become null.
    """
    facts = with_finite_measures(star[FACT])
    spark = facts.sparkSession
    store = TableStore(spark, path).truncate(*STAR_TABLES)
    with working_folder(spark) as folder:
        key_maps = parallel_map(
            spark,
            DIMENSIONS,
            lambda d: materialize(_renumber_members(d, star[d], store), folder),
        )
        for dimension, key_map in key_maps.items():
            facts = lookup(facts, key_map, [dimension.fact_key])
        columns = [
            f"new_{name} AS {name}" if name in FACT_KEYS else name
            for name in FACT.columns
        ]
        facts = facts.selectExpr(*columns)
        group_columns = [name for name in FACT.columns[1:] if name != FACT.period]
        agg_exprs = ["min(id) AS old_id", "count(*) AS n_merged"]
        deduplicated = materialize(
            group_by_period(facts, FACT.period, group_columns, agg_exprs), folder
        )
        append_numbered(store, FACT_WITH_LINEAGE, deduplicated, "old_id", folder)
    renumbered = parallel_map(spark, STAR_TABLES, store.read)
    enforce_constraints(renumbered, renumbered)
    return store.publish()


def _renumber_members(
    dimension: Dimension, members: DataFrame, store: TableStore
) -> DataFrame:
    """Write the dimension's deduplicated members and return the old-to-new key mapping."""
    key = dimension.key
    natural_key = dimension.identity
    attribute_columns = [
        column for column in dimension.columns[1:] if column not in natural_key
    ]
    deduplicated = members.groupBy(*natural_key).agg(
        *exprs(
            *(f"min_by({column}, {key}) AS {column}" for column in attribute_columns)
        ),
        *exprs(f"min({key}) AS {key}"),
    )
    written = store.append(dimension, number_rows(deduplicated, [key], key))
    new_keys = written.selectExpr(f"{key} AS new_{dimension.fact_key}", *natural_key)
    return lookup(
        members, new_keys, natural_key, null_safe=True, salt_by=[key]
    ).selectExpr(f"{key} AS {dimension.fact_key}", f"new_{dimension.fact_key}")
