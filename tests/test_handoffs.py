"""Test the four ETL tasks, each of which receives only its handoff paths."""

import pytest

from tests import golden
from tests.golden import EXPECTED, STAGED
from tests.support import assert_same_rows, to_sorted_tuples
from tickerstar.etl import handoffs
from tickerstar.etl.constraints import ConstraintError
from tickerstar.etl.refresh import refresh
from tickerstar.model import DIMENSIONS, FACT, STAGING, STAR_TABLES, WIDE_FACTS

FIRST_ROWS = {table: rows[:1] for table, rows in EXPECTED.items()}


def test_tasks_distinguish_empty_from_null_names_and_are_idempotent(
    spark, path, tmp_path
):
    names = ["", None, "\\N", '""']
    rows = [(i, STAGED[0][1], name, *STAGED[0][3:]) for i, name in enumerate(names)]
    staged_df = golden.staged(spark, rows)
    expected = refresh(staged_df, str(tmp_path / "direct")).star
    star = refresh(golden.staged(spark, rows[:1]), path).star
    for _ in range(2):
        star = handoffs.run_tasks(staged_df, star, path)
        for table in STAR_TABLES:
            assert_same_rows(star[table], expected[table])


def test_dimension_merge_is_idempotent(spark, path):
    load = handoffs.run_dimension_task(
        golden.star(spark) | {STAGING: golden.staged(spark)}, path
    )
    assert all(load.added(dimension).isEmpty() for dimension in DIMENSIONS)


def test_export_contains_one_wide_row_per_fact(spark, path):
    export = handoffs.export_sources(
        golden.staged(spark), golden.star(spark, FIRST_ROWS), path
    )
    assert [row[:4] for row in to_sorted_tuples(export[WIDE_FACTS])] == [
        (0, *golden.ALPHA[:3])
    ]
