"""Shuffle and scan volume tests, using enough synthetic listings to bypass small-input fast paths."""

from datetime import date, datetime

import pytest

from tests import golden
from tests.support import (
    assert_same_rows,
    make_df,
    count_shuffled_rows,
    to_sorted_tuples,
    write_input_tables,
)
from tickerstar.etl import handoffs
from tickerstar.etl.refresh import refresh
from tickerstar.etl.renumbering import renumber_keys
from tickerstar.etl.staging import ARCHIVE, archive_loaded_rows, compact
from tickerstar.model import FACT, STAGING, STAR_TABLES
from tickerstar.operators import periods
from tickerstar.operators.numbering import number_without_shuffle
from tickerstar.operators.sizing import BROADCAST_LIMIT_SETTING
from tickerstar.sources.folder import TableFolder
from tickerstar.sources.store import TableStore
from tickerstar.streaming import loads

N_ROWS = 30_000
ONCE, HARDLY = 1.2 * N_ROWS, 0.2 * N_ROWS


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    rows = [
        (
            3 * n,
            *golden.ALPHA[:-1],
            f"{n}m",
            str(n / 7),
            "1",
            "2",
            "3",
            datetime(2024, 1, day),
        )
        for n, day in enumerate([1, 2, 3] * (N_ROWS // 3))
    ]
    return TableFolder(
        spark, write_input_tables(tmp_path_factory.mktemp("many"), {STAGING: rows})
    )[STAGING]


@pytest.fixture(scope="module")
def star(staged, tmp_path_factory):
    return refresh(staged, str(tmp_path_factory.mktemp("star"))).star


def test_numbering_without_shuffle_requires_unique_non_null_keys(spark):
    keys = sorted(
        {n * n % 100_003 - 50_000 for n in range(9_000)} | {-(2**63), 2**63 - 1}
    )
    numbered = number_without_shuffle(
        make_df(spark, "id bigint", zip(keys[::-1])), "id", "place", 5
    )
    assert_same_rows(numbered, list(enumerate(keys, 5)))
    for invalid_key in (None, keys[9]):
        assert (
            number_without_shuffle(
                make_df(spark, "id bigint", zip([*keys, invalid_key])), "id", "n"
            )
            is None
        )


def test_partition_sizes_are_bounded_and_hot_keys_are_preaggregated(spark, monkeypatch):
    monkeypatch.setattr(periods, "ROWS_PER_TASK", 500)
    rows = [(n, date(2024, 1, 1) if n % 10 else None) for n in range(5_000)]
    repartitioned = periods.repartition_by_period(
        make_df(spark, "n bigint, day date", rows), "day", "xxhash64(n)"
    )
    partition_sizes = (
        repartitioned.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(size for _, size in to_sorted_tuples(partition_sizes)) < 600

    skewed = make_df(spark, "n bigint, day date", rows + rows[:1] * 2_000)
    assert periods.repartition_by_period(skewed, "day", "xxhash64(n)") is None
    groups = periods.group_by_period(skewed, "day", ["n"], ["count(*)"])
    assert_same_rows(groups, [(n, day, 1 if n else 2_001) for n, day in rows])


def test_compaction_shuffles_rows_once(spark, staged, path):
    assert N_ROWS <= count_shuffled_rows(spark, lambda: compact(staged, path)) < ONCE


def test_archiving_shuffles_each_side_once_without_broadcast(
    large_spark, staged, star, path
):
    staged_rows = large_spark.read.parquet(*staged.inputFiles())
    star_store = TableStore(large_spark, star.path)
    partial_star = {table: star_store[table] for table in STAR_TABLES} | {
        FACT: star_store[FACT].filter("id < 100")
    }
    assert (
        count_shuffled_rows(
            large_spark, lambda: archive_loaded_rows(staged_rows, partial_star, path)
        )
        < ONCE
    )
    archived = TableStore(large_spark, path)[ARCHIVE].select("id", "fact_id")
    assert_same_rows(archived, [(3 * n, n) for n in range(100)])


def test_archiving_handles_hot_keys(spark, path, monkeypatch):
    monkeypatch.setattr(periods, "ROWS_PER_TASK", 1)
    partial_star = golden.star(
        spark, golden.EXPECTED | {FACT: golden.EXPECTED[FACT][:2]}
    )
    store = archive_loaded_rows(golden.staged(spark), partial_star, path)
    assert to_sorted_tuples(store[ARCHIVE].select("id", "fact_id")) == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]
    assert_same_rows(store[STAGING], golden.STAGED[3:])


def test_refresh_shuffles_rows_once(spark, staged, path):
    assert count_shuffled_rows(spark, lambda: refresh(staged, path)) < ONCE
    assert (
        TableStore(spark, path)[FACT].filter("marketcap = concat(id, 'm')").count()
        == N_ROWS
    )


def test_company_keys_stay_distinct_on_hash_collision(large_spark, path, monkeypatch):
    monkeypatch.setattr("tickerstar.etl.star._COMPANY_HASH", "0L AS _company")
    assert_same_rows(
        refresh(golden.staged(large_spark), path).star[FACT], golden.EXPECTED[FACT]
    )


def test_renumbering_shuffles_facts_once(spark, star, path):
    assert count_shuffled_rows(spark, lambda: renumber_keys(star, path)) < ONCE
    assert_same_rows(TableStore(spark, path)[FACT], star[FACT])


def test_run_tasks_shuffles_rows_at_most_twice(spark, staged, star, path):
    empty_star = golden.star(spark, dict.fromkeys(STAR_TABLES, []))
    assert (
        count_shuffled_rows(spark, lambda: handoffs.run_tasks(staged, empty_star, path))
        < ONCE + N_ROWS
    )
    assert_same_rows(TableStore(spark, path)[FACT], star[FACT])


def test_batch_deduplication_shuffles_rows_once(spark, staged, path, monkeypatch):
    store = TableStore(spark, path)
    monkeypatch.setattr(
        loads, "each_batch", lambda rows, path, name, apply: apply(rows, store)
    )
    assert (
        count_shuffled_rows(spark, lambda: loads.distinct_records(staged, path)) < ONCE
    )
    assert store[loads.DISTINCT_RECORDS].count() == N_ROWS


def test_batch_merge_scans_input_twice(spark, staged, star, path):
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    result = refresh(staged.mapInArrow(count_rows, STAGING.ddl), path, start_from=star)
    assert n_rows_read.value == 2 * N_ROWS
    assert_same_rows(result.star[FACT], star[FACT])


def test_late_row_does_not_shuffle_facts_of_other_companies(spark, tmp_path, path):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "50000")

    def make_listing(n, loaded_at):
        company = ("MADE UP BERHAD", "MADE", str(n % 100))
        return (
            *company,
            "MAIN",
            "Yes",
            "Energy",
            f"{n}m",
            str(n / 7),
            "1",
            "2",
            "3",
            loaded_at,
        )

    def load_batch(first_id, records):
        rows = [(n, *record) for n, record in enumerate(records, first_id)]
        folder = write_input_tables(tmp_path / str(first_id), {STAGING: rows})
        refresh(TableFolder(session, folder)[STAGING], path)

    old_rows = [make_listing(n, datetime(2024, 1, 1)) for n in range(N_ROWS)] + [
        make_listing(5, None)
    ]
    new_rows = [make_listing(n, datetime(2024, 1, 2)) for n in range(N_ROWS)]
    late_rows = [old_rows[7], old_rows[-1], make_listing(N_ROWS, datetime(2024, 1, 1))]
    load_batch(0, old_rows)
    assert (
        count_shuffled_rows(
            session, lambda: load_batch(len(old_rows), new_rows + late_rows)
        )
        < ONCE
    )
    assert TableStore(session, path)[FACT].count() == len(old_rows) + len(new_rows) + 1
