"""Test warehouse load guarantees: deterministic keys, idempotent reruns and atomic publishing."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from tests import golden
from tests.golden import EXPECTED, STAGED
from tests.support import assert_same_rows, make_df, to_sorted_tuples
from tickerstar.etl import derived, job, staging
from tickerstar.etl import refresh as refreshing
from tickerstar.etl.constraints import AuditResult, ConstraintError, enforce_constraints
from tickerstar.etl.loading import (
    QUARANTINED_FACTS,
    load_facts,
    replace_star,
    truncate_star,
)
from tickerstar.etl.refresh import initialize_warehouse, backfill, refresh, reload_days
from tickerstar.etl.renumbering import renumber_keys
from tickerstar.etl.star import get_facts_on_staged_dates
from tickerstar.model import COMPANY, FACT, MARKET, SECTOR, STAGING, STAR_TABLES
from tickerstar.operators.sizing import BROADCAST_LIMIT_SETTING
from tickerstar.sources.folder import TableFolder
from tickerstar.sources.store import TableStore


def assert_star(spark, path, expected=EXPECTED):
    store = TableStore(spark, path)
    for table, rows in expected.items():
        assert_same_rows(store[table], rows)


def make_failing_listener(failing_stage, skip=0):
    """Return a listener that raises at `failing_stage`, ignoring its first `skip` occurrences."""
    remaining_skips = iter(range(skip))

    def listener(stage):
        if stage == failing_stage and next(remaining_skips, None) is None:
            raise InterruptedError

    return listener


def test_incremental_loads_build_expected_star_and_are_idempotent(spark, path):
    refresh(golden.staged(spark, STAGED[:3]), path)
    load = refresh(golden.staged(spark, STAGED[3:]), path)
    assert_same_rows(load.added(FACT), EXPECTED[FACT][2:])
    assert refresh(golden.staged(spark), path).star.version == 2
    assert_star(spark, path)


def test_single_load_of_shuffled_compacted_rows_builds_expected_star(
    spark, path, tmp_path
):
    compacted_df = staging.compact(
        golden.staged(spark, STAGED[::-1]), str(tmp_path / "compacted")
    )
    refresh(compacted_df.repartition(4), path)
    assert_star(spark, path)
    assert (tmp_path / "compacted" / "loaddate=2021-07-01").is_dir()


def test_task_retries_do_not_change_surrogate_keys(spark, path):
    @udf("boolean")
    def fail_first_attempt(_):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return True

    refresh(golden.staged(spark).filter(fail_first_attempt("id")), path)
    assert_star(spark, path)


def test_load_interrupted_after_writes_publishes_nothing(spark, path):
    with pytest.raises(InterruptedError):
        refresh(
            golden.staged(spark, STAGED[4:]),
            path,
            make_failing_listener(refreshing.CHECKS_PASSED),
        )
    assert_star(spark, path, dict.fromkeys(STAR_TABLES, []))
    refresh(golden.staged(spark), path)
    assert_star(spark, path)


def test_constraint_violation_raises_and_publishes_nothing(spark, path, monkeypatch):
    def with_unknown_sector(denormalized_df, star):
        keyed_df = original_with_keys(denormalized_df, star)
        return keyed_df.selectExpr("* EXCEPT (sector_key)", "99L AS sector_key")

    original_with_keys = refreshing.with_keys
    monkeypatch.setattr(refreshing, "with_keys", with_unknown_sector)
    with pytest.raises(ConstraintError, match="5 in fact_marketwatch"):
        refresh(golden.staged(spark), path)
    assert TableStore(spark, path).version == 0


def test_restarted_backfill_resumes_after_last_completed_month(spark, path):
    with pytest.raises(InterruptedError):
        backfill(
            golden.staged(spark),
            path,
            on_progress=make_failing_listener(refreshing.FACTS_WRITTEN, skip=1),
        )
    assert_star(spark, path, {FACT: EXPECTED[FACT][:3]})
    stages = []
    backfill(golden.staged(spark), path, on_progress=stages.append)
    assert stages.count(refreshing.FACTS_WRITTEN) == 1
    assert_star(spark, path)


def test_small_load_into_large_star_appends_only_new_rows(spark, path):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "50000")
    filler_keys = range(-20_000, 0)
    existing_rows = EXPECTED | {
        COMPANY: EXPECTED[COMPANY][:2]
        + [(key, f"FIRM {key}", None, str(key)) for key in filler_keys],
        FACT: EXPECTED[FACT][:2]
        + [(key, key, 0, 0, 0, "1b", key, 1, 1, 1, 0) for key in filler_keys],
    }
    initialize_warehouse(golden.star(session, existing_rows), path)
    load = refresh(golden.staged(session), path)
    assert_same_rows(load.added(COMPANY), EXPECTED[COMPANY][2:])
    assert_same_rows(load.added(FACT), EXPECTED[FACT][2:])


def test_new_date_reads_no_existing_fact_files(spark, path):
    store = initialize_warehouse(
        golden.star(spark, EXPECTED | {FACT: EXPECTED[FACT][:3]}), path
    )
    assert not get_facts_on_staged_dates(
        golden.staged(spark, STAGED[4:]), store
    ).inputFiles()


def test_reloading_day_does_not_rewrite_files_of_other_days(spark, path):
    before = initialize_warehouse(golden.star(spark), path)
    after = reload_days(golden.staged(spark, STAGED[5:]), path).star
    assert_same_rows(after[FACT], [*EXPECTED[FACT][:3], (5, *EXPECTED[FACT][4][1:])])
    assert set(before[FACT].inputFiles()) < set(after[FACT].inputFiles())


def test_backfill_adds_late_arriving_rows_to_loaded_month(spark, path):
    backfill(golden.staged(spark, STAGED[:3] + STAGED[4:]), path)
    stages = []
    store = backfill(golden.staged(spark), path, on_progress=stages.append)
    assert stages.count(refreshing.FACTS_WRITTEN) == 1
    assert_same_rows(store[FACT].drop("id"), [fact[1:] for fact in EXPECTED[FACT]])


def test_rebuild_after_truncate_includes_archived_rows(spark, path, tmp_path):
    staging_store = TableStore(spark, str(tmp_path / "staging"))
    staging_store.copy_from({STAGING: golden.staged(spark)}, [STAGING]).publish()
    staging_store = staging.archive_loaded_rows(
        staging_store[STAGING],
        job.load_incremental(spark, staging_store.path, path),
        staging_store.path,
    )
    truncate_star(spark, path)
    job.load_incremental(spark, staging_store.path, path)
    assert staging_store[STAGING].isEmpty()
    assert_star(spark, path)


def test_creates_empty_tables_with_expected_schemas(spark, path, tmp_path):
    job.create_tables(spark, str(tmp_path / "staging"), path)
    for folder, tables in ((str(tmp_path / "staging"), [STAGING]), (path, STAR_TABLES)):
        store = TableStore(spark, folder)
        assert {t.name: t.types for t in store.definitions()} == {
            t.name: t.types for t in tables
        }
        assert all(
            store[t].isEmpty() and dict(store[t].dtypes) == t.types for t in tables
        )


def test_single_date_read_prunes_files_after_bulk_load(spark, medium_dir, path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    data = TableFolder(session, medium_dir)
    refresh(data[STAGING], path, start_from=data).star.copy_from(
        data, [STAGING]
    ).publish()
    store = TableStore(session, path)
    for table in (FACT, STAGING):
        select_exprs = [f"CAST({table.period} AS string)", "input_file_name()"]
        period_files = to_sorted_tuples(
            store[table].selectExpr(*select_exprs).distinct()
        )
        for period in [None, *sorted(store.periods(table) - {None})[::40]]:
            period_df = store.read(table, [period])
            assert set(period_df.inputFiles()) == {
                file for file_period, file in period_files if file_period == period
            }
            assert len(period_df.inputFiles()) <= len(store[table].inputFiles()) / 3
    latest_day_df, _ = staging.read_latest_day(store)
    assert len(latest_day_df.inputFiles()) == 1
    assert_same_rows(latest_day_df, staging.filter_latest_day(data[STAGING]))


def test_latest_day_starts_at_midnight_and_excludes_null_timestamps(spark):
    undated_rows = [(9, *STAGED[0][1:-1], None)]
    assert_same_rows(
        staging.filter_latest_day(golden.staged(spark, STAGED + undated_rows)),
        STAGED[4:],
    )
    assert staging.filter_latest_day(golden.staged(spark, undated_rows)).isEmpty()


def test_failed_replace_keeps_previous_star_and_reports_violations(spark, path):
    replace_star(golden.star(spark), path)
    invalid_tables = EXPECTED | {
        SECTOR: [(0, "Technology"), (0, None), (None, "Energy")]
    }
    with pytest.raises(ConstraintError) as exc_info:
        replace_star(golden.star(spark, invalid_tables), path)
    audits = exc_info.value.audits
    assert (audits[SECTOR], audits[FACT], audits[MARKET]) == (
        AuditResult(3, 3),
        AuditResult(5, 2),
        AuditResult(3, 0),
    )
    assert_star(spark, path)


@pytest.mark.parametrize(
    ("keys", "used", "n_bad"),
    [
        ([-65, -1, 0, 63, 64], [-65, 63, None], (0, 0)),
        ([-1, 0, 63], [64, -65, 127, 0], (0, 3)),
        ([63, 63, 127], [63], (2, 0)),
    ],
    ids=["sound", "missing", "repeated"],
)
def test_keys_differing_by_multiple_of_64_do_not_collide(spark, keys, used, n_bad):
    facts = [{"id": i, "market_key": key} for i, key in enumerate(used)]
    star = golden.star(spark, EXPECTED | {MARKET: zip(keys), FACT: facts})
    try:
        audits = enforce_constraints(
            {table: star[table] for table in (MARKET, FACT)}, star
        )
    except ConstraintError as error:
        assert any(n_bad)
        audits = error.audits
    assert (audits[MARKET].bad_rows, audits[FACT].bad_rows) == n_bad


def test_rejects_new_key_below_next_available_key(spark):
    star = golden.star(spark)
    with pytest.raises(ConstraintError, match="1 in dim_market"):
        enforce_constraints({MARKET: star[MARKET]}, star, {MARKET: 1})


def test_truncate_preserves_schemas_and_is_idempotent(spark, path):
    populated_store = initialize_warehouse(golden.star(spark), path)
    truncate_star(spark, path)
    truncate_star(spark, path)
    truncated_store = TableStore(spark, path)
    assert all(
        truncated_store[t].isEmpty()
        and truncated_store[t].dtypes == populated_store[t].dtypes
        for t in STAR_TABLES
    )


def test_renumbering_dense_keys_in_place_is_noop(spark, path):
    renumber_keys(initialize_warehouse(golden.star(spark), path), path)
    assert_star(spark, path)


def test_fact_load_appends_and_quarantines_idempotently(spark, path):
    star = initialize_warehouse(golden.star(spark), path)
    valid_row = (9, *EXPECTED[FACT][0][1:])
    conflicting_row = EXPECTED[FACT][1]
    for _ in range(2):
        store = load_facts(
            make_df(spark, FACT.ddl, [valid_row, valid_row, conflicting_row]),
            star,
            path,
            "monday",
        )
    assert_same_rows(store[FACT], [*EXPECTED[FACT], valid_row])
    assert_same_rows(store[QUARANTINED_FACTS], [(*conflicting_row, 1, "id_taken")])


def test_archiving_is_idempotent(spark, path):
    star = golden.star(spark, EXPECTED | {FACT: EXPECTED[FACT][3:]})
    store = (
        TableStore(spark, path)
        .copy_from({STAGING: golden.staged(spark)}, [STAGING])
        .publish()
    )
    for staged_df in (store[STAGING], golden.staged(spark)):
        store = staging.archive_loaded_rows(staged_df, star, path)
        assert_same_rows(store[STAGING], STAGED[:4])
        assert to_sorted_tuples(store[staging.ARCHIVE].select("id", "fact_id")) == [
            (5, 3),
            (6, 4),
        ]
    assert store.next_key(STAGING) == 7


def test_quote_upsert_ignores_late_and_replayed_rows(spark, path):
    def read_quotes(store):
        return to_sorted_tuples(store[derived.CURRENT_QUOTES].drop("outcome"))

    initial_quotes = read_quotes(derived.initialize_quotes(golden.star(spark), path))
    assert (
        read_quotes(derived.upsert_quotes(golden.staged(spark, STAGED[:4]), path))
        == initial_quotes
    )
    assert (
        read_quotes(derived.upsert_quotes(golden.staged(spark), path)) == initial_quotes
    )


def test_monthly_summary_counts_each_fact_once(spark, path, tmp_path):
    summary_path = str(tmp_path / "summary")
    star = initialize_warehouse(
        golden.star(spark, EXPECTED | {FACT: EXPECTED[FACT][:2]}), path
    )
    derived.update_monthly_summary(star, summary_path)
    star.append(FACT, make_df(spark, FACT.ddl, EXPECTED[FACT][2:]))
    for _ in range(2):
        store = derived.update_monthly_summary(star.publish(), summary_path)
    totals_df = derived.read_monthly_summary(store).selectExpr(
        "sum(n_facts)", "sum(n_added)", "count(*)"
    )
    assert (store.version, to_sorted_tuples(totals_df)) == (2, [(5, 3, 4)])
