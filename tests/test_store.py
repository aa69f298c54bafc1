from datetime import date
from pathlib import Path

import pytest

from tests.support import make_df, to_sorted_tuples
from tickerstar.model import Table
from tickerstar.sources.scratch import materialize, scratch_path, working_folder
from tickerstar.sources.store import (
    ConcurrentLoadError,
    MissingVersionError,
    TableStore,
)

EVENTS = Table("events", "id bigint, day date", period="day")
NOTES = Table("notes", "text string")
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def store(spark, path):
    store = TableStore(spark, path)
    store.append(
        EVENTS, make_df(spark, EVENTS.ddl, [(1, MONDAY), (2, TUESDAY), (3, None)])
    )
    store.append(EVENTS, make_df(spark, "day date, id bigint", [(TUESDAY, 7)]))
    return store.publish()


def ids(df):
    return [row[0] for row in to_sorted_tuples(df)]


def test_publish_is_atomic_across_tables(spark, store):
    store.discard(EVENTS)
    store.append(NOTES, make_df(spark, NOTES.ddl, [("a",)]))
    store.marks["load"] = 5
    before = TableStore(spark, store.path)
    store.publish()
    after = TableStore(spark, store.path)
    assert (ids(before[EVENTS]), ids(before[NOTES]), before.marks) == (
        [1, 2, 3, 7],
        [],
        {},
    )
    assert (ids(after[EVENTS]), ids(after[NOTES]), after.marks) == (
        [],
        ["a"],
        {"load": 5},
    )


def test_read_by_period_or_key_range_prunes_files(store):
    assert ids(store.read(EVENTS, [MONDAY, None])) == [1, 3]
    assert ids(store.read_from(EVENTS, 4)) == [7]
    assert set(store.read(EVENTS, [MONDAY]).inputFiles()).isdisjoint(
        store.read_from(EVENTS, 4).inputFiles()
    )
    assert not store.read(EVENTS, [date(2030, 1, 1)]).inputFiles()


def test_replace_preserves_other_periods_and_does_not_reuse_keys(spark, store):
    store.replace(EVENTS, make_df(spark, EVENTS.ddl, [(4, TUESDAY)]), [TUESDAY])
    reopened = TableStore(spark, store.publish().path)
    assert ids(reopened[EVENTS]) == [1, 3, 4]
    assert ids(reopened.read(EVENTS, [TUESDAY])) == [4]
    assert reopened.next_key(EVENTS) == 8
    assert reopened.truncate(EVENTS).next_key(EVENTS) == 0


def test_consolidate_compacts_files_and_preserves_rows_and_keys(store):
    store.discard(EVENTS, [MONDAY])
    store.consolidate().publish()
    assert (ids(store[EVENTS]), store.next_key(EVENTS)) == ([2, 3, 7], 8)
    assert len(store[EVENTS].inputFiles()) == 1


def test_consolidate_recent_only_skips_larger_old_part(spark, store):
    store.append(EVENTS, make_df(spark, EVENTS.ddl, [(8, MONDAY)]))
    files_before = set(store[EVENTS].inputFiles())
    files_after = set(store.consolidate(recent_only=True)[EVENTS].inputFiles())
    assert (ids(store[EVENTS]), len(files_after), len(files_before & files_after)) == (
        [1, 2, 3, 7, 8],
        2,
        1,
    )


def test_truncated_table_keeps_definition_and_rejects_schema_mismatch(spark, store):
    assert TableStore(spark, store.truncate(EVENTS).publish().path).definitions() == [
        EVENTS
    ]
    with pytest.raises(TypeError):
        store.create(Table(EVENTS.name, "id string"))


def test_empty_load_does_not_create_version(spark, store):
    store.append(EVENTS, store[EVENTS].filter("id < 0"))
    assert store.publish().version == 1


def test_second_concurrent_load_is_rejected(spark, store):
    concurrent_writer = TableStore(spark, store.path)
    store.create(NOTES).publish()
    with pytest.raises(ConcurrentLoadError):
        concurrent_writer.truncate(EVENTS).publish()
    assert ids(TableStore(spark, store.path)[EVENTS]) == [1, 2, 3, 7]


def test_earlier_version_can_be_read_and_restored(spark, store):
    store.truncate(EVENTS).publish()
    assert ids(TableStore(spark, store.path, version=1)[EVENTS]) == [1, 2, 3, 7]
    restored = TableStore(spark, store.restore(1).path)
    assert ids(restored[EVENTS]) == [1, 2, 3, 7]
    assert (restored.version, restored.next_key(EVENTS)) == (3, 8)
    with pytest.raises(MissingVersionError):
        store.restore(9)


def test_expire_deletes_only_files_unreferenced_by_retained_versions(spark, store):
    TableStore(spark, store.path).append(
        EVENTS, make_df(spark, EVENTS.ddl, [(99, MONDAY)])
    )
    for key in (8, 9):
        store.replace(EVENTS, make_df(spark, EVENTS.ddl, [(key, TUESDAY)]), [TUESDAY])
        store.publish()
    for versions_to_keep, n_parts in ((2, 3), (5, 3), (1, 2), (1, 2)):
        assert store.expire(versions_to_keep) == []
        assert len(list(Path(store.path, EVENTS.name).iterdir())) == n_parts
        assert ids(TableStore(spark, store.path, 5 - n_parts)[EVENTS]) == [
            1,
            3,
            11 - n_parts,
        ]
        with pytest.raises(MissingVersionError):
            TableStore(spark, store.path, 4 - n_parts)
    assert [file.stem for file in Path(store.path).rglob("[0-9]*.json")] == [
        "000000000003"
    ]


def test_expire_invalidates_versions_from_other_runs_without_deleting_files(
    spark, store, monkeypatch
):
    store.truncate(EVENTS).publish()
    monkeypatch.setattr("tickerstar.sources.store._written_here", set())
    unreferenced_paths = store.expire()
    assert len(unreferenced_paths) == 3 and all(
        Path(path).exists() for path in unreferenced_paths
    )
    with pytest.raises(MissingVersionError):
        TableStore(spark, store.path, version=1)


def test_views_reflect_published_data_and_are_recreated_from_store_path(spark, store):
    reader = spark.newSession()
    store.offer_views("offered", [EVENTS, NOTES])
    writer = TableStore(spark, store.path)
    writer.replace(EVENTS, make_df(spark, EVENTS.ddl, [(4, TUESDAY)]), [TUESDAY])
    assert ids(reader.sql("SELECT * FROM offered.events")) == [1, 2, 3, 7]
    writer.publish()
    assert ids(reader.sql("SELECT * FROM offered.events")) == [1, 3, 4]

    spark.sql("DROP DATABASE offered CASCADE")
    TableStore(reader, store.path).publish()
    assert dict(reader.table("offered.events").dtypes) == EVENTS.types
    assert reader.table("offered.notes").isEmpty()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert scratch_path(spark, "a").startswith(checkpoint_dir or "file://")
    assert scratch_path(spark, "a") != scratch_path(spark, "a")


def test_working_folder_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), working_folder(spark) as folder:
        materialize(spark.range(3), folder).count() / 0
    assert not Path(folder.removeprefix("file://")).exists()


def test_read_of_non_contiguous_period_skips_intervening_files(spark, path):
    day_expr = f"IF(id = 1, DATE '{TUESDAY}', DATE '{MONDAY}') AS day"
    store = TableStore(spark, path)
    store.append(
        EVENTS, spark.range(0, 3, 1, 3).selectExpr("id", day_expr), is_clustered=True
    )
    monday_events = TableStore(spark, store.publish().path).read(EVENTS, [MONDAY])
    assert ids(monday_events) == [0, 2] and len(monday_events.inputFiles()) == 2
