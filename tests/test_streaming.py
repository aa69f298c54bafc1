"""Streaming tests for late-arriving rows, restarts and replayed micro-batches."""

from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.golden import EXPECTED, STAGED
from tests.support import make_arrow_table, assert_same_rows, to_sorted_tuples
from tickerstar.model import PAGES, STAGING
from tickerstar.sources.store import TableStore
from tickerstar.streaming import loads, monitors
from tickerstar.streaming.landing import read_landing


def timestamp_at_minute(minute):
    return datetime(2024, 1, 1, 23) + timedelta(minutes=minute)


def make_quote(row_id, minute, price):
    return {
        "id": row_id,
        "stockcode": "A",
        "loaddatetime": timestamp_at_minute(minute),
        "lastprice": price,
    }


@pytest.fixture
def deliver(spark, path, tmp_path, monkeypatch):
    """Return a function that writes rows to the landing directory and runs a streaming job on them.

    With `crash`, the job first fails after publishing the batch but before committing its
    checkpoint, so Spark replays the same batch on restart.
    """
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def publish_and_crash(store):
        monkeypatch.undo()
        store.publish()
        raise InterruptedError

    def run(job, table, rows, crash=False):
        def process_available():
            writer = job(read_landing(spark, table, str(landing_dir)), path)
            writer.trigger(availableNow=True).start().awaitTermination()

        pq.write_table(
            make_arrow_table(table.ddl, rows), Path(landing_dir, f"{uuid4()}.parquet")
        )
        if crash:
            monkeypatch.setattr(TableStore, "publish", publish_and_crash)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                process_available()
        process_available()
        return TableStore(spark, path)

    return run


def test_star_refresh_is_idempotent_on_batch_replay(deliver):
    deliver(loads.refresh_star, STAGING, STAGED[:3], crash=True)
    store = deliver(loads.refresh_star, STAGING, STAGED[3:])
    for table, rows in EXPECTED.items():
        assert_same_rows(store[table], rows)


def test_late_row_is_counted_once_and_does_not_become_current(deliver):
    deliver(
        monitors.current_listings,
        STAGING,
        [make_quote(1, 0, "1"), make_quote(2, 5, None)],
        crash=True,
    )
    store = deliver(monitors.current_listings, STAGING, [make_quote(3, -50_000, "3")])
    current = store[monitors.CURRENT_LISTINGS].select(
        "id", "lastprice", "n_rows", "first_seen"
    )
    assert to_sorted_tuples(current) == [(2, None, 3, timestamp_at_minute(-50_000))]


def test_duplicates_are_dropped_regardless_of_lateness(deliver):
    first_batch = [make_quote(1, 0, "1.5"), make_quote(2, 90_000, "1.5"), {"id": 3}]
    late_batch = [make_quote(4, 9, "1.5"), make_quote(5, 9, "1.50"), {"id": 6}]
    deliver(loads.distinct_records, STAGING, first_batch)
    store = deliver(loads.distinct_records, STAGING, late_batch)
    prices = store[loads.DISTINCT_RECORDS].select("lastprice")
    assert_same_rows(prices, [("1.5",), ("1.5",), ("1.50",), (None,)])


def test_late_row_updates_only_its_hourly_bar(deliver):
    on_time_rows = [
        make_quote(5, 10, "2"),
        make_quote(6, 59, "3"),
        make_quote(7, 60, "4"),
    ]
    deliver(monitors.hourly_bars, STAGING, on_time_rows)
    store = deliver(monitors.hourly_bars, STAGING, [make_quote(1, 10, "9")], crash=True)
    bars = [row[1:7] for row in to_sorted_tuples(store[monitors.HOURLY_BARS])]
    assert bars == [
        (timestamp_at_minute(0), 9.0, 9.0, 2.0, 3.0, 3),
        (timestamp_at_minute(60), 4.0, 4.0, 4.0, 4.0, 1),
    ]


def test_alerts_persist_last_price_ignore_stale_rows_and_require_id_order(deliver):
    deliver(
        monitors.price_alerts, STAGING, [make_quote(2, 10, "2"), make_quote(3, 5, "50")]
    )
    rows = [make_quote(4, 10, "4"), make_quote(5, 11, "2.1"), make_quote(6, 12, "1.05")]
    store = deliver(monitors.price_alerts, STAGING, rows, crash=True)
    assert to_sorted_tuples(
        store[monitors.PRICE_ALERTS].select("id", "previous_id")
    ) == [(4, 2), (6, 5)]
    with pytest.raises(StreamingQueryException, match="id order"):
        deliver(monitors.price_alerts, STAGING, [make_quote(1, 20, "9")])


def test_late_fetch_merges_sessions_across_midnight(deliver):
    def make_fetch(minute, html="<p>"):
        return (minute, "u", html, timestamp_at_minute(minute))

    store = deliver(
        monitors.fetch_sessions, PAGES, map(make_fetch, [-5000, 40, 100, 131])
    )
    assert store[monitors.FETCH_SESSIONS].count() == 4
    store = deliver(
        monitors.fetch_sessions, PAGES, [make_fetch(70, html="")], crash=True
    )
    assert_same_rows(
        store[monitors.FETCH_SESSIONS].drop("url", "last_date"),
        [
            (timestamp_at_minute(-5000), timestamp_at_minute(-5000), 1, 0),
            (timestamp_at_minute(40), timestamp_at_minute(100), 3, 1),
            (timestamp_at_minute(131), timestamp_at_minute(131), 1, 0),
        ],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (monitors.current_listings, monitors.CURRENT_LISTINGS),
        (monitors.price_alerts, monitors.LAST_PRICES),
    ],
)
def test_batch_rewrites_only_affected_buckets(deliver, job, table):
    quotes = [make_quote(n, 0, "1") | {"stockcode": str(n)} for n in range(640)]
    files_before = set(deliver(job, STAGING, quotes)[table].inputFiles())
    updated = deliver(job, STAGING, [make_quote(700, 1, "9") | {"stockcode": "5"}])[
        table
    ]
    assert (
        sum(
            pq.read_table(file).num_rows
            for file in set(updated.inputFiles()) - files_before
        )
        < 30
    )
    assert_same_rows(updated.select("id"), zip({*range(640), 700} - {5}))


def test_stream_expires_superseded_versions(deliver, path, monkeypatch):
    monkeypatch.setattr("tickerstar.streaming.landing.KEPT_VERSIONS", 1)
    for row_id in range(3):
        deliver(monitors.hourly_bars, STAGING, [make_quote(row_id, 0, "1")])
    assert len(list(Path(path, monitors.HOURLY_BARS.name).iterdir())) == 1
