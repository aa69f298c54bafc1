"""Test page parsing and staging against a reference implementation and known expected values."""

import hashlib
import os
from collections import defaultdict
from datetime import datetime
from itertools import groupby
from types import SimpleNamespace

import pytest

from tests import brute_force
from tests.awkward import IMAGES, render_listing_page, render_listing_row
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    assert_same_table,
    connect_duckdb,
    make_df,
    read_rows,
    to_sorted_tuples,
)
from tickerstar.etl.extraction import SiteLayout, extract_listing_records
from tickerstar.etl.staging import (
    INGESTED_FILES,
    REJECTED_FILE_ROWS,
    REJECTED_ROWS,
    STAGING_WITH_LINEAGE,
    ingest_crawls,
    ingest_pages,
)
from tickerstar.model import PAGES, STAGING
from tickerstar.plans import (
    ingestion,
    quality,
    steps,
    streams,
    warehouse,
    warehouse_sql,
)
from tickerstar.sources.store import TableStore

RECORD = (
    "A & B BERHAD",
    "AB",
    "0012",
    "MAIN",
    "Yes",
    "Energy",
    "1.2b",
    "1.5",
    "12",
    "2.1",
    "8.4",
)
ROW = render_listing_row(RECORD)
NOON = datetime(2024, 6, 3, 12)


@pytest.fixture(scope="module", params=["awkward_dir", "small_dir"])
def crawl(request):
    """Return a dataset folder and the reference parser's results for its pages."""
    folder = request.getfixturevalue(request.param)
    pages = sorted(read_rows(folder, PAGES), key=lambda page: page["page_id"])
    for page in pages:
        page["rows"] = brute_force.find_listing_rows(page["html"])
        page["day"] = page["fetched_at"] and page["fetched_at"].date()
    rows = [
        (page, row_no, row) for page in pages for row_no, row in enumerate(page["rows"])
    ]
    parsed = [
        (page, row_no, brute_force.parse_record(row)) for page, row_no, row in rows
    ]
    accepted = [
        (page, row_no, record)
        for page, row_no, record in parsed
        if isinstance(record, tuple)
    ]
    first_id = max(row["id"] for row in read_rows(folder, STAGING)) + 1
    staged = [
        (n, *record, p["fetched_at"])
        for n, (p, _, record) in enumerate(accepted, first_id)
    ]
    return SimpleNamespace(
        folder=folder, pages=pages, rows=rows, accepted=accepted, staged=staged
    )


def test_extract_row_texts(spark, crawl):
    expected = [
        (page["page_id"], row_no, *brute_force.extract_raw_fields(row))
        for page, row_no, row in crawl.rows
    ]
    assert_same_rows(ingestion.extract_row_texts(spark, crawl.folder), expected)


def test_rejected_rows(spark, crawl):
    expected = [
        (
            page["page_id"],
            row_no,
            page["url"],
            brute_force.extract_raw_fields(row)[0],
            reason,
        )
        for page, row_no, row in crawl.rows
        if isinstance(reason := brute_force.parse_record(row), str)
    ]
    assert_same_rows(ingestion.reject_malformed_rows(spark, crawl.folder), expected)


def test_ingested_records(spark, crawl):
    assert_same_rows(ingestion.ingest_listing_pages(spark, crawl.folder), crawl.staged)


def test_end_to_end_job_matches_refresh_after_staging_append(spark, crawl):
    connection = connect_duckdb(crawl.folder)
    connection.register("appended", make_arrow_table(STAGING.ddl, crawl.staged))
    connection.sql(
        "CREATE OR REPLACE VIEW staged_listings AS "
        f"FROM '{crawl.folder}/staged_listings.parquet' UNION ALL FROM appended"
    )
    expected = connection.sql(warehouse_sql.REFRESH_WAREHOUSE).to_arrow_table()
    assert_same_table(
        warehouse.pages_to_warehouse(spark, crawl.folder).toArrow(), expected
    )


def test_streamed_records(spark, crawl):
    expected = [
        (page["page_id"], row_no, record_id, *record, page["fetched_at"])
        for record_id, (page, row_no, record) in enumerate(crawl.accepted, 1)
    ]
    assert_same_rows(streams.stream_ingest_pages(spark, crawl.folder), expected)


def test_page_files_round_trip_byte_for_byte(spark, crawl):
    expected = [
        (
            page["page_id"],
            len(body),
            hashlib.sha256(body).hexdigest(),
            len(page["rows"]),
        )
        for page in crawl.pages
        if (body := (page["html"] or "").encode())
    ]
    assert_same_rows(ingestion.scan_page_files(spark, crawl.folder), expected)


def test_yield_by_day(spark, crawl):
    pages_by_day = defaultdict(list)
    for page in crawl.pages:
        pages_by_day[page["day"]].append(page)
    expected = []
    for day, pages in pages_by_day.items():
        n_rows = sum(len(page["rows"]) for page in pages)
        markets = [
            record[3] for page, _, record in crawl.accepted if page["day"] == day
        ]
        n_blank = sum(not page["html"] for page in pages)
        n_without_rows = sum(not page["rows"] for page in pages) - n_blank
        counts = (n_rows, n_rows - len(markets), len(markets), markets.count(None))
        acceptance_rate = len(markets) / n_rows if n_rows else None
        expected.append(
            (day, len(pages), n_blank, n_without_rows, *counts, acceptance_rate)
        )
    assert_same_rows(quality.page_yield_by_day(spark, crawl.folder), expected)


def test_coverage_gaps(spark, crawl):
    days = sorted({page["day"] for page in crawl.pages} - {None})
    expected = []
    for url in {page["url"] for page in crawl.pages}:
        covered_days = {
            page["day"] for page in crawl.pages if page["url"] == url and page["rows"]
        }
        gaps = (
            list(run)
            for is_covered, run in groupby(days, covered_days.__contains__)
            if not is_covered
        )
        expected += [(url, gap[0], gap[-1], len(gap)) for gap in gaps]
    assert_same_rows(quality.crawl_coverage_gaps(spark, crawl.folder), expected)


def test_individual_extraction_steps(spark, crawl):
    def get_or_none(values, index):
        return values[index] if index < len(values) else None

    expected = defaultdict(list)
    for page, row_no, row in crawl.rows:
        link, span, image, headings, cells = brute_force.extract_raw_fields(row)
        short_name, code = (
            get_or_none(link.split(" ", 1) if link else [], i) for i in (0, 1)
        )
        filename = (image or "").partition(IMAGES)[2]
        for plan, values in {
            steps.first_texts: (link, span, get_or_none(headings, 0)),
            steps.positional_texts: (
                get_or_none(headings, 1),
                *(get_or_none(cells, i) for i in range(5)),
            ),
            steps.image_sources: (image,),
            steps.image_labels: (
                (
                    filename[: filename.index(".png", 1)]
                    if ".png" in filename[1:]
                    else None
                ),
            ),
            steps.split_links: (link, short_name, code),
            steps.bare_codes: (code, code and code.strip("()")),
        }.items():
            expected[plan].append((page["page_id"], row_no, *values))
    for (page, row_no, record), staged_row in zip(crawl.accepted, crawl.staged):
        expected[steps.accepted_records].append((page["page_id"], row_no, *record))
        expected[steps.load_times].append(
            (page["page_id"], row_no, record[2], page["fetched_at"])
        )
        expected[steps.serial_ids].append((staged_row[0], page["page_id"], row_no))
    for plan, rows in expected.items():
        assert_same_rows(plan(spark, crawl.folder), rows)


def test_rejection_reason_is_first_failed_check(spark):
    cases = [
        (ROW.replace("<span>MAIN</span>", ""), None),
        (ROW.replace("AB (0012)", "<b>AB (0012)</b>"), "no_link"),
        (ROW.replace("AB (0012)", "AB").replace("<img", "<hr"), "no_code"),
        (ROW.replace("src=", "data-src="), "no_image"),
        (ROW.replace(".png", ".gif").replace("Energy", ""), "bad_image_url"),
        (ROW.replace("Energy", ""), "no_sector"),
        (ROW.replace("8.4", ""), "too_few_cells"),
    ]
    pages_df = make_df(
        spark,
        PAGES.ddl,
        [(1, "u", render_listing_page(*(row for row, _ in cases)), NOON)],
    )
    reasons = dict(
        to_sorted_tuples(extract_listing_records(pages_df).select("row_no", "reason"))
    )
    assert reasons == dict(enumerate(["no_link", *(reason for _, reason in cases)]))


def test_ids_continue_across_batches_and_ingested_pages_are_skipped(spark, path):
    def ingest(*page_ids):
        pages = [
            (page_id, "u", render_listing_page(ROW, ROW), NOON) for page_id in page_ids
        ]
        appended_df = ingest_pages(make_df(spark, PAGES.ddl, pages), path)
        return to_sorted_tuples(appended_df.select("id", "page_id", "row_no"))

    assert ingest(9, 5) == [(1, 5, 1), (2, 5, 2), (3, 9, 1), (4, 9, 2)]
    assert ingest(5, 7, 9) == [(5, 7, 1), (6, 7, 2)]
    assert ingest(7) == []
    store = TableStore(spark, path)
    assert (store.version, store[STAGING].count(), store[REJECTED_ROWS].count()) == (
        2,
        6,
        3,
    )


def test_layout_and_load_time_are_configurable(spark, path):
    html = (
        render_listing_page(ROW)
        .replace("companyInfo", "stocks")
        .replace(IMAGES, "/img/")
    )
    pages_df = make_df(spark, PAGES.ddl, [(1, "u", html, None)])
    appended_df = ingest_pages(
        pages_df, path, SiteLayout("stocks", "/img/"), load_time=NOON
    )
    assert to_sorted_tuples(appended_df.select(*STAGING.columns)) == [
        (1, *RECORD, NOON)
    ]


def test_each_file_version_is_ingested_once_regardless_of_name(spark, path, tmp_path):
    def save_and_ingest(*names, mtime=1_700_000_000):
        for file in (tmp_path / "saved pages" / name for name in names):
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_text(render_listing_page(ROW))
            os.utime(file, (mtime, mtime))
        store = ingest_crawls(spark, str(tmp_path / "saved pages"), path)
        lineage_df = store[STAGING_WITH_LINEAGE].join(store[INGESTED_FILES], "page_id")
        return to_sorted_tuples(lineage_df.select("id", "file"))

    first_batch = ["run9/0.html", "run9/A.html"]
    assert save_and_ingest(*first_batch) == list(enumerate(first_batch, 1))
    second_batch = ["run10/0.html", "run10/A.html"]
    for names in (second_batch, []):
        assert save_and_ingest(*names) == list(enumerate(first_batch + second_batch, 1))
    assert save_and_ingest(first_batch[1], mtime=1_700_000_060)[4:] == [
        (5, first_batch[1])
    ]
    rejected_df = TableStore(spark, path)[REJECTED_FILE_ROWS].select(
        "crawl_no", "row_no", "reason"
    )
    assert_same_rows(rejected_df, [(9, 0, "no_link")] * 3 + [(10, 0, "no_link")] * 2)
