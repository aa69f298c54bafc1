"""Test reading and writing WARC archives. The pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc

import pytest
from pyspark import TaskContext

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, to_sorted_tuples
from tickerstar.llm import warc
from tickerstar.llm.warc import parse_page_id, read_warc, write_warc
from tickerstar.llm.warc_format import CHUNK_BYTES, read_records, encode_record

PAGES_SCHEMA = "page_id bigint, url string, html string"


def member(block):
    return encode_record({"WARC-Type": "resource"}, block, 6)


def make_modified_member(block, old, new):
    return gzip.compress(gzip.decompress(member(block)).replace(old, new))


def read_payloads_or_errors(*members):
    records = read_records(io.BytesIO(b"".join(members)))
    return [record.get("error") or record["payload"] for record in records]


def test_edge_case_pages_round_trip(spark, tmp_path):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    long_html = generate_text(1, 300_000)
    warc_framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00\x1f"
    pages = [
        (3, "http://a.example/\r\nWARC-Type: revisit", duplicate_html),
        (3, "http://a.example/", duplicate_html),
        (7, None, duplicate_html),
        (None, "", duplicate_html),
        (8, "u", short_html),
        (9, "u", short_html),
        (-1, "u", None),
        (10, "u", warc_framing),
        (11, "u", long_html),
    ]
    output_dir = str(tmp_path / "with space")
    assert write_warc(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, pages)), output_dir
    ) == len(pages)

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 3, None)
            if page_id in (7, None)
            else ("response", None, payload)
        )
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        expected.append((page_id, *record_fields, len(payload), digest, None))
    records_df = read_warc(spark, output_dir)
    header_exprs = [
        parse_page_id("record_id"),
        "record_type",
        parse_page_id("refers_to"),
    ]
    result_df = records_df.selectExpr(
        *header_exprs, "payload", "payload_bytes", "payload_digest", "error"
    )
    assert_same_rows(result_df, expected)
    assert ("http://a.example/%0D%0AWARC-Type: revisit",) in to_sorted_tuples(
        records_df.select("url")
    )

    archives = list((tmp_path / "with space").iterdir())
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archives
    )
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, PAGES_SCHEMA, pages), output_dir)


def test_task_retry_does_not_lose_or_duplicate_records(spark, path, monkeypatch):
    def fail_on_first_attempt(row, date, level):
        if row["url"] == "fatal" and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return encode_member(row, date, level)

    encode_member = warc._member
    monkeypatch.setattr(warc, "_member", fail_on_first_attempt)
    pages = [(n, "fatal" if n % 20 == 19 else "u", f"<p>{n}") for n in range(60)]
    assert write_warc(make_df(spark, PAGES_SCHEMA, pages), path) == 60
    assert_same_rows(
        read_warc(spark, path).selectExpr(parse_page_id("record_id")), zip(range(60))
    )


def test_empty_input(spark, path):
    assert write_warc(make_df(spark, PAGES_SCHEMA, []), path) == 0
    assert read_warc(spark, path).isEmpty()


def test_offsets_match_gzip_member_starts_across_chunk_boundaries():
    rng = random.Random(1)
    blocks = [
        rng.randbytes(rng.choice([0, 9, CHUNK_BYTES, 3 * CHUNK_BYTES]))
        for _ in range(60)
    ]
    members = list(map(member, blocks))
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [record["payload"] for record in records] == blocks
    assert [r["offset"] for r in records] == [
        sum(map(len, members[:i])) for i in range(60)
    ]


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (member(b"abc")[:-12], "damaged gzip member"),
        (member(b"abc")[:-8] + bytes(8), "damaged gzip member"),
        (b"\x1f\x8b\x08junk" * CHUNK_BYTES + bytes(1 << 17), "damaged gzip member"),
        (gzip.compress(b"plain text"), "not a WARC record"),
        (
            make_modified_member(b"abc", b"Length: 3", b"Length: 2"),
            "wrong content length",
        ),
        (
            make_modified_member(b"abc", b"Length: 3", b"Length: x"),
            "wrong content length",
        ),
        (make_modified_member(b"abc", b"\r\nabc", b"\r\nabd"), "wrong block digest"),
        (
            make_modified_member(b"abc", b"Type: resource", b"Payload-Digest: sha1:00"),
            "wrong payload digest",
        ),
    ],
    ids=range(8),
)
def test_reports_corrupt_record_without_dropping_valid_records(damaged, error):
    assert read_payloads_or_errors(member(b"first"), damaged, member(b"last")) == [
        b"first",
        error,
        b"last",
    ]
    assert read_payloads_or_errors(member(b"first"), damaged) == [b"first", error]


@pytest.mark.parametrize(
    ("start", "error"), [(b"", "wrong content length"), (b"x", "not a WARC record")]
)
def test_member_exceeding_record_length_is_not_buffered_in_memory(start, error):
    record = gzip.decompress(member(random.Random(2).randbytes(1 << 16)))
    stream = io.BytesIO(gzip.compress(start + record * 256, 0) + member(b"last"))
    tracemalloc.start()
    try:
        actual = [
            record.get("error") or record["payload"] for record in read_records(stream)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == [error, b"last"]
    assert peak_bytes < 16 * len(record)


def test_reads_third_party_record_with_base32_digest_and_folded_header():
    block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>"
    header = (
        b"WARC/1.0\r\nwarc-type: response\r\n"
        b"Content-Type: application/http;\r\n msgtype=response\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n"
    ) % (base64.b32encode(hashlib.sha1(b"<p>").digest()), len(block))
    assert read_payloads_or_errors(gzip.compress(header + block + b"\r\n\r\n")) == [
        b"<p>"
    ]
