"""Write pages to WARC archives and read archives into a DataFrame.

Executors stream the files through `pyarrow.fs`, so a folder must be local, HDFS, S3 or GCS.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tickerstar.functions.sql import exprs
from tickerstar.llm.frames import (
    NULL_ID_RANK,
    rank_to_id,
    settle,
    with_group_aggregates,
)
from tickerstar.llm.warc_format import read_records, encode_record
from tickerstar.operators.sizing import repartition_if_small
from tickerstar.sources.files import FileSystem, list_files, open_on_executor
from tickerstar.sources.scratch import working_folder

RECORDS = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)

# The WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD = 512


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 4,
) -> int:
    """Write a WARC record for each row of `page_id`, `url` and `html`, and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes
    a response record, and the others become revisit records that refer to it and have no payload.
    Each task writes one archive to a temporary file and renames it on completion, so a retried task
    overwrites only its own output.

    Null `html` gives an empty payload, and a null `url` omits that header field. Null ids sort last,
    and rows that tie for the smallest id are all responses. `folder` must not contain archives yet.
    """
    spark = pages.sparkSession
    fs = FileSystem(spark, folder)
    if fs.last_file(folder, ".warc.gz"):
        raise FileExistsError(f"{folder} already holds archives")
    fs.make_folder(folder)

    payloads = pages.selectExpr(
        f"coalesce(page_id, {NULL_ID_RANK}) AS rank",
        "make_valid_utf8(url) AS url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    )
    payloads = repartition_if_small(payloads, "rank").selectExpr(
        "*", "sha2(payload, 256) AS digest", "length(payload) AS size"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, uri=fs.uri(folder), date=date, level=level
    )
    with working_folder(spark) as scratch_dir:
        large_payloads = payloads.where(f"size >= {min_revisit_bytes}")
        digests = settle(large_payloads.select("rank", "digest"), scratch_dir)
        with_original = with_group_aggregates(
            digests, "digest", {"original": "min(rank)"}, ["rank"]
        )
        revisits = settle(
            with_original.where("original < rank").distinct(), scratch_dir
        )
        records = payloads.join(revisits, ["rank", "digest"], "left").selectExpr(
            f"{_build_record_id('rank')} AS record_id",
            f"IF(original IS NULL, NULL, {_build_record_id('original')}) AS refers_to",
            "url",
            "digest",
            "size",
            "IF(original IS NULL, payload, X'') AS payload",
        )
        record_counts = records.mapInArrow(write_partition, "n_records bigint")
        return record_counts.agg(*exprs("coalesce(sum(n_records), 0)")).first()[0]


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all `.warc.gz` files under a folder into a DataFrame with the `RECORDS` schema.

    Each archive is read sequentially by one task. Lengths and digests are validated: an invalid
    record has an `error` and no payload, and later records are still read. For a revisit,
    `payload_bytes` and `payload_digest` describe the original payload.
    """
    archives = list_files(spark, folder, "*.warc.gz").select("uri")
    return archives.mapInArrow(_read_archives, from_arrow_schema(RECORDS))


def parse_page_id(record_id: str) -> str:
    """Build a SQL expression that extracts the page id from a `write_warc` record id."""
    return f"try_cast(regexp_extract({record_id}, '^<urn:page:(-?[0-9]+):') AS bigint)"


def _build_record_id(rank: str) -> str:
    return f"concat('<urn:page:', coalesce(string({rank_to_id(rank)}), 'none'), ':', digest, '>')"


def _write_archive(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = open_on_executor(uri)
    path = f"{root}/part-{TaskContext.get().partitionId():06}.warc.gz"
    temp_path = f"{path}.{uuid4().hex}.tmp"
    n_records = 0
    with fs.open_output_stream(temp_path, None, _BATCH_BYTES) as stream:
        for batch in chain([first_batch], batches):
            for row in batch.to_pylist():
                stream.write(_member(row, date, level))
            n_records += len(batch)
    fs.move(temp_path, path)
    yield pa.record_batch({"n_records": [n_records]})


def _member(row: dict, date: str, level: int) -> bytes:
    fields = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": row["url"],
        "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": _REVISIT_PROFILE if row["refers_to"] else None,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(fields, _HTTP_HEAD % row["size"] + row["payload"], level)


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
        fs, path = open_on_executor(uri)
        with fs.open_input_file(path) as stream:
            yield from _batch_records(
                {"file": uri, **record} for record in read_records(stream)
            )


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.get("payload", b"")) + _RECORD_OVERHEAD
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, RECORDS)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, RECORDS)
