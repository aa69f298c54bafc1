"""Serialize and parse WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CHUNK_BYTES = 1 << 14

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
# Maximum number of bytes to scan for the end of the WARC header while decompressing a member.
_HEAD_BYTES = 1 << 20
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
# A control character in a value would break the framing, so it is percent-encoded.
_ESCAPES = {code: f"%{code:02X}" for code in (*range(0x20), 0x7F)}


def encode_record(fields: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Encode one gzip-compressed record, omitting header fields that are None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {v.translate(_ESCAPES)}"
        for name, v in fields.items()
        if v is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of an archive in order, holding only one in memory at a time.

    A corrupt record is yielded with an `error`, and reading resumes at the next gzip member.
    """
    for offset, member in _read_gzip_members(stream):
        record = (
            {"error": "damaged gzip member"}
            if member is None
            else _parse_record(member)
        )
        yield {"offset": offset, **record}


def _read_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    """Yield each gzip member's offset and content. A corrupt region is reported once, as None.

    A member that extends past its record, such as a whole archive compressed at once, is fully
    decompressed, but only enough is buffered to detect the framing error.
    """
    offset, pending, in_corrupt_region = 0, b"", False
    while pending := pending or stream.read(CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        input_bytes = 0
        try:
            while not decompressor.eof and (
                pending := pending or stream.read(CHUNK_BYTES)
            ):
                input_bytes += len(pending)
                decompressed = decompressor.decompress(pending)
                if not (content and _is_misframed(content)):
                    content += decompressed
                pending = decompressor.unused_data
        except zlib.error:
            content.clear()
        if decompressor.eof:
            yield offset, bytes(content)
            offset += input_bytes - len(pending)
        else:
            if not in_corrupt_region:
                yield offset, None
            offset, pending = _find_next_member(stream, offset + 1)
        in_corrupt_region = not decompressor.eof


def _is_misframed(prefix: bytearray) -> bool:
    """Return whether a member's prefix already shows that it is not exactly one record."""
    if not _WARC_MAGIC.startswith(prefix[: len(_WARC_MAGIC)]):
        return True
    if (header_end := prefix.find(_BLANK_LINE, 0, _HEAD_BYTES)) < 0:
        return False
    length = _parse_count(
        _parse_header_fields(prefix[:header_end]).get("content-length")
    )
    return length is None or len(prefix) > header_end + length + 2 * len(_BLANK_LINE)


def _find_next_member(stream: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Return the position of the next gzip header from `offset`, and the bytes read from there."""
    stream.seek(offset)
    window = b""
    while chunk := stream.read(CHUNK_BYTES):
        overlap = window[1 - len(_GZIP_MAGIC) :]
        offset += len(window) - len(overlap)
        window = overlap + chunk
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            return offset + magic_index, window[magic_index:]
    return offset, b""


def _parse_record(member: bytes) -> dict:
    header, _, body = member.partition(_BLANK_LINE)
    if not header.startswith(_WARC_MAGIC):
        return {"error": "not a WARC record"}
    fields = _parse_header_fields(header)
    record = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
    }
    length = _parse_count(fields.get("content-length"))
    if length is None or body[length:] != _BLANK_LINE:
        return record | {"error": "wrong content length"}
    block = body[:length]
    if not _matches_digest(block, fields.get("warc-block-digest")):
        return record | {"error": "wrong block digest"}

    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    record["payload_digest"] = fields.get("warc-payload-digest")
    if record["record_type"] == "revisit":
        return record | {
            "payload_bytes": _parse_count(
                _parse_header_fields(http_header).get("content-length")
            )
        }
    if not _matches_digest(payload, record["payload_digest"]):
        return record | {"error": "wrong payload digest"}
    return record | {"payload": payload, "payload_bytes": len(payload)}


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line, keyed by lowercase name, with folded lines joined."""
    text = header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    pairs = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _parse_count(text: str | None) -> int | None:
    return int(text) if text and text.isdecimal() and len(text) < 19 else None


def _matches_digest(data: bytes, expected_digest: str | None) -> bool:
    """Return whether `data` matches an `algorithm:value` digest in hex or Base32.

    A missing digest or an unsupported algorithm counts as a match.
    """
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
