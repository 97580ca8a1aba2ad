"""Serialise and parse WARC 1.1 records, with filter pushdown and column pruning on read."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

# Maps column names to WARC header names.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
HTTP_COLUMNS = ("http_status", "media_type")
HTTP_RESPONSE = "application/http; msgtype=response"

_SKIP_BYTES = 2**20

Record = dict[str, Any]


def serialise(record: Mapping[str, Any]) -> bytes:
    """Serialise a row as a WARC record. If ``http_status`` is set, prepend HTTP response headers to ``payload``."""
    block = record.get("payload") or b""
    if record.get("http_status") is not None:
        status_line = f"HTTP/1.1 {record['http_status']} {'OK' if record['http_status'] == 200 else ''}"
        block = (
            _encode_header_block(
                status_line, {"Content-Type": record.get("media_type")}
            )
            + block
        )
    headers = {
        header: record.get(column) for column, header in HEADER_COLUMNS.items()
    } | {"Content-Length": len(block)}
    reserved = {
        header.lower() for header, value in headers.items() if value is not None
    }
    extras = {
        name: value
        for name, value in dict(record.get("headers") or ()).items()
        if name.lower() not in reserved
    }
    return _encode_header_block("WARC/1.1", headers | extras) + block + b"\r\n\r\n"


def read_records(
    stream: BinaryIO,
    header_filter: Callable[[Record], bool],
    http_filter: Callable[[Record], bool],
    columns: set[str],
) -> Iterator[Record]:
    """Yield the records that pass both filters. Payloads are skipped unless ``columns`` requires them."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers, _ = (
            _read_header_fields(stream) if line.startswith(b"WARC/") else ({}, 0)
        )
        if not headers.get("content-length", "").isdecimal():
            raise ValueError(
                f"no WARC record with a Content-Length starts at {line[:40]!r}"
            )
        remaining = int(headers["content-length"])
        record = {
            column: headers.get(header.lower())
            for column, header in HEADER_COLUMNS.items()
        }
        record |= {"headers": headers, "content_length": remaining}
        is_match, http_headers = header_filter(record), {}
        if (
            is_match
            and remaining
            and (record["content_type"] or "").lower().startswith("application/http")
        ):
            status_line = stream.readline(remaining)
            http_headers, bytes_read = _read_header_fields(
                stream, remaining - len(status_line)
            )
            remaining -= len(status_line) + bytes_read
            code_match = re.match(rb"HTTP/\S+ +(\d{3})", status_line)
            record |= {
                "http_status": code_match and int(code_match[1]),
                "media_type": http_headers.get("content-type"),
            }
        is_match = is_match and http_filter(record)
        if is_match and columns & {"payload", "text"}:
            record["payload"] = _decoded(_read_exactly(stream, remaining), http_headers)
            if "text" in columns:
                record["text"] = _decode_payload(
                    record["payload"], http_headers.get("content-type", "")
                )
        else:
            _skip_bytes(stream, remaining)
        if is_match:
            yield record


def _encode_header_block(first_line: str, fields: Mapping[str, Any]) -> bytes:
    """Encode a header block, percent-encoding control characters to prevent header injection."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)
        for line in lines
    ).encode()


def _read_header_fields(
    stream: BinaryIO, limit: int = 2**31
) -> tuple[dict[str, str], int]:
    """Read headers up to a blank line. Return the fields keyed by lower-case name and the number of bytes read."""
    fields, name, bytes_read = {}, None, 0
    while line := stream.readline(limit - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").strip(" \t\r\n")
        if not text:
            break
        if name and line[:1] in b" \t":
            fields[name] = f"{fields[name]} {text}".lstrip(" ")
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.lstrip(" \t")
    return fields, bytes_read


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise ValueError("the archive ends inside a record")
    return data


def _skip_bytes(stream: BinaryIO, size: int) -> None:
    if size and stream.seekable():
        stream.seek(size - 1, io.SEEK_CUR)
        size = 1
    while size:
        size -= len(_read_exactly(stream, min(size, _SKIP_BYTES)))


def _decoded(body: bytes, http_headers: Mapping[str, str]) -> bytes:
    """Decode chunked transfer encoding and gzip. If a step fails, return the body as it was before that step."""
    try:
        if "chunked" in http_headers.get("transfer-encoding", "").lower():
            chunks, stream = [], io.BytesIO(body)
            while (size := int(stream.readline().partition(b";")[0], 16)) > 0:
                chunks.append(stream.read(min(size, len(body))))
                stream.readline()
            body = b"".join(chunks)
        return (
            gzip.decompress(body)
            if "gzip" in http_headers.get("content-encoding", "").lower()
            else body
        )
    except (ValueError, OSError, EOFError, zlib.error):
        return body


def _decode_payload(payload: bytes, media_type: str) -> str:
    charset = re.search(r"""charset=["']?([\w-]+)""", media_type, re.IGNORECASE)
    try:
        return payload.decode(charset[1] if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):
        return payload.decode(errors="replace")
