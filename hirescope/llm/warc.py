"""Derivatives of web-archive responses: linked metadata and plain-text conversion records.

Each WARC/1.0 response yields one metadata and one conversion record.  Both name the response in
WARC-Refers-To and keep its target address and date; their own ids are derived from its id, so a repeated
run writes the same records.  The metadata record lists the source's headers and digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from hirescope.llm.maintext import page_blocks

_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)
SCHEMA = "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, n_bytes long, record binary"


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as web archives label it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record(headers: dict[str, str], block: bytes) -> bytes:
    """A WARC/1.0 record; its block digest and length are added."""
    lines = headers | {"WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    return "".join(["WARC/1.0\r\n", *(f"{k}: {v}\r\n" for k, v in lines.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def split_headers(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, headers in order, and what follows the empty line."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    return first, [(k.strip(), v.strip()) for k, colon, v in (x.partition(":") for x in lines) if colon], rest


def _dechunk(body: bytes) -> bytes:
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = re.match(rb"\s*([0-9a-fA-F]+)", body[at:end])
        if not size or not int(size[1], 16):
            break
        parts.append(body[end + 2:end + 2 + int(size[1], 16)])
        at = end + 4 + int(size[1], 16)
    return b"".join(parts)


def page_of(headers: list[tuple[str, str]], body: bytes) -> str:
    """Text of an HTTP body after its transfer and content codings; a body that can't be unpacked is read as it is."""
    of = {k.lower(): v for k, v in headers}
    if of.get("transfer-encoding", "").lower() == "chunked":
        body = _dechunk(body)
    if of.get("content-encoding", "").lower() in ("gzip", "deflate"):
        try:
            body = zlib.decompressobj(47).decompress(body)
        except zlib.error:
            pass
    charset = _CHARSET.search(of.get("content-type", ""))
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(record: bytes) -> list[tuple]:
    """Rows of ``SCHEMA`` for one record: metadata, then conversion; none for other types of record."""
    version, warc, rest = split_headers(record)
    source = {k.lower(): v for k, v in warc}
    if not version.startswith("WARC/") or source.get("warc-type", "").lower() != "response":
        return []
    length = source.get("content-length", "")
    block = rest[:int(length)] if length.isdigit() else rest
    status, http, body = split_headers(block)
    refers_to, uri = source.get("warc-record-id", ""), source.get("warc-target-uri", "")
    payload = source.get("warc-payload-digest") or digest(body)
    text = "\n".join(block[0] for block in page_blocks(page_of(http, body))).encode()
    fields = [("source-block-digest", source.get("warc-block-digest") or digest(block)), ("source-payload-digest", payload),
              ("source-status", status), *((f"source-header-{k.lower()}", v) for k, v in http), ("text-digest", digest(text))]
    rows = []
    for kind, mime, own in (("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields).encode()),
                            ("conversion", "text/plain; charset=utf-8", text)):
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {uri} {kind}')}>"
        headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to, "WARC-Target-URI": uri,
                   "WARC-Date": source.get("warc-date", ""), "Content-Type": mime}
        rows.append((record_id, kind, refers_to, uri, payload, len(own), build_record({k: v for k, v in headers.items() if v}, own)))
    return rows


def build_derivatives(records: DataFrame) -> DataFrame:
    """Metadata and conversion records for every response among ``records`` (record: binary).

    Null records and those of other types yield nothing; an empty page yields an empty text.
    """
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [*[pa.string()] * 5, pa.int64(), pa.binary()]
        for batch in batches:
            rows = [row for record in batch.column("record") for row in derive(record.as_py() or b"")]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return records.select("record").mapInArrow(build, SCHEMA)
