"""Derive metadata and plain-text records from the responses of a web archive (WARC 1.0).

Each response gives a ``metadata`` record with its HTTP headers, title and digests, and a
``conversion`` record with its readable text.  Both name the response they refer to.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import small_batches

_DROPPED = re.compile(r"<!--.*?-->|<(script|style|template|noscript)\b.*?</\1\s*>", re.S | re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
_BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|title|blockquote|pre)\b[^>]*>", re.I)
_TAGS = re.compile(r"<[!/?a-zA-Z][^>]*>")
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n\s*")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_CHUNK = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")

_FIELDS = ["record_type", "record_id", "refers_to", "target_uri", "payload_digest", "block_digest", "content", "record",
           "problem"]


def readable_text(page: str) -> str:
    """The text of an HTML page, one line per block, without markup, scripts and styles."""
    text = _TAGS.sub("", _BREAKS.sub("\n", _DROPPED.sub(" ", page)))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


def digest(data: bytes) -> str:
    """A labelled SHA-1 digest as WARC headers give it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _headers(block: bytes) -> tuple[str, dict[str, str]]:
    """First line and fields of a header block; names are lower-cased, folded lines joined."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", block).decode("utf-8", "replace").splitlines() or [""]
    fields = (line.partition(":") for line in lines if ":" in line)
    return first, {name.strip().lower(): value.strip() for name, _, value in fields}


def _unchunked(body: bytes) -> bytes:
    """The data of all chunks.  Some archives store the data alone and keep the header."""
    parts, at = [], 0
    while at < len(body):
        size = _CHUNK.match(body, at)
        if not size:
            if parts:
                raise ValueError("damaged chunked body")
            return body
        at = size.end() + int(size[1], 16)
        if at == size.end():
            break
        parts.append(body[size.end():at])
    return b"".join(parts)


def _inflated(body: bytes, kind: int) -> bytes:
    """All compressed streams of a body; the last may be cut off."""
    parts = []
    while body:
        stream = zlib.decompressobj(kind)
        parts.append(stream.decompress(body) + stream.flush())
        body = stream.unused_data
        if kind == 31 and body[:2] != b"\x1f\x8b":
            break
    return b"".join(parts)


def _decoded(body: bytes, codings: str) -> bytes:
    """Undo the codings of an HTTP header, the last one first."""
    for coding in reversed([c.strip().lower() for c in codings.split(",")]):
        try:
            if coding == "chunked":
                body = _unchunked(body)
            elif coding in ("gzip", "x-gzip"):
                body = _inflated(body, 31) if body[:2] == b"\x1f\x8b" else body
            elif coding == "deflate":
                try:
                    body = _inflated(body, 15)
                except zlib.error:
                    body = _inflated(body, -15)
            elif coding not in ("", "identity"):
                raise ValueError(f"unknown encoding {coding}")
        except zlib.error:
            raise ValueError(f"damaged {coding} body") from None
    return body


def _record(kind: str, source: dict[str, str], content_type: str, content: str) -> dict[str, str | None]:
    refers_to = source["warc-record-id"]
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
    body = content.encode("utf-8", "replace")
    content = body.decode()
    fields = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Refers-To": refers_to,
              "WARC-Target-URI": source.get("warc-target-uri"), "WARC-Date": source.get("warc-date"),
              "WARC-Block-Digest": digest(body), "Content-Type": content_type, "Content-Length": str(len(body))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return {"record_type": kind, "record_id": name, "refers_to": refers_to, "target_uri": source.get("warc-target-uri"),
            "payload_digest": source.get("warc-payload-digest"), "block_digest": fields["WARC-Block-Digest"],
            "content": content, "record": f"WARC/1.0\r\n{head}\r\n{content}", "problem": None}


def derive(record: bytes | None) -> list[dict[str, str | None]]:
    """The metadata and conversion records of one response, or one row that names the problem.

    If the body can't be decoded, a row that names the problem takes the place of the conversion.
    """
    head, found, block = (record or b"").partition(b"\r\n\r\n")
    version, source = _headers(head)
    problem = ("no WARC header" if not found or not version.startswith("WARC/") else
               "not a response" if source.get("warc-type") != "response" else
               "no record id" if "warc-record-id" not in source else None)
    if problem:
        return [dict.fromkeys(_FIELDS) | {"problem": problem}]
    length = source.get("content-length", "")
    block = block[:int(length)] if length.isdigit() else block
    http, _, body = block.partition(b"\r\n\r\n")
    status, fields = _headers(http)
    payload, problem = body, None
    try:
        payload = _decoded(body, fields.get("transfer-encoding", ""))
        body = _decoded(payload, fields.get("content-encoding", ""))
    except ValueError as error:
        body, problem = b"", str(error)
    charset = _CHARSET.search(fields.get("content-type", ""))
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    title = _TITLE.search(page)
    described = {"source-status": status, **{f"source-{k}": v for k, v in fields.items()},
                 "source-payload-digest": source.get("warc-payload-digest") or digest(payload),
                 "source-block-digest": source.get("warc-block-digest") or digest(block),
                 "title": " ".join(html.unescape(title[1]).split()) if title else ""}
    metadata = "".join(f"{k}: {v}\r\n" for k, v in described.items())
    return [_record("metadata", source, "application/warc-fields", metadata),
            dict.fromkeys(_FIELDS) | {"refers_to": source["warc-record-id"], "problem": problem} if problem else
            _record("conversion", source, "text/plain; charset=utf-8", readable_text(page))]


def derived_records(responses: DataFrame, record: str = "record", keep: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per response: columns ``keep`` and the fields of each derived record.

    ``record`` of the input is a whole WARC record as bytes, that of the result the new
    record as text.  Null, empty and malformed records, and other kinds than responses,
    give one row with a ``problem`` and nulls.  Chunked, gzip and deflate bodies are decoded;
    for other encodings and damaged bodies, the second row has a ``problem``.  Repeated responses give repeated records
    with equal ids.
    """
    source = responses.select(*keep, F.col(record).cast("binary").alias("_response"))
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "_response"):
            rows, at = [], []
            for i, response in enumerate(batch.column("_response").to_pylist()):
                found = derive(response)
                rows += found
                at += [i] * len(found)
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(at, pa.int64())) for c in batch.columns[:-1]),
                 *(pa.array([r[f] for r in rows], pa.string()) for f in _FIELDS)], names=[*keep, *_FIELDS])

    return source.mapInArrow(run, ", ".join([*kept, *(f"{f} string" for f in _FIELDS)]))


def write_records(records: DataFrame, path: str) -> None:
    """Write derived records as compressed WARC files, one per task.

    Two line ends close every record, which is what separates lines of a text file here.
    """
    (records.filter("record is not null").select("record")
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))
