"""Web archives (WARC): writing pages, and reading archives back even where they are damaged.

Every record is checked: it must be complete and its payload must have the digest that it
names. After a failed check the reader looks for the next compressed member or version
line that begins a sound record, also inside a member of many records, and goes on from
there. The bytes between are reported as a gap, so that nothing is lost silently.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_SCHEMA = """path string, start long, stop long, inner_start long, inner_stop long, type string, record_id string, refers_to string, uri string,
    payload_digest string, payload_bytes long, payload binary, fault string"""
_FIELDS = [name.split()[0] for name in RECORD_SCHEMA.split(",")]
_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_CUT_OFF = "the compressed member is cut off"


def _record(kind: str, number, refers_to, url: str | None, payload: bytes, digest: str, length: int, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of its page but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http + payload
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{number}>", f"WARC-Date: {date}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]", " ", url))
    if kind == "revisit":
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_pages(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", roll_bytes: int = 1 << 25) -> DataFrame:
    """Write a record for every page to gzip archives in ``folder``; returns (path, records).

    Of pages with equal payloads, the one with the smallest key is a ``response``; the
    others are ``revisit`` records that refer to it and hold no payload. Rows that repeat
    both key and payload are all responses. A NULL page is an empty payload. Archives are
    closed when they reach ``roll_bytes``. Only archives that the result lists count: one
    that a lost task left unfinished is not listed, and its pages are in another.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    hashed = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.cast("binary").alias("payload"), F.unhex(F.sha1(payload.cast("binary"))).alias("digest"))
    first = hashed.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = hashed.join(first, "digest", "left").select("key", "url", "payload", "digest", "first")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, path, size, count = None, "", 0, 0
        for batch in batches:
            for number, address, body, digest, first_ in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    path, out = f"{folder}/{name}", store.open_output_stream(f"{root}/{name}", compression=None)
                again = first_ is not None and first_ != number
                record = _record("revisit" if again else "response", number, first_, address, b"" if again else body, base64.b32encode(digest).decode(), len(body), date)
                member = gzip.compress(record, 5, mtime=0)
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= roll_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return rows.mapInArrow(write, "path string, records long")


def _unpack(data: memoryview, start: int) -> tuple[bytes, int, str | None]:
    """The content of the compressed member at ``start``, where it ends, and its fault.

    A member with a fault ends there, and its content is what came before.
    """
    unpacker, parts, at = zlib.decompressobj(31), [], start
    while not unpacker.eof:
        if at >= len(data):
            return b"".join(parts), at, _CUT_OFF
        try:
            parts.append(unpacker.decompress(data[at : at + 65_536]))
        except zlib.error:  # this piece gave nothing: go through it byte by byte up to the fault
            unpacker = zlib.decompressobj(31)
            unpacker.decompress(data[start:at])
            while True:
                try:
                    parts.append(unpacker.decompress(data[at : at + 1]))
                except zlib.error as error:
                    return b"".join(parts), at, str(error)
                at += 1
        at = min(at + 65_536, len(data))
    return b"".join(parts), at - len(unpacker.unused_data), None


def _packed_size(member: memoryview, size: int) -> int:
    """How many bytes of a compressed member hold the first ``size`` bytes of its content."""
    unpacker = zlib.decompressobj(31)
    unpacker.decompress(member, size)
    return len(member) - len(unpacker.unconsumed_tail)


def _parse(data: bytes, start: int) -> tuple[dict, int]:
    """The record whose version line is at ``start``, and where it ends; ValueError if it is unsound."""
    end = data.find(b"\r\n\r\n", start) if data.startswith(_VERSION, start) else -1
    if end < 0:
        raise ValueError("no record header")
    lines = [line.partition(":") for line in data[start:end].decode("utf-8", "replace").split("\r\n")[1:]]
    named = {name.strip().lower(): value.strip() for name, _, value in lines}
    if not named.get("content-length", "").isdigit():
        raise ValueError("no length")
    begin = end + 4
    stop = begin + int(named["content-length"])
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise ValueError("the record is cut off or its length is wrong")
    block, kind = data[begin:stop], named.get("warc-type", "")
    http, gap, body = block.partition(b"\r\n\r\n") if "application/http" in named.get("content-type", "") else (b"", b"", block)
    length = re.search(rb"(?i)^content-length: *(\d+)", http, re.M)
    digest = named.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit" and digest and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
        raise ValueError("the payload does not match its digest")
    size = int(length[1]) if length and kind == "revisit" else len(body)
    record = {"type": kind, "record_id": named.get("warc-record-id"), "refers_to": named.get("warc-refers-to"), "uri": named.get("warc-target-uri")}
    return record | {"payload_digest": digest or None, "payload_bytes": size, "payload": body}, stop + 4


def _inside(content: bytes) -> Iterator[dict]:
    """All sound records in the content of a compressed member, and a ``gap`` for every stretch between them."""
    at, lost, fault = 0, None, ""
    while at < len(content):
        try:
            record, stop = _parse(content, at)
        except ValueError as error:
            if lost is None:
                lost, fault = at, str(error)
            following = content.find(_VERSION, at + 1)
            at = following if following >= 0 else len(content)
            continue
        if lost is not None:
            yield {"type": "gap", "inner_start": lost, "inner_stop": at, "fault": fault}
            lost = None
        yield {"inner_start": at, "inner_stop": stop} | record
        at = stop
    if lost is not None:
        yield {"type": "gap", "inner_start": lost, "inner_stop": len(content), "fault": fault}


def _read(data: bytes, at: int) -> tuple[list[dict], int, str | None]:
    """The records and gaps of what begins at ``at``, where they end, and the fault that follows them."""
    if not data.startswith(_MEMBER, at):
        try:
            record, stop = _parse(data, at)
        except ValueError as error:
            return [], at + 1, str(error)
        return [record], stop, None
    view = memoryview(data)
    content, stop, fault = _unpack(view, at)
    found = list(_inside(content))
    if not fault and (not found or any(f["type"] != "gap" for f in found)):
        return found, stop, None
    if found and found[-1]["type"] == "gap":
        fault = fault or found[-1]["fault"]
        found.pop()  # it goes on after the member's fault
    elif len(found) == 1 and fault != _CUT_OFF:
        found = []  # the checksum of a single record is wrong, so the damage is in this record
    if not found:
        return [], at + 1, fault
    return found, at + _packed_size(view[at:stop], found[-1]["inner_stop"]), fault


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of an archive, and a ``gap`` with its fault for every stretch between them.

    ``start`` and ``stop`` are byte positions in the archive, compressed or not. What is in
    a compressed member has the member's, and its own positions in the unpacked content as
    ``inner_start`` and ``inner_stop``. If a member's checksum is wrong although each of its
    records is sound by itself, all are kept, and the gap after them has the fault.
    """
    at, lost, fault = 0, None, ""
    while at < len(data):
        found, stop, error = _read(data, at)
        if found or not error:
            if lost is not None:
                yield {"type": "gap", "start": lost, "stop": at, "fault": fault}
                lost = None
            yield from ({"start": at, "stop": stop} | f for f in found)
        if error:
            if lost is None:
                lost, fault = stop if found else at, error
            following = [p for p in (data.find(_MEMBER, stop), data.find(_VERSION, stop)) if p >= 0]
            stop = min(following, default=len(data))
        at = stop
    if lost is not None:
        yield {"type": "gap", "start": lost, "stop": len(data), "fault": fault}


def read_archives(archives: DataFrame) -> DataFrame:
    """The records and gaps of all archives listed in ``path``; each archive is read by one task."""

    def read(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    data = file.read()
                rows, size = [], 0
                for found in salvage(data):
                    rows.append({"path": path} | found)
                    size += len(found.get("payload") or b"")
                    if size > 1 << 23:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    return archives.select("path").mapInArrow(read, RECORD_SCHEMA)


def intact(records: DataFrame) -> DataFrame:
    """The records that were read, for archives that must be whole: a gap in one stops the job."""
    gap = F.concat_ws(" ", F.lit("damaged archive:"), "path", F.lit("from byte"), "start", F.lit("to"), "stop", "fault")
    return records.where(F.when(F.col("type") == "gap", F.raise_error(gap).cast("boolean")).otherwise(True))


def _batch(rows: list[dict]) -> pa.RecordBatch:
    types = dict.fromkeys(("start", "stop", "inner_start", "inner_stop", "payload_bytes"), pa.int64()) | {"payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([row.get(f) for row in rows], types.get(f, pa.string())) for f in _FIELDS], _FIELDS)
