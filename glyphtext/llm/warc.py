"""Convert legacy ARC crawl archives to WARC, and read WARC back.

An ARC file opens with a version block that names the fields of its record
headers; version 1 has five of them, version 2 ten. Records follow, each a
header line and as many bytes as it declares. Conversion gives every record
what WARC asks for and ARC lacks: an identifier (derived from archive name and
position, so a rerun gives the same), an ISO timestamp, a record type and a
payload digest.

Of records with the same payload, one is kept as ``response`` and the others
become ``revisit`` records that refer to it and carry no payload.

WARC files are written by Spark's text writer, whose commit drops the files of
failed tasks, with the blank lines that end a record as line separator. The
reader goes by declared lengths, so payloads may hold anything.

A null or empty archive has no records. If a header can't be read, the rest of
that archive is one record with its bytes as payload and ``damaged`` set, and is
left out of WARC output only if the caller drops it. Repeated archives give
repeated records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphtext.session import land

#: Payloads below this many bytes are stored again rather than referred to.
LEAST_SHARED = 1000
RECORDS_PER_FILE = 10_000
_PIECE = 1 << 24
_EPOCH = "1970-01-01T00:00:00Z"
_RECORD = "archive string, position long, record_id string, url string, ip string, date string, mime string, head binary, payload binary, payload_digest string, damaged boolean"
_READ = "record_id string, record_type string, url string, date string, refers_to string, payload_digest string, payload_sha1 string, head binary, payload_bytes long, intact boolean"


def _inflated(content: bytes) -> Iterator[bytes]:
    """``content`` in pieces, unpacked if it is a series of gzip members."""
    if content[:2] != b"\x1f\x8b":
        yield content
        return
    while content:
        member = zlib.decompressobj(31)
        piece = member.decompress(content, _PIECE)
        while piece or member.unconsumed_tail:
            yield piece
            piece = member.decompress(member.unconsumed_tail, _PIECE)
        content = member.unused_data


def _iso(date: str) -> str | None:
    """An ISO timestamp from ``YYYYMMDDhhmmss``, or null."""
    try:
        return datetime.strptime(date[:14], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _hex(digest: str | None) -> str | None:
    """A labelled base-32 SHA-1 as bare hexadecimal digits."""
    return base64.b32decode(digest[5:]).hex() if digest and digest.startswith("sha1:") else None


def read_arc(name: str, content: bytes) -> Iterator[dict]:
    """Records of one ARC archive, without its version block."""
    data = b"".join(_inflated(content or b""))
    at, fields, opened = 0, [], None
    while at < len(data):
        if data[at] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)].decode("utf-8", "replace").rstrip("\r")
        # URLs of old crawls may hold spaces, so fields are counted from the right.
        parts = line.rsplit(" ", (len(fields) or (9 if line.count(" ") >= 9 else 4)) - (1 if fields else 0))
        length = int(parts[-1]) if parts[-1].isascii() and parts[-1].isdigit() else -1
        body = data[end + 1:end + 1 + length] if end >= 0 and length >= 0 else b""
        if end < 0 or length < 0 or len(body) < length or (fields and len(parts) != len(fields)):
            yield _record(name, at, {}, data[at:], None, opened, True)
            return
        if not fields:
            listed = body.decode("utf-8", "replace").split("\n")
            fields = (listed[1] if len(listed) > 1 else "URL IP-address Archive-date Content-type Archive-length").split()
            opened = _iso(parts[2]) if len(parts) > 2 else None
        else:
            yield _record(name, at, dict(zip(fields, parts)), body, _iso(dict(zip(fields, parts)).get("Archive-date", "")), opened, False)
        at = end + 1 + length


def _record(name: str, at: int, header: dict, body: bytes, date: str | None, opened: str | None, damaged: bool) -> dict:
    cut = body.find(b"\r\n\r\n") + 4 if body.startswith(b"HTTP/") else 0
    head, payload = (body[:cut], body[cut:]) if cut >= 4 else (b"", body)
    return {
        "archive": name, "position": at, "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}", "url": header.get("URL", ""),
        "ip": header.get("IP-address"), "date": date or opened or _EPOCH, "mime": header.get("Content-type"), "head": head, "payload": payload,
        "payload_digest": payload_digest(payload), "damaged": damaged,
    }


def _batches(rows: Iterator[dict], schema: pa.Schema, size) -> Iterator[pa.RecordBatch]:
    """Arrow batches of some megabytes, or of one row where it is larger."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= _PIECE or len(held) >= 10_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}


def _schema(ddl: str) -> pa.Schema:
    return pa.schema([(c.split()[0], _ARROW[c.split()[1]]) for c in ddl.split(", ")])


def convert_archives(archives: DataFrame) -> DataFrame:
    """The records of ARC archives (name, content), with the identifiers, dates and digests that WARC needs."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for name, content in zip(b.column(0), b.column(1)) for r in read_arc(name.as_py() or "", content.as_py()))
        return _batches(rows, _schema(_RECORD), lambda r: len(r["payload"]))

    return archives.select("name", "content").mapInArrow(convert, _RECORD)


def mark_revisits(records: DataFrame, prefer: Column, least_bytes: int = LEAST_SHARED) -> DataFrame:
    """``records`` with ``refers_to``, ``refers_url`` and ``refers_date``: null for responses, else the kept record with the same payload.

    The record with the largest ``prefer`` is kept, null being smallest. Read ``records`` from a landed table: it is used twice.
    """
    large = records.where(F.octet_length("payload") >= least_bytes)
    kept = F.max(F.struct(prefer.alias("prefer"), F.col("record_id").alias("id"), F.col("url").alias("url"), F.col("date").alias("date"))).alias("kept")
    shared = land(large.groupBy("payload_digest").agg(kept, F.count("*").alias("n")).where(F.col("n") > 1).select("payload_digest", "kept"), "shared_payloads")
    refers = F.when(F.col("kept.id") != F.col("record_id"), F.col("kept"))
    return records.join(shared, "payload_digest", "left").withColumn("kept", refers).select(
        *records.columns, F.col("kept.id").alias("refers_to"), F.col("kept.url").alias("refers_url"), F.col("kept.date").alias("refers_date"))


def write_warc(records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write records with their revisit columns as gzipped WARC 1.1 files below ``path``."""
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]", " "), F.lit("\r\n"))).otherwise("")
    known, revisit = F.length("head") > 0, F.col("refers_to").isNotNull()
    body = F.concat(F.col("head").cast("string"), F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    uri = lambda c: F.concat(F.lit("<"), F.col(c), F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").when(known, "response").otherwise("resource")), line("WARC-Record-ID", uri("record_id")),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("Content-Type", F.when(known, "application/http; msgtype=response").otherwise(F.coalesce("mime", F.lit("application/octet-stream")))),
        line("WARC-Payload-Digest", F.col("payload_digest")), line("WARC-Refers-To", uri("refers_to")), line("WARC-Refers-To-Target-URI", F.col("refers_url")),
        line("WARC-Refers-To-Date", F.col("refers_date")),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("Content-Length", F.octet_length("body").cast("string")), F.lit("\r\n"))
    out = records.withColumn("body", body).select(F.concat(head, "body").alias("value"))
    out.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def read_records(content: bytes) -> Iterator[dict]:
    """Records of one WARC file, unpacked piece by piece; no more than a record and a piece are held."""
    pieces, held = _inflated(content), bytearray()

    def need(n: int) -> bool:
        while len(held) < n:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while True:
        while need(2) and held[:2] == b"\r\n":
            del held[:2]
        end = held.find(b"\r\n\r\n")
        while end < 0 and need(len(held) + 1):
            end = held.find(b"\r\n\r\n")
        if end < 0:
            return
        fields = dict(x.split(": ", 1) for x in held[:end].decode().split("\r\n")[1:] if ": " in x)
        size = int(fields["Content-Length"])
        whole = need(end + 4 + size)
        body = bytes(held[end + 4:end + 4 + size])
        del held[:end + 4 + size]
        cut = body.find(b"\r\n\r\n") + 4 if fields.get("Content-Type", "").startswith("application/http") else 0
        payload, digest, revisit = body[cut:], fields.get("WARC-Payload-Digest"), fields["WARC-Type"] == "revisit"
        yield {
            "record_id": fields["WARC-Record-ID"][1:-1], "record_type": fields["WARC-Type"], "url": fields.get("WARC-Target-URI"), "date": fields["WARC-Date"],
            "refers_to": fields["WARC-Refers-To"][1:-1] if revisit else None, "payload_digest": digest, "payload_sha1": _hex(digest), "head": body[:cut],
            "payload_bytes": None if revisit else len(payload), "intact": whole and (revisit or digest == payload_digest(payload)),
        }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """What the records of the WARC files below ``path`` say, and whether each payload still has its digest.

    A revisit takes ``payload_bytes`` from the record it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for content in b.column(0) for r in read_records(content.as_py()))
        return _batches(rows, _schema(_READ), lambda r: len(r["head"]))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    found = land(files.select("content").mapInArrow(read, _READ), "warc_records")
    kept = found.where(F.col("record_type") != "revisit").select(F.col("record_id").alias("id"), F.col("payload_bytes").alias("kept_bytes"), F.col("head").alias("kept_head"))
    return found.join(kept, F.col("refers_to") == F.col("id"), "left").withColumn("payload_bytes", F.coalesce("payload_bytes", "kept_bytes")).drop("id", "kept_bytes")
