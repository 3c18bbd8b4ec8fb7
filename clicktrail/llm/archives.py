"""Writing web archives (WARC) and reading them back, damaged ones too."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are stored each time; a revisit record would save nothing.
MIN_SHARED_BYTES = 100
#: Records that one archive file holds at most.
FILE_RECORDS = 2000
#: Bytes of payloads that a reader hands over at a time.
READ_BYTES = 1 << 25
#: Bytes handed to the decompressor at a time.
INFLATE_BYTES = 1 << 16

_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
#: A gzip member without content. Its last byte is the separator that Spark's
#: text writer adds behind every value, so the files are plain gzip.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)

ENTRIES = (
    "archive string, kind string, start long, end long, reason string, record_id string, record_type string, "
    "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def _record(page_id: str, url: str | None, payload: bytes, digest: str, first_id: str | None) -> bytes:
    """One record; url and first_id may be missing."""
    url, first_id = (x if isinstance(x, str) else None for x in (url, first_id))
    body = b"" if first_id else payload
    fields = [
        ("WARC-Type", "revisit" if first_id else "response"),
        ("WARC-Record-ID", f"<{page_id}>"),
        ("WARC-Target-URI", re.sub(r"[\r\n]", "", url) if url is not None else None),
        ("WARC-Refers-To", first_id and f"<{first_id}>"),
        ("WARC-Profile", first_id and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Payload-Length", len(payload)),
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", len(body)),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, file_records: int = FILE_RECORDS) -> None:
    """Write one record for each page into gzip archives in a new folder.

    pages: any columns, among them ``page_id``, ``url`` and ``html``. Of pages
    with equal payloads of at least ``MIN_SHARED_BYTES`` bytes, the one with
    the smallest id stores it as a response; the others are revisit records
    that refer to it. A null html is an empty payload. Rows that repeat a
    page id with its payload are all responses; a null id never stores a
    shared payload for others.

    Only digests are shuffled to find equal payloads, except for pages whose
    payload occurs more than once.
    """
    payload = F.coalesce("html", F.lit(""))
    page = pages.select(
        F.col("page_id").cast("string").alias("id"), F.col("page_id").alias("rank"), "url", payload.alias("html"),
        F.sha2(payload, 256).alias("digest"),
    )
    shared = (
        page.where(F.octet_length("html") >= MIN_SHARED_BYTES)
        .groupBy(F.col("digest").alias("shared"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("rank").alias("first"))
        .where("n > 1 AND first IS NOT NULL")
        .drop("n")
    )
    marked = page.join(shared, F.col("digest") == F.col("shared"), "left").withColumn(
        "first_id", F.when(~F.col("rank").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    )

    @F.pandas_udf("binary")
    def members(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series(
                [
                    gzip.compress(_record(i, u, h.encode(), d, f), 4, mtime=0) + _EMPTY_MEMBER[:-1]
                    for i, u, h, d, f in zip(*columns, strict=True)
                ]
            )

    packed = marked.select(members(F.coalesce("id", F.lit("")), "url", "html", "digest", "first_id").cast("string").alias("value"))
    packed.write.option("lineSep", "\x00").option("maxRecordsPerFile", file_records).text(folder)


class Entry(NamedTuple):
    """A record found in an archive, or a gap of bytes that hold none."""

    kind: str
    start: int
    end: int
    reason: str | None = None
    fields: dict[str, str] = {}
    payload: bytes = b""


def _parse(data: bytes, start: int) -> tuple[int, dict[str, str], bytes]:
    """The record at ``start`` and its end; ValueError if it fails a check."""
    if not _VERSION.match(data, start):
        raise ValueError("no version line")
    head = data.find(b"\r\n\r\n", start)
    if head < 0:
        raise ValueError("header without end")
    lines = data[start:head].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise ValueError("no content length")
    end = head + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("content of another length")
    payload = data[head + 4 : end]
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if kind == "sha256" and fields.get("warc-type") != "revisit" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError("content of another digest")
    return end + 4, fields, payload


def _inflate(data: bytes, start: int) -> tuple[int, bytes, str | None]:
    """The gzip member at ``start``: its end, its text and what is wrong with it.

    Of a damaged member, the text before the fault and the fault's position.
    """
    member, at, text = zlib.decompressobj(wbits=31), start, []
    try:
        while not member.eof and at < len(data):
            text.append(member.decompress(data[at : at + INFLATE_BYTES]))
            at += INFLATE_BYTES
    except zlib.error as error:
        reason = str(error)
    else:
        end = min(at, len(data)) - len(member.unused_data)
        return end, b"".join(text), None if member.eof else "member without end"
    # What the last piece held before the fault comes out byte by byte.
    member = zlib.decompressobj(wbits=31)
    text = [member.decompress(data[start:at])]
    try:
        while at < len(data):
            text.append(member.decompress(data[at : at + 1]))
            at += 1
    except zlib.error:
        pass
    return at, b"".join(text), reason


def salvage(data: bytes) -> Iterator[Entry]:
    """All sound records of an archive, and the gaps between them.

    Takes gzip archives, plain ones and mixtures. Where a check fails (gzip
    sums, version line, lengths, digest), it looks for the next gzip member
    or version line that starts a sound record and goes on there; the bytes
    between are reported as a gap with the first reason. In a gzip member,
    positions are those of the member. Of a damaged one, the sound records
    before the fault are kept and the gap starts at the fault; it has no bytes
    if the archive was cut off there.
    """
    at, gap, reason = 0, None, ""
    kept: list[Entry] = []  # from the damaged member that the gap follows

    def closed(end: int) -> Iterator[Entry]:
        edge = min(gap, end)
        yield from (e._replace(end=edge) for e in kept)
        yield Entry("gap", edge, end, reason)

    while at < len(data):
        fault, before = at, []
        try:
            if data.startswith(_MEMBER, at):
                end, text, wrong = _inflate(data, at)
                inner = [Entry(e.kind, at, end, e.reason, e.fields, e.payload) for e in salvage(text)]
                if wrong:
                    while inner and inner[-1].kind == "gap":
                        inner.pop()
                    if inner:
                        fault, before = end, inner
                    raise ValueError(wrong)
            else:
                end, fields, payload = _parse(data, at)
                inner = [Entry("record", at, end, None, fields, payload)]
        except ValueError as error:
            if before and gap is not None:
                yield from closed(at)
            if before or gap is None:
                gap, reason, kept = fault, str(error), before
            found = _START.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap is not None:
            yield from closed(at)
            gap, kept = None, []
        yield from inner
        at = end
    if gap is not None:
        yield from closed(len(data))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Everything that the archives in a folder hold, one row per entry.

    ``kind`` is ``record`` or ``gap``. A gap names its bytes (``start`` to
    ``end``, exclusive) and the ``reason`` why they are set aside. An empty
    file has no entries. A task holds one archive file at a time, and hands over
    what it finds in parts.
    """

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in ENTRIES.split(", ")]
        for files in batches:
            for path, content in zip(files["path"], files["content"], strict=True):
                rows, size = [], 0
                for e in salvage(bytes(content)):
                    get = e.fields.get
                    record_id, refers_to = ((get(k) or "").strip("<>") or None for k in ("warc-record-id", "warc-refers-to"))
                    length = get("warc-payload-length", str(len(e.payload)))
                    digest = get("warc-payload-digest", "").rpartition(":")[2] or None
                    rows.append(
                        (path, e.kind, e.start, e.end, e.reason, record_id, get("warc-type"), get("warc-target-uri"),
                         refers_to, digest, int(length), e.payload)
                    )
                    size += len(e.payload)
                    if size >= READ_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInPandas(entries, ENTRIES)

