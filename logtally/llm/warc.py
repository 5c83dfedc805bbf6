"""Web archives: writing pages as WARC records, and reading archives that may be damaged.

The reader checks every record (version line, headers, declared length, closing blank lines,
payload digest). When a check fails it does not give up: it searches for the next compressed
member or version line from which a record can be read, goes on there, and reports the bytes in
between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.storage import saved

END = "\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d\.\d\r?\n")
_MEMBER = b"\x1f\x8b\x08"
_START = re.compile(_VERSION.pattern + b"|" + re.escape(_MEMBER))
_BYTES_AT_ONCE = 1 << 20
#: Pages of up to this many bytes share archives.
_SMALL = 1 << 18
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS = (
    "archive string, offset long, length long, gap string, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a string or binary column: 20 bits at a time from the hexadecimal digest."""
    digest = F.sha1(payload)
    letters = []
    for at in range(8):
        bits = F.conv(F.substring(digest, 5 * at + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(_BASE32), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def write_pages(
    pages: DataFrame,
    folder: str,
    id: str = "page_id",
    url: str = "url",
    html: str = "html",
    least_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one record per row of ``pages`` into archives below ``folder``.

    Of rows whose payloads are equal and at least ``least_bytes`` long, the one with the
    smallest id is written in full (``response``); the others become ``revisit`` records that
    name it. Shorter payloads are always written in full. A null payload counts as empty. Rows
    without an id come after all others; rows that repeat the smallest id are all responses.
    No archive holds more than about ``archive_bytes`` of payloads, or more than one record if that is larger.
    A record's id is ``urn:page:<id>``; a revisit keeps the HTTP headers of its response, and so
    the length of the full payload.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(
        F.col(id).alias("id"),
        F.regexp_replace(F.col(url), r"[\r\n]", "").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("bytes"),
        payload_digest(payload).alias("digest"),
    )
    # Spark cuts files by records, so pages are written by size: each class has payloads of up to 16 times the size before.
    size = F.when(F.col("bytes") < _SMALL, 0).otherwise(F.ceil(F.log2(F.col("bytes") / _SMALL + 1e-9) / 4)).cast("int")
    sizes = [r["size"] for r in rows.select(size.alias("size")).distinct().collect()]
    shared = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    # Written first, so that its size is known: pages are then not shuffled for a few shared digests.
    shared = saved(shared.where("n > 1 and first is not null").select("digest", "first"))
    rows = rows.join(shared, "digest", "left")
    again = (F.col("bytes") >= least_bytes) & F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    rows = rows.withColumn("again", again)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit(END))
    urn = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))
    refers = F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
        F.col("first").cast("string"),
        F.lit(">\r\n"),
    )
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(F.col("again"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        urn,
        F.lit("\r\nWARC-Date: "),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), "url"), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.lit("\r\n"),
        F.when(F.col("again"), refers).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(F.col("again"), 0).otherwise(F.col("bytes")),
        F.lit(END),
        http,
        F.when(F.col("again"), "").otherwise(F.col("payload")),
    )
    for k in sizes or [0]:
        most = max(1, archive_bytes // (_SMALL << 4 * k))
        part = rows.where(size == k) if len(sizes) > 1 else rows
        part.select(record.alias("value")).write.mode("append").option("lineSep", END).option("maxRecordsPerFile", most).text(folder)


def read_archive(data: bytes) -> Iterator[dict]:
    """Records of one archive, plain or compressed, and a row with ``gap`` set for every stretch that cannot be read.

    Offsets and lengths count bytes of the stored file; records inside one compressed member
    share the member's. Of bytes that belong to no record, nothing is lost without such a row.
    """
    yield from _records(data, _START)


def _records(data: bytes, start: re.Pattern) -> Iterator[dict]:
    """Records and gaps of ``data``; after every failed check the search goes on at the next match of ``start``.

    A damaged member may show a version line of its own, and a damaged record may be followed by
    members, so each place is read as what it looks like.
    """
    at, lost, reason = 0, None, ""
    while at < len(data):
        if start is _START and data.startswith(_MEMBER, at):
            rows, end, failed = _member(data, at)
        else:
            record, end, failed = _record(data, at)
            rows = [record]
        if failed:
            lost, reason = (at, failed) if lost is None else (lost, reason)
            following = start.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost is not None:
            yield {"offset": lost, "length": at - lost, "gap": reason}
            lost = None
        for row in rows:
            yield row | {"offset": at, "length": end - at}
        at = end
    if lost is not None:
        yield {"offset": lost, "length": len(data) - lost, "gap": reason}


def _member(data: bytes, at: int) -> tuple[Iterator[dict], int, str]:
    """Records and gaps of the compressed member at ``at``, where it ends, and the check that failed, if any."""
    member, parts, end = zlib.decompressobj(31), [], at
    try:
        while not member.eof and end < len(data):
            parts.append(member.decompress(data[end : end + _BYTES_AT_ONCE]))
            end = min(end + _BYTES_AT_ONCE, len(data))
    except zlib.error:
        return iter(()), at, "compressed member is damaged"
    if not member.eof:
        return iter(()), at, "compressed member is cut off"
    content = b"".join(parts)
    if not _VERSION.search(content):
        return iter(()), at, "compressed member holds no record"
    return _records(content, _VERSION), end - len(member.unused_data), ""


def _headers(block: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in block.splitlines()[1:])
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in lines}


def _record(data: bytes, at: int) -> tuple[dict, int, str]:
    """The record at ``at``, where it ends, and the check that failed, if any."""
    if not _VERSION.match(data, at):
        return {}, at, "no version line"
    body = data.find(b"\r\n\r\n", at)
    if body < 0:
        return {}, at, "headers do not end"
    headers, body = _headers(data[at:body]), body + 4
    size = headers.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        return {}, at, "no content length"
    end = body + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        return {}, at, "record does not end where it says"
    payload, kind, declared = data[body:end], headers.get("warc-type"), None
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        declared = _headers(head).get("content-length", "")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "revisit":
        length, payload = int(declared) if declared and declared.isdigit() else None, None
    else:
        length, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest not in (None, found):
            return {}, at, "payload does not match its digest"
        digest = found
    return {
        "record_type": kind,
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": length,
        "payload": payload,
    }, end + 4, ""


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """All records below ``folder`` and all gaps, with the columns of ``RECORDS``.

    ``gap`` is null for records and names the failed check for quarantined stretches. Each
    archive is read whole by one task, so archives should be well below 2 GB. Without
    ``payload`` that column is null; digests are checked either way.
    """
    names = [x.split()[0] for x in RECORDS.split(", ")]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, data in zip(frame["path"], frame["content"], strict=True):
                rows = []
                for row in read_archive(bytes(data)):
                    rows.append(row | {"archive": path} | ({} if payload else {"payload": None}))
                    if len(rows) == 1000:
                        yield _typed(rows, names)
                        rows = []
                yield _typed(rows, names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "content").mapInPandas(read, RECORDS)


def _typed(rows: list[dict], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names).astype(object)
    return frame.where(frame.notna(), None).astype({"payload_bytes": "Int64"})


def page_records(records: DataFrame) -> DataFrame:
    """Per page record: ``page_id, payload_bytes, payload_digest, record_type, refers_to``, ids taken from their URNs."""

    def number(urn: str) -> Column:
        return F.nullif(F.regexp_extract(urn, "urn:page:(-?[0-9]*)>", 1), F.lit("")).cast("long")

    return records.where("gap is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
