"""WARC archives: writing pages as gzip members, and a reader that splits archives by byte range.

Each record is a gzip member of its own, as the format recommends. The reader cuts files into
byte ranges. A task looks for the gzip magic from the start of its range, takes a place as a
member only if it inflates to a WARC header, and owns the records that start inside its range; it
reads past the end of the range to finish the last one. So one large archive is read by many
tasks, wherever the cuts fall.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_STEP = 1 << 20


def member(data: bytes, level: int = 6) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record_id(page_id: int) -> str:
    """A record id that holds the page's number."""
    return f"<urn:uuid:{uuid.UUID(int=page_id & (1 << 64) - 1)}>"


def page_of(identifier: str) -> int:
    number = uuid.UUID(identifier.strip("<>").removeprefix("urn:uuid:")).int
    return number - (1 << 64) if number >> 63 else number


def page_record(page_id: int, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One page as a response record, or as a revisit of the page that holds the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if original is not None:
        lines += [f"WARC-Refers-To: {record_id(original)}", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _lines(date: str, level: int):
    """Records as the lines of a text file whose line end is a zero byte. A gzip member ends with
    the high byte of its size, which is zero below 16 MB; a larger one gets an empty member after it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = batch.slice(start, 64)
                out = []
                for page, url, payload, original in zip(*(rows.column(c).to_pylist() for c in ("page_id", "url", "payload", "original"))):
                    data = member(page_record(page, url, payload, original, date), level)
                    out.append((data if data[-1] == 0 else data + member(b"", level))[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])
    return run


def write_pages(pages: DataFrame, path: str, least: int = 1000, date: str = "2025-01-01T00:00:00Z", level: int = 1) -> None:
    """Write pages (page_id, url, html) as WARC records below a new folder.

    Of pages with the same payload of at least ``least`` bytes, the one with the largest id holds
    it and the others are revisits of that record. A NULL html is an empty payload; a NULL url
    gives a record without a target; rows without a page_id are left out. The folder is written
    by Spark's own committer, so lost or repeated tasks leave no partial or double records.
    """
    pages = pages.where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = pages.where(F.octet_length("payload") >= least).select("page_id", F.sha1("payload").alias("digest"))
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    revisits = digests.join(kept, "digest").where("page_id < original").groupBy("page_id").agg(F.max("original").alias("original"))
    lines = pages.join(revisits, "page_id", "left").mapInArrow(_lines(date, level), "value binary")
    lines.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def _http(block: bytes) -> tuple[int | None, bytes]:
    head, _, body = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    return int(length[1]) if length else None, body


def parse_record(data: bytes) -> dict | None:
    """The fields of an inflated WARC record; None if it isn't one."""
    head, _, rest = data.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/"):
        return None
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    block = rest[:int(fields.get("content-length", len(rest)))]
    length, payload = _http(block) if "application/http" in fields.get("content-type", "") else (len(block), block)
    return {"fields": fields, "payload": payload, "payload_bytes": length if length is not None else len(payload)}


class _Window:
    """A file read in steps; ``at(p)`` gives bytes from a position on."""

    def __init__(self, file, size: int):
        self.file, self.size, self.start, self.data = file, size, 0, b""

    def at(self, position: int, least: int = 1) -> bytes:
        if position < self.start or position + least > self.start + len(self.data):
            self.start, self.data = position, self.file.read_at(min(max(_STEP, least), self.size - position), position)
        return self.data[position - self.start:]


def _inflate(window: _Window, position: int) -> tuple[bytes, int] | None:
    """(content, end) of the gzip member at a position; None if there is none that holds a record
    or nothing at all."""
    unpacker, parts, at, checked = zlib.decompressobj(31), [], position, False
    while not unpacker.eof:
        if at >= window.size:
            return None
        data = window.at(at)
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            return None
        if not checked and sum(map(len, parts)) >= 5:
            checked = True
            if not b"".join(parts).startswith(b"WARC/"):
                return None
        at += len(data) - len(unpacker.unused_data)
    return b"".join(parts), at


def records_in(file, size: int, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """(offset, inflated record) of the members that start in [start, end)."""
    window, position = _Window(file, size), start
    while position < end:
        data = window.at(position, min(3, size - position))
        found = data.find(MAGIC)
        if found < 0:
            position += max(1, len(data) - 2)
            continue
        position += found
        if position >= end:
            return
        whole = _inflate(window, position)
        if whole is None:
            position += 1
            continue
        if whole[0]:
            yield position, whole[0]
        position = whole[1]


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyarrow import fs
    names = ["path", "offset", "record_type", "record_id", "target", "refers_to", "digest", "payload_bytes", "payload"]
    kinds = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]
    pack = lambda out: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
    for batch in batches:
        for row in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(row["path"])
            out, held = [], 0
            with store.open_input_file(path) as file:
                for offset, data in records_in(file, row["length"], row["start"], row["end"]):
                    record = parse_record(data)
                    if record is None:
                        continue
                    own = record["fields"]
                    out.append((row["path"], offset, own.get("warc-type"), own.get("warc-record-id"), own.get("warc-target-uri"),
                                own.get("warc-refers-to"), own.get("warc-payload-digest"), record["payload_bytes"], record["payload"]))
                    held += len(data)
                    if held > 1 << 23:
                        yield pack(out)
                        out, held = [], 0
            if out:
                yield pack(out)


def read_records(spark: SparkSession, path: str, split: int = 1 << 24) -> DataFrame:
    """All records of the gzip WARC files below a folder, in ranges of ``split`` bytes.

    Returns ``path``, ``offset``, ``record_type``, ``record_id``, ``target``, ``refers_to``, ``digest``,
    ``payload_bytes`` (of the full payload, also for revisits) and ``payload`` (without HTTP headers;
    empty for revisits). Bytes that aren't a WARC record are skipped.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split).cast("long"))).alias("start"))
    ranges = ranges.withColumn("end", F.least(F.col("start") + split, "length"))
    tasks = max(1, min(ranges.count(), 10_000))
    return ranges.repartition(tasks).mapInArrow(
        _read, "path string, offset long, record_type string, record_id string, target string, refers_to string, digest string, payload_bytes long, payload binary")


def page_index(records: DataFrame) -> DataFrame:
    """What an archive says of each page: ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in
    hex; computed from the payload where the record has it), ``record_type``, ``refers_to``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, refers, digests = (batch.column(c).to_pylist() for c in ("record_id", "refers_to", "digest"))
            kinds, payloads = batch.column("record_type"), batch.column("payload").to_pylist()
            hexed = [base64.b32decode(d.removeprefix("sha1:")).hex() if k == "revisit" else hashlib.sha1(p).hexdigest()
                     for k, p, d in zip(kinds.to_pylist(), payloads, digests)]
            yield pa.RecordBatch.from_arrays([
                pa.array(map(page_of, ids), pa.int64()), batch.column("payload_bytes"), pa.array(hexed), kinds,
                pa.array([page_of(x) if x else None for x in refers], pa.int64())],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    return records.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
