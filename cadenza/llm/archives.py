"""Web archives with a two-level index of captures.

Pages become WARC records, each compressed by itself, so that one can be read
from its place in a file. The index sorts captures by their URL with the host
reversed, packs runs of them into compressed blocks, and keeps the first and
last key of each block in a sparse directory. A lookup searches the directory
and opens only blocks that can hold the key.
"""

from __future__ import annotations

import json
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.batches import cut, stored, with_small

#: Records in a file, captures in an index block at least, and most blocks the directory may list.
FILE_RECORDS, BLOCK_LINES, DIRECTORY = 4000, 1000, 100_000
CAPTURE = ("key string, url string, page_id long, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, file string, offset long, length long")
_COLUMNS = [part.split()[0] for part in CAPTURE.split(", ")]


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that a site's pages sort together: ``org,example,www)/path``."""
    match = re.match(r"(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)(.*)", url or "", re.S)
    if not match:
        return url or ""
    return ",".join(reversed(match[1].lower().split("."))) + ")" + (match[2] or "/")


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, html: str | None, least: int, kept: int | None) -> bytes:
    payload = (html or "").encode("utf-8", "surrogatepass")
    revisit = len(payload) >= least and kept is not None and kept != page_id
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": json.dumps(page_id),
            "WARC-Target-URI": json.dumps(url), "WARC-Payload-Digest": f"sha1:{_digest(payload)}", "WARC-Payload-Length": len(payload)}
    if revisit:
        head["WARC-Refers-To"] = kept
    body = b"" if revisit else payload
    head["Content-Length"] = len(body)
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    data = b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, path: str, least: int = 0) -> None:
    """Write a record for every row ``(page_id, url, html)`` into archive files under ``path``.

    Of records with equal payloads of at least ``least`` bytes the one with the
    largest ``page_id`` is a response, and others revisit it. A NULL html is an
    empty payload. Rows without an id revisit others but are never revisited.
    """
    digests = pages.select("page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    kept = stored(digests.groupBy("digest").agg(F.max("page_id").alias("kept")))
    rows = with_small(pages.select("page_id", "url", "html").withColumn("digest", F.sha1(F.coalesce("html", F.lit("")).cast("binary"))), kept, ["digest"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches, "html"):
            made = [_record(p, u, h, least, k) for p, u, h, k in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "kept")), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([_without_end(x) for x in made], pa.binary())], ["value"])

    # The text writer puts bytes as they are and ends each record with the zero byte that was taken off.
    (rows.select("page_id", "url", "html", "kept").mapInArrow(records, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def _without_end(member: bytes) -> bytes:
    """A gzip member without its last byte, which is zero if it holds less than 16 MiB.

    A longer record is followed by an empty member, which ends in zero as well.
    """
    if member[-1]:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member += packer.flush()
    return member[:-1]


def _members(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of every record in an archive file."""
    at, view = 0, memoryview(data)
    while at < len(data):
        start, parts = at, zlib.decompressobj(31)
        pieces, size = [], 4096
        while not parts.eof and at < len(data):
            piece = view[at:at + size]
            pieces.append(parts.decompress(piece))
            at += len(piece) - len(parts.unused_data)
            size *= 2
        if content := b"".join(pieces):
            yield start, at - start, content


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and body of one record."""
    head, _, body = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, body[:int(fields["Content-Length"])]


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read archive files back: one capture row per record, with its place.

    The digest of a response is taken from the payload that was read.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist(), strict=True):
                rows = []
                for offset, length, content in _members(data):
                    fields, body = parse_record(content)
                    url, kind = json.loads(fields["WARC-Target-URI"]), fields["WARC-Type"]
                    digest = _digest(body) if kind == "response" else fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((url_key(url), url, json.loads(fields["WARC-Record-ID"]), kind, int(fields["WARC-Refers-To"]) if kind == "revisit" else None,
                                 len(body) if kind == "response" else int(fields["WARC-Payload-Length"]), digest, file, offset, length))
                if rows:
                    yield _captures(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(parse, CAPTURE)


def _captures(rows: list) -> pa.RecordBatch:
    kinds = [pa.string() if " string" in part else pa.int64() for part in CAPTURE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], _COLUMNS)


def build_index(captures: DataFrame) -> DataFrame:
    """Blocks of captures ``(block, first, last, lines)`` in the order of their keys.

    Blocks grow with the number of captures, so that the directory, which is
    ``first`` and ``last`` of every block, keeps its size bound.
    """
    captures = stored(captures)
    lines = max(BLOCK_LINES, -(-captures.count() * 2 // DIRECTORY))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: list[dict]) -> pa.RecordBatch:
            data = zlib.compress("\n".join(json.dumps(list(r.values())) for r in rows).encode())
            return pa.RecordBatch.from_pydict({"first": [rows[0]["key"]], "last": [rows[-1]["key"]], "lines": [data]})

        waiting: list[dict] = []
        for batch in batches:
            waiting += batch.to_pylist()
            while len(waiting) >= lines:
                yield block(waiting[:lines])
                waiting = waiting[lines:]
        if waiting:
            yield block(waiting)

    order = ["key", "page_id", "file", "offset"]  # captures of one URL may span partitions
    blocks = captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, "first string, last string, lines binary")
    return stored(blocks.select(F.monotonically_increasing_id().alias("block"), "*"))


def look_up(index: DataFrame, urls: DataFrame) -> DataFrame:
    """All captures of the URLs in ``urls``, once each; a NULL URL finds captures without one."""
    directory = index.select("block", "first", "last").orderBy("last", "first").toArrow()
    shared = index.sparkSession.sparkContext.broadcast([directory[c].to_pylist() for c in ("block", "first", "last")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, first, last = shared.value
        first, last = np.array(first, object), np.array(last, object)
        for batch in batches:
            keys = [url_key(u) for u in batch.column("url").to_pylist()]
            low, high = np.searchsorted(last, np.array(keys, object)), np.searchsorted(first, np.array(keys, object), side="right")
            found = [(k, blocks[b]) for k, x, y in zip(keys, low, high, strict=True) for b in range(x, y)]
            yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in found], pa.string()), "block": pa.array([b for _, b in found], pa.int64())})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("lines").to_pylist():
                yield _captures([json.loads(line) for line in zlib.decompress(data).decode().split("\n")])

    wanted = stored(urls.select("url").distinct().mapInArrow(search, "key string, block long").distinct())
    opened = index.join(wanted.select("block").distinct(), "block", "left_semi").select("lines")
    return opened.mapInArrow(unpack, CAPTURE).join(wanted.select("key").distinct(), "key", "left_semi")


def read_record(spark: SparkSession, file: str, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """One record, read from its range of a file in any store that Spark can read."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(offset)
        data = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
    finally:
        stream.close()
    return parse_record(zlib.decompress(data, 31))
