"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A seek table at
the end of each bundle, in the public seekable format (a skippable frame that
plain Zstandard readers ignore), lists the frames' sizes.  The index maps each
record's identifier to its frame and to its offset in the frame, so one record
is fetched by reading one frame.

Pages with equal payloads are stored once: the page with the smallest id is the
response, and the others are revisits that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.storage import new_run_dir, open_input, open_output, stage

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 512 << 20

# Shorter payloads are stored again: a revisit record would save nothing.
LEAST_REVISITED = 100

# The seekable format: magic numbers of the skippable frame and of its footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

RECORD_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, bundle string, frame_offset long, frame_bytes long, record_offset long"


def _record(page: dict, captured: str) -> bytes:
    """One WARC record; its block is an HTTP response, whose body a revisit leaves out."""
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{RECORD_ID}{page['page_id']}>",
        f"WARC-Date: {captured}",
        f"WARC-Target-URI: {quote(page['url'] or f'{RECORD_ID}{page['page_id']}', safe=_URI)}",
        f"WARC-Payload-Digest: sha256:{page['payload_digest']}",
        *([f"WARC-Refers-To: <{RECORD_ID}{page['refers_to']}>", f"WARC-Profile: {PROFILE}"] if revisit else []),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


# Characters that URIs keep as they are.
_URI = "%/:?#[]@!$&'()*+,;=-._~"


class BundleWriter:
    """Appends records to one bundle."""

    def __init__(self, uri: str):
        self.uri, self.file = uri, open_output(uri)
        self.offset, self.frames, self.records, self.size = 0, [], [], 0

    def add(self, page_id: int | None, record: bytes) -> Iterator[tuple]:
        """Add a record; gives the index rows of the frame that it completes."""
        self.records.append((page_id, self.size, record))
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            yield from self.flush()

    def flush(self) -> Iterator[tuple]:
        frame = zstandard.compress(b"".join(r for _, _, r in self.records), 3)
        self.file.write(frame)
        yield from ((page_id, self.uri, self.offset, len(frame), at) for page_id, at, _ in self.records)
        self.frames.append((len(frame), self.size))
        self.offset, self.records, self.size = self.offset + len(frame), [], 0

    def close(self) -> Iterator[tuple]:
        if self.records:
            yield from self.flush()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self.file.close()


def seek_table(uri: str) -> list[tuple[int, int]]:
    """Offset and compressed size of every frame, from the end of a bundle."""
    with open_input(uri) as file:
        size = file.size()
        file.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        file.seek(size - 9 - 8 * count)
        frames, offset = [], 0
        for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
            frames.append((offset, packed))
            offset += packed
        return frames


def read_frame(uri: str, offset: int, size: int) -> bytes:
    """The records of one frame."""
    with open_input(uri) as file:
        file.seek(offset)
        return zstandard.decompress(file.read(size))


def parse_record(frame: bytes, offset: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers and block of the record at ``offset``, and where the next one starts."""
    body = frame.index(b"\r\n\r\n", offset) + 4
    headers = dict(line.split(": ", 1) for line in frame[offset : body - 4].decode().split("\r\n")[1:])
    end = body + int(headers["Content-Length"])
    return headers, frame[body:end], end + 4


def _revisits(pages: DataFrame) -> DataFrame:
    """The pages with ``payload_digest``, and in ``refers_to`` the smaller page with an equal payload, if any."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
    ).withColumn("payload_digest", F.sha2(payload, 256))
    repeated = (
        pages.where(F.octet_length("html") >= LEAST_REVISITED)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    found = pages.join(stage(repeated, "repeated-payloads"), "payload_digest", "left")
    return found.withColumn("refers_to", F.when(F.col("page_id") > F.col("first_page"), F.col("first_page"))).drop("first_page")


def write_bundles(pages: DataFrame, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive the ``html`` of every page; returns the index, a row per page.

    ``pages`` has ``page_id``, ``url`` and ``html``.  A null html is archived as
    an empty payload, and a page without url under its record identifier.
    Pages without ``page_id`` are archived as responses.  Rows that repeat a
    page are archived once each.  Other columns are ignored.  ``captured`` is
    the date that records carry.
    """
    folder = new_run_dir(pages.sparkSession, "archive")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            names = ["page_id", "bundle", "frame_offset", "frame_bytes", "record_offset"]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        task, bundle = TaskContext.get().partitionId(), None
        for batch in batches:
            rows: list[tuple] = []
            for page in batch.to_pylist():
                bundle = bundle or BundleWriter(f"{folder}/{task:06d}-{uuid.uuid4().hex}.warc.zst")
                rows.extend(bundle.add(page["page_id"], _record(page, captured)))
                if bundle.offset >= BUNDLE_BYTES:
                    rows.extend(bundle.close())
                    bundle = None
            if rows:
                yield batch_of(rows)
        if bundle and (rows := list(bundle.close())):
            yield batch_of(rows)

    return stage(_revisits(pages).mapInArrow(write, INDEX), "archive-index")


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the bundles in an index: its headers as columns, and the ``payload``, null for revisits.

    ``payload_digest`` and ``payload_bytes`` of responses are taken from the
    payload as read, so they show damage; those of revisits are from the headers.
    """
    spark = index.sparkSession
    bundles = index.select("bundle").distinct()

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("bundle").to_pylist():
                offsets, sizes = zip(*seek_table(uri))
                yield pa.record_batch([pa.array([uri] * len(sizes)), pa.array(offsets), pa.array(sizes)], names=["bundle", "offset", "size"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
        types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        number = lambda name: None if name in (None, f"<{RECORD_ID}None>") else int(name[len(RECORD_ID) + 1 : -1])
        for batch in batches:
            for row in batch.to_pylist():
                frame, at, rows = read_frame(row["bundle"], row["offset"], row["size"]), 0, []
                while at < len(frame):
                    headers, block, at = parse_record(frame, at)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    if headers["WARC-Type"] == "response":
                        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
                    else:
                        digest, size = headers["WARC-Payload-Digest"].removeprefix("sha256:"), int(http.rpartition(b"Content-Length: ")[2])
                        payload = None
                    rows.append((
                        number(headers["WARC-Record-ID"]),
                        headers["WARC-Target-URI"],
                        headers["WARC-Type"],
                        digest,
                        size,
                        number(headers.get("WARC-Refers-To")),
                        payload,
                    ))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    spread = bundles.mapInArrow(frames, "bundle string, offset long, size long").repartition(
        spark.sparkContext.defaultParallelism * 4, "bundle", "offset"
    )
    return spread.mapInArrow(
        records,
        "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary",
    )
