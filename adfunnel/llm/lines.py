"""Dropping lines that earlier documents already have, such as menus and licence lines.

Digests of all lines are range-partitioned and sorted by digest, document and
place, so a task streams through them and knows the first document with a line
when it meets the others.  Ranges are cut by document too, so that a line in a
third of all documents is spread over many tasks; only the first document of a
range's first line has to be compared with the ranges before.  What comes back
is no text, but a compressed bitmap of kept lines per document.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.storage import stage

# White space that does not count at the ends of a line.
BLANKS = " \t\n\x0b\x0c\r"

REPEAT_COLUMNS = ["first", "second", "doc_id", "copy", "at", "open"]


def line_digests(docs: DataFrame, least: int) -> DataFrame:
    """A 128-bit digest (``first``, ``second``) of every line of ``least`` characters or more, with its place ``at``.

    White space at the ends and the case of A-Z do not count.
    """
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", "copy", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    line = F.btrim("line", F.lit(BLANKS))
    key = F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    return lines.withColumn("line", line).where(F.char_length("line") >= least).select(
        F.xxhash64(key).alias("first"), F.xxhash64(F.lit(1), key).alias("second"), "doc_id", "copy", "at"
    )


def _stream_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted lines, those whose digest came with an earlier document.

    Lines of the first document with the range's first digest are ``open``: a
    range before may have the digest too.  The last row has no document's
    place: it tells the ranges after it who has the range's last digest.
    """
    last, owner, opening = None, 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        first, second, doc, copy, at = (c.to_numpy() for c in batch.columns)
        digests = np.stack([first, second], axis=1)
        starts = np.ones(len(doc), dtype=bool)
        starts[1:] = (digests[1:] != digests[:-1]).any(axis=1)
        starts[0] = last is None or tuple(digests[0]) != last
        runs = np.cumsum(starts)
        owners = np.concatenate([[owner], doc[starts]])[runs]
        opening = tuple(digests[0]) if opening is None else opening
        is_open = (first == opening[0]) & (second == opening[1]) & (doc == owners)
        found = (doc != owners) | is_open
        last, owner = tuple(digests[-1]), owners[-1]
        yield pa.record_batch([pa.array(c[found]) for c in (first, second, doc, copy, at, is_open)], names=REPEAT_COLUMNS)
    if last is not None:
        yield pa.record_batch([pa.array([v]) for v in (*last, owner)] + [pa.array([None], pa.int32())] * 2 + [pa.array([True])], names=REPEAT_COLUMNS)


def repeated_lines(digests: DataFrame) -> DataFrame:
    """The ``doc_id``, ``copy`` and ``at`` of all lines whose digest a document with a smaller id has."""
    keys = ["first", "second", "doc_id", "at"]
    ordered = digests.repartitionByRange(*keys).sortWithinPartitions(*keys)
    found = ordered.mapInArrow(_stream_repeats, "first long, second long, doc_id long, copy int, at int, open boolean")
    found = stage(found, "repeated-lines")
    # One row for each range.
    ends = found.where("at IS NULL").groupBy("first", "second").agg(F.min("doc_id").alias("owner"))
    late = found.where("open AND at IS NOT NULL").join(ends, ["first", "second"]).where("doc_id > owner")
    return found.where("NOT open").select("doc_id", "copy", "at").unionAll(late.select("doc_id", "copy", "at"))


def kept_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """A bitmap for each document that loses lines: ``doc_id``, ``copy`` and ``keep``.

    ``docs`` has ``copy`` too, which tells texts with one ``doc_id`` apart.
    ``keep`` has a bit per line, packed and compressed; lines after its end are kept.
    """
    repeats = repeated_lines(stage(line_digests(docs, least), "line-digests"))
    dropped = repeats.groupBy("doc_id", "copy").agg(F.collect_set("at").alias("dropped"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for at in batch.column("dropped"):
                at = at.values.to_numpy()
                bits = np.ones((at.max() // 8 + 1) * 8, dtype=np.uint8)
                bits[at] = 0
                maps.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.record_batch([batch.column("doc_id"), batch.column("copy"), pa.array(maps, pa.binary())], names=["doc_id", "copy", "keep"])

    return dropped.mapInArrow(pack, "doc_id long, copy int, keep binary")


def select_lines(text: str, keep: bytes) -> tuple[str, int]:
    """The text without the lines that a bitmap drops, and how many these are."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8)).tolist()
    lines = text.split("\n")
    kept = [line for line, bit in zip(lines, bits) if bit] + lines[len(bits) :]
    return "\n".join(kept), len(lines) - len(kept)


def drop_repeated_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """``doc_id``, the ``text`` without lines that earlier documents have, ``n_lines`` before that, and ``n_dropped``.

    "Earlier" goes by ``doc_id``; that document keeps all its lines.  Lines of
    fewer than ``least`` characters stay.  A null text reads as empty, which is
    one empty line.  Rows without ``doc_id`` lose no lines and take none from
    others; rows with one ``doc_id`` count as one document.  Other columns are
    ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("copy"), text.alias("text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, dropped = batch.column("text").to_pylist(), np.zeros(batch.num_rows, dtype=np.int64)
            lines = np.array([text.count("\n") + 1 for text in texts], dtype=np.int64)
            for k, keep in enumerate(batch.column("keep").to_pylist()):
                if keep is not None:
                    texts[k], dropped[k] = select_lines(texts[k], keep)
            columns = [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(lines), pa.array(dropped)]
            yield pa.record_batch(columns, names=["doc_id", "text", "n_lines", "n_dropped"])

    # Texts meet their bitmaps in a shuffle at every size, so that disk use grows with the input alone.
    keeps = stage(kept_lines(docs, least), "kept-lines").hint("merge")
    joined = docs.join(keeps, ["doc_id", "copy"], "left")
    return joined.select("doc_id", "text", "keep").mapInArrow(apply, "doc_id long, text string, n_lines long, n_dropped long")
