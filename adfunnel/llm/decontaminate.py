"""Finding benchmark items inside documents.

An item leaks into a document when the document holds most of its word
shingles.  Items are short and documents long, so their Jaccard similarity says
little; what counts is containment.  Items are partitioned by size, and each is
reduced to a bottom-k MinHash sketch whose k depends on the size: so many of
its smallest shingle fingerprints that a document holding the demanded share
of the item must hold one of them.  Sketches therefore find every match.  The
matches are then verified by exact containment of the whole shingle set.

Every document is read once for each block of items and never shuffled.  A
block has a bounded size, so what is sent to the tasks does not grow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.words import mix, pieces, shingle_hashes

# Characters of benchmark text that are searched for at once.
BLOCK_CHARS = 64_000_000

SIZE_FACTOR = 1.5


class ItemSketches:
    """The shingle sets of one block of items, and their sketches in one sorted table."""

    def __init__(self, items: pa.Table, size: int, share: float):
        """``items`` has ``item_id`` and ``text``; those without a whole shingle are left out."""
        column = items.column("text").combine_chunks()
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        hashes, first = shingle_hashes(column, size, short=False)
        ids = items.column("item_id").to_pylist()
        sets = [(ids[k], np.unique(hashes[first[k] : first[k + 1]])) for k in range(len(ids)) if first[k] < first[k + 1]]
        self.ids, self.sets = [i for i, _ in sets], [s for _, s in sets]
        self.least = [int(np.ceil(share * len(s) - 1e-9)) for s in self.sets]
        keys, owners = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)]
        for band in self._bands():
            k = max(len(self.sets[i]) - self.least[i] + 1 for i in band)
            for i in band:
                order = np.argsort(mix(self.sets[i]))[:k]
                keys.append(self.sets[i][order])
                owners.append(np.full(len(order), i))
        order = np.argsort(np.concatenate(keys), kind="stable")
        self.keys, self.owners = np.concatenate(keys)[order], np.concatenate(owners)[order]

    def _bands(self) -> list[list[int]]:
        """Items of about equal size, whose sketches have one length."""
        bands: dict[int, list[int]] = {}
        for i, s in enumerate(self.sets):
            bands.setdefault(int(np.log(len(s)) / np.log(SIZE_FACTOR)), []).append(i)
        return list(bands.values())

    def search(self, shingles: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Document number, item number and shared shingles of every match."""
        if not len(self.keys) or not len(shingles):
            return
        at = np.searchsorted(self.keys, shingles)
        hits = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == shingles)
        docs = np.searchsorted(first, hits, side="right") - 1
        for doc in np.unique(docs):
            own = np.unique(shingles[first[doc] : first[doc + 1]])
            found = np.unique(shingles[hits[docs == doc]])
            low, high = np.searchsorted(self.keys, found), np.searchsorted(self.keys, found, side="right")
            for item in np.unique(np.concatenate([self.owners[a:b] for a, b in zip(low, high)])):
                wanted = self.sets[item]
                shared = int((own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted).sum())
                if shared >= self.least[item]:
                    yield int(doc), int(item), shared


def find_leaks(docs: DataFrame, items: DataFrame, size: int = 5, share: float = 0.8) -> DataFrame:
    """Documents that hold at least ``share`` of an item's ``size``-word shingles.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  Returns a row per document and item found in it: ``doc_id``,
    ``item_id``, ``n_shared`` and ``containment``.  A-Z are read in lower case.

    Null and empty texts match nothing, nor do items of fewer than ``size``
    words, which are too short to prove a leak.  Repeated rows are reported
    once each.  Other columns are ignored.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        sketches = docs.sparkSession.sparkContext.broadcast(ItemSketches(own.toArrow(), size, share))

        def search(batches: Iterator[pa.RecordBatch], sketches=sketches) -> Iterator[pa.RecordBatch]:
            table = sketches.value
            for batch in pieces(batches, "text"):
                ids = batch.column("doc_id")
                rows = [
                    (ids[doc].as_py(), table.ids[item], shared, shared / len(table.sets[item]))
                    for doc, item, shared in table.search(*shingle_hashes(batch.column("text"), size, short=False))
                ]
                if rows:
                    types = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                    yield pa.record_batch(columns, names=["doc_id", "item_id", "n_shared", "containment"])

        part = docs.mapInArrow(search, "doc_id long, item_id long, n_shared long, containment double")
        found = part if found is None else found.unionAll(part)
    return found
