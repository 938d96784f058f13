"""Groups of documents whose sets of word shingles are similar.

Candidates come from PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient
Exact Set-Similarity Joins", VLDB 2006).  Sets are put in bands of about equal
size.  The domain of shingles is cut into parts, so many that two similar sets
differ by at most one shingle in one of them; each part is cut again, and every
choice of all but one of its subparts is a signature.  So similar sets always
share a signature, and no link is missed.

All sets with a signature are tied to the smallest of them.  A set's
neighbourhood, itself and all that are tied to it, then holds every similar
pair; its sets are compared exactly in one task, or in blocks when there are
many.  Pairs are never written out: a task returns only ties that connect what
it found similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.llm.storage import stage
from adfunnel.llm.words import mix, pieces, shingle_hashes
from adfunnel.operators.components import connected_components

SUBPARTS = 3

# One part more for so many that are needed, so that weak signatures can be left out.
SPARE = 9

# Sets compared with each other in one step.
BLOCK = 1000


def size_bands(percent: int, most: int) -> np.ndarray:
    """The largest size of each band up to that of size ``most``, and of the next.

    Similar sets lie in one band or in neighbouring ones.
    """
    tops, low = [], 1
    while low <= most:
        tops.append(100 * low // percent)
        low = tops[-1] + 1
    return np.array([*tops, 100 * low // percent], dtype=np.int64)


def signatures(elements: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the sets ``elements[first[k] : first[k + 1]]``, and the number of each one's set.

    A signature of empty subparts is weak: many unlike sets share it.
    Similar sets agree in more parts than are spare, so weak signatures are only
    needed for sets that have them in more parts than that.
    """
    sizes = np.diff(first)
    tops = size_bands(percent, int(sizes.max(initial=1)))
    band = np.searchsorted(tops, sizes)
    subpart = (mix(elements) % np.uint64(SUBPARTS)).astype(np.int64)
    values = mix(elements + np.uint64(1))
    found, owners = [], []
    for own in (band, band + 1):
        needed = 2 * tops[own] * (100 - percent) // (100 + percent) // 2 + 1
        spare = 2 + needed // SPARE
        counts = np.where(sizes > 0, needed + spare, 0)
        cells = np.concatenate([[0], np.cumsum(counts)])
        part = ((elements >> np.uint64(8)) % np.repeat(counts, sizes).astype(np.uint64)).astype(np.int64)
        sums = np.zeros(cells[-1] * SUBPARTS, dtype=np.uint64)
        np.add.at(sums, (np.repeat(cells[:-1], sizes) + part) * SUBPARTS + subpart, values)
        sums = sums.reshape(-1, SUBPARTS)
        kept = sums.sum(axis=1, keepdims=True, dtype=np.uint64) - sums
        owner = np.repeat(np.arange(len(sizes)), counts)
        weak = kept == 0
        many = np.bincount(owner, weak.any(axis=1), len(sizes)) > spare
        salt = mix((own[owner] << 32 | (np.arange(cells[-1]) - cells[:-1][owner])).astype(np.uint64))
        keys = mix(kept + salt[:, None] + np.arange(SUBPARTS, dtype=np.uint64))
        needed = ~weak | many[owner][:, None]
        found.append(keys[needed])
        owners.append(np.repeat(owner, needed.sum(axis=1)))
    return np.concatenate(found), np.concatenate(owners)


def _distinct_sets(column: pa.Array, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The shingle set of each row, sorted, and two fingerprints of it."""
    hashes, first = shingle_hashes(column, size, short=True)
    sets = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
    prints = [[mix(s).sum(dtype=np.uint64), mix(s + np.uint64(1)).sum(dtype=np.uint64)] for s in sets]
    return sets, np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64)


def _set_rows(docs: DataFrame, size: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets, prints = _distinct_sets(batch.column("text"), size)
            columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, prints.T)]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "set_id", "check"])

    return docs.mapInArrow(read, "doc_id long, n_shingles long, set_id long, check long")


def _ties(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each set with the smallest that shares a signature with it: ``set_id`` and ``centre``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets, prints = _distinct_sets(batch.column("text"), size)
            _, once = np.unique(prints[:, 0], return_index=True)
            sets = [sets[k] for k in once]
            first = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
            if first[-1]:
                keys, owners = signatures(np.concatenate(sets), first, percent)
                ids = prints[once, 0][owners]
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(ids)], names=["signature", "set_id"])

    signed = docs.select("text").mapInArrow(sign, "signature long, set_id long")
    centre = F.min("set_id").over(Window.partitionBy("signature"))
    return signed.withColumn("centre", centre).where("centre < set_id").select("set_id", "centre").distinct()


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share."""
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(places, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    kept = shared[places]
    owners, columns = owners[kept], column[places[kept]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(columns, [low, low + 4096])
        held = np.zeros((len(sets), 4096), dtype=np.float32)
        held[owners[a:b], columns[a:b] - low] = 1
        total += held @ held.T
    return total


def _connect(similar: np.ndarray) -> np.ndarray:
    """For each row of a similarity matrix, the first row that it is connected to."""
    label = np.full(len(similar), -1)
    for start in range(len(similar)):
        if label[start] < 0:
            label[start], reached = start, [start]
            while reached:
                new = np.flatnonzero(similar[reached].any(axis=0) & (label < 0))
                label[new] = start
                reached = new.tolist()
    return label


def similar_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` (the size of its set of ``size``-word
    shingles) and ``component_id``, the smallest ``doc_id`` that links lead to.
    A text of fewer words has its whole sequence as its one shingle.  A-Z are
    read in lower case.  Null, empty and blank texts have no shingles and no
    links.  Rows without ``doc_id`` take part, but are never the smallest unless
    alone.  Repeated rows are kept.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stage(_set_rows(docs, size), "shingle-sets")
    first = sets.where("n_shingles > 0").groupBy("set_id", "check").agg(F.min("doc_id").alias("first_doc"))
    first = stage(first, "distinct-sets")

    ties = stage(_ties(docs, size, percent), "set-ties")
    members = ties.unionAll(ties.select(F.col("centre").alias("set_id"), "centre").distinct())
    members = members.join(first.select("set_id", "first_doc"), "set_id")
    counts = members.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("first_doc"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = (
        members.join(counts, "centre")
        .withColumn("block", block)
        .withColumn("other", others)
        .select("first_doc", "centre", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    texts = spread.join(docs, spread.first_doc == docs.doc_id).select("centre", "low", "high", "doc_id", "text")

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        sets = [s for batch in pieces(group.to_batches(), "text") for s in _distinct_sets(batch.column("text"), size)[0]]
        sizes = np.array([len(s) for s in sets])
        shared = _overlaps(sets)
        label = _connect(100 * shared >= percent * (sizes[:, None] + sizes - shared))
        tied = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"u": pa.array(ids[tied]), "v": pa.array(ids[label[tied]])})

    links = stage(texts.groupBy("centre", "low", "high").applyInArrow(compare, "u long, v long"), "similar-pairs")
    linked = links.select(F.col("u").alias("node")).unionAll(links.select(F.col("v").alias("node"))).distinct()
    components = stage(connected_components(linked, links), "components")
    classes = first.join(components, first.first_doc == components.node, "left")
    classes = stage(classes.select("set_id", "check", F.coalesce("component", "first_doc").alias("component_id")), "set-classes")
    return sets.join(classes, ["set_id", "check"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
