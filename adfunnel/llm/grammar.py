"""Token id files compressed by a grammar of repeated pairs.

Ids are kept in shards.  Within a shard, frequent pairs of neighbouring symbols
are replaced by new symbols, again and again (Larsson and Moffat's Re-Pair,
many pairs a round), until no pair is frequent.  A shard stores its rules, how many ids each new symbol
expands to, and where each document starts, so any span of a document is
decoded without its neighbours.

Layout of a shard, all little-endian: ``HEADER``; the rules as pairs of unsigned
32-bit symbols; the expansion length of each rule (unsigned 32-bit); document
ids, first symbols and first token of each document (signed 64-bit, the last
two with a closing entry); then the symbols, ``width`` bytes each.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.llm.storage import new_run_dir, open_input, open_output, stage
from adfunnel.llm.tokens import ragged_take, word_tokenizer
from adfunnel.llm.words import pieces

# Magic, bytes a symbol, first new symbol, then numbers of rules, documents and symbols.
HEADER = struct.Struct("<4sIIIQQ")
MAGIC = b"TKGR"

# The first round takes the most frequent pairs, found without sorting.
QUICK_ROUNDS = 1
RULES_A_ROUND = 8192
LEAST_REPEATS = 8
BINS = 20

# Stands for a missing document id in files.
NO_ID = -(2**63)


def _replace_pairs(symbols: np.ndarray, opens: np.ndarray, new: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace the frequent pairs of one round; ``opens`` marks documents' first symbols, which end no pair."""
    keys = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
    bins = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BINS)).astype(np.int64)
    counts = np.bincount(bins, minlength=1 << BINS)
    pairs = np.zeros(1 << BINS, dtype=np.uint64)
    pairs[bins] = keys
    chosen = counts >= max(LEAST_REPEATS, np.partition(counts, -RULES_A_ROUND)[-RULES_A_ROUND])
    at = np.flatnonzero(chosen[bins] & ~opens[1:])
    at = at[pairs[bins[at]] == keys[at]]
    # Of pairs that overlap in a run, every other one is replaced.
    starts = np.diff(at, prepend=-2) != 1
    at = at[(at - at[starts][np.cumsum(starts) - 1]) % 2 == 0] if len(at) else at
    exact = np.bincount(bins[at], minlength=1 << BINS)
    rules = np.flatnonzero(exact >= LEAST_REPEATS)
    number = np.zeros(1 << BINS, dtype=np.uint32)
    number[rules] = new + np.arange(len(rules), dtype=np.uint32)
    at = at[exact[bins[at]] >= LEAST_REPEATS]
    return *_put(symbols, opens, at, number[bins[at]]), pairs[rules]


def _put(symbols: np.ndarray, opens: np.ndarray, at: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put a new symbol in place of each pair that starts at ``at``."""
    symbols = symbols.copy()
    symbols[at] = new
    kept = np.ones(len(symbols), dtype=bool)
    kept[at + 1] = False
    return symbols[kept], opens[kept]


def _every_other(at: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which positions to keep so that no equal values are neighbours."""
    starts = (np.diff(at, prepend=-2) != 1) | np.append(True, values[1:] != values[:-1])
    return (at - at[starts][np.cumsum(starts) - 1]) % 2 == 0


def _replace_left_pairs(symbols: np.ndarray, opens: np.ndarray, new: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``_replace_pairs``, but with exact counts: it finds no pair only if none is frequent."""
    keys = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
    bins = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BINS)).astype(np.int64)
    at = np.flatnonzero((np.bincount(bins, minlength=1 << BINS) >= LEAST_REPEATS)[bins] & ~opens[1:])
    if len(at):
        at = at[_every_other(at, keys[at])]
    pairs, which, counts = np.unique(keys[at], return_inverse=True, return_counts=True)
    frequent = counts[which] >= LEAST_REPEATS
    at, which = at[frequent], which[frequent]
    if not len(at):
        return symbols, opens, pairs[:0]
    # Of pairs that overlap, the more frequent one is replaced, so the most frequent pair always is.
    rank = np.empty(len(pairs), dtype=np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(pairs))
    own, touch = rank[which], np.diff(at) == 1
    wins = np.ones(len(at), dtype=bool)
    wins[1:] &= ~touch | (own[1:] > own[:-1])
    wins[:-1] &= ~touch | (own[:-1] > own[1:])
    at, which = at[wins], which[wins]
    rules = np.flatnonzero(np.bincount(which, minlength=len(pairs)) >= LEAST_REPEATS)
    number = np.zeros(len(pairs), dtype=np.uint32)
    number[rules] = new + np.arange(len(rules), dtype=np.uint32)
    taken = number[which] > 0
    return *_put(symbols, opens, at[taken], number[which[taken]]), pairs[rules]


def compress(doc_ids: np.ndarray, ids: np.ndarray, first: np.ndarray) -> bytes:
    """One shard of documents; ``first`` has each one's first id, plus the end, and no document is empty."""
    new = base = int(ids.max()) + 1
    symbols, opens, rules = ids.astype(np.uint32), np.zeros(len(ids), dtype=bool), []
    opens[first[:-1]] = True
    while len(symbols) > 1:
        replace = _replace_pairs if len(rules) < QUICK_ROUNDS else _replace_left_pairs
        symbols, opens, found = replace(symbols, opens, new)
        rules.append(found)
        new += len(found)
        if not len(found) and replace is _replace_left_pairs:
            break
    pairs = np.concatenate([*rules, np.empty(0, dtype=np.uint64)])
    pairs = np.stack([pairs >> np.uint64(32), pairs & np.uint64(2**32 - 1)], axis=1).astype("<u4")
    lengths = [1] * base
    for left, right in pairs.tolist():
        lengths.append(lengths[left] + lengths[right])
    width = 2 if new <= 1 << 16 else 3 if new <= 1 << 24 else 4
    return b"".join([
        HEADER.pack(MAGIC, width, base, len(pairs), len(doc_ids), len(symbols)),
        pairs.tobytes(),
        np.array(lengths[base:], dtype="<u4").tobytes(),
        doc_ids.astype("<i8").tobytes(),
        np.append(np.flatnonzero(opens), len(symbols)).astype("<i8").tobytes(),
        first.astype("<i8").tobytes(),
        np.ascontiguousarray(symbols.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width]).tobytes(),
    ])


class Shard:
    """One shard in an open file, ``offset`` bytes from its start."""

    def __init__(self, file, offset: int = 0):
        file.seek(offset)
        magic, self.width, self.base, rules, docs, self.n_symbols = HEADER.unpack(file.read(HEADER.size))
        if magic != MAGIC:
            raise ValueError("not a token shard")
        array = lambda kind, n: np.frombuffer(file.read(n * np.dtype(kind).itemsize), dtype=kind)
        pairs = array("<u4", 2 * rules).reshape(-1, 2)
        lengths = array("<u4", rules).astype(np.int64)
        self.doc_ids, self.symbol_at, self.token_at = array("<i8", docs), array("<i8", docs + 1), array("<i8", docs + 1)
        self.file, self.symbols_from = file, file.tell()
        expanded: list[bytes] = []
        ids = lambda s: expanded[s - self.base] if s >= self.base else struct.pack("<I", s)
        for left, right in pairs.tolist():
            expanded.append(ids(left) + ids(right))
        self.lengths = np.concatenate([np.ones(self.base, dtype=np.int64), lengths])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.expanded = np.concatenate([np.arange(self.base, dtype="<u4"), np.frombuffer(b"".join(expanded), dtype="<u4")])

    def _symbols(self, first: int, last: int) -> np.ndarray:
        self.file.seek(self.symbols_from + first * self.width)
        raw = np.frombuffer(self.file.read((last - first) * self.width), dtype=np.uint8).reshape(-1, self.width)
        out = np.zeros((len(raw), 4), dtype=np.uint8)
        out[:, : self.width] = raw
        return out.view("<u4").ravel()

    def all_ids(self) -> np.ndarray:
        """The ids of all documents in a row."""
        symbols = self._symbols(0, self.n_symbols)
        return ragged_take(self.expanded, self.starts[symbols], self.lengths[symbols])

    def span(self, doc: int, start: int, length: int) -> np.ndarray:
        """``length`` ids of the shard's ``doc``-th document from ``start`` on; reads that document alone."""
        symbols = self._symbols(int(self.symbol_at[doc]), int(self.symbol_at[doc + 1]))
        ends = np.cumsum(self.lengths[symbols])
        low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, start + length) + 1
        symbols = symbols[low:high]
        skipped = start - int(ends[low - 1]) if low else start
        return ragged_take(self.expanded, self.starts[symbols], self.lengths[symbols])[skipped : skipped + length]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of every ``text`` in ascending ``doc_id`` order; returns the index, a row per shard.

    A document's ids are those of its text and then ``end_id``, which alone
    stands for a null or empty text.  Rows without ``doc_id`` come first; repeated
    ones stay neighbours.
    An index row has the ``file``, the shard's ``offset`` in it, its
    ``first_doc``, and ``tokens_before`` it in the file and ``tokens`` in it.
    Files of a task that failed are in no index.  Other columns are ignored.
    """
    folder = new_run_dir(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, rows, file = word_tokenizer(tokenizer), [], None
        name = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.tokens"
        offset = tokens = 0
        for batch in pieces(batches, "text"):
            file = file or open_output(name)
            ids, first = coder.encode(batch.column("text"))
            ids = np.insert(ids, first[1:], end_id)
            first = first + np.arange(len(first))
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            shard = compress(doc_ids, ids, first)
            file.write(shard)
            rows.append({"file": name, "offset": offset, "first_doc": int(doc_ids[0]), "tokens_before": tokens, "tokens": len(ids)})
            offset, tokens = offset + len(shard), tokens + len(ids)
        if file:
            file.close()
            yield pa.RecordBatch.from_pylist(rows)

    ordered = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stage(
        ordered.mapInArrow(write, "file string, offset long, first_doc long, tokens_before long, tokens long"), "token-index"
    )


def read_token_files(index: DataFrame) -> DataFrame:
    """Every document of an index: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit.
    """
    files = index.groupBy("file").agg(F.min("first_doc").alias("first_doc"), F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("first_doc", "file")) - F.col("tokens")
    shards = index.join(files.select("file", before.alias("file_start")), "file").select(
        "file", "offset", (F.col("file_start") + F.col("tokens_before")).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_input(row["file"]) as file:
                    shard = Shard(file, row["offset"])
                    ids, at = shard.all_ids(), shard.token_at
                    bounds = pa.py_buffer((at * 4).astype(np.int32)) if at[-1] * 4 < 2**31 else None
                    raw = pa.BinaryArray.from_buffers(pa.binary(), len(at) - 1, [None, bounds, pa.py_buffer(ids)]) if bounds else pa.array(
                        [ids[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()
                    )
                    columns = [pa.array(shard.doc_ids), pa.array(at[:-1] + row["start"]), pa.array(np.diff(at)), raw]
                    yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

    spread = shards.repartition(shards.sparkSession.sparkContext.defaultParallelism * 4, "file", "offset")
    rows = spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
