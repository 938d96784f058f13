"""Removing passages that earlier documents already have.

Texts are cut into chunks where a gear rolling hash of the last words says so,
and after 12 words at the latest.  The places depend on the words alone, so a
passage has the same chunks wherever it stands, whatever was inserted before
it.  Single chunks are short and common.  So rows of successive whole chunks,
of 24 words or a little more, are deduplicated by a 128-bit digest: a row is
repeated where a document with a smaller id has the same chunks in a row.
Repeated rows that overlap are cut out together, and the first document keeps
them.  Words at the ends of a passage can stay, as its first and last chunks
may reach beyond it; so can short passages, 2% of those of 51 words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.storage import stage
from adfunnel.llm.words import BASE, hash_words, mix, pieces, powers, text_bytes, word_starts

# Each word shifts the rolling hash by 16 bits, so it covers four words.
SHIFTS = (0, 16, 32, 48)
# One word in so many ends a chunk, and no chunk has more than the most words.
MEAN_WORDS = 6
MOST_WORDS = 12

# Fewer repeated words in a row stay: they are a phrase, not a passage.
LEAST_REPEATED = 24


def chunk_ends(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions after the last word of every chunk; ``rows`` has each text's first word, plus the end."""
    rolling = np.zeros(len(words), dtype=np.uint64)
    place = np.arange(len(words)) - np.repeat(rows[:-1], np.diff(rows))
    for back, shift in enumerate(SHIFTS):
        own = words[: len(words) - back] << np.uint64(shift)
        rolling[back:] += np.where(place[back:] >= back, own, np.uint64(0))
    ends = mix(rolling) < np.uint64(2**64 // MEAN_WORDS)
    ends[rows[1:][np.diff(rows) > 0] - 1] = True
    natural = np.flatnonzero(ends) + 1
    lengths = np.diff(natural, prepend=0)
    since = np.arange(len(words)) - np.repeat(natural - lengths, lengths)
    return np.flatnonzero(ends | (since % MOST_WORDS == MOST_WORDS - 1)) + 1


def chunk_rows(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of successive chunks with ``LEAST_REPEATED`` words or a little more: first words, and ends.

    One starts with each chunk, as far as its text goes, and one ends with each text.
    """
    ends = chunk_ends(words, rows)
    firsts = np.concatenate([[0], ends[:-1]])
    text_ends = rows[np.searchsorted(rows, firsts, side="right")]
    starts = firsts[firsts + LEAST_REPEATED <= text_ends]
    last = rows[1:][np.diff(rows) >= LEAST_REPEATED]
    pairs = [
        np.stack([starts, ends[np.searchsorted(ends, starts + LEAST_REPEATED)]]),
        np.stack([firsts[np.searchsorted(firsts, last - LEAST_REPEATED, side="right") - 1], last]),
    ]
    return tuple(np.unique(np.concatenate(pairs, axis=1), axis=1))


def _digests(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent fingerprints of the words from each start to its end."""
    up, down = powers(len(words))
    halves = []
    for salt in (1, 2):
        sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(mix(words + np.uint64(salt * BASE % 2**64)) * up[: len(words)], out=sums[1:])
        halves.append(mix((sums[ends] - sums[starts]) * down[starts]).view(np.int64))
    return halves[0], halves[1]


def _identified(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with ``copy`` to tell texts with one ``doc_id`` apart."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("copy"), text.alias("text"))


def chunk_digests(docs: DataFrame) -> DataFrame:
    """The rows of chunks of every ``text``: its ``doc_id`` and ``copy``, digest, number of words before it (``at``) and ``words`` in it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, bounds = text_bytes(batch.column("text"))
            starts = word_starts(data, bounds)
            if not len(starts):
                continue
            words, rows = hash_words(data, starts), np.searchsorted(starts, bounds)
            first, end = chunk_rows(words, rows)
            doc = np.searchsorted(rows, first, side="right") - 1
            places = [pa.array(x.astype(np.int32)) for x in (first - rows[doc], end - first)]
            columns = [batch.column(c).take(pa.array(doc)) for c in ("doc_id", "copy")]
            columns += [*map(pa.array, _digests(words, first, end)), *places]
            yield pa.record_batch(columns, names=["doc_id", "copy", "first", "second", "at", "words"])

    return docs.mapInArrow(find, "doc_id long, copy int, first long, second long, at int, words int")


def without_rows(text: bytes, starts: np.ndarray, repeated: list[dict]) -> tuple[bytes, int]:
    """The text without the ``words`` from each ``at`` on, and how many these were; ``starts`` has the byte position of each word."""
    bounds = np.append(starts, len(text))
    kept, at, stop, removed = [], 0, 0, 0
    for first, end in sorted((r["at"], r["at"] + r["words"]) for r in repeated):
        first = max(first, stop)
        if first < end:
            kept.append(text[at : bounds[first]])
            at, stop = bounds[end], end
            removed += end - first
    return b"".join([*kept, text[at:]]), removed


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``text`` without passages of earlier documents, and ``words_removed``.

    "Earlier" goes by ``doc_id``.  Passages that repeat only inside one document
    stay, as do those of rows without ``doc_id``.  Rows with one ``doc_id`` count
    as one document.  A null text stays null.  Other columns are ignored.
    """
    docs = _identified(docs)
    found = chunk_digests(docs)
    first = found.groupBy("first", "second").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    first = stage(first.where("owner < last").drop("last"), "repeated-rows")
    repeated = found.join(first, ["first", "second"]).where("doc_id > owner")
    repeated = repeated.groupBy("doc_id", "copy").agg(F.collect_set(F.struct("at", "words")).alias("repeated"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, bounds = text_bytes(batch.column("text"))
            starts = word_starts(data, bounds)
            rows = np.searchsorted(starts, bounds)
            texts, removed = batch.column("text").to_pylist(), [0] * batch.num_rows
            for k, found in enumerate(batch.column("repeated").to_pylist()):
                if found:
                    text, removed[k] = without_rows(texts[k].encode(), starts[rows[k] : rows[k + 1]] - bounds[k], found)
                    texts[k] = text.decode()
            columns = [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())]
            yield pa.record_batch(columns, names=["doc_id", "text", "words_removed"])

    joined = docs.join(repeated, ["doc_id", "copy"], "left").drop("copy")
    return joined.mapInArrow(remove, "doc_id long, text string, words_removed long")
